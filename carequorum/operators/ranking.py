"""Sorting and top-k operators. Explicit tie-breakers make results independent of input order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    desc,
    isnotnull,
    min_by,
    negative,
    row_number,
    sort_array,
    struct,
    when,
)


def top_k(df: DataFrame, by: str, tie_breakers: Sequence[str], k: int = 1) -> DataFrame:
    """Return the ``k`` rows with the largest ``by``, ordering ties by ascending ``tie_breakers``."""
    return df.orderBy(desc(by), *tie_breakers).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    by: str,
    tie_breakers: Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return each group's ``k`` rows with the largest ``by``, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a task writes at most ``k`` rows per group.
    """
    window = Window.partitionBy(*keys).orderBy(desc(by), *tie_breakers)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= k)


def value_with_max_count(value_col: str, count_col: str) -> Column:
    """Aggregate to the value with the highest count, breaking ties by the smallest value.

    Rows where either column is null are ignored.
    """
    is_valid = isnotnull(value_col) & isnotnull(count_col)
    return min_by(value_col, when(is_valid, struct(negative(count_col), value_col)))


def arg_max(df: DataFrame, by: str, tie_breakers: Sequence[str]) -> DataFrame:
    """Return the row with the largest non-null ``by``, if any, without sorting."""
    max_row = min_by(struct(*df.columns), struct(negative(by), *tie_breakers))
    return df.dropna(subset=[by]).agg(max_row.alias("best")).dropna().select("best.*")


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys`` ascending, using range partitioning. Strings sort by code point."""
    return df.orderBy(*keys)


def concat_sorted(order_by: Sequence[str], text: Column, sep: str = ";") -> Column:
    """Concatenate a group's strings without escaping, sorted by ``order_by`` and then ``text``."""
    entries = sort_array(collect_list(struct(*order_by, text.alias("_text"))))
    return array_join(entries["_text"], sep)


def ordered_concat(
    df: DataFrame, order_by: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Serialize a small result as one ``value`` like ``a,b;a,b``, or an empty string if no rows."""
    return df.agg(concat_sorted(order_by, concat_ws(",", *cols)).alias("value"))
