"""Skew-resistant equi-joins.

Spark's own skew handling does not apply when a side has just been aggregated by the join key, or
when the next step reuses the join's partitioning. Both are common in this library.
"""

from collections.abc import Sequence
from itertools import count
from typing import Literal
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from carequorum.operators.counting import count_by
from carequorum.operators.partitions import repartition_by_size
from carequorum.operators.skew import HotKeys, find_hot_keys
from carequorum.session import run_concurrently
from carequorum.settings import BROADCAST_BYTES

LeftJoinType = Literal["inner", "left", "semi", "anti"]
JoinHotKeys = tuple[HotKeys, HotKeys]

_SLOT_BYTES = 8
_MAX_LITERALS = 1000

_table_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: LeftJoinType = "inner",
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = (),
    rows: int = 0,
) -> DataFrame:
    """Join two DataFrames, salting the hot keys of ``left``. Join key types must match.

    Detecting hot keys takes an extra scan of ``left``. If that is expensive, pass the hot keys of
    its source table as ``hot``. If both sides are large, pass their estimated row count as
    ``rows`` to size the shuffle.
    """

    def repartition_and_join(
        left_df: DataFrame, right_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        return repartition_by_size(left_df, keys, rows).join(
            repartition_by_size(right_df, keys, rows), keys, how
        )

    if hot is None:
        hot = find_hot_keys(left, on)
    if not hot:
        return repartition_and_join(left, right, list(on))
    existing_cols = {name.lower() for name in (*left.columns, *right.columns)}
    salt_col = next(name for i in count() if (name := f"_salt{i}") not in existing_cols)
    left, right = hot.spread(left, salt_col, spread_by), hot.replicate(right, salt_col)
    return repartition_and_join(left, right, [*on, salt_col]).drop(salt_col)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], hot: JoinHotKeys | None = None
) -> DataFrame:
    """Inner join with skew on either side. Keys that are hot on both are salted on a 2D grid."""
    return _grid_join(left, right, on, *(hot or _find_join_hot_keys(left, right, on)))


def counted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], hot: JoinHotKeys | None = None
) -> DataFrame:
    """Return the distinct rows of an inner join, each with its occurrence count ``n``.

    Each side is pre-aggregated and the counts are multiplied, so duplicates never fan out. Non-hot
    keys are counted and joined in one shuffle. Hot keys are partially aggregated before shuffling.
    """

    def count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
        return count_by(df, df.columns, count_col)

    hot_left, hot_right = hot or _find_join_hot_keys(left, right, on)
    is_hot = hot_left.matches | hot_right.matches
    sides = (("_left", left), ("_right", right))
    total_rows = hot_left.rows + hot_right.rows
    left_counts, right_counts = (
        count_duplicates(
            repartition_by_size(df.filter(~is_hot).repartition(*on), on, total_rows),
            name,
        )
        for name, df in sides
    )
    joined = left_counts.join(right_counts, list(on))
    if hot_left or hot_right:
        left_counts, right_counts = (
            count_duplicates(df.filter(is_hot), name) for name, df in sides
        )
        joined = joined.unionByName(
            _grid_join(left_counts, right_counts, on, hot_left, hot_right)
        )
    return joined.withColumn("n", F.col("_left") * F.col("_right")).drop(
        "_left", "_right"
    )


def _find_join_hot_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> JoinHotKeys:
    return tuple(run_concurrently(lambda side: find_hot_keys(side, on), [left, right]))


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> DataFrame:
    if not hot_right:
        return salted_join(left, right, on, hot=hot_left)
    left = hot_right.replicate(left, "_column")
    right = hot_right.spread(right, "_column")
    return salted_join(left, right, [*on, "_column"], hot=hot_left).drop("_column")


def _bytes_of(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType)):
        return zeroifnull(octet_length(F.col(field.name).cast("string"))) + _SLOT_BYTES
    return lit(_SLOT_BYTES)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Its size is computed once and cached."""
    if df not in _table_size_cache:
        size_bytes = df.agg(
            F.sum(sum(_bytes_of(field) for field in df.schema))
        ).first()[0]
        _table_size_cache[df] = size_bytes or 0
    return _table_size_cache[df] <= BROADCAST_BYTES.of(df.sparkSession)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: LeftJoinType = "inner"
) -> DataFrame:
    """Join to a materialized lookup table that is usually small.

    If it fits the broadcast threshold, it is broadcast and ``rows`` is not shuffled. Otherwise
    this falls back to a salted join.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)


def split_by_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(matched, unmatched)`` against a lookup table that is usually small."""
    if fits_broadcast(lookup):
        return tuple(
            rows.join(broadcast(lookup), list(on), how) for how in ("semi", "anti")
        )
    hot = find_hot_keys(rows, on)
    return tuple(salted_join(rows, lookup, on, how, hot) for how in ("semi", "anti"))


def restrict_to_values(df: DataFrame, col: str, other: DataFrame) -> DataFrame:
    """Keep the rows whose ``col`` value also occurs in ``other``.

    Up to 1,000 distinct values are inlined as an ``IN`` filter, which enables partition pruning
    and file skipping. Larger sets use a semi join.
    """
    values = other.select(col).distinct()
    collected = values.take(_MAX_LITERALS + 1)
    if len(collected) > _MAX_LITERALS:
        return lookup_join(df, values, [col], "semi")
    return df.filter(F.col(col).isin([row[col] for row in collected]))
