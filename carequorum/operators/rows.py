"""Row-level transformations: projection, validation and union."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, raise_error, struct, when

OnError = Literal["fail", "drop"]


def project_columns(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Select the given columns or expressions, aliasing each to its keyword."""
    return df.select(*columns.values()).toDF(*columns)


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    With ``withColumns``, Spark inlines an expression into every downstream filter that uses it.
    Generator output is never inlined, and generating a single row has negligible overhead.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def validate_rows(
    df: DataFrame, is_valid: Column, on_error: OnError, message: Column
) -> DataFrame:
    """Drop invalid rows, or fail with ``message`` when one is read.

    Failure does not depend on the downstream query: all columns pass through one generator, so
    neither filter pushdown nor column pruning can bypass the check.
    """
    if on_error == "drop":
        return df.filter(is_valid)
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    validated = when(is_valid, array(struct(*df.columns))).otherwise(
        raise_error(message)
    )
    return df.select(inline(validated))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
