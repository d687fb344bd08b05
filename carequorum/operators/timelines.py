"""Skew-resistant running aggregates over each key's time-ordered rows."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from carequorum.operators.skew import HotKeys

_MICROS_PER_HOUR = 60 * 60 * 1_000_000


class MergeableAggregate(NamedTuple):
    """An aggregate function and a null-safe function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


GREATEST = MergeableAggregate(F.max, greatest)
LEAST = MergeableAggregate(F.min, least)
TOTAL = MergeableAggregate(F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def aggregate_preceding_rows(
    df: DataFrame,
    hot: HotKeys,
    order_by: Sequence[str],
    output_col: str,
    agg: MergeableAggregate,
    value: Column,
    backwards: bool = False,
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` over the preceding rows with the same key.

    The key is ``hot.columns``. ``order_by`` must start with a timestamp column, whose nulls sort
    first. Set ``backwards`` to aggregate the following rows instead. Hot keys are partitioned by
    hour, and each hour's running aggregate is merged with the aggregate of the preceding hours.
    """

    def preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    direction = desc if backwards else asc
    if not hot:
        running_agg = agg.aggregate(value).over(preceding_window(hot.columns, order_by))
        return df.withColumn(output_col, agg.combine(running_agg, lit(None)))

    hour = floor(unix_micros(order_by[0]) / _MICROS_PER_HOUR)
    bucket_keys = [*hot.columns, "_hour"]
    df = df.withColumn("_hour", coalesce(when(hot.matches, hour), lit(-(1 << 63))))
    hourly = (
        df.filter(hot.matches)
        .groupBy(*bucket_keys)
        .agg(agg.aggregate(value).alias("_carried"))
    )
    prior_hours_agg = agg.aggregate(col("_carried")).over(
        preceding_window(hot.columns, ["_hour"])
    )
    return (
        df.withColumn(
            output_col,
            agg.aggregate(value).over(preceding_window(bucket_keys, order_by)),
        )
        .join(hourly.withColumn("_carried", prior_hours_agg), bucket_keys, "left")
        .withColumn(output_col, agg.combine(col(output_col), col("_carried")))
        .drop("_hour", "_carried")
    )
