"""Assignment of rows to quotas computed from group sizes.

Packing and sharding both count rows in a fixed number of groups, compute quotas from those counts
alone, and then assign each group's rows to its quotas.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

_BUCKETS_PER_PARTITION = 4


def count_group_sizes(df: DataFrame, group: Column, num_groups: int) -> np.ndarray:
    """Return the row count of each group, for ``0 <= group < num_groups``."""
    sizes = np.zeros(num_groups, np.int64)
    counts = df.select(group.alias("group")).groupBy("group").count().toArrow()
    sizes[counts["group"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def assign_quotas(
    df: DataFrame, group: Column, key_cols: Sequence[str], quotas: pa.Table
) -> DataFrame:
    """Assign each row to a position in one of its group's quotas.

    ``quotas`` needs the integer columns ``group`` and ``rows``, with ``rows`` summing to each
    group's size, and may have other columns. It is broadcast, so it must not grow with the data.
    The result contains the input row as the struct ``row``, the quota's columns, and ``place``,
    a consecutive zero-based index within the quota.

    Rows are ordered by a hash of ``key_cols``. Large groups are split into hash-range buckets that
    are numbered by separate tasks, so the positions do not depend on the partitioning.
    """
    spark = df.sparkSession
    quotas = quotas.sort_by("group")
    groups = quotas["group"].to_numpy()
    row_counts = quotas["rows"].to_numpy()
    offsets = np.cumsum(row_counts) - row_counts
    quotas = quotas.append_column(
        "first", [offsets - offsets[np.searchsorted(groups, groups)]]
    )

    sort_key = shiftrightunsigned(xxhash64(lit("queue"), *key_cols), 1)
    num_buckets = _bucket_counts(spark, np.bincount(groups, row_counts))
    hashed = df.select(
        struct("*").alias("row"), group.alias("group"), sort_key.alias("ticket")
    )
    hashed = hashed.withColumn(
        "strip", shiftright(shiftright("ticket", 31) * num_buckets, 32)
    )

    offset = F.sum("count").over(Window.partitionBy("group").orderBy("strip")) - col(
        "count"
    )
    starts = (
        hashed.groupBy("group", "strip")
        .count()
        .withColumn("start", offset)
        .drop("count")
    )
    hashable_cols = [
        col("row")[name] for name, data_type in df.dtypes if "map<" not in data_type
    ]
    window = Window.partitionBy("group", "strip").orderBy(
        "ticket", xxhash64(*hashable_cols)
    )
    return (
        hashed.withColumn("turn", row_number().over(window) - 1)
        .join(broadcast(starts), ["group", "strip"])
        .join(broadcast(spark.createDataFrame(quotas)), "group")
        .withColumn("place", col("start") + col("turn") - col("first"))
        .filter((col("place") >= 0) & (col("place") < col("rows")))
        .drop("ticket", "strip", "turn", "start", "first")
    )


def _bucket_counts(spark: SparkSession, sizes: np.ndarray) -> Column:
    """Allocate buckets in proportion to group size, about four per shuffle partition in total."""
    total_buckets = _BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return get(
        long_array(np.ceil(total_buckets * sizes / max(sizes.sum(), 1))), col("group")
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant ``array<bigint>`` column, sent to the JVM as a single literal."""
    return from_json(lit(str([int(value) for value in values])), "array<bigint>")


def build_quota_table(quotas: Sequence[Sequence[int]], *extra_cols: str) -> pa.Table:
    """Build the quota table for ``assign_quotas`` from ``(group, rows, *extra_cols)`` tuples."""
    names = ["group", "rows", *extra_cols]
    return pa.table(list(np.array(quotas, np.int64).reshape(-1, len(names)).T), names)


def restore_input_columns(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten ``row`` from ``assign_quotas`` and append ``new_cols``, replacing same-named ones."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    ]
    input_cols = [col("row")[name].alias(name) for name in names]
    return df.select(
        *input_cols, *(column.alias(name) for name, column in new_cols.items())
    )
