"""Repartitioning that scales the partition count with the row count.

Spark never splits an aggregation into more than ``spark.sql.shuffle.partitions`` partitions, and it
coalesces them by compressed size. Narrow rows take many times that size in hash tables and sorts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from carequorum.settings import TASK_ROWS


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to process ``estimated_rows`` rows in total.

    Downstream aggregations and windows that include the keys reuse this partitioning. If the rows
    fit in one task, ``df`` is returned unchanged.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(estimated_rows / TASK_ROWS.of(spark))
    if num_tasks <= 1:
        return df
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    # Large tables get at least the configured partition count, or a later join would reshuffle.
    return df.repartition(
        parallelism if num_tasks <= parallelism else max(num_tasks, shuffle_partitions),
        *keys
    )
