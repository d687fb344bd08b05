"""Tuning thresholds for choosing between equivalent plans, read from the Spark session config.

None of them affects results. Set them like any other Spark property.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark property and its default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with at least this many rows are treated as hot keys and spread across multiple tasks.
HOT_KEY_ROWS = Setting("spark.carequorum.hotKeyRows", 100_000)

# Target number of rows per task when grouping, sorting or joining a large table.
TASK_ROWS = Setting("spark.carequorum.taskRows", 250_000)

# Maximum uncompressed size, in bytes, for a lookup table to be broadcast.
BROADCAST_BYTES = Setting("spark.carequorum.broadcastBytes", 32 * 1024 * 1024)

# Number of graph edges that one task holds in memory at a time.
BLOCK_EDGES = Setting("spark.carequorum.blockEdges", 500_000)

# Maximum group size for pairwise comparison within a single task.
PAIR_BLOCK_SIZE = Setting("spark.carequorum.pairBlockSize", 128)
