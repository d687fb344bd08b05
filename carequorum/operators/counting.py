"""Count aggregations. Spark partially aggregates before the shuffle, so hot keys cause no skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """Return a single row with the total row count, including duplicates."""
    return df.agg(count("*").alias(name))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Count the rows per key."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def count_values_by(
    df: DataFrame, keys: Sequence[str], col: str, name: str = "n"
) -> DataFrame:
    """Count the non-null values of ``col`` per key, including duplicates."""
    return df.groupBy(*keys).agg(count(col).alias(name))


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], col: str, name: str = "n"
) -> DataFrame:
    """Return the exact count of distinct non-null values of ``col`` per key."""
    return df.groupBy(*keys).agg(count_distinct(col).alias(name))


def with_group_total(
    counts: DataFrame, keys: Sequence[str], col: str, name: str = "total"
) -> DataFrame:
    """Add a column with the sum of ``col`` over each row's group.

    Each group is summed by a single task, so pass pre-aggregated counts rather than raw rows.
    """
    return counts.withColumn(name, F.sum(col).over(Window.partitionBy(*keys)))
