"""Helpers for running SQL over temporary views and building labelled reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, format_string, lit

# Format of one report line, filled with a label and its value.
_ANSWER_LINE_FORMAT = ">> [%s: %s]"


def register_views(**tables: DataFrame) -> None:
    """Register each DataFrame as a temporary view named after its keyword."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register the DataFrames as temporary views and run a SQL query over them."""
    register_views(**tables)
    return spark.sql(sql)


def derived_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Register a query as a lazily evaluated temporary view for use in later queries."""
    spark.sql(sql).createOrReplaceTempView(name)
    return spark.table(name)


def labelled_report(results: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Convert ``(label, value)`` rows into ``(position, label, value, line)`` report rows.

    Rows are returned in the order of ``labels``. Null values are rendered as empty strings.
    """
    value = coalesce(col("value").cast("string"), lit(""))
    return (
        results.select(
            array_position(lit(list(labels)), col("label"))
            .cast("int")
            .alias("position"),
            "label",
            value.alias("value"),
            format_string(_ANSWER_LINE_FORMAT, "label", value).alias("line"),
        )
        .repartition(1)
        .sortWithinPartitions("position")
    )
