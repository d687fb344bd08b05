"""Load a raw file and persist it as a typed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carequorum.operators.rows import OnError
from carequorum.sources.layouts import DIAGNOSIS_FILE, FileLayout
from carequorum.sources.storage import write_table
from carequorum.sources.text import scan_lines


def partition_columns(layout: FileLayout) -> Sequence[str]:
    """Return the partition columns. Diagnoses use the year, since most queries filter on one."""
    return [layout.year_column] if layout is DIAGNOSIS_FILE else []


def load_file(
    spark: SparkSession,
    layout: FileLayout,
    path: str,
    output_dir: str,
    on_error: OnError = "drop",
) -> DataFrame:
    """Parse the lines at ``path``, write a typed table and register a view named after the layout.

    Malformed lines are dropped. With ``on_error="fail"``, the first one aborts the load and no rows
    are written; only patient lines classified as ``is_stray`` are still dropped.
    """
    records = layout.load(scan_lines(spark, path), on_error)
    table = write_table(records, output_dir, partition_columns(layout))
    table.createOrReplaceTempView(layout.name)
    return table
