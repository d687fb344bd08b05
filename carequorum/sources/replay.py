"""Replay archived deliveries in their original form, as text files or incremental batches.

Used to backfill a new table or stream from the archive. Every row is emitted exactly once and
unchanged.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, unix_micros, xxhash64, zeroifnull

from carequorum.sources.filesystem import list_names
from carequorum.sources.storage import append_rows, materialize, scratch_path
from carequorum.sources.text import write_lines


def as_text_files(lines: DataFrame) -> str:
    """Write the archived lines to scratch text files and return their directory."""
    return write_lines(lines, scratch_path(lines.sparkSession))


def split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the rows deterministically into ``num_batches`` batches.

    If there is a ``received_at`` column, batches cover equal time ranges, so no delivery is split.
    Otherwise rows are assigned by a hash of all columns.
    """
    if "received_at" in df.columns:
        received_micros = unix_micros("received_at")
        min_ts, max_ts = df.agg(
            zeroifnull(F.min(received_micros)), zeroifnull(F.max(received_micros))
        ).first()
        boundaries = (
            min_ts + (max_ts - min_ts) * i // num_batches for i in range(1, num_batches)
        )
        batch_id = sum(
            ((received_micros > end).cast("int") for end in boundaries), lit(0)
        )
    else:
        batch_id = pmod(xxhash64(*df.columns), lit(num_batches))
    return [df.filter(batch_id == i) for i in range(num_batches)]


def write_inbox_batches(df: DataFrame, inbox: str, num_batches: int) -> Iterator[str]:
    """Write the rows missing from an inbox as ``num_batches`` new batches, one per iteration.

    Yields the name of each new subdirectory. Rows are compared by value, respecting duplicate
    counts, so a table may grow or be split differently between runs. Batches are immutable: rows
    missed by an interrupted write are picked up by the next run.
    """
    spark = df.sparkSession
    if existing_batches := list_names(spark, inbox):
        existing_df = spark.read.schema(df.schema).parquet(
            inbox, recursiveFileLookup=True
        )
        df = materialize(df.exceptAll(existing_df))
        if df.isEmpty():
            return
    for batch_id, batch_df in enumerate(
        split_into_batches(df, num_batches), len(existing_batches)
    ):
        batch_name = f"instalment-{batch_id:010d}"
        append_rows(batch_df, f"{inbox}/{batch_name}")
        yield batch_name
