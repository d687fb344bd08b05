"""Parquet table writers and scratch storage that survives executor loss."""

import secrets
import tempfile
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from carequorum.sources.filesystem import (
    create_marker,
    create_temporary_folder,
    list_names,
    remove_folder,
    require_empty_folder,
)

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_WRITTEN_MARKER = "_WRITTEN"

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(
        create_temporary_folder(spark, f"file://{tempfile.gettempdir()}")
    )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return an unused path in the checkpoint directory, kept until the application ends."""
    return f"{create_temporary_folder(spark, _get_checkpoint_dir(spark))}/data"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table to a new or empty directory and return the stored rows."""
    require_empty_folder(df.sparkSession, path)
    df.write.parquet(path, "append", list(partition_by))
    return _read_with_same_schema(df, path)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table.

    Each append stages its files under its own application attempt ID. With the default ID, Hadoop
    would commit the files left behind by a killed job along with the new ones.
    """
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )
    writer.parquet(path, "append", list(partition_by))


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table idempotently: skip a completed write, resume an interrupted one."""
    names = list_names(df.sparkSession, path)
    if _WRITTEN_MARKER in names:
        return
    append_rows(
        df.exceptAll(_read_with_same_schema(df, path)) if names else df,
        path,
        partition_by,
    )
    create_marker(df.sparkSession, f"{path}/{_WRITTEN_MARKER}")


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back to truncate its lineage.

    Unlike a cache, the copy survives executor loss and gives downstream steps column pruning and
    accurate size statistics.
    """
    path = scratch_path(df.sparkSession)
    materialized_df = write_table(df, path)
    _scratch_tables[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of ``materialize`` results, which must no longer be in use.

    Other DataFrames are ignored, so this can only delete data written by the current run.
    """
    for df in dfs:
        if path := _scratch_tables.pop(df, None):
            remove_folder(df.sparkSession, path)
