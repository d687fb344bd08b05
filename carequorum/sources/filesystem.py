"""Hadoop file system helpers for operations that DataFrame readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession

_temporary_folders: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, path = _get_filesystem_and_path(spark, directory)
    if not filesystem.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in filesystem.listStatus(path))


def require_empty_folder(spark: SparkSession, directory: str) -> None:
    """Raise if the directory is not empty. An empty one left by a failed write is allowed."""
    if list_names(spark, directory):
        raise FileExistsError(f"{directory} already exists and is not empty.")


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of all files under a directory."""
    filesystem, path = _get_filesystem_and_path(spark, directory)
    return filesystem.getContentSummary(path).getLength()


def create_marker(spark: SparkSession, file: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, path = _get_filesystem_and_path(spark, file)
    filesystem.create(path, False).close()


def create_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = _get_filesystem_and_path(spark, directory)
    filesystem.mkdirs(path)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    directory = f"{parent.rstrip('/')}/carequorum-{uuid.uuid4().hex}"
    filesystem, path = _get_filesystem_and_path(spark, directory)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    _temporary_folders.add(directory)
    return directory


def remove_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a scratch directory.

    Its parent must have been created by ``create_temporary_folder`` in this run.
    """
    if directory.rpartition("/")[0] not in _temporary_folders:
        raise ValueError(f"{directory} is not scratch space of this run.")
    filesystem, path = _get_filesystem_and_path(spark, directory)
    filesystem.delete(path, True)
