"""Versioned Parquet tables with atomic commits.

Each write goes to its own directory and becomes visible only once it has a marker in ``_commits``.
An interrupted job therefore leaves the previous state readable, without relying on atomic renames.
Only one writer at a time is supported. Files are never deleted, so concurrent reads stay valid.

Each snapshot starts a new directory of markers, and ``_labels`` has one directory per label, so no
operation needs to list the table's full history.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carequorum.sources.filesystem import create_marker, list_names, size_in_bytes

_SNAPSHOT = "snapshot"
_CHANGES = "changes"

# Compact changes into a new snapshot once they exceed this fraction of the current snapshot's size
# or this number of commits. This keeps write amplification bounded.
_COMPACT_AT_SHARE = 0.5
_COMPACT_AT_COMMITS = 200


class _Commit(NamedTuple):
    generation: str
    kind: str
    attempt: str

    @property
    def name(self) -> str:
        return ".".join(self)


class VersionedTable:
    """A merge-on-read table consisting of a snapshot and the changes appended since.

    ``merge(snapshot, changes)`` returns the current rows and defaults to a union.
    ``layout`` clusters the rows of each write, so that filters can skip most of its files.

    A write may carry a label, such as the name of a delivery. The label is an idempotency key: the
    write is committed only once, however often it is retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame, DataFrame], DataFrame] = DataFrame.unionByName,
        layout: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge
        self._layout = layout
        self._generation = 0

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._live_commits())

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        snapshot_dirs, change_dirs = self._live_folders()
        if not change_dirs:
            return self._scan(snapshot_dirs)
        return self._merge(self._scan(snapshot_dirs), self._scan(change_dirs))

    def contains(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._labelled(label) is not None

    def written_as(self, label: str) -> DataFrame:
        """Return the rows committed with this label, or raise ``KeyError`` if it is unknown."""
        if (commit := self._labelled(label)) is None:
            raise KeyError(label)
        return self._scan([self._folder(commit)])

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        return self._write(rows, _SNAPSHOT, label)

    def append(self, changes: DataFrame, label: str = "") -> DataFrame:
        """Append changes and return them as stored."""
        return self._write(changes, _CHANGES, label)

    def compact(self) -> None:
        """Rewrite the current rows as a single snapshot if there are uncompacted changes."""
        _, change_dirs = self._live_folders()
        if change_dirs:
            self.replace(self.read())

    def compact_if_due(self) -> None:
        """Compact once the size or commit threshold is exceeded, to limit merge-on-read cost."""
        snapshot_dirs, change_dirs = self._live_folders()
        sizes = [
            size_in_bytes(self._spark, path) for path in snapshot_dirs + change_dirs
        ]
        # If there is no snapshot yet, use the largest commit as the baseline.
        base = sizes[0] if snapshot_dirs else max(sizes, default=0)
        if (
            len(sizes) > _COMPACT_AT_COMMITS
            or sum(sizes) - base > _COMPACT_AT_SHARE * base
        ):
            self.compact()

    def _markers(self, marker_dir: str) -> list[_Commit]:
        names = list_names(self._spark, f"{self._path}/{marker_dir}")
        return [_Commit(*name.split(".")) for name in names]

    def _newest_generation(self) -> int:
        """Find the latest generation (the number of snapshots so far) by exponential search."""
        stride = 1
        while stride:
            if self._markers(f"_commits/{self._generation + stride:010d}"):
                self._generation, stride = self._generation + stride, 2 * stride
            else:
                stride //= 2
        return self._generation

    def _live_commits(self) -> list[_Commit]:
        return self._markers(f"_commits/{self._newest_generation():010d}")

    def _labelled(self, label: str) -> _Commit | None:
        attempts = self._markers(_label_folder(label))
        return next(
            (c for c in attempts if c in self._markers(f"_commits/{c.generation}")),
            None,
        )

    def _folder(self, commit: _Commit) -> str:
        return f"{self._path}/{commit.name}"

    def _live_folders(self) -> tuple[list[str], list[str]]:
        commits = self._live_commits()
        return tuple(
            [self._folder(c) for c in commits if c.kind == k]
            for k in (_SNAPSHOT, _CHANGES)
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, rows: DataFrame, kind: str, label: str) -> DataFrame:
        if label and self.contains(label):
            return self.written_as(label)
        generation = self._newest_generation() + (kind == _SNAPSHOT)
        commit = _Commit(f"{generation:010d}", kind, uuid.uuid4().hex)
        self._layout(rows.to(self._schema)).write.parquet(self._folder(commit))
        if label:
            create_marker(
                self._spark, f"{self._path}/{_label_folder(label)}/{commit.name}"
            )
        create_marker(
            self._spark, f"{self._path}/_commits/{commit.generation}/{commit.name}"
        )
        return self._scan([self._folder(commit)])


def _label_folder(label: str) -> str:
    return f"_labels/label={quote(label, safe='')}"
