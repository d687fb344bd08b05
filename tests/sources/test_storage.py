from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from carequorum.sources import versioned
from carequorum.sources.filesystem import exists, list_names, remove_folder
from carequorum.sources.replay import split_into_batches
from carequorum.sources.storage import (
    materialize,
    release,
    scratch_path,
    write_once,
    write_table,
)
from carequorum.sources.tables import read_table
from carequorum.sources.text import scan_lines, write_lines
from carequorum.sources.versioned import VersionedTable
from tests.support import create_df, to_sorted_rows


def test_text_round_trip_preserves_lines(spark, tmp_path):
    lines = [("\ufeff1,a",), ("",), ('"a, b"',), ("\ufeff2",), (" \u2028 ",), ("",)]
    path = write_lines(
        create_df(spark, "line string", lines).coalesce(1), str(tmp_path / "lines")
    )
    assert to_sorted_rows(scan_lines(spark, path)) == sorted(lines)


def test_scan_lines_handles_mixed_line_endings(spark, tmp_path):
    (tmp_path / "mixed.csv").write_bytes(b"a\r\nb\nc\rd")
    assert to_sorted_rows(scan_lines(spark, str(tmp_path / "mixed.csv"))) == [
        (c,) for c in "abcd"
    ]


@pytest.mark.parametrize("names", [[], ["one"], ["_x", "a b", "label=a%2Fb"]])
def test_list_names_returns_names_verbatim(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).touch()
    assert list_names(spark, str(tmp_path)) == names


def test_write_table_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_write_once_completes_partial_write_and_is_idempotent(spark, tmp_path):
    df = create_df(
        spark, "id long, month string", [(1, "a"), (1, "a"), (None, "a"), (2, "b")]
    )
    df.dropDuplicates().filter("month = 'a'").write.parquet(
        str(tmp_path), "append", "month"
    )
    for _ in range(2):
        write_once(df, str(tmp_path), ["month"])
        assert to_sorted_rows(spark.read.parquet(str(tmp_path))) == to_sorted_rows(df)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = materialize(spark.range(3))
    stored_df = write_table(spark.range(3), str(tmp_path))
    release(scratch_df, stored_df)
    assert not any(exists(spark, file) for file in scratch_df.inputFiles())
    with pytest.raises(ValueError, match="not scratch space"):
        remove_folder(spark, str(tmp_path))
    assert stored_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session)


@pytest.mark.parametrize("name", ["diagnoses", "diagnosis_lines"])
def test_batches_contain_each_row_exactly_once(spark, awkward_data, name):
    df = read_table(spark, awkward_data, name)
    first_df, second_df, third_df = split_into_batches(df, 3)
    assert not any(batch_df.isEmpty() for batch_df in (first_df, second_df, third_df))
    assert to_sorted_rows(first_df.union(second_df).union(third_df)) == to_sorted_rows(
        df
    )


def test_batches_follow_arrival_order_without_splitting_deliveries(spark, awkward_data):
    first_df, second_df = split_into_batches(
        read_table(spark, awkward_data, "diagnosis_lines"), 2
    )
    assert max(to_sorted_rows(first_df.select("received_at"))) < min(
        to_sorted_rows(second_df.select("received_at"))
    )


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path / "table"), "id bigint")

    def test_starts_empty(self, table):
        assert not table.exists()
        assert table.read().collect() == []

    def test_labelled_write_is_idempotent_across_compaction(self, spark, table):
        for label in ("a/b.c", "a/b.c", "other", "a/b.c"):
            assert to_sorted_rows(table.append(spark.range(1), label)) == [(0,)]
            table.compact_if_due()
        assert to_sorted_rows(table.read()) == [(0,), (0,)]
        assert all("snapshot" in file for file in table.read().inputFiles())

    def test_small_appends_do_not_rewrite_large_snapshot(self, spark, table):
        snapshot_files = table.replace(spark.range(100_000)).inputFiles()
        for _ in range(3):
            table.append(spark.range(1))
            table.compact_if_due()
        assert set(snapshot_files) < set(table.read().inputFiles())
        assert table.read().count() == 100_003

    def test_failed_write_preserves_previous_version(self, spark, table):
        table.replace(spark.range(2))
        failing_df = spark.range(100).filter(
            assert_true(col("id") < 99, "stop").isNull()
        )
        with pytest.raises(SparkRuntimeException, match="stop"):
            table.replace(failing_df, "second")
        assert to_sorted_rows(table.read()) == [(0,), (1,)]
        table.replace(spark.range(1), "second")
        assert to_sorted_rows(table.read()) == [(0,)]

    def test_write_does_not_list_full_commit_history(self, spark, table, tmp_path):
        table.append(spark.range(1), "first")
        for generation_id in (f"{generation:010d}" for generation in range(1, 2000)):
            (tmp_path / "table" / "_commits" / generation_id).mkdir()
            (
                tmp_path
                / "table"
                / "_commits"
                / generation_id
                / f"{generation_id}.snapshot.made-up"
            ).touch()
        table.replace(spark.range(7, 8))
        listings = []

        def spy_list_names(*args):
            listings.append(list_names(*args))
            return listings[-1]

        reopened_table = VersionedTable(spark, str(tmp_path / "table"), "id bigint")
        with mock.patch.object(versioned, "list_names", spy_list_names):
            reopened_table.append(spark.range(1), "first")
            reopened_table.append(spark.range(1), "second")
        assert to_sorted_rows(reopened_table.read()) == [(0,), (7,)]
        assert len(listings) < 60 and max(map(len, listings)) == 1

    def test_reads_have_snapshot_isolation(self, spark, table):
        table.replace(spark.range(2))
        previous_df = table.read()
        table.replace(spark.range(5))
        assert (previous_df.count(), table.read().count()) == (2, 5)
