import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import col, when, xxhash64

from carequorum import cli
from carequorum.llm import jobs
from carequorum.llm.__main__ import JOBS
from carequorum.llm.sharding import Ring, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import list_data_files, to_sorted_rows, read_table_rows


def count_rows_per_shard(rows):
    """Return the row count of each shard, asserting that its slots are contiguous."""
    loads = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    return loads


@pytest.mark.parametrize("slack, capacity", [(0, 600), (0.1, 660)])
def test_keys_skip_only_full_shards_on_hash_ring(spark, slack, capacity):
    ids_df = spark.range(3000).select(
        col("id").alias("doc_id"), xxhash64("id").alias("position")
    )
    rows = assign_shards(ids_df, 5, slack=slack, virtual_nodes=3).collect()
    loads = count_rows_per_shard(rows)
    ring = Ring.of(5, 3)
    assert capacity <= max(loads.values()) <= capacity + (slack > 0)
    overflow_count = 0
    for row in rows:
        probe_order = (ring.owners * 2)[bisect_left(ring.points, row.position) :]
        skipped_shards = probe_order[: probe_order.index(row.shard)]
        assert all(loads[shard] >= capacity for shard in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert overflow_count > 0


def test_adding_shard_reassigns_few_rows(spark):
    ids_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        to_sorted_rows(assign_shards(ids_df, n).select("doc_id", "shard"))
        for n in (8, 9)
    )
    assert sum(a != b for a, b in zip(before, after)) < 1.4 * 20_000 / 9


def test_skewed_key_overflows_to_other_shards(spark):
    source = when(col("id") % 3 > 0, col("id")).alias("source")
    rows = assign_shards(
        spark.range(900).select("id", source), 6, "source", "id"
    ).collect()
    assert set(count_rows_per_shard(rows).values()) == {150}


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    written_df = write_shards(assign_shards(docs_df, 3), str(tmp_path))
    assert sorted(count_rows_per_shard(written_df.collect()).values()) == [3, 4, 4]
    assert to_sorted_rows(written_df.drop("shard", "slot")) == to_sorted_rows(
        docs_df.drop("shard", "slot")
    )
    assert {file.parent.name for file in list_data_files(tmp_path)} == {
        f"shard={n}" for n in range(3)
    }


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 8).collect() == []


def test_job_balances_shards_and_reports_sizes_and_checksums(spark, small_data):
    rows = jobs.document_shards(spark, small_data).collect()
    loads = count_rows_per_shard(rows).values()
    assert len(loads) == 8 and max(loads) - min(loads) <= 1
    texts = {
        row[0]: row[1].encode() for row in read_table_rows(small_data, "documents")
    }
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "rows") for n, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == expected


def test_cli_passes_shard_count_to_job(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = ["--data-dir", small_data, "--output", str(tmp_path), "--shards", "3"]
    cli.run_jobs("corpus", JOBS, ["document_shards", *options])
    assert (
        len(
            count_rows_per_shard(spark.read.parquet(str(tmp_path / "result")).collect())
        )
        == 3
    )
