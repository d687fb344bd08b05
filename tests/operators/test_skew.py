import datetime
from itertools import cycle

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from carequorum.operators.counting import count_by
from carequorum.operators.joins import (
    counted_join,
    lookup_join,
    many_to_many_join,
    restrict_to_values,
    salted_join,
)
from carequorum.operators.sessions import with_sessions
from carequorum.operators.skew import find_hot_keys, apply_per_key
from carequorum.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.support import create_df, get_physical_plan, properties, to_sorted_rows

NUM_ROWS = 30_000


@pytest.fixture
def shuffles_only(spark):
    conf = {
        HOT_KEY_ROWS.key: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    with properties(spark, conf):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(NUM_ROWS).withColumn("key", key)


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, large_scale_plans, how):
    keys = [1] * 12 + [2] * 7 + [None] * 6 + [3, 4]
    left = create_df(
        spark, "key long, a int", [(key, n % 5) for n, key in enumerate(keys)]
    )
    right = create_df(
        spark, "key long, b int", [(1, 1), (1, 1), (3, 2), (None, 3), (5, 4)]
    )
    assert len(find_hot_keys(left, ["key"]).slices) == 2
    assert to_sorted_rows(salted_join(left, right, ["key"], how)) == to_sorted_rows(
        left.join(right, "key", how)
    )


def test_many_to_many_join_handles_hot_keys_on_either_or_both_sides(
    spark, large_scale_plans
):
    left = create_df(
        spark,
        "key long, a int",
        [(k, n) for n, k in enumerate([1] * 9 + [2] * 9 + [3])],
    )
    right = create_df(
        spark,
        "key long, b int",
        [(k, n) for n, k in enumerate([1] * 9 + [2] + [3] * 9)],
    )
    assert to_sorted_rows(many_to_many_join(left, right, ["key"])) == to_sorted_rows(
        left.join(right, "key")
    )


def test_counted_join_matches_join_then_count(spark, either_plan):
    left = create_df(
        spark, "key long, a int", zip([1, 2, 2] * 5 + [3, 4, 4, 4], cycle([0, 1]))
    )
    right = create_df(
        spark, "key long, b int", zip([1, 3] * 7 + [2, 4, 4], cycle([0, 1, 2]))
    )
    expected_df = count_by(left.join(right, "key"), ["key", "a", "b"])
    assert to_sorted_rows(counted_join(left, right, ["key"])) == to_sorted_rows(
        expected_df
    )


def test_hot_key_is_distributed_across_partitions(spark, shuffles_only, skewed):
    lookup_df = spark.range(NUM_ROWS).toDF("key")
    assert largest_task_share(skewed.join(lookup_df, "key")) > 1 / 3
    assert largest_task_share(salted_join(skewed, lookup_df, ["key"])) < 1 / 8
    assert largest_task_share(many_to_many_join(lookup_df, skewed, ["key"])) < 1 / 8


def test_salt_bucket_count_is_bounded_with_many_hot_keys(spark, shuffles_only):
    key = when(col("id") < 100_000, -1).otherwise(col("id") % 100)
    hot_keys = find_hot_keys(spark.range(300_000).withColumn("key", key), ["key"])
    replica_counts = dict(
        to_sorted_rows(
            count_by(hot_keys.replicate(spark.range(-1, 100).toDF("key"), "s"), ["key"])
        )
    )
    assert replica_counts.pop(-1) >= 16
    assert max(replica_counts.values()) <= 2


def test_apply_per_key_shuffles_once_unless_a_key_is_hot(spark, shuffles_only, skewed):
    def deduplicate_and_count(df):
        return count_by(df.distinct(), ["key", "id"])

    uniform_df = skewed.filter("key > 0")
    assert (
        get_physical_plan(
            apply_per_key(
                uniform_df, find_hot_keys(uniform_df, ["key"]), deduplicate_and_count
            )
        ).count("Exchange")
        == 1
    )
    result_df = apply_per_key(
        skewed, find_hot_keys(skewed, ["key"]), deduplicate_and_count
    )
    assert result_df.count() == NUM_ROWS
    assert largest_task_share(result_df) < 1 / 8


def test_lookup_is_broadcast_only_within_size_limit(spark, shuffles_only, skewed):
    lookup_df = create_df(spark, "key long, note string", [(0, "x" * 100)])
    for limit, is_broadcast in ((200, True), (100, False)):
        with properties(spark, {BROADCAST_BYTES.key: limit}):
            joined_df = lookup_join(skewed, lookup_df, ["key"])
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == NUM_ROWS // 3


@pytest.mark.parametrize("wanted", [0, 3, 2500])
def test_restrict_to_values_handles_small_and_large_value_sets(spark, wanted):
    assert (
        restrict_to_values(spark.range(5000), "id", spark.range(wanted)).count()
        == wanted
    )


def test_session_ends_only_when_max_gap_is_exceeded(spark, either_plan):
    def january_date(day):
        return datetime.date(2024, 1, day)

    rows = [("a", january_date(n)) for n in (1, 1, 4, 8, 8, 9, 20)] + [
        ("b", january_date(5))
    ]
    sessions_df = with_sessions(
        create_df(spark, "key string, day date", rows), ["key"], "day", 3
    )
    expected_ordinals = [(1, 1), (1, 1), (1, 2), (2, 3), (2, 3), (2, 4), (3, 5), (1, 1)]
    actual = to_sorted_rows(sessions_df)
    assert [row[:4] for row in actual] == [
        row + pair for row, pair in zip(rows, expected_ordinals)
    ]
    assert (
        len({row[4] for row in actual})
        == len({(row[0], row[2], row[4]) for row in actual})
        == 4
    )
