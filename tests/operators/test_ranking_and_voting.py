from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from carequorum.operators.histograms import (
    group_histogram,
    histogram_maps,
    nested_histogram,
)
from carequorum.operators.ranking import arg_max, ordered_concat, sort_by_key, top_k
from carequorum.operators.voting import filter_majority, plurality_winner, tally_votes
from tests.support import create_df, get_physical_plan, to_sorted_rows

VOTES_SCHEMA = "period int, voter int, value string"
values = st.sampled_from(["", "B", "a", "Ａ", "\U0001f912"])
records = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 5), values), min_size=20)


def most_frequent_value(counts):
    return min(counts, key=lambda value: (-counts[value], value))


@given(rows=records, partitions=st.integers(1, 5))
def test_vote_tally_matches_reference(spark, rows, partitions):
    votes = {period: Counter() for period, _, _ in rows}
    for voter_key in {row[:2] for row in rows}:
        votes[voter_key[0]][
            most_frequent_value(Counter(row[2] for row in rows if row[:2] == voter_key))
        ] += 1
    expected = sorted(
        (period, value, n, counts.total())
        for period, counts in votes.items()
        for value, n in counts.items()
    )

    df = create_df(spark, VOTES_SCHEMA, rows).repartition(partitions)
    histogram_df = group_histogram(df, ["period", "voter"], "value")
    tally_df = tally_votes(histogram_df, ["period"], "voter", "value")
    assert to_sorted_rows(tally_df) == expected
    winners = [row for row in expected if row[1] == most_frequent_value(votes[row[0]])]
    assert to_sorted_rows(plurality_winner(tally_df, ["period"], "value")) == winners


def test_majority_requires_more_than_half_of_voters(spark):
    tally_df = create_df(
        spark, "votes long, voters long", [(2, 4), (2, 3), (1, 1), (1, 2), (3, 5)]
    )
    assert to_sorted_rows(filter_majority(tally_df)) == [(1, 1), (2, 3), (3, 5)]


@given(rows=st.lists(st.tuples(values, st.integers(0, 3))))
def test_arg_max_matches_top_one(spark, rows):
    df = create_df(spark, "name string, n long", rows)
    expected = sorted(rows, key=lambda row: (-row[1], row[0]))[:1]
    assert (
        to_sorted_rows(arg_max(df, "n", ["name"]))
        == to_sorted_rows(top_k(df, "n", ["name"]))
        == expected
    )


def test_top_k_avoids_global_sort(spark):
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_k(spark.range(100), "id", [], 3)
    )


def test_months_sort_and_concatenate_lexicographically(spark):
    df = create_df(
        spark, "month string, name string", [("2024-2", "a;b"), ("2024-10", "")]
    )
    assert [row.month for row in sort_by_key(df, ["month"]).collect()] == [
        "2024-10",
        "2024-2",
    ]
    assert (
        ordered_concat(df, ["month"], df.columns).first().value == "2024-10,;2024-2,a;b"
    )
    assert ordered_concat(df.limit(0), ["month"], df.columns).first().value == ""


def test_nested_histogram_chunks_large_parent_without_splitting_members(spark):
    rows = [(1, voter, value) for voter in range(40) for value in "aab"] + [
        (1, None, "a")
    ]
    chunks = nested_histogram(
        create_df(spark, VOTES_SCHEMA, rows), "period", "voter", "value", 10
    ).collect()
    assert len(chunks) == 4
    members = [member for chunk in chunks for member in chunk.histograms.items()]
    assert sorted(members) == [(voter, {"a": 2, "b": 1}) for voter in range(40)]


def test_histogram_maps_keep_null_keys_count_duplicates_and_skip_null_values(
    spark, either_plan
):
    edge_cases = [
        (None, 1, "a"),
        (1, None, "a"),
        (1, None, "a"),
        (1, 1, ""),
        (1, 1, None),
        (1, 2, None),
    ]
    df = create_df(spark, VOTES_SCHEMA, [(1, 1, "a")] * 20 + edge_cases)
    keys = ["period", "voter"]
    expected = [
        ((None, 1), {"a": 1}),
        ((1, None), {"a": 2}),
        ((1, 1), {"a": 20, "": 1}),
    ]
    for maps_df in histogram_maps(df, keys, "value"), group_histogram(
        df, keys, "value", as_map=True
    ):
        assert [
            (row[:2], row.histogram) for row in maps_df.orderBy(keys).collect()
        ] == expected
    assert histogram_maps(df.limit(0), keys, "value").isEmpty()
