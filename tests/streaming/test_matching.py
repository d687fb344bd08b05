"""Test the prescription matcher's per-batch cost and output. All records are synthetic."""

from unittest import mock

from carequorum.operators.joins import many_to_many_join
from carequorum.operators.skew import find_hot_keys
from carequorum.streaming import matching
from carequorum.streaming.matching import PrescriptionMatcher
from tests.streaming.test_restarts import RestartingStream
from tests.support import create_delivery_df, properties, count_shuffled_rows

VISIT = "1,2,2024-01-08,Flu,7"
MEDICINE = "7,100,5mg"


def create_feed_deliveries(
    spark, received_at, first_line_no, diagnosis_lines, medicine_lines
):
    feeds = diagnosis_lines, medicine_lines
    return [
        create_delivery_df(spark, received_at, first_line_no, *lines) for lines in feeds
    ]


def test_batch_calls_collect_only_once(spark, tmp_path):
    stream = RestartingStream(spark, tmp_path, PrescriptionMatcher)
    dataframe_cls = type(spark.range(0))
    with mock.patch.object(
        dataframe_cls, "collect", autospec=True, side_effect=dataframe_cls.collect
    ) as mock_collect:
        assert (
            len(
                stream.receive(
                    *create_feed_deliveries(spark, "2024-01-08", 1, [VISIT], [MEDICINE])
                )
            )
            == 1
        )
    assert mock_collect.call_count == 1


def test_medicine_lines_skip_lookup_without_prior_state(spark, tmp_path):
    medicine_lines = [f"{prescription_id},100,5mg" for prescription_id in range(1000)]
    feeds = create_feed_deliveries(spark, "2024-01-08", 1, [VISIT], medicine_lines)
    matcher = PrescriptionMatcher(spark, str(tmp_path))
    with properties(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffled_rows = count_shuffled_rows(
            lambda: matcher.backfill(*feeds, instalments=1)
        )
    assert matcher.read().count() == 1
    # Each line is shuffled once for the write and once for the join.
    assert shuffled_rows < 2.1 * len(medicine_lines)


def test_single_probe_detects_hot_keys_on_both_join_sides(
    spark, tmp_path, large_scale_plans
):
    actual, expected = [], []

    def spy_join(left, right, on, hot):
        actual.extend((side.columns, side.slices) for side in hot)
        expected.extend((on, find_hot_keys(side, on).slices) for side in (left, right))
        return many_to_many_join(left, right, on, hot)

    stream = RestartingStream(spark, tmp_path, PrescriptionMatcher)
    medicine_lines = [MEDICINE] * 8 + ["8,100,5mg"] * 2
    with mock.patch.object(matching, "many_to_many_join", spy_join):
        stream.receive(
            *create_feed_deliveries(spark, "2024-01-08", 1, [VISIT] * 6, medicine_lines)
        )
        matches = stream.receive(
            *create_feed_deliveries(
                spark, "2024-01-15", 11, [VISIT] * 2, medicine_lines
            )
        )
    assert actual == expected and all(slices for _, slices in actual)
    assert len(matches) == len(set(matches)) == 8 * 16


def test_matches_across_batches_with_malformed_and_duplicate_lines(spark, tmp_path):
    stream = RestartingStream(spark, tmp_path, PrescriptionMatcher)
    malformed_lines = [None, "", "1,2,2024-01-08,Flu,"], [None, "", ",100,5mg"]
    assert (
        stream.receive(
            *create_feed_deliveries(spark, "2024-01-08", 1, *malformed_lines)
        )
        == []
    )
    assert stream.receive(*create_feed_deliveries(spark, "2024-01-08", 4, [], [])) == []
    assert (
        stream.receive(
            *create_feed_deliveries(spark, "2024-01-08", 4, [VISIT, VISIT], [])
        )
        == []
    )
    stream.receive(*create_feed_deliveries(spark, "2024-01-15", 6, [], [MEDICINE]))
    empty_visits_df, out_of_order_df = create_feed_deliveries(
        spark, "2024-01-01", 7, [], [MEDICINE]
    )
    matches = stream.receive(empty_visits_df, out_of_order_df.union(out_of_order_df))
    assert [row[:2] for row in matches] == [
        (4, 6),
        (4, 7),
        (4, 7),
        (5, 6),
        (5, 7),
        (5, 7),
    ]
    assert stream.repeat_last_batch() == matches
