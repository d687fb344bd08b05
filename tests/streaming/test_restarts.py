"""Test that streams publish after every micro-batch and recover on restart. Data is synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from carequorum.streaming.dashboards import BirthCohorts, BusiestDays, EpidemicMonths
from carequorum.streaming.loading import DiagnosisLoader, DiagnosisDeduplicator
from carequorum.streaming.matching import PrescriptionMatcher
from carequorum.streaming.month_close import MonthClose
from carequorum.streaming.runner import read_inbox
from tests.support import (
    before_each_write,
    list_data_files,
    create_delivery_df,
    create_diagnoses_df,
    get_physical_plan,
    properties,
    to_sorted_rows,
    stop_before,
)


class RestartingStream:
    """Test harness that restarts a streaming job from its checkpoint for each input batch."""

    def __init__(self, spark, base_dir, job_class):
        self.spark = spark
        self.folder = base_dir
        self.job_class = job_class
        self.feeds = []

    def receive(self, *input_dfs):
        self.feeds = []
        for index, df in enumerate(input_dfs):
            inbox = str(self.folder / f"inbox{index}")
            df.coalesce(1).write.mode("append").parquet(inbox)
            self.feeds.append(read_inbox(self.spark, inbox, df.schema))
        return self.resume()

    def resume(self):
        job = self.job_class(self.spark, str(self.folder / "job"))
        job.catch_up(*self.feeds)
        return to_sorted_rows(job.read())

    def receive_with_a_stop_before(self, table, *input_dfs):
        with stop_before(table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            self.receive(*input_dfs)
        return self.resume()

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash between table writes and checkpoint commit."""
        for commits_dir in (self.folder / "job" / "checkpoints").glob("*/commits"):
            last_batch_id = max(
                int(entry.name)
                for entry in commits_dir.iterdir()
                if entry.name.isdigit()
            )
            for entry in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                entry.unlink(missing_ok=True)
        return self.resume()

    def table(self, name):
        return self.spark.read.parquet(str(self.folder / "job" / name))


def create_visits_df(spark, *rows):
    return create_diagnoses_df(
        spark,
        *((1, doctor_id, date, diagnosis, None) for doctor_id, date, diagnosis in rows),
    )


def test_each_line_is_loaded_or_quarantined_once(spark, tmp_path):
    stream = RestartingStream(spark, tmp_path, DiagnosisLoader)
    assert (
        len(
            stream.receive(
                create_delivery_df(spark, "2024-01-09", 1, "1,2,2024-01-05,Flu,3", "")
            )
        )
        == 1
    )
    lines = ["1,2,2024-01-05,Flu,3", "1,2,2019-1-1,,0", "1,2,soon,Flu,3"]
    loaded_rows = stream.receive(create_delivery_df(spark, "2023-01-09", 3, *lines))
    assert [row[0] for row in loaded_rows] == [1, 3, 4]
    assert stream.repeat_last_batch() == loaded_rows
    quarantine_df = stream.table("quarantine").select("line_no", "reason")
    assert to_sorted_rows(quarantine_df) == [(2, "blank"), (5, "bad_date")]
    partitions = {
        file.parent.name for file in list_data_files(tmp_path / "job" / "diagnoses")
    }
    assert partitions == {"diag_year=2019", "diag_year=2024"}


def test_deduplicates_records_received_years_apart(spark, tmp_path):
    stream = RestartingStream(spark, tmp_path, DiagnosisDeduplicator)
    stream.receive(
        create_delivery_df(spark, "2020-01-01", 1, *["7,2,2020-01-01,Flu,3"] * 2)
    )
    lines = ["007,2,2020-01-01,Flu,3,again", "7,2,2020-01-01,flu,3"]
    records = stream.receive(create_delivery_df(spark, "2025-01-01", 3, *lines))
    assert [row[3] for row in records] == ["Flu", "flu"]
    assert stream.repeat_last_batch() == records


def test_birth_date_correction_updates_patient_cohort(spark, tmp_path):
    stream = RestartingStream(spark, tmp_path, BirthCohorts)
    initial_df = create_delivery_df(
        spark, "2024-01-02", 1, "1,,,1999-01-01", "2,,,1980-01-01"
    )
    assert stream.receive(initial_df) == [(1980, 1), (1999, 1)]
    correction_df = create_delivery_df(spark, "2024-01-03", 3, "2,,,1999-01-01")
    assert stream.receive_with_a_stop_before("sizes", correction_df) == [(1999, 2)]
    assert stream.repeat_last_batch() == [(1999, 2)]
    assert stream.receive(
        create_delivery_df(spark, "2024-01-01", 4, "1,,,1950-01-01")
    ) == [(1999, 2)]


def test_late_data_updates_busiest_days_ranking(spark, tmp_path):
    stream = RestartingStream(spark, tmp_path, BusiestDays)
    assert stream.receive(create_visits_df(spark, (1, "2024-06-01", None))) == [
        (2024, 1, "2024-06-01", 1)
    ]
    late_df = create_visits_df(spark, *[(None, "2024-01-01", "Flu")] * 2)
    expected = [(2024, 1, "2024-01-01", 2), (2024, 2, "2024-06-01", 1)]
    assert stream.receive_with_a_stop_before("ranking", late_df) == expected
    assert stream.repeat_last_batch() == expected
    assert stream.receive(create_visits_df(spark, (1, None, None))) == expected


def test_late_data_retracts_epidemic_month(spark, tmp_path):
    stream = RestartingStream(spark, tmp_path, EpidemicMonths)
    initial_df = create_visits_df(
        spark, (1, "2024-01-01", "Flu"), *[(1, "2024-02-01", "Flu")] * 2
    )
    assert stream.receive(initial_df) == [
        ("2024-01", "Flu", 1, 1),
        ("2024-02", "Flu", 1, 1),
    ]
    late_df = create_visits_df(
        spark, (2, "2024-01-01", "Cold"), (1, "2024-02-01", "Cold")
    )
    assert stream.receive_with_a_stop_before("verdicts", late_df) == [
        ("2024-02", "Flu", 1, 1)
    ]
    assert stream.repeat_last_batch() == [("2024-02", "Flu", 1, 1)]


def test_month_closes_at_midnight_utc_on_the_fourth(spark, tmp_path):
    stream = RestartingStream(spark, tmp_path, MonthClose)
    line = "1,2,2023-12-31,Flu,3"
    assert stream.receive(create_delivery_df(spark, "2024-01-04T00:00", 1, line)) == [
        ("2023-12", 0, 1, 4)
    ]
    assert stream.repeat_last_batch() == [("2023-12", 0, 1, 4)]
    on_time_df = create_delivery_df(spark, "2024-01-03T23:59:59.999999", 2, line, line)
    assert stream.receive_with_a_stop_before("months", on_time_df) == [
        ("2023-12", 2, 1, 4)
    ]
    assert to_sorted_rows(
        stream.table("corrections").select("year_month", "line_no")
    ) == [("2023-12", 1)]


def test_stream_join_emits_each_pair_once_regardless_of_source_lag(spark, tmp_path):
    stream = RestartingStream(spark, tmp_path, PrescriptionMatcher)

    def create_diagnosis_batch(received_at, line_no):
        return create_delivery_df(spark, received_at, line_no, "1,2,2024-01-08,Flu,07")

    def create_prescription_batch(received_at, line_no):
        return create_delivery_df(spark, received_at, line_no, "7,100,5mg")

    assert (
        stream.receive(
            create_diagnosis_batch("2024-01-08", 1),
            create_prescription_batch("2025-06-01", 1),
        )
        == []
    )
    input_dfs = create_diagnosis_batch("2025-06-08", 2), create_prescription_batch(
        "2024-01-15", 2
    )
    pairs = stream.receive_with_a_stop_before("pairs", *input_dfs)
    assert [row[:2] for row in pairs] == [(1, 2), (2, 1)]
    assert stream.repeat_last_batch() == pairs
    pairs = stream.receive(
        create_diagnosis_batch("2024-01-01", 3),
        create_prescription_batch("2023-12-31T23:59:59.999999", 3),
    )
    assert [row[:2] for row in pairs] == [(1, 2), (2, 1), (3, 3)]


def test_state_partition_count_ignores_session_shuffle_partitions(spark, tmp_path):
    with properties(spark, {"spark.sql.shuffle.partitions": 500}):
        RestartingStream(spark, tmp_path, BusiestDays).receive(
            create_visits_df(spark, (1, "2024-06-01", "Flu"))
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert len(list(tmp_path.rglob("*.delta"))) == BusiestDays.state_partitions


def test_running_stream_picks_up_new_files(spark, tmp_path):
    visits_df = create_visits_df(spark, (1, "2024-06-01", "Flu"))
    inbox = str(tmp_path / "inbox")
    visits_df.write.parquet(inbox)
    job = BusiestDays(spark, str(tmp_path / "job"))
    (query,) = job.start(
        read_inbox(spark, inbox, visits_df.schema), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        visits_df.write.mode("append").parquet(inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(job.read()) == [(2024, 1, "2024-06-01", 2)]


def test_interrupted_backfill_resumes_with_different_batch_count(spark, tmp_path):
    visits_df = create_visits_df(
        spark, *((i % 7, "2024-06-01", "Flu") for i in range(30))
    )
    job = BusiestDays(spark, str(tmp_path))
    with stop_before("ranking"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.backfill(visits_df, instalments=3)
    assert to_sorted_rows(job.backfill(visits_df, instalments=2)) == [
        (2024, 1, "2024-06-01", 30)
    ]


def test_small_batch_pushes_down_patient_id_filter(spark, tmp_path):
    stream = RestartingStream(spark, tmp_path, BirthCohorts)
    stream.receive(
        create_delivery_df(
            spark, "2024-01-01", 1, *(f"{n},,,1999-01-01" for n in range(5000))
        )
    )
    (patient_state_dir,) = {
        file.parent.name for file in list_data_files(tmp_path / "job" / "patients")
    }
    plan_lines = []
    with (
        properties(spark, {"spark.sql.maxMetadataStringLength": 1000}),
        before_each_write(
            lambda df: plan_lines.extend(get_physical_plan(df).splitlines())
        ),
    ):
        cohort_sizes = stream.receive(
            create_delivery_df(spark, "2024-01-02", 9000, "77,,,1980-01-01")
        )
    assert cohort_sizes == [(1980, 1), (1999, 4999)]
    scans = [line for line in plan_lines if patient_state_dir in line]
    assert scans and all("EqualTo(patient_id,77)" in scan for scan in scans)


def test_batch_reads_only_state_files_from_nearby_weeks(spark, tmp_path):
    def create_input_dfs(year):
        lines = ("1,2,2024-01-08,Flu,7", "7,100,5mg")
        return [
            create_delivery_df(spark, f"{year}-01-01", year, line) for line in lines
        ]

    stream = RestartingStream(spark, tmp_path, PrescriptionMatcher)
    stream.receive(*create_input_dfs(2020))
    old_files = {file.name for file in list_data_files(tmp_path / "job" / "lines")}
    scanned_files = set()
    with before_each_write(
        lambda df: scanned_files.update(f.split("/")[-1] for f in df.inputFiles())
    ):
        assert len(stream.receive(*create_input_dfs(2024))) == 2
    new_files = {
        file.name for file in list_data_files(tmp_path / "job" / "lines")
    } - old_files
    assert new_files and scanned_files & (old_files | new_files) == new_files
