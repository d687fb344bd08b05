"""Merges must handle out-of-order, duplicate and retried deliveries. All records are synthetic."""

import pytest

from carequorum.catalog import JOBS, get_reference_sql
from carequorum.plans.epidemics.ledger import EpidemicLedger, verdict_changes
from carequorum.plans.merging.diagnosis_store import DiagnosisStore
from carequorum.plans.merging.patient_register import PatientRegister
from carequorum.plans.merging.prescription_store import PrescriptionStore
from carequorum.sources.tables import PATIENTS_SCHEMA, PRESCRIPTIONS_SCHEMA
from tests.awkward_records import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_same_table,
    list_data_files,
    create_delivery_df,
    create_diagnoses_df,
    create_df,
    to_sorted_rows,
    run_sql,
    stop_before,
    write_data_dir,
)

PARAMETRIZE_BATCH_ORDER = pytest.mark.parametrize(
    "order", [(0, 1), (1, 0, 1, 0)], ids=["in order", "shuffled"]
)


@PARAMETRIZE_BATCH_ORDER
def test_patient_upsert_keeps_latest_record(spark, tmp_path, order):
    existing_rows = [
        (1, None, "a", "1"),
        (1, "Zed", None, "2"),
        (2, "Bo", "Oak St", "1980-01-01"),
    ]
    deliveries = [
        create_delivery_df(
            spark, "2024-01-01", 50, "2,Bo,Old St,1980-01-01", "3,Cy,,1990-01-01"
        ),
        create_delivery_df(
            spark, "2024-02-01", 10, "2,Bo,Ash St,1980-01-01", "02,,,1981-1-1", "1,bad"
        ),
    ]
    for batch_index in order:
        register = PatientRegister(spark, str(tmp_path))
        register.create(create_df(spark, PATIENTS_SCHEMA, existing_rows))
        register.apply(deliveries[batch_index])
    assert to_sorted_rows(register.read()) == [
        (1, "Zed", None, "2", "kept"),
        (2, "", "", "1981-1-1", "updated"),
        (3, "Cy", "", "1990-01-01", "inserted"),
    ]


@PARAMETRIZE_BATCH_ORDER
def test_reissued_prescription_replaces_all_medicines(spark, tmp_path, order):
    deliveries = [
        create_delivery_df(spark, "2024-01-01", 1, "1,30,", "1,31,", "3,32,"),
        create_delivery_df(spark, "2024-02-01", 9, "1,40,5mg", "01,40,5mg", "2,bad,"),
    ]
    store = PrescriptionStore(spark, str(tmp_path))
    store.create(
        create_df(
            spark,
            PRESCRIPTIONS_SCHEMA,
            [(1, 10, "1g"), (2, None, None), (2, None, None)],
        )
    )
    for batch_index in order:
        store.apply(deliveries[batch_index])
    expected = [(1, 40, "5mg", "delivered")] * 2 + [(2, None, None, "stored")] * 2
    assert to_sorted_rows(store.read()) == [*expected, (3, 32, "", "delivered")]


def test_interrupted_upsert_leaves_register_unchanged(spark, tmp_path):
    register = PatientRegister(spark, str(tmp_path / "register"))
    register.create(create_df(spark, PATIENTS_SCHEMA, [(1, "Ada", "", "1999-01-01")]))
    delivery_df = create_delivery_df(spark, "2024-01-01", 1, "1,Ada,Elm St,1999-01-01")
    with stop_before("register"), pytest.raises(Stopped):
        register.apply(delivery_df)
    assert to_sorted_rows(register.read()) == [(1, "Ada", "", "1999-01-01", "kept")]
    register.apply(delivery_df)
    assert to_sorted_rows(register.read()) == [
        (1, "Ada", "Elm St", "1999-01-01", "updated")
    ]


def test_append_writes_only_partitions_with_new_records(spark, tmp_path, either_plan):
    existing_row = (1, 2, "2024-01-05", "Flu", 3)
    store = DiagnosisStore(spark, str(tmp_path / "store"))
    rows_with_nulls = [(1, 2, "2024-02-05", None, 3), (1, 2, None, "", 3)]
    store.create(
        create_diagnoses_df(spark, existing_row, existing_row, *rows_with_nulls)
    )
    files_before = list_data_files(tmp_path)

    lines = [
        "01,2,2024-01-05,Flu,3,extra",
        "1,2,2024-02-05,,3",
        *["1,2,2024-2-5,,3"] * 2,
    ]
    store.apply(create_delivery_df(spark, "2024-03-01", 1, *lines[:2]))
    for _ in range(2):
        store.apply(create_delivery_df(spark, "2024-03-01", 1, *lines))

    written_partitions = sorted(
        file.parent.name
        for file in list_data_files(tmp_path)
        if file not in files_before
    )
    assert written_partitions == ["year_month=2024-02", "year_month=2024-2"]
    monthly_counts = to_sorted_rows(store.read().groupBy("year_month").count())
    assert monthly_counts == [
        ("2024-01", 2),
        ("2024-02", 2),
        ("2024-2", 1),
        ("unknown", 1),
    ]


def test_uncommitted_files_from_killed_append_are_never_published(spark, tmp_path):
    record = (1, 2, "2024-01-05", "Flu", 3)
    task_output_dir = tmp_path / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    create_diagnoses_df(spark, record).write.parquet(
        str(task_output_dir / "year_month=2024-01")
    )

    store = DiagnosisStore(spark, str(tmp_path))
    store.apply(create_delivery_df(spark, "2024-03-01", 1, "1,2,2024-01-05,Flu,3"))
    assert to_sorted_rows(store.read()) == [(*record, "2024-01")]


@pytest.mark.parametrize("interrupted", ["counts", "verdicts"])
def test_ledger_counts_retried_delivery_exactly_once(spark, tmp_path, interrupted):
    def create_cases_df(*rows):
        return create_diagnoses_df(
            spark, *((1, 1, date, diagnosis, 0) for date, diagnosis in rows)
        )

    ledger = EpidemicLedger(spark, str(tmp_path))
    ledger.add(
        create_cases_df(*((f"2024-0{month}-01", "Flu") for month in (1, 1, 1, 2, 3))),
        "a",
    )
    # If double-counted, January's two cold cases would outnumber its three flu cases.
    late_df = create_cases_df(*[("2024-01-02", "Cold")] * 2, ("2024-02-02", "Cold"))
    with stop_before(interrupted), pytest.raises(Stopped):
        ledger.add(late_df, "b")
    ledger.add(late_df, "b")
    ledger.add(late_df, "b")
    assert to_sorted_rows(
        verdict_changes(ledger.verdicts(after="a"), ledger.verdicts())
    ) == [
        ("2024-01", "Flu", "Flu", 1, False),
        ("2024-02", "Flu", "Cold", 1, True),
        ("2024-03", "Flu", "Flu", 1, False),
    ]


@pytest.mark.parametrize(
    "name",
    ["diagnosis_incremental_append", "epidemic_months_refresh", "stream_busiest_days"],
)
def test_job_rerun_is_idempotent(spark, awkward_data, tmp_path, name):
    JOBS[name](spark, awkward_data, str(tmp_path))
    rerun_df = JOBS[name](spark, awkward_data, str(tmp_path))
    assert_same_table(rerun_df, run_sql(awkward_data, get_reference_sql(JOBS[name])))


@pytest.mark.parametrize(
    "name",
    ["epidemic_months_refresh", *(name for name in JOBS if name.startswith("stream_"))],
)
def test_job_rerun_processes_new_input_rows(spark, awkward_data, tmp_path, name):
    # Taking every other row splits deliveries and duplicate groups. The refresh keeps its full history.
    partial_tables = {
        table: list(rows)[::2] for table, rows in generate_edge_case_tables().items()
    }
    if name == "epidemic_months_refresh":
        partial_tables["diagnoses"] = generate_edge_case_tables()["diagnoses"]
    JOBS[name](spark, write_data_dir(tmp_path, **partial_tables), str(tmp_path / "job"))
    rerun_df = JOBS[name](spark, awkward_data, str(tmp_path / "job"))
    assert_same_table(rerun_df, run_sql(awkward_data, get_reference_sql(JOBS[name])))


def test_interrupted_refresh_resumes_with_different_run_count(spark, tmp_path):
    def create_line_df(month, line_no, diagnosis):
        return create_delivery_df(
            spark, f"2024-0{month}-01", line_no, f"1,1,2024-01-01,{diagnosis},0"
        )

    # Dropping the cold record or double-counting the flu record would break the tie in favour of flu.
    lines_df = (
        create_line_df(1, 1, "Cold")
        .union(create_line_df(2, 2, "Flu"))
        .union(create_line_df(3, 3, "Gout"))
    )
    ledger = EpidemicLedger(spark, str(tmp_path))
    with stop_before("verdicts"), pytest.raises(Stopped):
        ledger.add_archive(lines_df, runs=2)
    for num_runs in (3, 1):
        ledger.add_archive(lines_df, num_runs)
        assert to_sorted_rows(ledger.verdicts()) == [("2024-01", "Cold", 1, 1, True)]
        assert to_sorted_rows(ledger._counts.read().select("n")) == [(1,)] * 3
