import pytest

from carequorum.catalog import JOBS
from carequorum.plans.loading.loaders import load_file
from carequorum.plans.report import jobs
from carequorum.plans.report.raw_answers import clinical_report
from carequorum.sources.layouts import FILE_LAYOUTS
from tests import worked_example
from tests.support import list_data_files, get_physical_plan, properties, to_sorted_rows


def render_report(spark, base_dir, on_error="drop", **files):
    input_paths = worked_example.write_files(base_dir, **files)
    clinical_report(spark, *input_paths, str(base_dir / "out"), on_error)
    (report_file,) = list_data_files(base_dir / "out")
    return report_file.read_text()


@pytest.mark.parametrize("on_error", ["drop", "fail"])
def test_report_matches_worked_example(spark, tmp_path, on_error):
    assert render_report(spark, tmp_path, on_error) == worked_example.EXPECTED_REPORT
    assert to_sorted_rows(spark.sql("SELECT birth_month FROM patients")) == [
        (1,),
        (3,),
        (7,),
        (12,),
    ]
    assert spark.table("prescriptions").count() == 12
    assert spark.table("diagnoses").filter("diag_year = 2024").count() == 13


def test_typed_and_raw_results_differ_on_zero_padded_keys(spark, tmp_path):
    files = {
        "patients": "1,,,1999-01-01\n2,,,01999-01-01\n",
        "prescriptions": "7,1,\n7,2,\n07,3,\n8,1,\n8,2,\n",
        "diagnoses": (
            "1,1,2024-01-01,Flu,007\n1,1,2024-01-02,Flu,8\n"
            "1,1,02024-02-01,Flu,0\n1,01,02024-02-01,Flu,0\n1,2,02024-02-01,Cold,0\n"
        ),
    }
    assert render_report(spark, tmp_path, **files).splitlines() == [
        ">> [q21: 2]",
        ">> [q22: 02024-02-01]",
        ">> [q23: 2024-01-01]",
        ">> [q31: 1]",
        ">> [q32: 2024-01-01]",
        ">> [q33: 2024-01-02]",
        ">> [q4: 02024-02,Flu;2024-01,Flu]",
    ]


@pytest.mark.parametrize(
    "files, fault",
    [
        ({"patients": "1,Ada,,1950/01/01\n"}, "1950/01/01"),
        ({"diagnoses": "1,doc,2019-01-01,Flu,1\n"}, "doc"),
        ({"prescriptions": "id,medicine,dosage\n", "diagnoses": ""}, "medicine"),
    ],
    ids=["outside the cohort", "outside the year", "with nothing to join"],
)
def test_strict_mode_fails_on_malformed_lines_even_if_unused(
    spark, tmp_path, files, fault
):
    with pytest.raises(Exception, match=f"USER_RAISED_EXCEPTION.*{fault}"):
        render_report(spark, tmp_path, "fail", **files)
    assert not (tmp_path / "out").exists()


def test_views_remain_queryable_after_job(spark, small_data):
    counts_by_label = dict(
        to_sorted_rows(
            jobs.sql_view_answers(spark, small_data).select("label", "row_count")
        )
    )
    jobs.prescription_day_medicine_counts(spark, small_data)
    for view in ("medicine_counts", "prescription_day_medicine_counts"):
        assert (
            spark.sql(f"SELECT max(medicine_count) FROM {view}").first()[0]
            == counts_by_label["q23"]
        )


def test_jobs_filter_by_year_parameter(spark, small_data):
    assert (
        jobs.busiest_day(spark, small_data, 2022).first().diag_date.startswith("2022-")
    )
    assert jobs.largest_prescription_day(spark, small_data, 1850).collect() == []
    assert jobs.birth_cohort_size(spark, small_data, 1850).first().patient_count == 0


def test_scans_prune_unused_columns(spark, small_data):
    plan = get_physical_plan(jobs.largest_prescription_day(spark, small_data))
    assert "ReadSchema: struct<diag_date:string,prescription_id:bigint>" in plan
    assert "ReadSchema: struct<prescription_id:bigint,medicine_id:bigint>" in plan


@pytest.mark.parametrize(
    "name", ["sql_view_answers", "derived_view", "labelled_report"]
)
def test_year_predicate_is_pushed_down_to_scan(spark, small_data, name):
    with properties(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(JOBS[name](spark, small_data))
    pushed_filters = {
        "diagnoses": "(diag_date,2024-)",
        "patients": "(date_of_birth,1999-)",
    }
    scans = [
        (table, line)
        for line in plan.splitlines()
        for table in pushed_filters
        if f"{table}.parquet" in line
    ]
    assert scans and all(
        f"StringStartsWith{pushed_filters[table]}" in line for table, line in scans
    )


def test_year_filter_prunes_partitions_of_loaded_table(spark, tmp_path):
    for layout, path in zip(FILE_LAYOUTS, worked_example.write_files(tmp_path)):
        load_file(spark, layout, path, str(tmp_path / f"{layout.name}.parquet"))
    # Corrupt the 2023 partition so that any query that reads it fails.
    for file in list_data_files(tmp_path / "diagnoses.parquet" / "diag_year=2023"):
        file.write_text("not Parquet")

    assert to_sorted_rows(jobs.busiest_day(spark, str(tmp_path))) == [("2024-02-02", 3)]
    assert to_sorted_rows(jobs.largest_prescription_day(spark, str(tmp_path))) == [
        ("2024-01-05", 10, 4)
    ]
    assert to_sorted_rows(jobs.sql_view_answers(spark, str(tmp_path))) == [
        ("q21", None, 3),
        ("q22", "2024-02-02", 3),
        ("q23", "2024-01-05", 4),
    ]
