import pytest
from pyspark.errors import SparkRuntimeException

from carequorum.plans.loading import jobs
from carequorum.plans.loading.loaders import load_file
from carequorum.plans.loading.rejects import recover_rejected_patients, strict_load_gate
from carequorum.sources.layouts import (
    DIAGNOSIS_FILE,
    FILE_LAYOUTS,
    PATIENT_FILE,
    PRESCRIPTION_FILE,
)
from carequorum.sources.tables import LINE_TABLES
from carequorum.sources.text import scan_lines
from tests import worked_example
from tests.support import (
    list_data_files,
    create_delivery_df,
    to_sorted_rows,
    read_table_rows,
)


def load(spark, directory, layout, content, on_error):
    (directory / "raw.csv").write_text(content)
    return load_file(
        spark, layout, str(directory / "raw.csv"), str(directory / on_error), on_error
    )


def test_diagnoses_are_partitioned_by_year_and_registered(spark, tmp_path):
    load(spark, tmp_path, DIAGNOSIS_FILE, worked_example.DIAGNOSES_CSV, "fail")
    partitions = {file.parent.name for file in list_data_files(tmp_path / "fail")}
    assert partitions == {"diag_year=2023", "diag_year=2024"}
    expected_row = (1, 1, "2023-12-30", "Flu", 13, 2023, 12, 30)
    assert to_sorted_rows(
        spark.sql("SELECT * FROM diagnoses WHERE diag_year = 2023")
    ) == [expected_row]


def test_non_record_patient_lines_are_dropped_even_in_strict_mode(spark, tmp_path):
    patients_df = load(
        spark,
        tmp_path,
        PATIENT_FILE,
        worked_example.PATIENTS_CSV + "\nx,,,bad\n",
        "fail",
    )
    assert to_sorted_rows(patients_df.select("patient_id")) == [(1,), (2,), (3,), (4,)]


# The malformed lines are synthetic.
@pytest.mark.parametrize(
    "layout, good, bad",
    [
        (PATIENT_FILE, "007,,,1999-13-45", "1,Ada,,1999-01"),
        (PATIENT_FILE, "2147483648,,,1999-01-01-b", f"{2**63},Ada,,1999-01-01"),
        (PRESCRIPTION_FILE, "-1,+2,2,5mg", ""),
        (PRESCRIPTION_FILE, "1,2,", "1, 2,5mg"),
        (DIAGNOSIS_FILE, "1,2,2024-2-5,,3,extra", "1,2,2019-01-05 09:30,Flu,3"),
        (DIAGNOSIS_FILE, "1,2,2024-01-05,Flu,0", "1,2,2024-01-05,Flu"),
    ],
)
def test_malformed_line_is_dropped_or_fails_strict_load(
    spark, tmp_path, layout, good, bad
):
    assert (
        load(spark, tmp_path, layout, f"{good}\n{bad}\n{good}\n", "drop").count() == 2
    )
    with pytest.raises(SparkRuntimeException):
        load(spark, tmp_path, layout, f"{good}\n{bad}\n{good}\n", "fail")
    assert list_data_files(tmp_path / "fail") == []
    assert load(spark, tmp_path, layout, f"{good}\n", "fail").count() == 1


def test_strict_load_gate_publishes_only_valid_files(spark, tmp_path):
    files = {
        PATIENT_FILE: create_delivery_df(
            spark, "2024-01-01", 1, "header", "1,Ada,,1999-01-01"
        ),
        PRESCRIPTION_FILE: create_delivery_df(
            spark, "2024-01-01", 1, "1,2,5mg", "1;2;5mg", ""
        ),
    }
    assert to_sorted_rows(strict_load_gate(files, str(tmp_path))) == [
        ("patients", 2, 1, 1, 0, None, True),
        ("prescriptions", 3, 1, 0, 2, 2, False),
    ]
    assert [directory.name for directory in tmp_path.iterdir()] == ["patients"]
    assert spark.read.parquet(str(tmp_path / "patients")).first().birth_year == 1999


def test_accepted_and_quarantined_lines_reconcile_with_input(
    spark, awkward_data, tmp_path
):
    quarantined_rows = jobs.quarantine_bad_lines(
        spark, awkward_data, str(tmp_path)
    ).collect()
    assert list_data_files(
        tmp_path / "quarantine" / "file_name=patients" / "reason=bad_date"
    )
    for layout, table in zip(FILE_LAYOUTS, LINE_TABLES):
        accepted_df = scan_lines(spark, str(tmp_path / "accepted" / layout.name))
        lines = [row.line for row in layout.parse(accepted_df, "fail").collect()]
        lines += [row.line for row in quarantined_rows if row.file_name == layout.name]
        assert sorted(lines) == sorted(
            row[2] for row in read_table_rows(awkward_data, table)
        )


def test_recovery_repairs_quotes_spaces_and_slashes_only(spark):
    lines_df = create_delivery_df(
        spark,
        "2024-01-01",
        1,
        ' "01" ,"Vale, Ada", "1 Elm St, rear" ,1999/03/14 ',
        '2,Bo,"unbalanced, quote,1999-01-01',
        "+3,Cy,,1999/01/01",
        "4,Di,,1999-01-01",
    )
    expected = [(1, 1, "Vale, Ada", "1 Elm St, rear", "1999-03-14")]
    assert to_sorted_rows(recover_rejected_patients(lines_df)) == expected
