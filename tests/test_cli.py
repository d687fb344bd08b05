import pytest

from carequorum import cli
from carequorum.catalog import JOBS
from tests import worked_example
from tests.support import list_data_files


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_report_prints_expected_results(tmp_path, capsys):
    patients_path, prescriptions_path, diagnoses_path = worked_example.write_files(
        tmp_path
    )
    input_args = [
        "--patients",
        patients_path,
        "--prescriptions",
        prescriptions_path,
        "--diagnoses",
        diagnoses_path,
    ]
    cli.main(["report", *input_args, "--output", str(tmp_path / "out"), "--strict"])
    assert capsys.readouterr().out == worked_example.EXPECTED_REPORT


def test_load_reports_row_count(tmp_path, capsys):
    patients_path, _, _ = worked_example.write_files(tmp_path)
    cli.main(["load", "patients", patients_path, "--output", str(tmp_path / "out")])
    assert capsys.readouterr().out.startswith("Loaded 4 rows")


def test_strict_load_exits_and_reports_malformed_line(tmp_path, capsys):
    _, path, _ = worked_example.write_files(tmp_path, prescriptions="1;2;5mg\n")
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "load",
                "prescriptions",
                path,
                "--output",
                str(tmp_path / "out"),
                "--strict",
            ]
        )
    assert "1;2;5mg" in capsys.readouterr().err


def test_run_passes_options_to_job(small_data, capsys):
    cli.main(["run", "busiest_day", "--data-dir", small_data, "--year", "2023"])
    assert "|2023-" in capsys.readouterr().out


def test_run_writes_tables_and_result_to_output_dir(small_data, tmp_path):
    cli.main(
        [
            "run",
            "approx_patient_reach",
            "--data-dir",
            small_data,
            "--output",
            str(tmp_path),
        ]
    )
    assert list_data_files(tmp_path / "tables") and list_data_files(tmp_path / "result")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
