"""Job entry points for loading the archived raw files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from carequorum.operators.rows import OnError
from carequorum.plans.loading import rejects
from carequorum.plans.loading.loaders import load_file
from carequorum.sources.layouts import (
    DIAGNOSIS_FILE,
    PATIENT_FILE,
    PRESCRIPTION_FILE,
    FileLayout,
)
from carequorum.sources.replay import as_text_files
from carequorum.sources.storage import scratch_path
from carequorum.sources.tables import read_table

_ARCHIVE_TABLES = {
    PATIENT_FILE: "patient_lines",
    PRESCRIPTION_FILE: "prescription_lines",
    DIAGNOSIS_FILE: "diagnosis_lines",
}


def _read_archives(spark: SparkSession, data_dir: str) -> dict[FileLayout, DataFrame]:
    return {
        layout: read_table(spark, data_dir, name)
        for layout, name in _ARCHIVE_TABLES.items()
    }


def _load(
    spark: SparkSession,
    layout: FileLayout,
    data_dir: str,
    output_dir: str | None,
    on_error: OnError,
) -> DataFrame:
    path = as_text_files(read_table(spark, data_dir, _ARCHIVE_TABLES[layout]))
    return load_file(spark, layout, path, output_dir or scratch_path(spark), on_error)


def load_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_error: OnError = "drop",
) -> DataFrame:
    """Load the raw patient file into a typed table and register the ``patients`` view."""
    return _load(spark, PATIENT_FILE, data_dir, output_dir, on_error)


def load_prescriptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_error: OnError = "drop",
) -> DataFrame:
    """Load the raw prescription file into a typed table and register the ``prescriptions`` view."""
    return _load(spark, PRESCRIPTION_FILE, data_dir, output_dir, on_error)


def load_diagnoses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_error: OnError = "drop",
) -> DataFrame:
    """Load raw diagnoses into a typed, year-partitioned table and register the ``diagnoses`` view."""
    return _load(spark, DIAGNOSIS_FILE, data_dir, output_dir, on_error)


def strict_load_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every input line and publish only the files with no fatal errors."""
    return rejects.strict_load_gate(
        _read_archives(spark, data_dir), output_dir or scratch_path(spark)
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines with a rejection reason and write valid lines to clean files."""
    files = _read_archives(spark, data_dir)
    return rejects.quarantine_bad_lines(files, output_dir or scratch_path(spark))


def recover_rejected_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover patient lines rejected only because of quotes, extra spaces or slashes in dates."""
    return rejects.recover_rejected_patients(
        read_table(spark, data_dir, "patient_lines")
    )
