"""Schemas and readers for the six Parquet tables in a data directory.

``patients``, ``diagnoses`` and ``prescriptions`` hold the stored records, parsed into fields but
not cleaned. The three ``*_lines`` tables archive the raw lines that practices deliver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

PATIENTS_SCHEMA = (
    StructType()
    .add("patient_id", LongType())
    .add("patient_name", StringType())
    .add("address", StringType())
    .add("date_of_birth", StringType())
)
PRESCRIPTIONS_SCHEMA = (
    StructType()
    .add("prescription_id", LongType())
    .add("medicine_id", LongType())
    .add("dosage", StringType())
)
DIAGNOSES_SCHEMA = (
    StructType()
    .add("patient_id", LongType())
    .add("doctor_id", LongType())
    .add("diag_date", StringType())
    .add("diagnosis", StringType())
    .add("prescription_id", LongType())
)
DELIVERED_LINES_SCHEMA = (
    StructType()
    .add("line_no", LongType())
    .add("received_at", TimestampType())
    .add("line", StringType())
)

SCHEMAS = {
    "patients": PATIENTS_SCHEMA,
    "prescriptions": PRESCRIPTIONS_SCHEMA,
    "diagnoses": DIAGNOSES_SCHEMA,
    "patient_lines": DELIVERED_LINES_SCHEMA,
    "prescription_lines": DELIVERED_LINES_SCHEMA,
    "diagnosis_lines": DELIVERED_LINES_SCHEMA,
}
STORED_TABLES = ("patients", "prescriptions", "diagnoses")
LINE_TABLES = ("patient_lines", "prescription_lines", "diagnosis_lines")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
