"""Job entry points that run the data quality audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from carequorum.plans.quality import audits
from carequorum.sources.storage import scratch_path
from carequorum.sources.tables import STORED_TABLES, read_table, read_tables


def repeated_record_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicates and conflicting keys, and write a deduplicated copy of each table."""
    tables = {name: read_table(spark, data_dir, name) for name in STORED_TABLES}
    return audits.repeated_record_audit(tables, output_dir or scratch_path(spark))


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphan keys across patients, diagnoses and prescriptions."""
    return audits.orphan_reference_audit(*read_tables(spark, data_dir, *STORED_TABLES))


def date_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparseable, impossible and misformatted dates."""
    return audits.date_quality_audit(
        *read_tables(spark, data_dir, "patients", "diagnoses")
    )


def diagnosis_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a diagnosis to its most common spelling."""
    return audits.diagnosis_spelling_variants(read_table(spark, data_dir, "diagnoses"))
