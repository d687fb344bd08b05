"""Backfill each streaming job from a data directory, restarting it between input batches."""

from pyspark.sql import DataFrame, SparkSession

from carequorum.sources.storage import scratch_path
from carequorum.sources.tables import read_table, read_tables
from carequorum.streaming.dashboards import BirthCohorts, BusiestDays, EpidemicMonths
from carequorum.streaming.loading import DiagnosisLoader, DiagnosisDeduplicator
from carequorum.streaming.matching import PrescriptionMatcher
from carequorum.streaming.month_close import MonthClose


def stream_load_diagnoses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest diagnosis deliveries continuously and exactly once, quarantining malformed lines."""
    job = DiagnosisLoader(spark, output_dir or scratch_path(spark))
    return job.backfill(read_table(spark, data_dir, "diagnosis_lines"))


def stream_drop_resent_diagnoses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming diagnosis records across all deliveries."""
    job = DiagnosisDeduplicator(spark, output_dir or scratch_path(spark))
    return job.backfill(read_table(spark, data_dir, "diagnosis_lines"))


def stream_birth_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the birth cohort sizes as patient lines arrive."""
    job = BirthCohorts(spark, output_dir or scratch_path(spark))
    return job.backfill(read_table(spark, data_dir, "patient_lines"))


def stream_busiest_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ranking of each year's ten busiest dates as diagnoses arrive."""
    job = BusiestDays(spark, output_dir or scratch_path(spark))
    return job.backfill(read_table(spark, data_dir, "diagnoses"))


def stream_epidemic_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the epidemic months as diagnoses arrive."""
    job = EpidemicMonths(spark, output_dir or scratch_path(spark))
    return job.backfill(read_table(spark, data_dir, "diagnoses"))


def stream_month_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each month's lines as of its deadline and record late arrivals as corrections."""
    job = MonthClose(spark, output_dir or scratch_path(spark))
    return job.backfill(read_table(spark, data_dir, "diagnosis_lines"))


def stream_prescription_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join incoming diagnoses to their prescription lines, regardless of arrival order."""
    job = PrescriptionMatcher(spark, output_dir or scratch_path(spark))
    return job.backfill(
        *read_tables(spark, data_dir, "diagnosis_lines", "prescription_lines")
    )
