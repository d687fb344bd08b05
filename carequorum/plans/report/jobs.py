"""Job entry points that run the standard questions and the report on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from carequorum.operators.rows import OnError
from carequorum.operators.views import register_views
from carequorum.plans.report import questions, raw_answers, sql_views
from carequorum.plans.report.questions import COHORT_YEAR, VISIT_YEAR
from carequorum.session import run_concurrently
from carequorum.sources.replay import as_text_files
from carequorum.sources.storage import scratch_path
from carequorum.sources.tables import (
    LINE_TABLES,
    STORED_TABLES,
    read_table,
    read_tables,
)


def clinical_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_error: OnError = "drop",
) -> DataFrame:
    """Write the seven labelled answers for the archived raw files."""
    paths = run_concurrently(as_text_files, read_tables(spark, data_dir, *LINE_TABLES))
    return raw_answers.clinical_report(
        spark, *paths, output_dir or scratch_path(spark), on_error
    )


def answer_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where comparing keys as numbers and as text gives different answers."""
    return raw_answers.answer_cross_check(*read_tables(spark, data_dir, *LINE_TABLES))


def sql_view_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored tables as views and answer the standard questions in SQL."""
    return sql_views.sql_view_answers(*read_tables(spark, data_dir, *STORED_TABLES))


def birth_cohort_size(
    spark: SparkSession, data_dir: str, year: int = COHORT_YEAR
) -> DataFrame:
    """Count the patient records with a birth date in ``year``."""
    return questions.birth_cohort_size(read_table(spark, data_dir, "patients"), year)


def busiest_day(
    spark: SparkSession, data_dir: str, year: int = VISIT_YEAR
) -> DataFrame:
    """Find the date in ``year`` with the most diagnoses."""
    return questions.busiest_day(read_table(spark, data_dir, "diagnoses"), year)


def largest_prescription_day(
    spark: SparkSession, data_dir: str, year: int = VISIT_YEAR
) -> DataFrame:
    """Find the date of the prescription with the most medicines in ``year``."""
    tables = read_tables(spark, data_dir, "diagnoses", "prescriptions")
    return questions.largest_prescription_day(*tables, year)


def prescription_day_medicine_counts(
    spark: SparkSession, data_dir: str, year: int = VISIT_YEAR
) -> DataFrame:
    """Count medicines per date and prescription in ``year``; register a view of the same name."""
    tables = read_tables(spark, data_dir, "diagnoses", "prescriptions")
    counts = questions.prescription_day_medicine_counts(*tables, year)
    register_views(prescription_day_medicine_counts=counts)
    return counts
