"""Standalone jobs for each operator in the report pipeline, to inspect one step on real data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, posexplode, when

from carequorum.operators import (
    counting,
    fields,
    histograms,
    periods,
    ranking,
    rows,
    views,
    voting,
)
from carequorum.plans.epidemics import votes
from carequorum.plans.medicines import prescribing
from carequorum.plans.report import sql_views
from carequorum.plans.report.questions import VISIT_YEAR
from carequorum.plans.report.raw_answers import NUMERIC_LABELS
from carequorum.sources import text
from carequorum.sources.replay import as_text_files
from carequorum.sources.tables import (
    PRESCRIPTIONS_SCHEMA,
    STORED_TABLES,
    read_table,
    read_tables,
)

_DOCTOR_PRESCRIBING_SQL = """
SELECT doctor_id, count(*) AS diagnosis_count, count(prescription_id) AS prescribed_count
FROM diagnoses GROUP BY doctor_id
"""


def _patient_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.split_fields(read_table(spark, data_dir, "patient_lines"))


def _voting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return votes.voting_rows(read_table(spark, data_dir, "diagnoses"))


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw patient file line by line."""
    return text.scan_lines(
        spark, as_text_files(read_table(spark, data_dir, "patient_lines"))
    )


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each patient line into one row per field, with its position."""
    field = posexplode("fields").alias("position", "field")
    return _patient_fields(spark, data_dir).select("line_no", field)


def filter_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the patient lines that have exactly four fields."""
    return fields.filter_field_count(_patient_fields(spark, data_dir), 4).select(
        "line_no", "line"
    )


def filter_numeric_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the patient lines whose id contains only digits."""
    numeric_lines = fields.filter_numeric_key(
        _patient_fields(spark, data_dir), fields.field(0)
    )
    return numeric_lines.select("line_no", "line")


def apply_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the schema to the prescription lines, dropping malformed ones."""
    split_lines = fields.split_fields(read_table(spark, data_dir, "prescription_lines"))
    return fields.apply_schema(split_lines, PRESCRIPTIONS_SCHEMA, "drop").select(
        "line_no", *PRESCRIPTIONS_SCHEMA.names
    )


def with_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year, month and day of birth to every patient record."""
    patients = read_table(spark, data_dir, "patients")
    return periods.with_date_parts(patients, "date_of_birth", "birth")


def with_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``year_month``, extracted from the raw date string, to every diagnosis."""
    return periods.with_year_month(
        read_table(spark, data_dir, "diagnoses"), "diag_date"
    )


def filter_year(
    spark: SparkSession, data_dir: str, year: int = VISIT_YEAR
) -> DataFrame:
    """Keep the diagnoses dated in ``year``."""
    return periods.filter_year(
        read_table(spark, data_dir, "diagnoses"), "diag_date", year
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the prescription id and date of every diagnosis."""
    diagnoses = read_table(spark, data_dir, "diagnoses")
    return rows.project_columns(
        diagnoses, prescription="prescription_id", issued_on="diag_date"
    )


def join_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each diagnosis to all rows of its prescription."""
    tables = read_tables(spark, data_dir, "diagnoses", "prescriptions")
    return prescribing.join_prescriptions(*tables)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patient records."""
    return counting.count_rows(read_table(spark, data_dir, "patients"), "patient_count")


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the diagnoses per raw date string."""
    diagnoses = read_table(spark, data_dir, "diagnoses")
    return counting.count_by(diagnoses, ["diag_date"], "diagnosis_count")


def count_values_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the medicines on each prescription, including duplicates."""
    prescriptions = read_table(spark, data_dir, "prescriptions")
    return counting.count_values_by(
        prescriptions, ["prescription_id"], "medicine_id", "medicine_count"
    )


def count_distinct_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct doctors who vote in each month."""
    voting_rows = _voting_rows(spark, data_dir)
    return counting.count_distinct_by(
        voting_rows, votes.MONTH, "doctor_id", "doctor_count"
    )


def group_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each doctor made each diagnosis in each month."""
    group_keys = ["year_month", "doctor_id"]
    return histograms.group_histogram(
        _voting_rows(spark, data_dir), group_keys, "diagnosis"
    )


def nested_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the per-doctor histograms by month, then explode them into one row per entry."""
    voting_rows = _voting_rows(spark, data_dir)
    return (
        histograms.nested_histogram(voting_rows, "year_month", "doctor_id", "diagnosis")
        .select("year_month", explode("histograms").alias("doctor_id", "histogram"))
        .select("year_month", "doctor_id", explode("histogram").alias("diagnosis", "n"))
    )


def with_group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases per date and add the monthly total."""
    daily_counts = counting.count_by(
        _voting_rows(spark, data_dir), ["year_month", "diag_date"]
    )
    return counting.with_group_total(daily_counts, votes.MONTH, "n", "month_total")


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each doctor's most frequent diagnosis per month, which counts as their vote."""
    group_keys = ["year_month", "doctor_id"]
    return voting.group_mode(_voting_rows(spark, data_dir), group_keys, "diagnosis")


def vote_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's votes per diagnosis."""
    counts = group_histogram(spark, data_dir)
    return voting.tally_votes(counts, votes.MONTH, "doctor_id", "diagnosis")


def plurality_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the diagnosis with the most votes in each month."""
    return voting.plurality_winner(
        vote_tally(spark, data_dir), votes.MONTH, "diagnosis"
    )


def filter_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the diagnoses with more than half of a month's votes."""
    return voting.filter_majority(vote_tally(spark, data_dir))


def ordered_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the epidemic months into one string in the report format."""
    epidemics = filter_majority(spark, data_dir)
    return ranking.ordered_concat(epidemics, votes.MONTH, ["year_month", "diagnosis"])


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the vote tally by month and diagnosis."""
    return ranking.sort_by_key(vote_tally(spark, data_dir), ["year_month", "diagnosis"])


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` date strings by diagnosis count, across all years."""
    return ranking.top_k(
        count_by(spark, data_dir).dropna(), "diagnosis_count", ["diag_date"], k
    )


def arg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the prescription with the most medicines."""
    return ranking.arg_max(
        count_values_by(spark, data_dir), "medicine_count", ["prescription_id"]
    )


def sql_over_views(
    spark: SparkSession, data_dir: str, sql: str = _DOCTOR_PRESCRIBING_SQL
) -> DataFrame:
    """Run a SQL query on the stored tables; the default counts how often each doctor prescribes."""
    tables = {name: read_table(spark, data_dir, name) for name in STORED_TABLES}
    return views.sql_over_views(spark, sql, **tables)


def derived_view(
    spark: SparkSession, data_dir: str, year: int = VISIT_YEAR
) -> DataFrame:
    """Register the ``medicine_counts`` view and return its contents."""
    return sql_views.publish_views(*read_tables(spark, data_dir, *STORED_TABLES), year)


def labelled_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the answers from the stored tables as report lines."""
    answers = sql_views.sql_view_answers(*read_tables(spark, data_dir, *STORED_TABLES))
    cohort_count = when(
        col("label") == NUMERIC_LABELS[0], col("row_count").cast("string")
    )
    values = answers.withColumn("value", coalesce(cohort_count, "diag_date"))
    return views.labelled_report(values, NUMERIC_LABELS)
