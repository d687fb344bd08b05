"""Monthly and yearly workload and diagnosis metrics for doctors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    median,
    size,
    struct,
    year,
)

from carequorum.operators.counting import count_by, count_distinct_by
from carequorum.operators.histograms import (
    histogram_maps,
    histogram_total,
    nested_histogram,
)
from carequorum.operators.periods import filter_valid_dates
from carequorum.operators.ranking import value_with_max_count
from carequorum.plans.epidemics.votes import monthly_histograms, voting_rows
from carequorum.sources.storage import write_table

_DOCTOR_MONTH_KEY = ["year_month", "doctor_id"]


def active_doctors_per_month(diagnoses: DataFrame) -> DataFrame:
    """Return exact monthly counts of distinct doctors, distinct patients and diagnosis rows."""
    monthly_groups = voting_rows(diagnoses).groupBy("year_month")
    return monthly_groups.agg(
        count_distinct("doctor_id").alias("doctor_count"),
        count_distinct("patient_id").alias("patient_count"),
        count("*").alias("diagnosis_count"),
    )


def doctor_leading_diagnosis(diagnoses: DataFrame) -> DataFrame:
    """Return each doctor's most frequent diagnosis per month, flagging ties in ``tied``."""
    top_diagnoses = (
        monthly_histograms(diagnoses)
        .groupBy(*_DOCTOR_MONTH_KEY)
        .agg(
            value_with_max_count("diagnosis", "n").alias("diagnosis"),
            F.max("n").alias("leading_count"),
            F.sum("n").alias("total_count"),
            F.max(struct("n", "diagnosis"))["diagnosis"].alias("last_leader"),
        )
    )
    is_tied = col("diagnosis") != col("last_leader")
    return top_diagnoses.withColumn("tied", is_tied).drop("last_leader")


def doctor_month_histograms(diagnoses: DataFrame, output_dir: str) -> DataFrame:
    """Write a diagnosis-to-count map per month and doctor, and return the exploded entries."""
    histograms = histogram_maps(voting_rows(diagnoses), _DOCTOR_MONTH_KEY, "diagnosis")
    records = histograms.withColumn("doctor_total", histogram_total("histogram"))
    return write_table(records, output_dir).select(
        *_DOCTOR_MONTH_KEY,
        explode("histogram").alias("diagnosis", "diagnosis_count"),
        "doctor_total",
    )


def month_nested_histograms(diagnoses: DataFrame, output_dir: str) -> DataFrame:
    """Write monthly counts as maps nested by doctor and diagnosis, and summarise each month."""
    nested = nested_histogram(
        voting_rows(diagnoses), "year_month", "doctor_id", "diagnosis"
    )
    histograms = write_table(nested, output_dir).select(
        "year_month", explode("histograms").alias("doctor_id", "histogram")
    )
    return histograms.groupBy("year_month").agg(
        count("*").alias("doctor_count"),
        F.sum(size("histogram")).alias("entry_count"),
        F.sum(histogram_total("histogram")).alias("diagnosis_count"),
        F.max(size("histogram")).cast("long").alias("widest_histogram"),
    )


def doctor_workload_profile(diagnoses: DataFrame) -> DataFrame:
    """Summarise diagnoses, patients, active days and peak and median volume per doctor and year."""
    dated_rows = filter_valid_dates(
        diagnoses.filter(isnotnull("doctor_id")), "diag_date"
    )
    dated_rows = dated_rows.withColumn("diag_year", year("day"))
    doctor_year_key = ["doctor_id", "diag_year"]

    # Pre-aggregate by day so the exact median sorts at most 366 values per group.
    grouped_daily_counts = count_by(dated_rows, [*doctor_year_key, "day"]).groupBy(
        *doctor_year_key
    )
    workload = grouped_daily_counts.agg(
        F.sum("n").alias("diagnosis_count"),
        count("*").alias("active_days"),
        value_with_max_count("day", "n").alias("busiest_date"),
        F.max("n").alias("busiest_count"),
        median("n").alias("median_daily_count"),
    )
    patient_counts = count_distinct_by(
        dated_rows, doctor_year_key, "patient_id", "patient_count"
    )
    return workload.join(patient_counts, doctor_year_key).select(
        *doctor_year_key,
        "diagnosis_count",
        "patient_count",
        "active_days",
        "busiest_date",
        "busiest_count",
        "median_daily_count",
    )
