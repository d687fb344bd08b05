"""Epidemic detection variants: rolling windows, per town, cleaned records and multi-month runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    date_add,
    explode,
    isnotnull,
    row_number,
    trunc,
    weekday,
)

from carequorum.functions.dates import calendar_day, format_year_month
from carequorum.functions.text import normal_form, town_of
from carequorum.operators.joins import lookup_join, salted_join
from carequorum.operators.partitions import repartition_by_size
from carequorum.operators.periods import filter_valid_dates, with_year_month
from carequorum.operators.ranking import value_with_max_count
from carequorum.operators.rows import with_columns_once
from carequorum.operators.skew import find_hot_keys, apply_per_key, probe_keys
from carequorum.operators.voting import group_mode, histogram_mode
from carequorum.plans.epidemics.votes import (
    filter_attributed_diagnoses,
    doctor_histograms,
    verdicts,
    voting_rows,
)
from carequorum.sources.storage import materialize

WINDOW_WEEKS = 4


def epidemic_rolling_windows(
    diagnoses: DataFrame, window_weeks: int = WINDOW_WEEKS
) -> DataFrame:
    """Detect epidemics in rolling windows of ``window_weeks`` weeks ending on each Sunday."""
    week_end = date_add("day", 6 - weekday("day"))
    dated_rows = filter_valid_dates(
        filter_attributed_diagnoses(diagnoses), "diag_date"
    ).withColumn("week_end", week_end)
    window_ends = array(
        *(date_add("week_end", 7 * week) for week in range(window_weeks))
    )
    doctor_window_key = ["window_end", "doctor_id"]

    def compute_votes(df: DataFrame) -> DataFrame:
        # Pre-aggregate by week so fewer rows are exploded into the overlapping windows.
        histograms = (
            doctor_histograms(df, ["week_end"])
            .withColumn("window_end", explode(window_ends))
            .groupBy(*doctor_window_key, "diagnosis")
            .agg(F.sum("n").alias("n"))
        )
        return histogram_mode(histograms, doctor_window_key, "diagnosis")

    hot_keys = find_hot_keys(diagnoses, ["doctor_id"])
    return _compute_verdicts(
        apply_per_key(
            dated_rows, hot_keys, compute_votes, window_weeks * hot_keys.rows
        ),
        ["window_end"],
        hot_keys.rows,
    )


def _compute_verdicts(
    votes: DataFrame, period_cols: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition the votes and compute the verdict for each period.

    Partitions are sized for the source row count ``num_rows``, as there may be nearly as many votes.
    """
    return verdicts(
        repartition_by_size(votes, [*period_cols, "doctor_id"], num_rows), period_cols
    )


def epidemic_months_by_town(diagnoses: DataFrame, patients: DataFrame) -> DataFrame:
    """Find the epidemic months of each town, counting only the patients who live there.

    A patient registered in several towns is assigned to the lexicographically first one.
    """
    period_cols = ["town", "year_month"]

    def resolve_patient_towns(df: DataFrame) -> DataFrame:
        town = F.min(town_of(col("address"))).alias("town")
        return df.groupBy("patient_id").agg(town).filter(isnotnull("town"))

    patient_towns = apply_per_key(
        patients, find_hot_keys(patients, ["patient_id"]), resolve_patient_towns
    )
    eligible_rows = voting_rows(diagnoses).select(
        "patient_id", "year_month", "doctor_id", "diagnosis"
    )
    hot_patients, hot_doctors = probe_keys(diagnoses, ["patient_id"], ["doctor_id"])
    rows_with_town = salted_join(
        eligible_rows,
        patient_towns,
        ["patient_id"],
        hot=hot_patients,
        rows=hot_patients.rows,
    )

    def compute_votes(df: DataFrame) -> DataFrame:
        histograms = doctor_histograms(df, period_cols)
        return histogram_mode(histograms, [*period_cols, "doctor_id"], "diagnosis")

    return _compute_verdicts(
        apply_per_key(rows_with_town, hot_doctors, compute_votes),
        period_cols,
        hot_patients.rows,
    )


def epidemic_months_cleaned(diagnoses: DataFrame) -> DataFrame:
    """Find epidemic calendar months after normalising dates and spellings and deduplicating."""
    dated_rows = with_columns_once(
        filter_attributed_diagnoses(diagnoses), {"day": calendar_day(col("diag_date"))}
    )
    spellings = diagnoses.select("diagnosis").distinct()
    spelling_lookup = materialize(
        spellings.withColumn("form", normal_form(col("diagnosis")))
    )
    cleaned_rows = lookup_join(
        dated_rows.filter(isnotnull("day")), spelling_lookup, ["diagnosis"]
    ).select("patient_id", "doctor_id", "day", col("form").alias("diagnosis"))

    def compute_votes(df: DataFrame) -> DataFrame:
        cases = with_year_month(df.distinct(), "day")
        return group_mode(cases, ["year_month", "doctor_id"], "diagnosis")

    hot_keys = find_hot_keys(diagnoses, ["doctor_id"])
    valid_rows = cleaned_rows.filter(col("diagnosis") != "")
    return _compute_verdicts(
        apply_per_key(valid_rows, hot_keys, compute_votes),
        ["year_month"],
        hot_keys.rows,
    )


def epidemic_runs(diagnoses: DataFrame) -> DataFrame:
    """Merge consecutive epidemic calendar months with the same diagnosis into outbreaks."""
    dated_rows = filter_valid_dates(filter_attributed_diagnoses(diagnoses), "diag_date")
    histograms = doctor_histograms(
        dated_rows.withColumn("month", trunc("day", "month")), ["month"]
    )
    case_counts = histograms.groupBy("month", "diagnosis").agg(
        F.sum("n").alias("cases")
    )
    epidemics = verdicts(histograms, ["month"]).join(
        case_counts, ["month", "diagnosis"]
    )

    # Gaps and islands: subtracting the row number gives consecutive months the same group key.
    row_num = row_number().over(Window.partitionBy("diagnosis").orderBy("month"))
    return (
        epidemics.withColumn("run", add_months("month", -row_num))
        .groupBy("diagnosis", "run")
        .agg(
            format_year_month(F.min("month")).alias("first_month"),
            format_year_month(F.max("month")).alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("cases").alias("case_count"),
            format_year_month(value_with_max_count("month", "cases")).alias(
                "peak_month"
            ),
        )
        .select(
            "first_month",
            "last_month",
            "diagnosis",
            "month_count",
            "case_count",
            "peak_month",
        )
    )
