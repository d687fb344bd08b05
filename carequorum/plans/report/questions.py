"""Queries for a single year: birth cohort size, busiest day and largest prescription.

Dates are grouped as raw strings, duplicate rows are counted, and ties are broken by the
lexicographically smallest date.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carequorum.operators.counting import count_by, count_rows, count_values_by
from carequorum.operators.ranking import top_k
from carequorum.operators.skew import find_hot_keys, apply_per_key
from carequorum.plans.medicines.lists import prescription_sizes
from carequorum.sources.layouts import DIAGNOSIS_FILE, PATIENT_FILE

COHORT_YEAR = 1999
VISIT_YEAR = 2024


def birth_cohort_size(patients: DataFrame, year: int = COHORT_YEAR) -> DataFrame:
    """Return one row with the ``patient_count`` of records with a birth date in ``year``."""
    return count_rows(PATIENT_FILE.of_year(patients, year), "patient_count")


def busiest_day(diagnoses: DataFrame, year: int = VISIT_YEAR) -> DataFrame:
    """Return the ``diag_date`` in ``year`` with the highest ``diagnosis_count``, if any."""
    daily_counts = count_by(
        DIAGNOSIS_FILE.of_year(diagnoses, year), ["diag_date"], "diagnosis_count"
    )
    return top_k(daily_counts, "diagnosis_count", ["diag_date"])


def largest_prescription_day(
    diagnoses: DataFrame, prescriptions: DataFrame, year: int = VISIT_YEAR
) -> DataFrame:
    """Return the date and prescription in ``year`` with the highest ``medicine_count``, if any.

    If k diagnoses on the same date share a prescription of m medicines, the count is k * m.
    """
    sizes = count_values_by(
        prescriptions, ["prescription_id"], "medicine_id", "medicine_rows"
    )
    keys = ["diag_date", "prescription_id"]
    counts = _medicine_counts(diagnoses, sizes, year).select(*keys, "medicine_count")
    return top_k(counts, "medicine_count", keys)


def prescription_day_medicine_counts(
    diagnoses: DataFrame, prescriptions: DataFrame, year: int = VISIT_YEAR
) -> DataFrame:
    """Return the diagnosis and medicine counts for each date and prescription in ``year``."""
    return _medicine_counts(diagnoses, prescription_sizes(prescriptions), year).select(
        "diag_date",
        "prescription_id",
        "diagnosis_rows",
        "medicine_count",
        "distinct_medicines",
    )


def _medicine_counts(diagnoses: DataFrame, sizes: DataFrame, year: int) -> DataFrame:
    # Pre-aggregate both sides and multiply the counts to avoid a k * m join fan-out. This also
    # reduces a heavily reused prescription to one row per date, however many diagnoses share it.
    group_keys = ["prescription_id", "diag_date"]
    year_diagnoses = DIAGNOSIS_FILE.of_year(diagnoses, year).dropna(subset=group_keys)
    hot_keys = find_hot_keys(year_diagnoses, ["prescription_id"])
    diagnosis_counts = apply_per_key(
        year_diagnoses, hot_keys, lambda df: count_by(df, group_keys, "diagnosis_rows")
    )
    return diagnosis_counts.join(sizes, "prescription_id").withColumn(
        "medicine_count", col("diagnosis_rows") * col("medicine_rows")
    )
