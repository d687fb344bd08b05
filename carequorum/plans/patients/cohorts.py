"""Birth cohorts and ages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    percentile_approx,
    zeroifnull,
)

from carequorum.functions.dates import is_readable_date, year_number
from carequorum.operators.counting import count_by
from carequorum.operators.joins import salted_join
from carequorum.operators.periods import filter_valid_dates
from carequorum.operators.ranking import value_with_max_count
from carequorum.operators.skew import find_hot_keys

_AGE_QUANTILES = {"age_days_p10": 0.1, "age_days_p50": 0.5, "age_days_p90": 0.9}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def birth_years(patients: DataFrame) -> DataFrame:
    """Return the earliest ``birth_year`` among each patient id's parseable birth dates."""
    birth_date = col("date_of_birth")
    with_birth_date = patients.filter(is_readable_date(birth_date))
    return with_birth_date.groupBy("patient_id").agg(
        F.min(year_number(birth_date)).alias("birth_year")
    )


def birth_cohort_profile(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Count patients, diagnosed patients and diagnoses per birth year, with its top diagnosis."""
    years = birth_years(patients)
    diagnosis_counts = count_by(diagnoses, ["patient_id"])
    cohorts = (
        years.join(diagnosis_counts, "patient_id", "left")
        .groupBy("birth_year")
        .agg(
            count("*").alias("patient_count"),
            count("n").alias("diagnosed_patients"),
            zeroifnull(F.sum("n")).alias("diagnosis_count"),
        )
    )
    cases = salted_join(
        diagnoses.select("patient_id", "diagnosis"), years, ["patient_id"]
    )
    top_diagnoses = (
        count_by(cases, ["birth_year", "diagnosis"])
        .groupBy("birth_year")
        .agg(value_with_max_count("diagnosis", "n").alias("leading_diagnosis"))
    )
    return cohorts.join(top_diagnoses, "birth_year", "left")


def approx_age_at_diagnosis(diagnoses: DataFrame, patients: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of age in days for each diagnosis.

    Uses each patient's earliest valid birth date and excludes diagnoses dated before it.
    """
    births_by_patient = filter_valid_dates(patients, "date_of_birth", "born").groupBy(
        "patient_id"
    )
    valid_diagnoses = filter_valid_dates(
        diagnoses.filter(isnotnull("diagnosis")), "diag_date"
    )
    cases = salted_join(
        valid_diagnoses.select("patient_id", "diagnosis", "day"),
        births_by_patient.agg(F.min("born").alias("born")),
        ["patient_id"],
        hot=find_hot_keys(diagnoses, ["patient_id"]),
    )
    age_days = datediff("day", "born")
    quantiles = percentile_approx(
        age_days, list(_AGE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        cases.filter(age_days >= 0)
        .groupBy("diagnosis")
        .agg(
            count("*").alias("diagnosis_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_AGE_QUANTILES)
            ),
        )
    )
