"""A risk model for the probability that a patient returns soon after a visit."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    least,
    lit,
    log,
    row_number,
    unix_date,
    when,
    year,
    zeroifnull,
)

from carequorum.operators.joins import lookup_join
from carequorum.operators.periods import filter_valid_dates
from carequorum.operators.regression import fit_probability
from carequorum.operators.skew import find_hot_keys, apply_per_key
from carequorum.plans.patients.cohorts import birth_years
from carequorum.sources.storage import materialize

RETURN_DAYS = 30
FIRST_DAY = datetime.date(2025, 1, 1)
LAST_DAY = datetime.date(2025, 5, 31)

# Weight, in visits, of the overall return rate when smoothing the rate of each diagnosis.
_RATE_PRIOR_VISITS = 30


def return_visit_risk(
    diagnoses: DataFrame,
    patients: DataFrame,
    first_day: datetime.date = FIRST_DAY,
    last_day: datetime.date = LAST_DAY,
) -> DataFrame:
    """Predict the 30-day return ``risk`` for each visit in a period, alongside the actual outcome.

    The model is trained on visits old enough for their outcome to be known before ``first_day``.
    Features come from the diagnosis, the patient's age and their visit history up to that day.
    """
    rows = filter_valid_dates(diagnoses, "diag_date").select(
        "patient_id", "day", "diagnosis", "prescription_id"
    )
    visit_history = apply_per_key(
        rows, find_hot_keys(diagnoses, ["patient_id"]), _build_visit_history
    )
    visits = materialize(
        visit_history.join(birth_years(patients), "patient_id", "left")
    )

    is_training = col("day") < first_day - datetime.timedelta(days=RETURN_DAYS + 1)
    effects = materialize(_diagnosis_effects(visits.filter(is_training)))
    model_input = lookup_join(visits, effects, ["diagnosis"], "left")
    risk = fit_probability(model_input.filter(is_training), _features(), "returned")
    return model_input.filter(col("day").between(first_day, last_day)).select(
        "patient_id", col("day").alias("visit_date"), "returned", risk.alias("risk")
    )


def _build_visit_history(rows: DataFrame) -> DataFrame:
    """Return one row per patient and day, with its label and history features as of that day."""
    window = Window.partitionBy("patient_id").orderBy("day_no")
    days_to_next_visit = datediff(lead("day").over(window), "day")
    return (
        rows.groupBy("patient_id", "day")
        .agg(
            coalesce(F.min("diagnosis"), lit("")).alias("diagnosis"),
            (count("prescription_id") > 0).alias("was_prescribed"),
        )
        .withColumn("day_no", unix_date("day"))
        .withColumn("gap", datediff("day", lag("day").over(window)))
        .withColumns(
            {
                "returned": coalesce(days_to_next_visit <= RETURN_DAYS, lit(False)),
                "visit_no": row_number().over(window),
                "past_returns": count_if(col("gap") <= RETURN_DAYS).over(window),
                "visits_in_year": count("*").over(window.rangeBetween(-364, 0)),
            }
        )
    )


def _diagnosis_effects(visits: DataFrame) -> DataFrame:
    """Target-encode each diagnosis as its smoothed return rate minus the overall rate."""
    overall_rate = visits.agg(avg(col("returned").cast("int"))).scalar()
    counts = visits.groupBy("diagnosis").agg(
        count("*").alias("visits"), count_if("returned").alias("returns")
    )
    effect = (col("returns") - col("visits") * overall_rate) / (
        col("visits") + _RATE_PRIOR_VISITS
    )
    return counts.select("diagnosis", effect.alias("diagnosis_effect"))


def _features() -> list[Column]:
    age = year("day") - col("birth_year")
    valid_age = when(age.between(0, 110), age)
    return [
        zeroifnull("diagnosis_effect"),
        col("was_prescribed"),
        log("visits_in_year"),
        col("past_returns") / (col("visit_no") + 1),
        log(least("gap", lit(365))),
        coalesce(col("gap") <= RETURN_DAYS, lit(False)),
        zeroifnull(valid_age),
        valid_age.isNull(),
    ]
