"""Early prediction of epidemic months from their first days of data."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    dayofmonth,
    desc,
    equal_null,
    lit,
    row_number,
    trunc,
    try_divide,
)

from carequorum.functions.dates import format_year_month
from carequorum.operators.periods import filter_valid_dates
from carequorum.operators.ranking import top_k_per_group
from carequorum.operators.regression import fit_probability
from carequorum.operators.voting import filter_majority
from carequorum.plans.epidemics.votes import filter_attributed_diagnoses, tally
from carequorum.sources.storage import materialize

EARLY_DAYS = 10
FIRST_PREDICTION_MONTH = datetime.date(2024, 1, 1)

_CANDIDATE_KEY = ["month", "diagnosis"]
_FEATURES = [
    "early_vote_share",
    "early_case_share",
    "early_growth",
    "previous_vote_share",
]


def epidemic_early_warning(
    diagnoses: DataFrame,
    first_month: datetime.date = FIRST_PREDICTION_MONTH,
    early_days: int = EARLY_DAYS,
    threshold: float = 0.5,
) -> DataFrame:
    """Predict the most likely epidemic diagnosis for each month from ``first_month`` onwards.

    A logistic regression is trained on all months before ``first_month``. Each ``probability``
    uses only the month's first ``early_days`` days and the previous month, and ``warning`` is set
    when it exceeds ``threshold``. ``actual_diagnosis`` is the full-month outcome, for comparison.
    """
    candidates = materialize(_build_candidate_features(diagnoses, early_days))
    is_training = col("month") < trunc(lit(first_month), "month")
    features = [col(name) for name in _FEATURES]
    probability = fit_probability(
        candidates.filter(is_training), features, "became_epidemic"
    )

    scored = candidates.filter(~is_training).withColumn("probability", probability)
    return top_k_per_group(scored, ["month"], "probability", ["early_rank"], 1).select(
        format_year_month(col("month")).alias("year_month"),
        "diagnosis",
        "early_vote_share",
        "probability",
        (col("probability") > threshold).alias("warning"),
        "actual_diagnosis",
    )


def _build_candidate_features(diagnoses: DataFrame, early_days: int) -> DataFrame:
    """Build the features and label for each diagnosis with a vote in a month's first days."""
    dated_rows = filter_valid_dates(filter_attributed_diagnoses(diagnoses), "diag_date")
    histograms = materialize(
        dated_rows.groupBy(
            trunc("day", "month").alias("month"), "doctor_id", "diagnosis"
        ).agg(
            count("*").alias("n"),
            count_if(dayofmonth("day") <= early_days).alias("early"),
            count_if(dayofmonth("day") <= early_days // 2).alias("earliest"),
        )
    )
    vote_share = col("votes") / col("doctor_count")
    month_window = Window.partitionBy("month")

    early_histograms = histograms.filter(col("early") > 0).withColumn("n", col("early"))
    early_votes = tally(early_histograms, ["month"]).select(
        *_CANDIDATE_KEY,
        vote_share.alias("early_vote_share"),
        row_number()
        .over(month_window.orderBy(desc("votes"), "diagnosis"))
        .alias("early_rank"),
    )

    def compute_case_share(count_col: str) -> Column:
        return try_divide(count_col, F.sum(count_col).over(month_window))

    early_cases = (
        early_histograms.groupBy(*_CANDIDATE_KEY)
        .agg(F.sum("early").alias("early"), F.sum("earliest").alias("earliest"))
        .select(
            *_CANDIDATE_KEY,
            compute_case_share("early").alias("early_case_share"),
            (compute_case_share("early") - compute_case_share("earliest")).alias(
                "early_growth"
            ),
        )
    )

    final_votes = tally(histograms, ["month"])
    previous_votes = final_votes.select(
        add_months("month", 1).alias("month"),
        "diagnosis",
        vote_share.alias("previous_vote_share"),
    )
    outcomes = filter_majority(final_votes, "votes", "doctor_count").select(
        "month", col("diagnosis").alias("actual_diagnosis")
    )
    return (
        early_votes.join(early_cases, _CANDIDATE_KEY)
        .join(previous_votes, _CANDIDATE_KEY, "left")
        .join(outcomes, "month", "left")
        .fillna(0.0, _FEATURES)
        .withColumn("became_epidemic", equal_null("diagnosis", "actual_diagnosis"))
    )
