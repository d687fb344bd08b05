"""Monthly epidemic detection by majority vote.

Each doctor with a diagnosis in a month casts one vote, for their most frequent diagnosis. A month
is epidemic if one diagnosis receives more than half of the votes. Diagnoses are matched exactly,
months are not normalized, duplicate rows are counted, and ties are broken in ascending string order.

Most functions take per-doctor *histograms*: rows of ``(year_month, doctor_id, diagnosis, n)``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lead,
    rank,
    row_number,
)

from carequorum.operators.counting import with_group_total
from carequorum.operators.histograms import group_histogram
from carequorum.operators.periods import with_year_month
from carequorum.operators.ranking import top_k_per_group
from carequorum.operators.voting import (
    filter_majority,
    is_majority,
    plurality_winner,
    tally_votes,
)

MONTH = ("year_month",)


def filter_attributed_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Keep rows where both ``doctor_id`` and ``diagnosis`` are non-null."""
    return diagnoses.filter(isnotnull("doctor_id") & isnotnull("diagnosis"))


def voting_rows(diagnoses: DataFrame) -> DataFrame:
    """Return the rows eligible for the monthly vote, with a ``year_month`` column added."""
    return with_year_month(
        filter_attributed_diagnoses(diagnoses), "diag_date", drop_undated=True
    )


def doctor_histograms(df: DataFrame, period_cols: Sequence[str] = MONTH) -> DataFrame:
    """Count rows per period, doctor and diagnosis."""
    return group_histogram(df, [*period_cols, "doctor_id"], "diagnosis")


def monthly_histograms(diagnoses: DataFrame) -> DataFrame:
    """Count eligible rows per month, doctor and diagnosis."""
    return doctor_histograms(voting_rows(diagnoses))


def tally(histograms: DataFrame, period_cols: Sequence[str] = MONTH) -> DataFrame:
    """Count ``votes`` per period and diagnosis, and add the period's ``doctor_count``."""
    votes = tally_votes(histograms, period_cols, "doctor_id", "diagnosis")
    return votes.withColumnRenamed("voters", "doctor_count")


def winners(histograms: DataFrame, period_cols: Sequence[str] = MONTH) -> DataFrame:
    """Return the tally row of the diagnosis with the most votes in each period."""
    top_diagnoses = plurality_winner(
        tally(histograms, period_cols), period_cols, "diagnosis"
    )
    return top_diagnoses.withColumnRenamed("voters", "doctor_count")


def verdicts(histograms: DataFrame, period_cols: Sequence[str] = MONTH) -> DataFrame:
    """Return the winning diagnoses that have a majority, which makes their period epidemic."""
    return filter_majority(winners(histograms, period_cols), "votes", "doctor_count")


def epidemic_months(diagnoses: DataFrame) -> DataFrame:
    """Return the epidemic months, numbered by ``position`` in lexicographic order."""
    # The unpartitioned window runs in a single task, but its input is at most one row per month.
    position = row_number().over(Window.orderBy("year_month"))
    return verdicts(monthly_histograms(diagnoses)).select(
        position.alias("position"), "*"
    )


def monthly_vote_tally(diagnoses: DataFrame) -> DataFrame:
    """Return the full tally for each month, with each diagnosis's ``vote_share``."""
    votes = tally(monthly_histograms(diagnoses))
    return votes.withColumn("vote_share", col("votes") / col("doctor_count"))


def monthly_plurality_diagnosis(diagnoses: DataFrame) -> DataFrame:
    """Return each month's top diagnosis and runner-up, whether or not there is a majority."""
    top_two = top_k_per_group(
        tally(monthly_histograms(diagnoses)), MONTH, "votes", ["diagnosis"], 2
    )
    rank_window = Window.partitionBy(*MONTH).orderBy("rank")
    return (
        top_two.select(
            "rank",
            "year_month",
            "diagnosis",
            "votes",
            lead("diagnosis").over(rank_window).alias("runner_up"),
            lead("votes", default=0).over(rank_window).alias("runner_up_votes"),
            "doctor_count",
            is_majority("votes", "doctor_count").alias("is_majority"),
        )
        .filter(col("rank") == 1)
        .drop("rank")
    )


def epidemic_tie_sensitivity(diagnoses: DataFrame) -> DataFrame:
    """Find diagnoses that could win a majority, depending on how each doctor's ties are broken.

    ``min_votes`` counts doctors for whom this is the only top diagnosis; ``max_votes`` also counts
    those for whom it is tied for first. ``certain`` is true if ``min_votes`` is a majority.
    """
    doctor_month_window = Window.partitionBy("year_month", "doctor_id")
    rank_window = doctor_month_window.orderBy(desc("n"))
    top_diagnoses = (
        monthly_histograms(diagnoses)
        .withColumn("rank", rank().over(rank_window))
        .filter(col("rank") == 1)
        .withColumns(
            {
                "leaders": count("*").over(doctor_month_window),
                "first_leader": F.min("diagnosis").over(doctor_month_window),
            }
        )
    )
    bounds = top_diagnoses.groupBy("year_month", "diagnosis").agg(
        count_if(col("leaders") == 1).alias("min_votes"),
        count("*").alias("max_votes"),
        count_if(col("diagnosis") == col("first_leader")).alias("votes"),
    )
    bounds = with_group_total(bounds, MONTH, "votes", "doctor_count").drop("votes")
    return filter_majority(bounds, "max_votes", "doctor_count").withColumn(
        "certain", is_majority("min_votes", "doctor_count")
    )
