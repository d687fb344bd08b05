"""Low-cost approximation of the monthly vote from a sample of doctors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from carequorum.operators.counting import count_by
from carequorum.operators.joins import lookup_join
from carequorum.operators.ranking import top_k_per_group
from carequorum.plans.epidemics.votes import (
    MONTH,
    doctor_histograms,
    voting_rows,
    winners,
)
from carequorum.sources.storage import materialize

PANEL_SIZE = 200


def approx_epidemic_poll(
    diagnoses: DataFrame, panel_size: int = PANEL_SIZE, seed: int = 0
) -> DataFrame:
    """Estimate each month's leading diagnosis and its vote share from a random panel of doctors.

    Hash-based sampling is uniform over active doctors and reproducible across runs. Only the
    sampled doctors' diagnoses are counted and shuffled.
    """
    eligible_rows = voting_rows(diagnoses)
    doctor_month_key = ["year_month", "doctor_id"]
    active_doctors = eligible_rows.select(*doctor_month_key).distinct()
    hashed_doctors = active_doctors.withColumn(
        "lot", xxhash64(lit(seed), *doctor_month_key)
    )
    sampled_doctors = top_k_per_group(
        hashed_doctors, MONTH, "lot", ["doctor_id"], panel_size
    ).select(*doctor_month_key)
    panel = materialize(
        sampled_doctors.join(
            count_by(active_doctors, MONTH, "electorate"), "year_month"
        )
    )

    period_cols = ["year_month", "electorate"]
    return winners(
        doctor_histograms(
            lookup_join(eligible_rows, panel, doctor_month_key), period_cols
        ),
        period_cols,
    ).select(
        "year_month",
        col("electorate").alias("doctor_count"),
        col("doctor_count").alias("polled_doctors"),
        "diagnosis",
        (col("votes") / col("doctor_count")).alias("share_estimate"),
    )
