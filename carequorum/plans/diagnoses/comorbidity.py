"""Comorbidity analysis: diagnoses that co-occur in the same patients."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from carequorum.operators.itemsets import frequent_pairs
from carequorum.operators.rows import project_columns
from carequorum.sources.storage import materialize


def comorbidity_pairs(diagnoses: DataFrame, min_patients: int = 3) -> DataFrame:
    """Return the pairs of diagnoses that co-occur in at least ``min_patients`` patients.

    ``lift`` is the ratio of observed co-occurrence to that expected under independence.
    """
    basket_items = project_columns(diagnoses, basket="patient_id", item="diagnosis")
    distinct_items = materialize(basket_items.dropna().distinct())
    total_patients = distinct_items.agg(count_distinct("basket")).scalar()
    return project_columns(
        frequent_pairs(distinct_items, min_patients),
        diagnosis_a="item_a",
        diagnosis_b="item_b",
        shared_patients="shared",
        patients_a="baskets_a",
        patients_b="baskets_b",
        lift=(col("shared").cast("double") * total_patients)
        / (col("baskets_a").cast("double") * col("baskets_b")),
    )
