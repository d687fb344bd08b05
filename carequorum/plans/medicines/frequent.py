"""Frequent item and itemset mining over prescribed medicines."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    count,
    inline,
    lit,
    size,
)

from carequorum.operators.itemsets import frequent_itemsets
from carequorum.operators.rows import project_columns
from carequorum.plans.medicines.lists import drop_null_medicines
from carequorum.sources.storage import materialize


def approx_frequent_medicines(
    prescriptions: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find medicines on at least ``min_share`` of all rows, in one pass with a fixed-size sketch.

    Estimates are accurate to within ``max_error`` times the total row count. There are no false
    negatives, and no returned medicine is more than twice ``max_error`` below ``min_share``.
    """
    max_results = math.ceil(1 / (min_share - 2 * max_error))
    # The error of a frequent-items sketch with m counters is at most 3.5 / m of the total count.
    num_counters = math.ceil(3.5 / max_error)
    top_k = call_function(
        "approx_top_k", col("medicine_id"), lit(max_results), lit(num_counters)
    )
    return (
        drop_null_medicines(prescriptions)
        .agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select(inline("top").alias("medicine_id", "row_estimate"), "total_rows")
        .filter(col("row_estimate") >= col("total_rows") * (min_share - max_error))
    )


def frequent_medicine_sets(
    prescriptions: DataFrame,
    min_prescriptions: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find all frequent itemsets of two or more medicines, with exact prescription counts."""
    medicine_rows = drop_null_medicines(prescriptions)
    basket_items = materialize(
        project_columns(
            medicine_rows, basket="prescription_id", item="medicine_id"
        ).distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    itemsets = frequent_itemsets(
        basket_items, max(min_prescriptions, math.ceil(basket_count * min_support))
    )
    return itemsets.select(
        array_join(col("itemset").cast("array<string>"), ",").alias("medicines"),
        size("itemset").alias("set_size"),
        col("baskets").alias("prescription_count"),
        (col("baskets") / basket_count).alias("support"),
    )
