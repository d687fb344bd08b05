"""Helpers for working with the medicine lists of prescriptions.

Diagnoses and prescriptions have a many-to-many relationship, and standing orders are referenced by
very many diagnoses. These helpers let analyses operate on counts instead of the full join output.
A *usage* is a diagnosis-side row that references a prescription.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from carequorum.operators.counting import count_by
from carequorum.operators.joins import (
    JoinHotKeys,
    counted_join,
    lookup_join,
    split_by_lookup,
)
from carequorum.operators.skew import HotKeys, find_hot_keys, apply_per_key
from carequorum.settings import PAIR_BLOCK_SIZE
from carequorum.sources.storage import materialize

_PRESCRIPTION_KEY = ["prescription_id"]


def drop_null_medicines(prescriptions: DataFrame) -> DataFrame:
    """Drop prescription rows with a null ``medicine_id``."""
    return prescriptions.filter(isnotnull("medicine_id"))


def join_medicines(
    usages: DataFrame, prescriptions: DataFrame, hot_keys: JoinHotKeys | None = None
) -> DataFrame:
    """Join each distinct row of ``usages`` to each ``medicine_id`` on its prescription.

    ``n`` is the number of joined pairs the row represents, including duplicates on both sides.
    """
    medicine_rows = drop_null_medicines(prescriptions).select(
        "prescription_id", "medicine_id"
    )
    return counted_join(usages, medicine_rows, _PRESCRIPTION_KEY, hot_keys)


def prescription_sizes(prescriptions: DataFrame) -> DataFrame:
    """Count ``medicine_rows`` and ``distinct_medicines`` per prescription, ignoring nulls."""

    def count_medicines(df: DataFrame) -> DataFrame:
        return df.groupBy("prescription_id").agg(
            count("medicine_id").alias("medicine_rows"),
            count_distinct("medicine_id").alias("distinct_medicines"),
        )

    return apply_per_key(
        prescriptions, find_hot_keys(prescriptions, _PRESCRIPTION_KEY), count_medicines
    )


def count_medicine_rows(
    prescriptions: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Count each prescription's rows with a non-null ``medicine_id``, as column ``n``."""
    if hot_keys is None:
        hot_keys = find_hot_keys(prescriptions, _PRESCRIPTION_KEY)
    return apply_per_key(
        drop_null_medicines(prescriptions),
        hot_keys,
        lambda df: count_by(df, _PRESCRIPTION_KEY),
    )


class BulkOrders(NamedTuple):
    """Prescriptions with so many usages and medicines that joining them would explode.

    Placeholder IDs shared by unrelated rows in both tables are a typical cause. ``medicines`` holds
    the row count (``listed``) per bulk order and medicine.
    """

    ids: DataFrame
    medicines: DataFrame

    def split(self, usages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``usages`` into rows that reference a bulk order and rows that do not."""
        return split_by_lookup(usages, self.ids, _PRESCRIPTION_KEY)


def find_bulk_orders(
    usages: DataFrame, prescriptions: DataFrame, medicine_counts: DataFrame
) -> BulkOrders | None:
    """Return all bulk orders, or ``None``. ``medicine_counts`` comes from ``count_medicine_rows``."""
    exceeds_block_size = col("n") > PAIR_BLOCK_SIZE.of(usages.sparkSession)
    large_prescriptions = materialize(
        medicine_counts.filter(exceeds_block_size).select(*_PRESCRIPTION_KEY)
    )
    if large_prescriptions.isEmpty():
        return None
    usage_counts = count_by(
        lookup_join(
            usages.select(*_PRESCRIPTION_KEY),
            large_prescriptions,
            _PRESCRIPTION_KEY,
            "semi",
        ),
        _PRESCRIPTION_KEY,
    )
    bulk_ids = materialize(
        usage_counts.filter(exceeds_block_size).select(*_PRESCRIPTION_KEY)
    )
    if bulk_ids.isEmpty():
        return None
    bulk_rows = lookup_join(
        drop_null_medicines(prescriptions), bulk_ids, _PRESCRIPTION_KEY, "semi"
    )
    return BulkOrders(
        bulk_ids,
        materialize(count_by(bulk_rows, [*_PRESCRIPTION_KEY, "medicine_id"], "listed")),
    )
