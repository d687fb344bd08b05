"""Detect patients prescribed many distinct medicines within a sliding time window."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    date_add,
    explode,
    flatten,
    floor,
    inline,
    lead,
    least,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from carequorum.operators.counting import count_by
from carequorum.operators.joins import lookup_join, many_to_many_join, salted_join
from carequorum.operators.partitions import repartition_by_size
from carequorum.operators.periods import filter_valid_dates
from carequorum.operators.ranking import top_k_per_group
from carequorum.operators.skew import HotKeys, find_hot_keys, apply_per_key, probe_keys
from carequorum.plans.medicines.lists import (
    BulkOrders,
    find_bulk_orders,
    count_medicine_rows,
    join_medicines,
)
from carequorum.sources.storage import materialize

WINDOW_DAYS = 30
MIN_MEDICINES = 10

# Item kinds counted in a window. A bulk order is a single item, regardless of its medicines.
_PRESCRIPTION, _MEDICINE, _BULK_ORDER = range(3)


def polypharmacy_patients(
    diagnoses: DataFrame,
    prescriptions: DataFrame,
    window_days: int = WINDOW_DAYS,
    min_medicines: int = MIN_MEDICINES,
) -> DataFrame:
    """Find patients with at least ``min_medicines`` distinct medicines within ``window_days`` days.

    Returns the first date of each patient's peak, with its medicine and prescription counts.
    """
    patient_hot_keys, usage_hot_keys = probe_keys(
        diagnoses, ["patient_id"], ["prescription_id"]
    )
    prescription_hot_keys = find_hot_keys(prescriptions, ["prescription_id"])
    join_hot_keys = usage_hot_keys, prescription_hot_keys
    medicine_counts = materialize(
        count_medicine_rows(prescriptions, prescription_hot_keys)
    )
    usages = filter_valid_dates(diagnoses, "diag_date").select(
        "patient_id", "day", "prescription_id"
    )
    # Hot-key patients bypass the prefilter, since their window partitions would not fit in one task.
    row_count = patient_hot_keys.rows + prescription_hot_keys.rows
    non_hot_usages = usages.filter(~patient_hot_keys.matches)
    non_hot_usages = salted_join(
        non_hot_usages,
        medicine_counts,
        ["prescription_id"],
        hot=usage_hot_keys,
        rows=row_count,
    )
    prefiltered = _filter_candidate_uses(
        repartition_by_size(
            non_hot_usages, patient_hot_keys.columns, patient_hot_keys.rows
        ),
        window_days,
        min_medicines,
    )
    prefiltered = prefiltered.select(*usages.columns, "n")
    candidates = materialize(
        prefiltered.unionByName(
            usages.filter(patient_hot_keys.matches), allowMissingColumns=True
        )
    )
    usages = candidates.drop("n")
    # Each usage yields one item for its prescription and one per medicine.
    item_count = candidates.agg(F.sum(col("n") + 1)).first()[0]

    def find_peaks(counts: DataFrame) -> DataFrame:
        qualifying_days = counts.filter(col("medicine_count") >= min_medicines)
        return top_k_per_group(
            qualifying_days, ["patient_id"], "medicine_count", ["day"], 1
        ).select(
            "patient_id",
            col("day").alias("peak_date"),
            "medicine_count",
            "prescription_count",
        )

    def expand_to_items(df: DataFrame) -> DataFrame:
        prescribed = join_medicines(df, prescriptions, join_hot_keys)
        return _unpivot_items(
            prescribed, {_PRESCRIPTION: "prescription_id", _MEDICINE: "medicine_id"}
        )

    build_intervals = partial(_active_intervals, window_days=window_days)
    bulk_orders = find_bulk_orders(usages, prescriptions, medicine_counts)
    if bulk_orders is None:
        items = expand_to_items(usages)
        return apply_per_key(
            items,
            patient_hot_keys,
            lambda df: find_peaks(_running_counts(build_intervals(df))),
            item_count,
        )
    bulk_usages, regular_usages = bulk_orders.split(usages)
    items = expand_to_items(regular_usages).unionByName(
        _unpivot_items(bulk_usages, {_BULK_ORDER: "prescription_id"})
    )
    intervals = materialize(
        apply_per_key(items, patient_hot_keys, build_intervals, item_count)
    )
    return find_peaks(
        _counts_with_bulk_orders(intervals, bulk_orders, patient_hot_keys, window_days)
    )


def _filter_candidate_uses(
    usages: DataFrame, window_days: int, min_rows: int
) -> DataFrame:
    """Keep usages in any window whose medicine row counts ``n`` sum to at least ``min_rows``.

    This prunes the vast majority of usages, which cannot contribute to a reported count.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("day_no")
    lookback_window = patient_window.rangeBetween(1 - window_days, Window.currentRow)
    lookahead_window = patient_window.rangeBetween(Window.currentRow, window_days - 1)
    return (
        usages.withColumn("day_no", unix_date("day"))
        .withColumn("rows", F.sum("n").over(lookback_window))
        .withColumn("most_rows", F.max("rows").over(lookahead_window))
        .filter(col("most_rows") >= min_rows)
    )


def _unpivot_items(df: DataFrame, columns_by_kind: Mapping[int, str]) -> DataFrame:
    """Unpivot the given columns into ``(patient_id, day, kind, item)`` rows, one per kind."""
    items = (
        struct(lit(kind).alias("kind"), col(name).alias("item"))
        for kind, name in columns_by_kind.items()
    )
    return df.select("patient_id", "day", inline(array(*items)))


def _active_intervals(items: DataFrame, window_days: int) -> DataFrame:
    """Build ``[day, until)`` intervals that end when the item leaves the window or recurs."""
    item_window = Window.partitionBy("patient_id", "kind", "item").orderBy("day")
    end_date = least(lead("day").over(item_window), date_add("day", window_days))
    return items.distinct().withColumn("until", end_date)


def _running_counts(intervals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count distinct medicines and prescriptions in a patient's window at each interval boundary.

    A cumulative sum of start (+1) and end (-1) events gives exact distinct counts without
    collecting the contents of any window.
    """
    start_event = struct("day", lit(1).alias("change"))
    end_event = struct(col("until").alias("day"), lit(-1).alias("change"))
    is_medicine = col("kind") == _MEDICINE
    count_conditions = {
        "medicine_count": is_medicine,
        "prescription_count": ~is_medicine,
    }
    deltas = (
        F.sum(when(condition, col("change")).otherwise(0)).alias(name)
        for name, condition in count_conditions.items()
    )
    cumulative_window = Window.partitionBy("patient_id").orderBy("day")
    return (
        intervals.select(
            "patient_id", "kind", "item", inline(array(start_event, end_event))
        )
        .groupBy("patient_id", "day")
        .agg(*deltas, *extra_aggs)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_conditions}
        )
    )


def _counts_with_bulk_orders(
    intervals: DataFrame, bulk_orders: BulkOrders, hot_keys: HotKeys, window_days: int
) -> DataFrame:
    """Compute running counts that include the medicines of the bulk orders in each window.

    Bulk medicines are deduplicated once per combination of orders (``mix``). Overlap with the
    patient's regular prescriptions is subtracted to avoid double counting.
    """
    is_bulk_start = (col("kind") == _BULK_ORDER) & (col("change") > 0)
    started_orders = collect_set(when(is_bulk_start, col("item"))).alias("ordered")
    patient_window = Window.partitionBy("patient_id").orderBy(unix_date("day"))
    active_orders = collect_list("ordered").over(
        patient_window.rangeBetween(1 - window_days, 0)
    )
    daily_counts = apply_per_key(
        intervals,
        hot_keys,
        lambda df: _running_counts(df, started_orders).withColumn("mix", active_orders),
    )
    daily_counts = materialize(
        daily_counts.withColumn("mix", sort_array(array_distinct(flatten("mix"))))
    )

    orders = (
        daily_counts.select("mix")
        .distinct()
        .withColumn("prescription_id", explode("mix"))
    )
    bulk_medicines = many_to_many_join(
        materialize(orders), bulk_orders.medicines, ["prescription_id"]
    )
    bulk_medicines = materialize(
        bulk_medicines.select("mix", col("medicine_id").alias("item")).distinct()
    )

    # Intervals last at most one period, so any that covers a day starts in its period or the prior one.
    period = floor(unix_date("day") / window_days)
    medicine_intervals = intervals.filter(col("kind") == _MEDICINE).withColumn(
        "period", period
    )
    bulk_days = daily_counts.filter(size("mix") > 0).select("patient_id", "day", "mix")
    bulk_days = bulk_days.withColumn("period", explode(array(period - 1, period)))
    active_medicines = medicine_intervals.withColumnRenamed("day", "since").join(
        bulk_days, ["patient_id", "period"]
    )
    active_medicines = active_medicines.filter(
        (col("since") <= col("day")) & (col("day") < col("until"))
    )
    overlap_counts = count_by(
        lookup_join(active_medicines, bulk_medicines, ["mix", "item"], "semi"),
        ["patient_id", "day"],
    )

    bulk_counts = materialize(count_by(bulk_medicines, ["mix"], "united"))
    bulk_only_count = zeroifnull("united") - zeroifnull("n")
    return (
        lookup_join(daily_counts, bulk_counts, ["mix"], "left")
        .join(overlap_counts, ["patient_id", "day"], "left")
        .withColumn("medicine_count", col("medicine_count") + bulk_only_count)
    )
