"""Histograms of column values, as rows for downstream processing or as maps for export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    collect_list,
    count,
    isnotnull,
    lit,
    map_from_entries,
    map_values,
    pmod,
    struct,
    xxhash64,
)

from carequorum.operators.counting import count_by
from carequorum.operators.joins import lookup_join
from carequorum.operators.skew import find_hot_keys, apply_per_key
from carequorum.sources.storage import materialize


def _collect_map(key: str, value: str) -> Column:
    return map_from_entries(collect_list(struct(key, value)))


def group_histogram(
    df: DataFrame, keys: Sequence[str], col: str, as_map: bool = False
) -> DataFrame:
    """Count the occurrences of each non-null value of ``col`` per key.

    The result has one ``(keys, col, n)`` row per value or, with ``as_map``, one row per key with a
    ``histogram`` column that maps each distinct value to its count.
    """
    counts = count_by(df.filter(isnotnull(col)), [*keys, col])
    if as_map:
        return counts.groupBy(*keys).agg(_collect_map(col, "n").alias("histogram"))
    return counts


def histogram_maps(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Compute ``group_histogram`` as maps using a single shuffle.

    When values rarely repeat within a key, partial aggregation saves few rows and spreads each
    key's counts across partitions, requiring a second shuffle to collect them. Only hot keys still
    use that two-shuffle plan. Detecting them takes an extra scan of ``df``.
    """
    hot_keys = find_hot_keys(df, keys)
    return apply_per_key(
        df, hot_keys, lambda rows: group_histogram(rows, keys, col, as_map=True)
    )


def histogram_total(histogram: str) -> Column:
    """Sum the counts in a histogram map."""
    return aggregate(map_values(histogram), lit(0).cast("long"), lambda acc, n: acc + n)


def nested_histogram(
    df: DataFrame,
    outer_key: str,
    inner_key: str,
    col: str,
    members_per_record: int = 1000,
) -> DataFrame:
    """Build ``(outer_key, part, histograms)`` records mapping each inner key to its histogram.

    Large groups are split into parts of about ``members_per_record`` inner keys to bound record
    size. An inner key's histogram is never split. Rows with a null key are dropped.
    """
    non_null_df = df.dropna(subset=[outer_key, inner_key, col])
    histograms = materialize(histogram_maps(non_null_df, [outer_key, inner_key], col))
    num_parts = ceil(count("*") / members_per_record)
    return (
        lookup_join(
            histograms,
            histograms.groupBy(outer_key).agg(num_parts.alias("parts")),
            [outer_key],
        )
        .groupBy(outer_key, pmod(xxhash64(inner_key), "parts").alias("part"))
        .agg(_collect_map(inner_key, "histogram").alias("histograms"))
    )
