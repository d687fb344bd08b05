"""K-means clustering of doctors by case mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    signum,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from carequorum.operators.counting import count_by
from carequorum.operators.histograms import group_histogram
from carequorum.operators.joins import lookup_join
from carequorum.plans.epidemics.votes import filter_attributed_diagnoses
from carequorum.sources.storage import materialize

NUM_CLUSTERS = 8

# Diagnoses are free text, so their cardinality is unbounded. Signed feature hashing keeps the
# model size fixed and approximately preserves the distances between profiles.
_NUM_HASH_FEATURES = 512
_ENTRIES_PER_TASK = 500_000


def doctor_case_mix_clusters(
    diagnoses: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return each doctor's k-means cluster and exact Euclidean ``distance`` to its centroid.

    Doctors are compared by profile: the fraction of their rows that has each diagnosis.
    """
    counts = materialize(
        group_histogram(
            filter_attributed_diagnoses(diagnoses), ["doctor_id"], "diagnosis"
        )
    )
    assignments = _assign_clusters(counts, num_clusters, seed)
    shares = lookup_join(counts, assignments, ["doctor_id"]).withColumn(
        "share", col("n") / col("diagnosis_count")
    )

    # Both broadcast tables below have only one row per cluster.
    centroids = materialize(
        shares.groupBy("cluster_id", "diagnosis")
        .agg(_deterministic_sum(col("share")).alias("total"))
        .join(broadcast(count_by(assignments, ["cluster_id"], "members")), "cluster_id")
        .select(
            "cluster_id", "diagnosis", (col("total") / col("members")).alias("mean")
        )
    )
    mean, share = col("mean"), col("share")
    squared_norms = centroids.groupBy("cluster_id").agg(
        _deterministic_sum(mean**2).alias("norm")
    )

    # Diagnoses a doctor never made contribute their squared means, which sum to the remainder
    # of the centroid's squared norm.
    squared_distance = col("deviation") + (col("norm") - col("covered"))
    return (
        lookup_join(shares, centroids, ["cluster_id", "diagnosis"])
        .groupBy(*assignments.columns)
        .agg(
            _deterministic_sum((share - mean) ** 2).alias("deviation"),
            _deterministic_sum(mean**2).alias("covered"),
        )
        .join(broadcast(squared_norms), "cluster_id")
        .select(*assignments.columns, sqrt(squared_distance).alias("distance"))
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals so the result does not depend on row order."""
    return F.sum(value.cast("decimal(28, 24)")).cast("double")


def _assign_clusters(counts: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Fit k-means and return materialized ``(doctor_id, diagnosis_count, cluster_id)`` rows."""
    diagnosis_hash = xxhash64("diagnosis")
    hashed_counts = (
        counts.groupBy(
            "doctor_id",
            pmod(diagnosis_hash, lit(_NUM_HASH_FEATURES)).cast("int").alias("slot"),
        )
        .agg(
            F.sum(signum(diagnosis_hash) * col("n")).alias("signed"),
            F.sum("n").alias("n"),
        )
        .groupBy("doctor_id")
        .agg(
            F.sum("n").alias("diagnosis_count"),
            sort_array(collect_list(struct("slot", "signed"))).alias("slots"),
        )
    )
    num_entries = counts.count()
    if num_entries == 0:
        return hashed_counts.drop("slots").withColumn("cluster_id", lit(0))

    profile = transform(
        _to_dense_array(col("slots")), lambda x: x / col("diagnosis_count")
    )
    # Initial centroids are sampled by row position, so partition and sort deterministically.
    profiles = (
        hashed_counts.repartition(1 + num_entries // _ENTRIES_PER_TASK, "doctor_id")
        .sortWithinPartitions("doctor_id")
        .select(
            "doctor_id", "diagnosis_count", array_to_vector(profile).alias("features")
        )
    )
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters, seed=seed, initSteps=4, solver="row", predictionCol="cluster_id"
    )
    return materialize(k_means.fit(profiles).transform(profiles).drop("features"))


def _to_dense_array(entries: Column) -> Column:
    """Convert sorted sparse ``(slot, signed)`` entries to a zero-filled dense array."""

    def pad_with_zeros(entry: Column, previous_slot: Column) -> Column:
        gap = coalesce(entry.slot, lit(_NUM_HASH_FEATURES)) - previous_slot - 1
        return array_append(array_repeat(lit(0.0), gap), entry.signed)

    segments = zip_with(entries, array_prepend(entries.slot, -1), pad_with_zeros)
    return F.slice(flatten(segments), 1, _NUM_HASH_FEATURES)
