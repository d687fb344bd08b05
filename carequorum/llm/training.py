"""Bounded-size sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    explode_outer,
    greatest,
    lit,
    sequence,
    size,
    split,
    xxhash64,
)

from carequorum.llm.batches import sanitize_text
from carequorum.sources.storage import materialize

_NUM_MINHASHES = 4
_MINHASH_SHINGLE_SIZE = 3
_OVERSAMPLE_ROWS = 1000


def in_fold(doc_id: Column | str, num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return coalesce(crc32(doc_id.cast("string")) % num_folds == fold, lit(False))


def presample_by_hash(
    df: DataFrame, key: str, total_rows: int, sample_size: int
) -> DataFrame:
    """Prefilter to the rows with the smallest ``ticket``, oversampling relative to ``sample_size``.

    ``ticket`` is a hash of the key. Without this filter, every task would send its local top rows
    to the single task that applies the global limit.
    """
    fraction = min(1.0, (2 * sample_size + _OVERSAMPLE_ROWS) / max(total_rows, 1))
    hashed = df.withColumn("ticket", xxhash64(col(key).cast("long")))
    return hashed.filter(col("ticket") <= int(fraction * 2**64) - 2**63 - 1)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows ``(ticket, label, text)``; ``ticket`` is a unique id hash.

    The ids with the smallest hashes are selected. Labels other than 0 and 1 are ignored, and
    conflicting labels or texts for an id resolve to the maximum. Exact and near duplicates are
    reduced to one example, so a heavily duplicated text cannot inflate the evidence for its words.
    """
    valid_labels = labels.select("doc_id", label).dropna().filter(col(label).isin(0, 1))
    sampled_labels = (
        presample_by_hash(valid_labels, "doc_id", valid_labels.count(), max_rows)
        .groupBy("doc_id", "ticket")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy("ticket")
        .limit(max_rows)
    )
    sample = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("ticket", "label")
        .agg(F.max(sanitize_text("text")).alias("text"))
    )
    return sample.join(broadcast(_deduplicate_by_minhash(sample)), "ticket", "semi")


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Return each ``ticket`` that shares no MinHash value with a smaller one of the same label."""
    starts = sequence(
        lit(1), greatest(size("words") - _MINHASH_SHINGLE_SIZE + 1, lit(1))
    )
    shingle_hash = xxhash64(F.slice("words", col("start"), _MINHASH_SHINGLE_SIZE))
    minhashes = [
        F.min(xxhash64("shingle", lit(seed))) for seed in range(_NUM_MINHASHES)
    ]
    return materialize(
        sample.select("ticket", "label", split("text", " ").alias("words"))
        .withColumn("start", explode_outer(starts))
        .withColumn("shingle", shingle_hash)
        .groupBy("ticket", "label")
        .agg(array(*minhashes).alias("minima"))
        .withColumn("minimum", explode("minima"))
        .groupBy("label", "minimum")
        .agg(F.min("ticket").alias("ticket"))
        .groupBy("ticket")
        .count()
        .filter(col("count") == _NUM_MINHASHES)
        .select("ticket")
    )
