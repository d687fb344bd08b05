"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so exact duplicates add no further cost. The 64 bits are split
into more blocks than the Hamming radius, so any two fingerprints within the radius match on whole
blocks and share a bucket (Manku, Jain and Das Sarma, 2007). Comparisons within a bucket are
bit-sliced and emit spanning trees instead of all matching pairs.

A large cluster of near-duplicates skews its buckets. Skewed buckets are salted into tiles, and
matching within each tile already connects most of the cluster. Only fingerprints outside the
largest component are then compared across tiles, which preserves connectivity without an all-pairs
comparison of the cluster.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from carequorum.llm.batches import slice_by_size, map_texts
from carequorum.llm.bit_slices import link_within_cells
from carequorum.operators.components import connected_components
from carequorum.operators.counting import count_by
from carequorum.operators.joins import lookup_join
from carequorum.settings import Setting
from carequorum.sources.storage import materialize

SHINGLE_WORDS = 4
RADIUS = 4

# Fingerprints per tile when splitting a skewed bucket. A task compares at most two tiles at a time.
TILE_SIZE = Setting("spark.carequorum.simhashTileSize", 8192)

_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_MAX_HASH_TABLES = 256


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle
    counts. Text with fewer than ``shingle_words`` words forms a single shingle. Null, empty or
    blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            (_compute_simhash(text, shingle_words) for text in encoded), pa.int64()
        )

    return map_texts(text, lambda: fingerprint_batch, "long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return one ``(doc_id, fingerprint, component_id)`` row per input row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and ``component_id``
    is the smallest ``doc_id`` in the connected component. Texts without words form one group. Rows
    with a null id are grouped but never supply the ``component_id``. Columns other than ``doc_id``
    and ``text`` are ignored.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints), radius)


def group_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add ``component_id`` to a materialized ``(doc_id, fingerprint)`` DataFrame."""
    if not 0 <= radius < 64:
        raise ValueError("The radius must lie between 0 and 63.")
    grouped = fingerprints.groupBy("fingerprint")
    distinct_fingerprints = materialize(
        grouped.agg(F.min("doc_id").alias("first"), count("*").alias("rows"))
    )
    components = _find_components(distinct_fingerprints, radius)
    # Keep only fingerprints with exact or near duplicates; every other document is its own group.
    members = materialize(
        lookup_join(distinct_fingerprints, components, ["fingerprint"], "left")
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = materialize(
        members.groupBy("component").agg(F.min("first").alias("component_id"))
    )
    component_lookup = lookup_join(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(
        fingerprints, materialize(component_lookup), ["fingerprint"], "left"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def build_bucket_masks(
    num_fingerprints: int, radius: int, bucket_size: int
) -> list[int]:
    """Return signed bit masks such that fingerprints within the radius match under at least one.

    Larger inputs use wider masks, and therefore more masks, to keep buckets near ``bucket_size``.
    """

    def should_stop_splitting(num_blocks: int) -> bool:
        fits_bucket = (
            num_fingerprints >> (64 * (num_blocks - radius) // num_blocks)
            <= bucket_size
        )
        return (
            fits_bucket
            or num_blocks == 64
            or math.comb(num_blocks + 1, radius) > _MAX_HASH_TABLES
        )

    num_blocks = next(filter(should_stop_splitting, range(radius + 1, 65)))
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_components(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return ``(fingerprint, component)`` for fingerprints with a neighbour within the radius."""
    tile_size = TILE_SIZE.of(distinct_fingerprints.sparkSession)
    masks = build_bucket_masks(distinct_fingerprints.count(), radius, tile_size // 2)
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = distinct_fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    skewed_buckets = materialize(
        entries.groupBy("bucket")
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .filter(col("tiles") > 2)
    )

    # A cell is the unit of comparison: one tile of a skewed bucket, or a whole unskewed bucket.
    tiled = lookup_join(entries, skewed_buckets, ["bucket"], "left")
    cells = tiled.withColumn("cell", xxhash64("bucket", _assign_tile("tiles")))
    components = connected_components(_build_edges(cells, radius, tile_size)).toDF(
        "fingerprint", "component"
    )
    if skewed_buckets.isEmpty():
        return components

    members = materialize(
        lookup_join(
            tiled.filter(col("tiles").isNotNull()), components, ["fingerprint"], "left"
        ).select(
            "bucket",
            "fingerprint",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    cross_tile_edges = _build_edges(
        _build_non_core_cells(members, tile_size), radius, tile_size
    )
    return connected_components(cross_tile_edges.union(components)).toDF(
        "fingerprint", "component"
    )


def _assign_tile(num_tiles_col: str) -> Column:
    # Hash in the bucket so each is split differently and its edges connect other buckets' tiles.
    return pmod(xxhash64("fingerprint", "bucket"), col(num_tiles_col))


def _build_non_core_cells(members: DataFrame, tile_size: int) -> DataFrame:
    """Build cells that compare non-core fingerprints with all members of their bucket.

    A bucket's core is its largest component.
    """
    layouts = materialize(
        count_by(members, ["bucket", "component"])
        .groupBy("bucket")
        .agg(
            max_by("component", "n").alias("core"),
            ceil(F.max("n") / tile_size).alias("core_tiles"),
            ceil((F.sum("n") - F.max("n")) / tile_size).alias("stray_tiles"),
        )
        .filter(col("stray_tiles") > 0)
    )
    # Non-core tiles are numbered from 0 upwards, and core tiles from -1 downwards.
    is_non_core = col("component") != col("core")
    tile = when(is_non_core, _assign_tile("stray_tiles")).otherwise(
        -1 - _assign_tile("core_tiles")
    )
    first_tile = when(is_non_core, -col("core_tiles")).otherwise(0)
    other_tiles = array_remove(sequence(first_tile, col("stray_tiles") - 1), tile)
    return (
        lookup_join(members, layouts, ["bucket"])
        .withColumn("other", explode(other_tiles))
        .withColumn(
            "cell", xxhash64("bucket", least(tile, "other"), greatest(tile, "other"))
        )
    )


def _build_edges(entries: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return the ``(src, dst)`` edges of a spanning forest of the matches in each ``cell``."""
    cells = (
        entries.groupBy("cell")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )

    def build_spanning_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for row_slice in slice_by_size(sizes, 16 * tile_size):
                members = batch["members"][row_slice].flatten().to_numpy()
                roots = members[
                    link_within_cells(members.view(np.uint64), sizes[row_slice], radius)
                ]
                is_non_root = roots != members
                yield pa.record_batch(
                    {"src": members[is_non_root], "dst": roots[is_non_root]}
                )

    return cells.mapInArrow(build_spanning_trees, "src long, dst long")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)
