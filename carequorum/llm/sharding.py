"""Shard rows using consistent hashing with bounded loads.

Each shard owns many virtual nodes on a ring, and a key maps to the first node clockwise from its
hash. If that shard is full, the key overflows clockwise to the next shard with capacity (Mirrokni,
Thorup and Zadimoghaddam, "Consistent hashing with bounded loads", 2018). All keys in an arc share a
probe sequence, so overflow is planned from per-arc counts and the rows are shuffled only once.
"""

import math
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, lit, when, xxhash64

from carequorum.llm.allotment import (
    assign_quotas,
    count_group_sizes,
    long_array,
    build_quota_table,
    restore_input_columns,
)
from carequorum.sources.storage import write_table


@dataclass(frozen=True)
class Ring:
    """Hash ring of sorted 64-bit points and the shard that owns each. Arc i ends at point i."""

    points: tuple[int, ...]
    owners: tuple[int, ...]

    @classmethod
    def of(cls, num_shards: int, virtual_nodes: int) -> "Ring":
        """Build a ring. Shards are hashed independently, so adding one only splits arcs."""
        nodes = sorted(
            (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) - (1 << 63), shard)
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        return cls(*zip(*nodes))

    def arc_of(self, position: Column) -> Column:
        """Return the index of the arc containing ``position``, using binary search."""
        points = long_array(self.points)
        steps = [1 << bit for bit in reversed(range(len(self.points).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            return index + when(
                get(points, index + step - 1) < position, step
            ).otherwise(0)

        return aggregate(lit(steps), lit(0), advance) % len(self.points)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_col: str = "doc_id",
    row_id_col: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 512,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard size is capped at ``1 + slack`` times the mean row count, rounded up. With no slack, shard
    sizes differ by at most one row. Higher slack moves fewer keys off their primary shard.

    Every row is assigned exactly once: null is a valid key, and duplicate rows each get a slot.
    A hot key that exceeds one shard's capacity also overflows, with its rows split by
    ``row_id_col``. Existing ``shard`` and ``slot`` columns are overwritten; other columns pass
    through. Empty input gives empty output. The key and row id columns are scanned three times, so
    ``df`` should be materialized.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Shards and virtual nodes must be positive, and slack not negative."
        )
    ring = Ring.of(num_shards, virtual_nodes)
    arc = ring.arc_of(xxhash64(key_col))
    loads = count_group_sizes(df, arc, len(ring.points))
    quotas = _allocate_ring_quotas(
        ring, loads, _compute_shard_capacities(int(loads.sum()), num_shards, slack)
    )
    assigned = assign_quotas(
        df, arc, [row_id_col], build_quota_table(quotas, "shard", "first_slot")
    )
    return restore_input_columns(
        assigned, shard=col("shard").cast("int"), slot=col("first_slot") + col("place")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards``, partitioned by shard with each file sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(sorted_df, path, ["shard"])


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_ring_quotas(
    ring: Ring, loads: np.ndarray, capacities: list[int]
) -> list[tuple[int, ...]]:
    """Return ``(arc, row count, shard, first slot)`` quotas.

    Each shard is filled from its nearest arcs first to limit key movement.
    """
    shard_sizes = [0] * len(capacities)
    pending = {arc: load for arc, load in enumerate(loads.tolist()) if load}
    quotas = []
    distance = 0
    while pending:
        for arc, load in pending.items():
            shard = ring.owners[(arc + distance) % len(ring.owners)]
            if allocated := min(load, capacities[shard] - shard_sizes[shard]):
                quotas.append((arc, allocated, shard, shard_sizes[shard]))
                shard_sizes[shard] += allocated
                pending[arc] -= allocated
        pending = {arc: load for arc, load in pending.items() if load}
        distance += 1
    return quotas
