"""Connected components by iterative graph contraction.

Spark partitions the edges into blocks of bounded size and contracts each block to its local
components. Nodes shared across blocks connect these components, forming a smaller graph for the
next iteration. Each local component is labelled by its first node in a pseudo-random order, so each
iteration removes a constant fraction of the nodes even from long chains (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from carequorum.operators.joins import salted_join
from carequorum.operators.rows import union_all
from carequorum.operators.skew import find_hot_keys
from carequorum.settings import BLOCK_EDGES
from carequorum.sources.storage import materialize, release

# Pickle this module's functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def link_members(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    member_col: str,
    max_gap_days: int = 0,
) -> DataFrame:
    """Build ``(src, dst)`` edges connecting members of a key at most ``max_gap_days`` apart.

    Each row is linked only to its predecessor, which yields the same components as linking all
    pairs. Hot keys are salted and linked per bucket; one row per bucket and day links the buckets.
    """

    def link_consecutive(rows: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(date_col, member_col)
        is_within_gap = datediff(date_col, lag(date_col).over(window)) <= max_gap_days
        edges = rows.select(
            member_col, when(is_within_gap, lag(member_col).over(window))
        )
        return edges.toDF("src", "dst").where(col("src") != col("dst"))

    hot_keys = find_hot_keys(df, keys)
    edges = link_consecutive(df.where(~hot_keys.matches), *keys)
    if not hot_keys:
        return edges
    group_cols = list(dict.fromkeys([*keys, date_col, "_slice"]))
    salted = hot_keys.spread(df.where(hot_keys.matches), "_slice", by=[member_col])
    salted = salted.select(*group_cols, member_col).distinct()
    representatives = salted.groupBy(*group_cols).agg(
        F.min(member_col).alias(member_col)
    )
    return union_all(
        [
            edges,
            link_consecutive(salted, *keys, "_slice"),
            link_consecutive(representatives, *keys),
        ]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in the undirected edge list ``(src, dst)``.

    Node ids are numbers or strings. Each component is labelled by an arbitrary one of its nodes.
    """
    is_min_root = col("root") == col("component")
    levels = []
    edges = materialize(edges.dropna().distinct())
    while (num_blocks := 1 + edges.count() // BLOCK_EDGES.of(edges.sparkSession)) > 1:
        local_roots = _find_local_roots(edges, num_blocks, seed=len(levels))
        # A node occurs at most once per block, so this window stays small for high-degree nodes.
        min_root = F.min("root").over(Window.partitionBy("node"))
        levels.append(
            materialize(local_roots.withColumn("component", min_root).distinct())
        )
        release(edges)
        root_edges = (
            levels[-1]
            .where(~is_min_root)
            .select("root", "component")
            .toDF("src", "dst")
        )
        edges = materialize(root_edges.distinct())

    components = _find_local_roots(edges, 1, seed=len(levels)).toDF("node", "component")
    for roots in reversed(levels):
        level = roots.where(is_min_root).select("node", "component")
        joined = salted_join(
            level, components.toDF("component", "parent"), ["component"], "left"
        )
        components = joined.select(
            "node", coalesce("parent", "component").alias("component")
        )
    components = materialize(components)
    release(edges, *levels)
    return components


def _find_local_roots(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    node_type = edges.schema["src"].dataType.simpleString()
    endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("src", "dst")
    ]
    ranked = (
        edges.select(greatest(*endpoints).alias("src"), least(*endpoints).alias("dst"))
        .select("src.*", "dst.*")
        .toDF("src_rank", "src", "dst_rank", "dst")
    )
    if num_blocks > 1:
        # Range partitioning colocates a typical node's edges and splits a high-degree node's edges.
        ranked = ranked.repartitionByRange(num_blocks, "src_rank", "dst_rank")
    else:
        ranked = ranked.coalesce(1)
    return ranked.mapInPandas(
        _find_partition_roots, f"node {node_type}, root {node_type}"
    )


def _find_partition_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if block := list(batches):
        yield _find_block_roots(pd.concat(block))


def _find_block_roots(block: pd.DataFrame) -> pd.DataFrame:
    endpoints = np.concatenate([block["src"], block["dst"]])
    rank_order = np.argsort(np.concatenate([block["src_rank"], block["dst_rank"]]))
    node_indices = np.empty(len(endpoints), dtype=np.int64)
    node_indices[rank_order], nodes = pd.factorize(endpoints[rank_order])
    src, dst = np.split(node_indices, 2)

    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "root": nodes[root]})
