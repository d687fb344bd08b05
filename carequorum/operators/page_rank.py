"""Weighted PageRank using iterative joins.

Iterations are batched into passes. Each pass is one query, so its iterations share one shuffle of
the edges, and its result is materialized to truncate the lineage. The next pass starts from the
optimal linear combination of the previous pass's iterates (reduced rank extrapolation), which
roughly halves the number of iterations.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
    zeroifnull,
)

from carequorum.operators.joins import lookup_join, salted_join
from carequorum.operators.skew import HotKeys, find_hot_keys
from carequorum.sources.storage import materialize, release

_STEPS_PER_PASS = 6
_MAX_PASSES = 100


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from materialized ``links`` ``(src, dst, weight)``.

    Scores sum to 1, and dangling nodes (no outgoing weight) distribute their score uniformly.
    Iteration stops when the L1 change in scores over one iteration is within ``tolerance``.

    A link endpoint that is not in ``nodes`` is an auxiliary vertex: it is not ranked and forwards
    its incoming score undamped. One such vertex with a + b links replaces the a * b links between
    two groups.
    """
    vertices = materialize(_build_vertices(nodes, links))
    edges = materialize(_build_edges(vertices, links, damping))
    hot = find_hot_keys(edges, ["src"])

    # Each node scores 1 plus its incoming contributions. Dangling nodes and teleportation add the
    # same amount to all nodes, so they only change the scale, which final normalization removes.
    scores = vertices.select(col("id").alias("src"), lit(1.0).alias("score_0"))
    last_score = col(f"score_{_STEPS_PER_PASS}")
    to_release = []
    for _ in range(_MAX_PASSES):
        for step in range(_STEPS_PER_PASS):
            scores = _propagate_scores(edges, scores, step, hot)
        scores = materialize(scores)
        release(*to_release)
        to_release = [scores]
        weights = _solve_extrapolation_weights(scores, tolerance)
        if weights is None:
            ranked = vertices.filter("is_ranked").join(scores, col("id") == col("src"))
            return ranked.select(
                "node",
                (last_score / ranked.agg(F.sum(last_score)).scalar()).alias("score"),
            )
        extrapolated = sum(
            col(f"score_{step}") * weight for step, weight in enumerate(weights, 1)
        )
        scores = scores.select("src", extrapolated.alias("score_0"))
    raise RuntimeError(
        f"PageRank did not converge in {_MAX_PASSES * _STEPS_PER_PASS} steps."
    )


def _build_vertices(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ranked and auxiliary vertices with a numeric ``id`` and total ``outgoing`` weight."""
    sources = links.select(
        col("src").alias("node"), "weight", lit(False).alias("is_ranked")
    )
    return (
        nodes.withColumn("is_ranked", lit(True))
        .unionByName(sources, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("is_ranked").alias("is_ranked"), F.sum("weight").alias("outgoing"))
        .withColumn("id", monotonically_increasing_id())
    )


def _build_edges(vertices: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    """Return edges weighted by their ``share`` of the source's score, plus a self-loop per vertex.

    Only self-loops have a ``base`` score. They retain vertices with no incoming links and carry
    previous scores through each iteration, which avoids a second join.
    """
    vertex_damping = when(col("is_ranked"), damping).otherwise(1.0)
    transitions = lookup_join(
        links.withColumnRenamed("src", "node"), vertices, ["node"]
    ).select(
        col("id").alias("src"),
        col("dst").alias("node"),
        (vertex_damping * col("weight") / col("outgoing")).alias("share"),
    )
    targets = vertices.select("node", col("id").alias("dst"))
    self_loops = vertices.select("id", "id", lit(0.0), col("is_ranked").cast("double"))
    return self_loops.toDF("src", "dst", "share", "base").unionByName(
        lookup_join(transitions, targets, ["node"]).drop("node"),
        allowMissingColumns=True,
    )


def _propagate_scores(
    edges: DataFrame, scores: DataFrame, step: int, hot: HotKeys
) -> DataFrame:
    """Run one iteration, adding ``score_<step + 1>`` after ``score_0`` to ``score_<step>``."""
    score_cols = [f"score_{i}" for i in range(step + 1)]
    is_self_loop = isnotnull("base")
    contribution = col("share") * col(score_cols[-1]) + zeroifnull("base")
    return (
        salted_join(edges, scores, ["src"], hot=hot, spread_by=["dst"])
        .groupBy(col("dst").alias("src"))
        .agg(
            *(F.max(when(is_self_loop, col(name))).alias(name) for name in score_cols),
            F.sum(contribution).alias(f"score_{step + 1}"),
        )
    )


def _solve_extrapolation_weights(
    scores: DataFrame, tolerance: float
) -> list[float] | None:
    """Return the iterate weights that minimize the residual, or ``None`` once converged."""
    iterates = [col(f"score_{step}") for step in range(_STEPS_PER_PASS + 1)]
    deltas = [current - previous for previous, current in zip(iterates, iterates[1:])]
    pairs = list(combinations_with_replacement(range(_STEPS_PER_PASS), 2))
    # Scaled by the scores, the residual shrinks on every iteration, so extrapolation cannot stall.
    scale = greatest(iterates[-1], lit(1.0))
    residual, *inner_products = scores.agg(
        try_divide(F.sum(F.abs(deltas[-1])), F.sum(F.abs(iterates[-1]))),
        *(F.sum(deltas[i] * deltas[j] / scale) for i, j in pairs),
    ).first()
    if (residual or 0.0) <= tolerance:
        return None

    gram = np.empty((_STEPS_PER_PASS, _STEPS_PER_PASS))
    for (i, j), product in zip(pairs, inner_products):
        gram[i, j] = gram[j, i] = product
    weights = np.linalg.solve(
        gram + 1e-12 * np.diag(gram.diagonal()), np.ones(_STEPS_PER_PASS)
    )
    return (weights / weights.sum()).tolist()
