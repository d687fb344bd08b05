import math

import numpy as np
import pytest

from carequorum.llm import jobs
from carequorum.llm.multi_index import CODE_TYPE, Coder, MultiIndex
from carequorum.llm.neighbours import build_index
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, to_sorted_rows, read_table_rows


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>", rows)
    )


def brute_force_knn(embeddings, query_ids, k=5):
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    neighbour_scores = {}
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        top_k = [
            n for n in np.argsort(-scores, kind="stable")[: k + 1] if n != query_id
        ][:k]
        neighbour_scores.update({(query_id, n): scores[n] for n in top_k})
    return neighbour_scores


@pytest.mark.parametrize("margin", [0, 1, 4, 7, 30])
def test_probing_finds_all_codes_within_hamming_radius(margin):
    codes = np.random.default_rng(0).integers(0, 64, (800, 5)).astype(CODE_TYPE)
    index = MultiIndex(codes, 6)
    for code in codes[:30] ^ 9:
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        expected = np.flatnonzero(distances <= np.sort(distances)[2] + margin)
        assert sorted(index.search(code, 3, margin)) == expected.tolist()


def test_learned_rotation_fits_better_than_random_rotation():
    rng = np.random.default_rng(1)
    true_rotation, random_rotation = (
        np.linalg.qr(rng.standard_normal((8, 8))).Q for _ in range(2)
    )
    vertices = rng.choice([-1.0, 1.0], (2000, 8)) @ true_rotation
    learned_rotation = Coder.fit(vertices, 2, 4).projection
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(8))
    assert (
        np.abs(vertices @ learned_rotation).mean()
        > np.abs(vertices @ random_rotation).mean() + 0.03
    )


def test_recall_across_blocks_with_duplicates_and_dense_cluster(spark):
    rng = np.random.default_rng(0)
    embeddings = rng.standard_normal((6000, 48)) + 0.5
    embeddings[::3] = embeddings[0] + 0.05 * embeddings[::3]
    embeddings[1::6] = embeddings[1]
    vectors_df = create_vectors_df(spark, enumerate(embeddings.tolist()))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    index = build_index(vectors_df, sample_rows=1000)
    neighbours_df = spark.createDataFrame(
        index.search(queries_df, 5, block_rows=2500).toArrow()
    )

    expected = brute_force_knn(embeddings, range(0, 6000, 50))
    scores = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in to_sorted_rows(neighbours_df)
    }
    hits = scores.keys() & expected.keys()
    assert len(scores) == len(expected) and len(hits) >= 0.95 * len(expected)
    assert all(
        scores[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )
    assert index.recall(queries_df, neighbours_df, 5) == pytest.approx(
        len(hits) / len(expected)
    )


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    valid = [[1.0, 0.0], [2.0**1000, 0.0], [2.0**-1000, 0.0], [-3.0, 4.0]]
    rows = [
        *enumerate(valid),
        *enumerate(invalid, 10),
        (None, [1.0, 0.0]),
        (3, [3.0, 4.0]),
    ]
    vectors_df = create_vectors_df(spark, [*rows, rows[0]])
    neighbours_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (1, 2)"), 5, block_rows=2
    )
    assert to_sorted_rows(neighbours_df) == [
        *[(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, -0.6)],
        *[(3, 1, 0, -0.6), (3, 2, 1, -0.6), (3, 3, 2, -0.6)],
    ]


def test_empty_index_returns_no_neighbours(spark):
    empty_df = create_vectors_df(spark, [])
    assert build_index(empty_df).search(empty_df, 5).collect() == []


def test_job_meets_recall_target(spark, medium_data):
    embeddings = np.array(
        [row[1] for row in read_table_rows(medium_data, "embeddings")]
    )
    expected = brute_force_knn(embeddings, range(0, len(embeddings), 50))
    actual = {
        (row[0], row[2])
        for row in to_sorted_rows(jobs.nearest_neighbours(spark, medium_data))
    }
    assert len(actual) == len(expected) and len(actual & expected.keys()) >= 0.9 * len(
        expected
    )
