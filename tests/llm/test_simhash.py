import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from carequorum.llm import jobs
from carequorum.llm.bit_slices import link_within_cells
from carequorum.llm.simhash import (
    TILE_SIZE,
    build_bucket_masks,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.brute_force import components
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import (
    create_df,
    properties,
    to_sorted_rows,
    count_shuffled_rows,
    read_table_rows,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_ids(fingerprints, radius=4):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return {
        member: min(group)
        for group in components(fingerprints, edges)
        for member in group
    }


def generate_similar_fingerprints(count, bits=64):
    """Generate fingerprints by flipping up to seven bits of a randomly chosen earlier one."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64 - bits, 64), rng.randrange(8))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8])
def test_bit_sliced_linking_matches_brute_force(radius):
    cell_sizes = np.array([1, 63, 64, 2, 200, 1, 65])
    fingerprints = generate_similar_fingerprints(cell_sizes.sum())
    expected = {}
    for cell in np.split(np.arange(len(fingerprints)), np.cumsum(cell_sizes)):
        expected |= reference_component_ids({n: fingerprints[n] for n in cell}, radius)
    roots = link_within_cells(np.array(fingerprints, np.uint64), cell_sizes, radius)
    assert dict(enumerate(roots)) == expected


@pytest.mark.parametrize("fingerprints, tables", [(0, 5), (10**9, 15), (10**11, 35)])
def test_bucket_masks_guarantee_collision_at_hamming_distance_four(
    fingerprints, tables
):
    masks = build_bucket_masks(fingerprints, 4, 4096)
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_oversized_buckets_preserve_components(spark, either_plan):
    fingerprints = generate_similar_fingerprints(120, bits=20) + [0] * 60
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = create_df(spark, "doc_id long, fingerprint long", enumerate(signed))
    with properties(spark, {TILE_SIZE.key: 3}):
        groups_df = group_fingerprints(df)
    expected = reference_component_ids(dict(enumerate(fingerprints)))
    assert 10 < len(set(expected.values())) < 100
    assert to_sorted_rows(groups_df.select("doc_id", "component_id")) == sorted(
        expected.items()
    )


def test_dense_cluster_has_linear_shuffle_and_includes_outliers(spark):
    cluster = list(range(1 << 14))
    # Each outlier is at Hamming distance 4 from one cluster member, so they share only one bucket.
    outliers = [
        member | 0b1111 << shift for member, shift in ((7, 20), (500, 30), (9000, 40))
    ]
    singleton = 0b100001111 << 50
    df = create_df(
        spark,
        "doc_id long, fingerprint long",
        enumerate([*cluster, *outliers, singleton]),
    )
    results = []

    def job():
        results.append(group_fingerprints(df))
        return results[0]

    with properties(spark, {TILE_SIZE.key: 64}):
        assert count_shuffled_rows(job) < 40 * len(cluster)
    assert to_sorted_rows(
        results[0].filter("component_id != 0").select("fingerprint")
    ) == [(singleton,)]


def test_groups_near_duplicates_and_edge_case_documents(spark):
    text = generate_text("original", 3000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (5, text),
        (3, text.upper().replace(" ", "\n ")),
        (4, text + " more"),
    ]
    component_ids = reference_component_ids(
        {n: reference_simhash(t) for n, t in rows if n is not None}
    )
    assert (
        component_ids[5],
        component_ids[4],
        component_ids[-1],
        component_ids[2**63 - 1],
    ) == (3, 3, -3, -8)
    actual = to_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    )
    assert len(actual) == len(rows)
    assert {
        (n, fingerprint % 2**64, component_id)
        for n, fingerprint, component_id in actual
    } == {(n, reference_simhash(t), component_ids.get(n)) for n, t in rows}


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_near_duplicates_job_matches_brute_force(spark, small_data):
    fingerprints = {
        row[0]: reference_simhash(row[1])
        for row in read_table_rows(small_data, "documents")
    }
    component_ids = reference_component_ids(fingerprints)
    expected = [
        (n, f"{fingerprint:016x}", component_ids[n])
        for n, fingerprint in fingerprints.items()
    ]
    assert to_sorted_rows(jobs.near_duplicates(spark, small_data)) == expected
