import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, md5, substring

from carequorum.operators.itemsets import frequent_itemsets, frequent_pairs
from carequorum.operators.near_texts import find_similar_pairs
from tests.brute_force import edit_distance
from tests.support import create_df, to_sorted_rows, count_shuffled_rows

LETTERS = "abé\U0001f912"


def mutate_text(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randrange(2) :]
    return text


def test_similar_pairs_match_brute_force(spark, either_plan):
    rng = random.Random(0)
    base_texts = [
        "".join(rng.choices(LETTERS, k=length)) for length in [*range(1, 20), 33, 47]
    ]
    rows = {
        (len(base) // 4, mutate_text(rng, base))
        for base in base_texts
        for _ in range(25)
    }
    sorted_rows = sorted(rows, key=lambda row: (len(row[1]), row[1]))
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in combinations(sorted_rows, 2)
        if block == other_block and (distance := edit_distance(a, b)) <= 2
    ]
    assert len(expected) > 1000
    actual_df = find_similar_pairs(
        create_df(spark, "block int, text string", sorted_rows), "block"
    )
    assert to_sorted_rows(actual_df) == sorted(expected)


def test_distinguishes_texts_with_long_common_prefix(spark):
    text = concat(
        lit("unidentified patient number "), substring(md5(F.hex("id")), 1, 14)
    )
    texts_df = spark.range(1000).select(lit(0).alias("block"), text.alias("text"))
    original = texts_df.first().text
    typo_df = create_df(
        spark, "block int, text string", [(0, f"{original[:-3]}x{original[-3:]}")]
    )
    assert to_sorted_rows(find_similar_pairs(texts_df.union(typo_df), "block")) == [
        (0, original, typo_df.first().text, 1)
    ]


def test_large_block_with_common_prefix_has_linear_shuffle(spark):
    rng = random.Random(0)
    suffixes = {f"{rng.getrandbits(28):07x}" for _ in range(20_000)}
    texts_df = create_df(
        spark, "block int, text string", [(0, "x" * 57 + suffix) for suffix in suffixes]
    )
    results = []

    def job():
        results.append(find_similar_pairs(texts_df, "block"))
        return results[0]

    assert count_shuffled_rows(job) < 200 * len(suffixes)
    # Texts within edit distance 2 can be made equal by deleting at most two characters from each.
    deletion_index = defaultdict(set)
    for suffix in suffixes:
        for subsequence in combinations(suffix, 5):
            deletion_index[subsequence].add(suffix)
    candidates = {
        pair
        for group in deletion_index.values()
        for pair in combinations(sorted(group), 2)
    }
    expected = sorted(pair for pair in candidates if edit_distance(*pair) <= 2)
    assert [(a[57:], b[57:]) for _, a, b, _ in to_sorted_rows(results[0])] == expected


@pytest.fixture
def baskets():
    rng = random.Random(0)
    sizes = [1, 2, 2, 3, 4, 5] * 6 + [9, 11, 12]
    return [sorted(rng.sample(range(-2, 10), size)) for size in sizes] + [
        [1, 2, 3, 4]
    ] * 3


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_df(spark, "basket long, item long", rows)


def test_frequent_itemsets_match_brute_force(spark, either_plan, baskets):
    counts = Counter(
        subset
        for items in baskets
        for size in range(2, 13)
        for subset in combinations(items, size)
    )
    expected = sorted((list(subset), n) for subset, n in counts.items() if n >= 5)
    assert max(len(subset) for subset, _ in expected) >= 4
    assert (
        to_sorted_rows(frequent_itemsets(create_basket_items_df(spark, baskets), 5))
        == expected
    )


@pytest.mark.parametrize("threshold", [1, 3])
def test_frequent_pairs_match_brute_force(spark, either_plan, baskets, threshold):
    baskets += [list(range(20, 60)), list(range(30, 70)), [31, 32, 33]]
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= threshold
    ]
    assert to_sorted_rows(
        frequent_pairs(create_basket_items_df(spark, baskets), threshold)
    ) == sorted(expected)
