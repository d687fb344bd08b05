import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from carequorum.llm import batches, pii
from carequorum.llm.batches import (
    WordCache,
    Words,
    before_blanks,
    slice_by_size,
    map_texts,
)
from carequorum.llm.quality import ngram_features
from carequorum.llm.toxicity_features import weighted_terms
from tests.support import create_df, to_sorted_rows


@settings(max_examples=200)
@given(st.lists(st.text("ab \n\xa0\u3000é漢"), min_size=1))
def test_word_splitting_is_lossless(texts):
    words = Words.cut(pa.array(["before", *texts])[1:], before_blanks)
    values = words.values.to_pylist()
    assert [
        "".join(values[a:b]) for a, b in zip(words.bounds, words.bounds[1:])
    ] == texts
    assert all(
        not values[i][-1].isspace()
        for i in range(len(values))
        if i + 1 not in words.bounds
    )


def test_slice_by_size_covers_all_items_without_splitting_large_ones():
    sizes = np.array([1, 1, 50, 0, 4, 4, 4])
    assert [sizes[part].tolist() for part in slice_by_size(sizes, 10)] == [
        [1, 1],
        [50, 0, 4],
        [4, 4],
    ]


def sorted_terms(texts):
    terms = weighted_terms(texts)
    ordered = [
        sorted(entries, key=lambda entry: entry["term"])
        for entries in terms.to_pylist()
    ]
    return pa.array(ordered, terms.type)


@pytest.mark.parametrize(
    "compute", [pii._find_spans_batch, pii._mask_batch, ngram_features, sorted_terms]
)
def test_sliced_batch_matches_per_text_results(compute):
    # The email addresses are synthetic.
    texts = ["é" * n + f" to {n}@example.org" * (n % 3) for n in range(20)]
    expected = [compute(pa.array([text]))[0].as_py() for text in texts]
    for start in range(len(texts)):
        assert compute(pa.array(texts)[start:]).to_pylist() == expected[start:]


def test_word_cache_stays_correct_after_eviction(monkeypatch):
    monkeypatch.setattr(batches, "_REMEMBERED_WORDS", 4)
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, pa.int64())
    for step in range(5):
        words = ["a", "a", *("b" * n for n in range(3 * step + 2, 3 * step + 5))]
        assert cache(pa.array(words, pa.large_string())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses.count("a") == 1


def test_invalid_utf8_and_null_are_read_as_text(spark):
    # The first row is deliberately invalid UTF-8.
    text = col("bytes").cast("string")
    decoded = map_texts(
        text, lambda: lambda texts: pa.array(texts.to_pylist()), "string"
    )
    df = create_df(spark, "bytes binary", [(b"a\xffb",), (None,)])
    assert to_sorted_rows(df.select(decoded)) == [("",), ("a\ufffdb",)]
