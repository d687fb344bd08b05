import zlib

import numpy as np
import pyarrow as pa
import pytest

from carequorum.llm import jobs
from carequorum.llm.quality import (
    fit_linear_svm,
    fit_quality_model,
    log_count_ratios,
    ngram_features,
)
from carequorum.llm.training import labelled_sample
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_rows, read_table_rows


def create_labels_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id long, quality int", rows))


def generate_low_quality_text(seed):
    words = generate_text(seed, 60).split()
    return (" | ".join(words), "!! ".join(words).upper(), f"{words[1]} " * 60)[seed % 3]


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["a b", "b b a", "", "a", "A, b!"]
    per_text_features = [ngram_features(pa.array([text]))[0].as_py() for text in texts]
    assert ngram_features(pa.array(texts)).to_pylist() == per_text_features
    assert [len(ngrams) for ngrams in per_text_features[2:4]] == [0, 2]


def test_log_count_ratios_favour_class_containing_ngram():
    rows = [np.array(ngrams) for ngrams in ([0, 1], [0, 1], [0], [0, 2])]
    shared, positive_only, negative_only, unseen = log_count_ratios(
        rows, np.array([1.0, 1, 1, -1])
    )[:4]
    assert (shared, unseen) == pytest.approx(
        (0, 0)
    ) and positive_only > 0 > negative_only


def test_coordinate_descent_minimises_the_hinge_loss():
    rng = np.random.default_rng(0)
    indicators = rng.random((80, 6)) < 0.5
    labels = np.where(indicators[:, 0] ^ (rng.random(80) < 0.15), 1.0, -1.0)
    ratios = rng.normal(size=6) + 2
    features = indicators * ratios
    features /= np.sqrt(1 + np.square(features).sum(axis=1, keepdims=True))
    signed_features = labels[:, None] * np.column_stack([features, np.ones(80)])

    def loss(weights):
        return (
            weights @ weights / 2 + np.maximum(0, 1 - signed_features @ weights).sum()
        )

    reference_weights = np.zeros(7)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights
            - signed_features[signed_features @ reference_weights < 1].sum(axis=0)
        ) / step
    fitted_weights = np.append(
        *fit_linear_svm(
            [np.flatnonzero(row) for row in indicators], labels, ratios, 1.0
        )
    )
    assert loss(fitted_weights) == pytest.approx(loss(reference_weights), rel=0.05)


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    duplicates = [(n, generate_text("copied", 200)) for n in range(100, 130)]
    docs_df = create_documents_df(
        spark,
        [
            *((n, generate_text(n, 50)) for n in range(20)),
            *duplicates,
            *duplicates,
            (20, None),
        ],
    )
    edge_case_labels = [(0, 0), (1, None), (2, 7), (None, 1), (999, 1)]
    labels_df = create_labels_df(
        spark, [(n, 1) for n in (0, *range(3, 21), *range(100, 130))] + edge_case_labels
    )
    sample = to_sorted_rows(
        labelled_sample(docs_df, labels_df, "quality", 1000).select("label", "text")
    )
    expected_texts = [
        *(generate_text(n, 50) for n in (0, *range(3, 20))),
        generate_text("copied", 200),
        "",
    ]
    assert sample == sorted((1, text) for text in expected_texts)
    assert 0 < labelled_sample(docs_df, labels_df, "quality", 5).count() <= 5


def test_separates_low_quality_text_from_prose_with_unseen_words(spark):
    rows = [
        (n, generate_text(n, 60) if n % 4 else generate_low_quality_text(n))
        for n in range(300)
    ]
    docs_df = create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
    labels_df = create_labels_df(
        spark, [(n, int(n % 4 > 0 or n < 0)) for n in range(-8, 200)]
    )
    model = fit_quality_model(docs_df, labels_df)
    scores = to_sorted_rows(docs_df.select("doc_id", model.score("text")))
    assert len(scores) == 300 + len(EDGE_CASE_DOCUMENTS) and all(
        0 <= s <= 1 for _, s in scores
    )
    scores = dict(scores)
    assert all((scores[n] >= 0.5) == (n % 4 > 0) for n in range(200, 300))
    assert scores[-1] == scores[-2] and scores[-8] == scores[2**63 - 1]


@pytest.mark.parametrize("labels, low, high", [([], 0.5, 0.5), ([(1, 0)], 0, 0.1)])
def test_scores_are_similar_with_fewer_than_two_classes(spark, labels, low, high):
    docs_df = create_documents_df(spark, [(1, "Some text."), (2, None)])
    score = fit_quality_model(docs_df, create_labels_df(spark, labels)).score("text")
    assert all(low <= value <= high for (value,) in docs_df.select(score).collect())
    assert create_documents_df(spark, []).select(score).collect() == []


def test_job_meets_per_class_recall_on_held_out_documents(spark, medium_data):
    scores = {
        row.doc_id: row for row in jobs.quality_scores(spark, medium_data).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1) for n, row in scores.items()
    )
    labels = [
        row[:2]
        for row in read_table_rows(medium_data, "labels")
        if scores[row[0]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean([scores[n].predicted == label for n, y in labels if y == label])
            > 0.9
        )
