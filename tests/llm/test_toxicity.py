"""Tests for toxicity scoring. All abusive text is synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carequorum.llm import jobs
from carequorum.llm.boosting import BoostedTrees, Calibration
from carequorum.llm.toxicity import fit_toxicity_model
from carequorum.llm.toxicity_features import (
    Lexicon,
    TokenizedBatch,
    dense_features,
    weighted_terms,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_rows, read_table_rows

SLURS = ("zorkface", "blarghead", "snivelwit")


def create_labels_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id long, toxic int", rows))


def extract_features(*texts):
    lexicon = Lexicon(pa.array(["zorkface"]), np.array([[0.9]]))
    return dense_features(pa.array(texts), lexicon, np.zeros(len(texts), np.int64))


def test_normalizes_obfuscated_words_and_preserves_numbers():
    batch = TokenizedBatch(
        pa.array(["1D!0T, i.d.i.o.t (idiooot) *idiot*! 1337 well-known"])
    )
    assert batch.plain.to_pylist() == ["idiot"] * 4 + ["1337", "well-known"]


def test_features_are_computed_independently_per_text():
    texts = ["a zorkface", "you a b c", "", "You ZORKFACE!!", "you a b z0rkface"]
    batch_features = extract_features(*texts)
    for name, values in batch_features.items():
        assert values.tolist() == [extract_features(text)[name][0] for text in texts]
    assert batch_features["second_person_proximity"] == pytest.approx(
        [0, 0, 0, 0.9, 0.3]
    )
    assert batch_features["capital_rate"].tolist() == [0, 0, 0, 0.5, 0]
    assert batch_features["punctuation_rate"].tolist() == [0, 0, 0, 1, 0]
    assert batch_features["disguised_hit_rate"].tolist() == [0, 0, 0, 0, 0.25]


def test_term_weight_is_capped_length_normalized_frequency():
    texts = pa.array(["zork Zorkface", "", "zork " * 9, "zork" + " a" * 799])
    short, empty, repetitive, long = (
        {entry["term"]: entry["weight"] for entry in terms}
        for terms in weighted_terms(texts).to_pylist()
    )
    assert short == {"zork": 1, "zorkface": 1, "zork…": 2, "zorkf…": 1, "zorkfac…": 1}
    assert (empty, repetitive["zork"], long["zork"]) == ({}, 3, 0.25)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = BoostedTrees.fit(features[:2000], labels[:2000].astype(float))
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.97


def test_calibration_matches_isotonic_min_max_formula():
    rng = np.random.default_rng(0)
    margins = rng.integers(0, 15, 200)
    labels = (rng.random(200) < margins / 15).astype(float)

    def mean_label(low, high):
        return labels[(margins >= low) & (margins <= high)].mean()

    expected = [
        max(min(mean_label(a, b) for b in range(m, 15)) for a in range(m + 1))
        for m in range(15)
    ]
    assert Calibration.fit(margins, labels)(np.arange(15)) == pytest.approx(
        expected, abs=1e-3
    )


def test_learned_lexicon_is_robust_to_duplicate_documents(spark):
    def make_text(n):
        toxic_terms = "" if n % 5 else f"{SLURS[n % 3]} {SLURS[n % 2]}"
        return f"{generate_text(n, 40, 900)} {toxic_terms} {generate_text(-n, 40, 900)}"

    duplicates = [(n, make_text(0)) for n in range(1000, 2000, 5)]
    docs_df = create_documents_df(
        spark,
        [(n, make_text(n)) for n in range(500)] + duplicates + EDGE_CASE_DOCUMENTS,
    )
    labeled_ids = [*range(-4, 400), *range(1000, 2000, 5)]
    model = fit_toxicity_model(
        docs_df, create_labels_df(spark, [(n, int(n % 5 == 0)) for n in labeled_ids])
    )
    obfuscated_df = create_documents_df(
        spark, [(500, f"{generate_text(1, 80, 900)} Z0RKF@CE, snivelwiiit!")]
    )
    scores = to_sorted_rows(
        docs_df.union(obfuscated_df).select("doc_id", model.score("text"))
    )
    assert len(scores) == 701 + len(EDGE_CASE_DOCUMENTS) and all(
        0 <= s <= 1 for _, s in scores
    )
    scores = dict(scores)
    assert all((scores[n] >= 0.5) == (n % 5 == 0) for n in range(400, 501))
    assert scores[-1] == scores[-2] and all(
        scores[n] < 0.5 for n, _ in EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "Some text."), (2, None)]], ids=["empty", "harmless"]
)
def test_predicts_non_toxic_without_positive_labels(spark, rows):
    docs_df = create_documents_df(spark, rows)
    score = fit_toxicity_model(
        docs_df, create_labels_df(spark, [(1, 0), (2, None)])
    ).score("text")
    assert [value < 0.5 for (value,) in docs_df.select(score).collect()] == [
        True
    ] * len(rows)


def test_toxicity_job_is_accurate_on_holdout_without_label_leakage(
    spark, medium_data, tmp_path
):
    scores = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, medium_data).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scores.items()
    )
    labels = [(n, toxic) for n, _, toxic in read_table_rows(medium_data, "labels")]
    assert (
        np.mean([scores[n].predicted == y for n, y in labels if scores[n].held_out])
        > 0.9
    )

    flipped_labels = [
        {"doc_id": n, "quality": 0, "toxic": y ^ scores[n].held_out} for n, y in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    assert sorted(jobs.toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        scores.values()
    )
