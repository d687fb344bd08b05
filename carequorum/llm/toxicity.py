"""A toxicity classifier: calibrated gradient-boosted trees over dense text features.

Spark learns a lexicon from the labelled sample and extracts the features. To avoid target leakage,
the trees are trained on features from out-of-fold lexicons and calibrated on out-of-fold margins,
so the training inputs of both stages resemble their inputs at inference time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    inline_outer,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
)

from carequorum.llm.batches import map_texts, slice_text_batch
from carequorum.llm.boosting import BoostedTrees, Calibration
from carequorum.llm.toxicity_features import Lexicon, dense_features, weighted_terms
from carequorum.llm.training import labelled_sample

_NUM_FOLDS = 5
_CONFIDENCE_Z = 2.0
_MIN_EVIDENCE = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, boosted tree ensemble and probability calibration."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return each text's toxicity probability. Null and empty texts count as having no words."""
        return map_texts(text, lambda: self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _build_feature_matrix(
            texts, self.lexicon, np.zeros(len(texts), np.int64)
        )
        return pa.array(self.calibration(self.trees.margins(features)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 20_000,
    lexicon_size: int = 50_000,
) -> ToxicityModel:
    """Train a model on the ``(doc_id, text)`` documents that have a row in ``labels``.

    The sample (see ``labelled_sample``) has at most ``max_rows`` untruncated texts, and the lexicon
    is limited to the ``lexicon_size`` highest-scoring terms. With no toxic examples, the model
    scores every text as non-toxic. Other columns are ignored.
    """
    sample = labelled_sample(docs, labels, label, max_rows)
    sample = sample.withColumn("fold", pmod("ticket", lit(_NUM_FOLDS)))
    lexicon = _learn_lexicon(sample, lexicon_size)
    features, targets, folds = _collect_training_data(sample, lexicon)

    margins = np.zeros(len(targets))
    for fold in np.unique(folds):
        trees = BoostedTrees.fit(features[folds != fold], targets[folds != fold])
        margins[folds == fold] = trees.margins(features[folds == fold])
    calibration = (
        Calibration.fit(margins, targets) if len(targets) else Calibration([0.0], [0.0])
    )
    final_lexicon = Lexicon(lexicon.terms, lexicon.evidence[:, _NUM_FOLDS:])
    return ToxicityModel(
        final_lexicon, BoostedTrees.fit(features, targets), calibration
    )


def _build_feature_matrix(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray
) -> np.ndarray:
    return np.column_stack(list(dense_features(texts, lexicon, folds).values()))


def _learn_lexicon(sample: DataFrame, max_terms: int) -> Lexicon:
    """Fit a lexicon whose evidence column f holds out fold f; the last column uses all folds."""
    base_rate = min(sample.agg(avg("label")).first()[0] or 0.0, 0.99)
    counts = []
    for held_out_fold in range(_NUM_FOLDS + 1):
        train_weight = when(col("fold") != held_out_fold, col("weight")).otherwise(0.0)
        counts.append((F.sum(train_weight * col("label")), F.sum(train_weight)))
    terms = map_texts(
        "text", lambda: weighted_terms, "array<struct<term: string, weight: double>>"
    )
    top_terms = (
        sample.select("fold", "label", inline_outer(terms))
        .groupBy("term")
        .agg(
            array(*(_evidence_score(*pair, base_rate) for pair in counts)).alias(
                "evidence"
            )
        )
        .filter(array_max("evidence") > 0)
        .orderBy(array_max("evidence").desc(), "term")
        .limit(max_terms)
        .toArrow()
        .drop_null()
    )
    evidence = (
        top_terms["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)
    )
    return Lexicon(top_terms["term"].combine_chunks(), evidence)


def _evidence_score(toxic: Column, total: Column, base_rate: float) -> Column:
    """Return the Wilson lower bound of a term's toxic rate, rescaled from [base_rate, 1] to [0, 1].

    Scores below ``_MIN_EVIDENCE`` are set to 0.
    """
    z = _CONFIDENCE_Z
    half_width = z * sqrt(try_divide(toxic * (total - toxic), total) + z**2 / 4)
    lift = ((toxic + z**2 / 2 - half_width) / (total + z**2) - base_rate) / (
        1 - base_rate
    )
    return when(lift >= _MIN_EVIDENCE, lift).otherwise(0.0)


def _collect_training_data(
    sample: DataFrame, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice] for row_slice in slice_text_batch(batch["text"])
            ):
                features = _build_feature_matrix(
                    rows["text"], lexicon, rows["fold"].to_numpy()
                )
                column = pa.array(features.tolist(), pa.list_(pa.float64()))
                yield rows.select(["ticket", "label", "fold"]).append_column(
                    "features", column
                )

    schema = "ticket long, label int, fold long, features array<double>"
    table = sample.mapInArrow(extract_features, schema).toArrow().sort_by("ticket")
    empty_matrix = _build_feature_matrix(
        pa.array([], pa.string()), lexicon, np.zeros(0, np.int64)
    )
    features = np.vstack([empty_matrix, *table["features"].to_numpy()])
    return (
        features,
        table["label"].to_numpy().astype(np.float64),
        table["fold"].to_numpy(),
    )
