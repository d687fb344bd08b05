"""Text quality classifier: a support vector machine on naive Bayes features (NBSVM).

Each n-gram's indicator is scaled by its log-count ratio between the classes (Wang and Manning,
"Baselines and bigrams", 2012), and the hinge loss is minimised by dual coordinate descent (Hsieh
et al., 2008). Features are n-grams of both tokens and token shapes, so all-caps text, punctuation
runs and repeated words are detected even with out-of-vocabulary words.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size

from carequorum.llm.batches import Words, map_texts
from carequorum.llm.training import labelled_sample
from carequorum.sources.storage import materialize

_FEATURE_BITS = 20
_TOKEN_ORDERS, _SHAPE_ORDERS = 2, 4
# An odd multiplier with good bit mixing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_EPOCHS = 200
_GRADIENT_TOLERANCE = 0.05
# A text exactly on the margin boundary scores 0.95 or 0.05.
_SCORE_SLOPE = 3.0

_BLANK, _LETTER, _MARK = range(3)
_BYTE_KINDS = np.array(
    [
        _BLANK if b <= 32 else _LETTER if b > 127 or chr(b).isalnum() else _MARK
        for b in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class QualityModel:
    """Fitted model: a log-count ratio and weight per hashed n-gram, plus the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score text from 0 to 1, where 0.5 or higher indicates good quality.

        Null and empty texts are scored using only the intercept.
        """
        return map_texts(text, lambda: self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = ngram_features(texts)
        ngrams = features.values.to_numpy()
        doc_indices = features.value_parent_indices().to_numpy()
        ratios = self.ratios[ngrams]
        dot_products = np.bincount(
            doc_indices, ratios * self.weights[ngrams], len(texts)
        )
        margins = (
            dot_products / np.sqrt(1 + np.bincount(doc_indices, ratios**2, len(texts)))
            + self.bias
        )
        return pa.array(0.5 + 0.5 * np.tanh(0.5 * _SCORE_SLOPE * margins))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    max_rows: int = 20_000,
    max_ngrams: int = 25_000_000,
) -> QualityModel:
    """Train on the ``(doc_id, text)`` rows that have a matching row in ``labels``.

    Training runs on the driver, using a sample (see ``labelled_sample``) of at most ``max_rows``
    untruncated texts and ``max_ngrams`` n-gram indicators in total. With no examples, every text
    scores 0.5; with a single class, every text is assigned that class. Other columns are ignored.
    """
    sample = labelled_sample(docs, labels, label_col, max_rows)
    ngrams = map_texts("text", lambda: ngram_features, "array<int>")
    examples = materialize(sample.select("ticket", "label", ngrams.alias("ngrams")))

    sizes = (
        examples.select("ticket", size("ngrams").alias("size"))
        .toArrow()
        .sort_by("ticket")
    )
    over_limit_keys = sizes["ticket"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_ngrams
    ]
    if len(over_limit_keys):
        examples = examples.filter(col("ticket") < int(over_limit_keys[0]))
    table = examples.toArrow()
    order = np.argsort(table["ticket"].to_numpy())
    rows = [table["ngrams"][index].values.to_numpy() for index in order]
    targets = 2.0 * table["label"].to_numpy()[order] - 1
    ratios = log_count_ratios(rows, targets)
    weights, bias = fit_linear_svm(rows, targets, ratios, cost)
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias)


def ngram_features(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct hashed n-grams. Tokens are alphanumeric or punctuation runs."""
    words = Words.cut(texts, _find_token_boundaries)
    doc_indices = words.owners()
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    tokens = pc.ascii_ltrim_whitespace(encoded.dictionary)
    lowercased = (
        pc.utf8_lower(tokens).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
    )[codes]

    # Punctuation uses its token hash as its shape. A word's shape encodes its casing and whether
    # it repeats either of the previous two tokens.
    checks = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper, pc.utf8_is_alnum)
    casing = np.select(
        [check(tokens).to_numpy(zero_copy_only=False) for check in checks], [1, 2, 3, 4]
    )
    shapes = casing.astype(np.uint64)[codes]
    is_punctuation = shapes == 0
    for lag in (1, 2):
        is_repeat = (hashes[lag:] == hashes[:-lag]) & (
            doc_indices[lag:] == doc_indices[:-lag]
        )
        shapes[lag:][is_repeat] += np.uint64(8 * lag)
    shapes[is_punctuation] = hashes[is_punctuation]

    keys = np.concatenate(
        [
            *_ngram_keys(hashes, doc_indices, _TOKEN_ORDERS),
            *_ngram_keys(~shapes, doc_indices, _SHAPE_ORDERS),
        ]
    )
    keys.sort()
    keys = keys[np.diff(keys, prepend=-1) != 0]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    ngrams = keys & ((1 << _FEATURE_BITS) - 1)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ngrams.astype(np.int32))


def log_count_ratios(rows: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
    """Return the log ratio of each n-gram's frequency in positive versus negative rows.

    Smoothing is proportional to class size, so an unseen n-gram has a log ratio of 0.
    """
    if len(np.unique(targets)) < 2:
        return np.zeros(1 << _FEATURE_BITS)
    rates = {
        target: np.full(1 << _FEATURE_BITS, 2 / len(rows)) for target in (1.0, -1.0)
    }
    class_weights = {
        target: 1 / np.count_nonzero(targets == target) for target in rates
    }
    for ngrams, target in zip(rows, targets):
        rates[target][ngrams] += class_weights[target]
    return np.log(rates[1.0] / rates[-1.0])


def fit_linear_svm(
    rows: list[np.ndarray], targets: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept by dual coordinate descent on the L2-regularised hinge loss.

    Each row's feature vector holds its n-gram log-count ratios, scaled to a norm just under 1.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    duals = np.zeros(len(rows))
    sq_norms = np.array([np.square(ratios[ngrams]).sum() for ngrams in rows])
    scales = 1 / np.sqrt(1 + sq_norms)
    curvatures = 1 + sq_norms / (1 + sq_norms)
    rng = np.random.default_rng(0)
    active_indices = all_indices = np.arange(len(rows))
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(active_indices):
            ngrams = rows[i].astype(np.intp)
            vector = scales[i] * ratios[ngrams]
            gradient = targets[i] * (weights[ngrams] @ vector + bias) - 1
            if (
                step := min(max(duals[i] - gradient / curvatures[i], 0.0), cost)
                - duals[i]
            ):
                duals[i] += step
                weights[ngrams] += step * targets[i] * vector
                bias += step * targets[i]
                max_step = max(max_step, abs(step) * curvatures[i])
        converged = max_step < _GRADIENT_TOLERANCE
        if converged and active_indices is all_indices:
            return weights, float(bias)
        # Shrinking: most rows lie outside the margin, so skip them until the active set converges.
        active_indices = all_indices if converged else np.flatnonzero(duals)
    warnings.warn(
        f"The hinge loss did not converge in {_MAX_EPOCHS} passes.", stacklevel=2
    )
    return weights, float(bias)


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    kinds = _BYTE_KINDS[data]
    previous = np.roll(kinds, 1)
    return (kinds != previous) & (previous != _BLANK)


def _ngram_keys(
    symbols: np.ndarray, doc_indices: np.ndarray, max_order: int
) -> Iterator[np.ndarray]:
    """For each n-gram order, yield integer keys that pack the document index and n-gram hash."""
    hashes = symbols * _HASH_MULTIPLIER
    for order in range(1, max_order + 1):
        start_docs = doc_indices[: len(hashes)]
        keys = (start_docs << _FEATURE_BITS) | (
            hashes >> np.uint64(64 - _FEATURE_BITS)
        ).view(np.int64)
        yield keys[start_docs == doc_indices[order - 1 :]]
        if order < max_order:
            hashes = (
                (hashes[:-1] >> np.uint64(7)) + symbols[order:]
            ) * _HASH_MULTIPLIER
