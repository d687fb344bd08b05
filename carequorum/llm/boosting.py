"""Gradient-boosted trees with isotonic calibration, for a dense feature matrix of bounded size."""

from dataclasses import dataclass

import numpy as np

_NUM_TREES = 60
_TREE_DEPTH = 3
_MAX_BINS = 64
_LEARNING_RATE = 0.2
_L2_PENALTY = 1.0
# Weight of the uncalibrated probability, which preserves ranking where the calibration is flat.
_RAW_SHARE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. The root is node 1; node n has children 2n and 2n + 1."""

    prior: float
    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Fit the trees by Newton boosting on the logistic loss, using histogram-based splits."""
        num_features = features.shape[1]
        bin_edges = np.stack([_compute_bin_edges(column) for column in features.T])
        bins = np.column_stack(list(map(np.searchsorted, bin_edges, features.T)))
        bin_ids = bins + _MAX_BINS * np.arange(num_features)
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        split_columns = np.zeros((_NUM_TREES, 1 << _TREE_DEPTH), np.int64)
        thresholds = np.zeros(split_columns.shape)
        leaves = np.zeros(split_columns.shape)
        margins = np.full(len(labels), prior)
        rows = np.arange(len(labels))
        for tree in range(_NUM_TREES):
            probabilities = sigmoid(margins)
            residuals = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            node = np.zeros(len(labels), np.int64)
            for num_nodes in (1 << level for level in range(_TREE_DEPTH)):
                column, split_bin = _find_best_splits(
                    bin_ids, node, num_nodes, residuals, hessians
                )
                split_columns[tree, num_nodes : 2 * num_nodes] = column
                thresholds[tree, num_nodes : 2 * num_nodes] = bin_edges[
                    column, split_bin
                ]
                node = 2 * node + (bins[rows, column[node]] > split_bin[node])
            resid_sum = np.bincount(node, residuals, 1 << _TREE_DEPTH)
            hess_sum = np.bincount(node, hessians, 1 << _TREE_DEPTH)
            leaves[tree] = _LEARNING_RATE * resid_sum / (hess_sum + _L2_PENALTY)
            margins += leaves[tree, node]
        return cls(prior, split_columns, thresholds, leaves)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row."""
        trees = np.arange(_NUM_TREES)
        node = np.ones((len(features), _NUM_TREES), np.int64)
        for _ in range(_TREE_DEPTH):
            values = np.take_along_axis(features, self.columns[trees, node], axis=1)
            node = 2 * node + (values > self.thresholds[trees, node])
        return self.prior + self.leaves[trees, node - (1 << _TREE_DEPTH)].sum(axis=1)


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear map from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit isotonic regression by pooling adjacent violators. Tied margins share one value."""
        points, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        blocks = []
        for last, (positives, total) in enumerate(
            zip(np.bincount(inverse, labels), counts)
        ):
            first = last
            while blocks and blocks[-1][2] * total >= positives * blocks[-1][3]:
                first, _, prev_positives, prev_total = blocks.pop()
                positives, total = positives + prev_positives, total + prev_total
            blocks.append((first, last, positives, total))
        knots = {
            points[i]: positives / total
            for *ends, positives, total in blocks
            for i in ends
        }
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        calibrated = np.interp(margins, self.margins, self.probabilities)
        return calibrated + _RAW_SHARE * (sigmoid(margins) - calibrated)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values; the last edge is infinite."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) >= _MAX_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _MAX_BINS - 1).astype(np.int64)
        ]
    return np.pad(midpoints, (0, _MAX_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bin_ids: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    num_features = bin_ids.shape[1]
    hist_idx = (bin_ids + node[:, None] * num_features * _MAX_BINS).ravel()
    resid_sum, hess_sum = (
        np.bincount(
            hist_idx,
            np.repeat(values, num_features),
            num_nodes * num_features * _MAX_BINS,
        )
        .reshape(num_nodes, num_features, _MAX_BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gains = resid_sum**2 / (hess_sum + _L2_PENALTY)
    gains += (resid_sum[..., -1:] - resid_sum) ** 2 / (
        hess_sum[..., -1:] - hess_sum + _L2_PENALTY
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _MAX_BINS)
