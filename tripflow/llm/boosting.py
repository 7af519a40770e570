"""Gradient-boosted oblivious trees for binary classification, vectorized with NumPy.

All nodes at one level of an oblivious tree share the same split, so the split outcomes form the
bits of the leaf index, and scoring a tree takes a few array comparisons for any number of samples.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 16
_SMOOTHING = 2.0
# Samples whose absolute residual is within this threshold are excluded from the split search.
_CONVERGENCE_THRESHOLD = 0.003


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble: a split feature and threshold per level, and a log-odds value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        trees: int = 100,
        depth: int = 6,
        learning_rate: float = 0.4,
        seed: int = 0,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss. ``feature_matrix`` has one row per feature.

        At each level, the candidate splits are the quantiles of a random third of the features.
        """
        quantiles = np.linspace(0, 1, _BINS + 1)[:-2]
        bin_edges = [
            np.unique(np.quantile(values, quantiles, method="lower"))
            for values in feature_matrix
        ]
        binned = [
            np.searchsorted(*pair).astype(np.uint8)
            for pair in zip(bin_edges, feature_matrix)
        ]
        rng = np.random.default_rng(seed)
        logits = np.zeros(len(labels))
        model = cls(
            np.zeros((trees, depth), np.int64),
            np.zeros((trees, depth), feature_matrix.dtype),
            np.zeros((trees, 2**depth)),
        )
        for tree in range(trees):
            probabilities = 1 / (1 + np.exp(-logits))
            derivatives = (labels - probabilities, probabilities * (1 - probabilities))
            leaf_ids = np.zeros(len(labels), np.int64)
            active = np.flatnonzero(np.abs(derivatives[0]) > _CONVERGENCE_THRESHOLD)
            active_derivatives = [derivative[active] for derivative in derivatives]
            for level in range(depth):
                candidates = rng.permutation(len(feature_matrix))[
                    : max(2, len(feature_matrix) // 3)
                ]
                leaf_offsets = leaf_ids[active] * _BINS
                _, split_bin, feature = max(
                    (
                        *_best_split(
                            leaf_offsets + binned[f].take(active),
                            2**level,
                            active_derivatives,
                        ),
                        f,
                    )
                    for f in candidates
                )
                split_bin = min(split_bin, len(bin_edges[feature]) - 1)
                model.features[tree, level] = feature
                model.thresholds[tree, level] = bin_edges[feature][split_bin]
                leaf_ids = 2 * leaf_ids + (binned[feature] > split_bin)
            gradient, hessian = (
                np.bincount(leaf_ids, derivative, 2**depth)
                for derivative in derivatives
            )
            model.leaves[tree] = learning_rate * gradient / (hessian + _SMOOTHING)
            logits += model.leaves[tree][leaf_ids]
        return model

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for each sample."""
        logits = np.zeros(feature_matrix.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf_ids = np.zeros(len(logits), np.uint16)
            for feature, threshold in zip(features, thresholds):
                leaf_ids = 2 * leaf_ids + (feature_matrix[feature] > threshold)
            logits += leaf_values.take(leaf_ids)
        return logits


def _best_split(
    bin_ids: np.ndarray, num_leaves: int, derivatives: list[np.ndarray]
) -> tuple[float, int]:
    """Return the best split's gain, summed over all leaves, and the last bin on its left side."""
    histograms = (
        np.bincount(bin_ids, d, num_leaves * _BINS).reshape(num_leaves, _BINS)
        for d in derivatives
    )
    gradient, hessian = (np.cumsum(histogram, axis=1) for histogram in histograms)
    left_gain = gradient**2 / (hessian + _SMOOTHING)
    right_gain = (gradient[:, -1:] - gradient) ** 2 / (
        hessian[:, -1:] - hessian + _SMOOTHING
    )
    gains = (left_gain + right_gain).sum(axis=0)
    return float(gains.max()), int(gains.argmax())
