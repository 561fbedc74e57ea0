"""Gradient-boosted decision trees for binary classification, with logistic loss and Newton steps.

The trees are oblivious: all nodes at a level use the same split, so scoring needs no branching.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from citelake.llm.training import sigmoid

_NUM_BINS = 16
_FEATURE_FRACTION = 0.4
_L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious trees, each stored as its (feature, threshold) splits and leaf values."""

    trees: list[tuple[list[tuple[int, float]], np.ndarray]]

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each sample (column) in ``features``."""
        total = np.zeros(features.shape[1])
        for splits, leaf_values in self.trees:
            leaf = np.zeros(features.shape[1], np.int16)
            for feature, threshold in splits:
                leaf += leaf + (features[feature] > threshold)
            total += leaf_values[leaf]
        return total


def fit_trees(
    features: np.ndarray,
    targets: np.ndarray,
    n_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees on quantile-binned histograms, subsampling features and low-gradient rows for each tree."""
    rng = np.random.default_rng(0)
    edges = [
        np.unique(
            np.quantile(
                values, np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1), method="lower"
            )
        )
        for values in features
    ]
    binned = np.array(
        [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(edges, features)
        ],
        np.uint8,
    )
    ensemble, logits = [], np.zeros(len(targets))
    for _ in range(n_trees):
        probs = sigmoid(logits)
        sampling_probs = np.clip(4 * np.abs(targets - probs), 0.05, 1)
        rows = np.flatnonzero(rng.random(len(targets)) < sampling_probs)
        grad_hess = [
            (values / sampling_probs)[rows]
            for values in (targets - probs, probs * (1 - probs))
        ]
        feature_ids = rng.permutation(len(features))[
            : int(_FEATURE_FRACTION * len(features)) + 1
        ]
        bins, leaf, splits = (
            binned[feature_ids][:, rows],
            np.zeros(len(rows), np.intp),
            [],
        )
        for level in range(depth):
            gains = np.array(
                [
                    _split_gains(leaf * _NUM_BINS + bin_ids, grad_hess, 1 << level)
                    for bin_ids in bins
                ]
            )
            best, split_bin = divmod(int(gains.argmax()), _NUM_BINS)
            best_edges = edges[feature_ids[best]]
            splits.append(
                (
                    int(feature_ids[best]),
                    (
                        float(best_edges[split_bin])
                        if split_bin < len(best_edges)
                        else np.inf
                    ),
                )
            )
            leaf += leaf + (bins[best] > split_bin)
        grad, hess = (np.bincount(leaf, weights, 1 << depth) for weights in grad_hess)
        ensemble.append((splits, learning_rate * grad / (hess + _L2_REGULARIZATION)))
        logits += BoostedTrees(ensemble[-1:]).logits(features)
    return BoostedTrees(ensemble)


def _split_gains(
    leaf_bins: np.ndarray, grad_hess: list[np.ndarray], n_leaves: int
) -> np.ndarray:
    """Return the gain from splitting after each bin, summed over all leaves."""
    grad, hess = (
        np.bincount(leaf_bins, weights, n_leaves * _NUM_BINS)
        .reshape(n_leaves, -1)
        .cumsum(1)
        for weights in grad_hess
    )
    right_gain = (grad[:, -1:] - grad) ** 2 / (hess[:, -1:] - hess + _L2_REGULARIZATION)
    return (grad**2 / (hess + _L2_REGULARIZATION) + right_gain).sum(axis=0)
