"""Gradient-boosted trees for a bounded dataset of small integer features, with inference cheap enough for any task.

The trees are oblivious: all nodes at a level share one split, so a few comparisons give the bits of a row's leaf index.
"""

from typing import NamedTuple

import numpy as np

NUM_BINS = 64
_SHRINKAGE, _RIDGE = 0.3, 1.0


class Forest(NamedTuple):
    """An ensemble of oblivious trees. Level l of tree t tests whether feature ``features[t, l]`` exceeds ``cuts[t, l]``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        bit_weights = 1 << np.arange(self.features.shape[1])
        total = np.zeros(len(samples))
        for features, thresholds, leaf_values in zip(*self):
            total += leaf_values[(samples[:, features] > thresholds) @ bit_weights]
        return total


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 6
) -> Forest:
    """Fit an ensemble by Newton boosting on the logistic loss. Feature values must be in ``range(NUM_BINS)``."""
    margins, fitted_trees = np.zeros(len(samples)), []
    for _ in range(trees):
        p = sigmoid(margins)
        gradient, hessian = labels - p, p * (1 - p)
        leaf_idx, splits = np.zeros(len(samples), np.intp), []
        for level in range(depth):
            gains = [
                _compute_split_gains(
                    leaf_idx * NUM_BINS + column, gradient, hessian, 1 << level
                )
                for column in samples.T
            ]
            feature, threshold = divmod(int(np.argmax(gains)), NUM_BINS)
            leaf_idx += (samples[:, feature] > threshold) << level
            splits.append((feature, threshold))
        leaf_values = np.bincount(leaf_idx, gradient, 1 << depth) / (
            np.bincount(leaf_idx, hessian, 1 << depth) + _RIDGE
        )
        margins += _SHRINKAGE * leaf_values[leaf_idx]
        fitted_trees.append((*zip(*splits), _SHRINKAGE * leaf_values))
    return Forest(*map(np.array, zip(*fitted_trees)))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling and return the slope and intercept that map held-out margins to log-odds."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coef = np.zeros(2)
    for _ in range(25):
        p = sigmoid(design @ coef)
        coef += np.linalg.solve(
            design.T * (p * (1 - p)) @ design + 1e-6 * np.eye(2),
            design.T @ (targets - p),
        )
    return coef


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _compute_split_gains(
    bin_idx: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, num_leaves: int
) -> np.ndarray:
    """Return the gain (loss reduction) from splitting every leaf at each threshold of one feature."""
    histograms = (
        np.bincount(bin_idx, values, num_leaves * NUM_BINS)
        for values in (gradient, hessian)
    )
    g, h = (
        histogram.reshape(num_leaves, NUM_BINS).cumsum(axis=1)
        for histogram in histograms
    )
    return (
        g**2 / (h + _RIDGE) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + _RIDGE)
    ).sum(axis=0)
