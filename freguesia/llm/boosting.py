"""Gradient-boosted trees for yes-or-no questions (Friedman, 2001), and calibration of their margins.

Training works on a bounded sample. The fitted arrays are small and are applied inside tasks.
"""

from dataclasses import dataclass

import numpy as np

from freguesia.llm.arrays import sigmoid
from freguesia.llm.descent import minimise_with_adam

_N_BINS = 32
_LEAF_PENALTY = 2.0


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """The upper ends of the bins of one feature, filled up with infinity."""
    edges = np.unique(values)
    if len(edges) > _N_BINS:
        edges = np.unique(
            np.quantile(values, np.linspace(0, 1, _N_BINS), method="lower")
        )
    return np.pad(edges[:-1], (0, _N_BINS + 1 - len(edges)), constant_values=np.inf)


def _find_best_splits(
    cells: np.ndarray, slopes: np.ndarray, curvatures: np.ndarray, n_nodes: int
) -> np.ndarray:
    """For each node of a level, the feature and bin, as one number, whose split lowers the loss most."""
    n_features = cells.shape[1]

    def up_to_each_bin(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            cells.ravel(), np.repeat(values, n_features), n_nodes * n_features * _N_BINS
        )
        return sums.reshape(n_nodes, n_features, _N_BINS).cumsum(axis=2)

    slope = up_to_each_bin(slopes)
    curvature = up_to_each_bin(curvatures)
    left = slope**2 / (curvature + _LEAF_PENALTY)
    right = (slope[..., -1:] - slope) ** 2 / (
        curvature[..., -1:] - curvature + _LEAF_PENALTY
    )
    return (left + right).reshape(n_nodes, -1).argmax(axis=1)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, whose node ``n`` has the children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        shrinkage: float = 0.3,
    ) -> "BoostedTrees":
        edges = np.array([_bin_edges(column) for column in rows.T])
        bins = np.column_stack(
            [np.searchsorted(own, column) for own, column in zip(edges, rows.T)]
        )
        bins += _N_BINS * np.arange(rows.shape[1])
        shape = (n_trees, 1 << depth)
        model = cls(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))
        margins = np.zeros(len(rows))
        each_row = np.arange(len(rows))
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probabilities = sigmoid(margins)
            slopes = labels - probabilities
            curvatures = probabilities * (1 - probabilities)
            nodes = np.ones(len(rows), np.int64)
            for first in 1 << np.arange(depth):
                cells = bins + (nodes - first)[:, None] * edges.size
                splits = _find_best_splits(cells, slopes, curvatures, first)
                features[first : 2 * first], thresholds[first : 2 * first] = (
                    splits // _N_BINS,
                    edges.flat[splits],
                )
                nodes = 2 * nodes + (
                    rows[each_row, features[nodes]] > thresholds[nodes]
                )
            nodes -= len(leaves)
            curvature = np.bincount(nodes, curvatures, len(leaves)) + _LEAF_PENALTY
            leaves[:] = shrinkage * np.bincount(nodes, slopes, len(leaves)) / curvature
            margins += leaves[nodes]
        return model

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of a yes, before calibration."""
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(rows), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - n_leaves].sum(axis=1)


def calibrated_threshold(
    margins: np.ndarray, labels: np.ndarray, probability: float
) -> float:
    """The margin at which held-out rows are a yes with ``probability``, by Platt's sigmoid fit (1999).

    The fit is drawn towards leaving the margins as they are, which decides if there are few rows.
    """

    def gradient(line: np.ndarray) -> np.ndarray:
        log_slope, shift = line
        errors = sigmoid(np.exp(log_slope) * margins + shift) - labels
        return np.array([np.exp(log_slope) * errors @ margins, errors.sum()]) + 2 * line

    log_slope, shift = minimise_with_adam(
        gradient, np.zeros(2), n_steps=200, step_size=0.05
    )
    return float((np.log(probability / (1 - probability)) - shift) / np.exp(log_slope))
