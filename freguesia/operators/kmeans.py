"""Deterministic k-means, independent of row order and partitioning.

Spark ML initialises k-means from a sample, which varies with the partitioning. This module instead bins
the points on a fixed grid, takes the initial centres from the best of several runs on that bounded
histogram, and refines them with Lloyd iterations over all points.
"""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freguesia.operators.lookup import count_by

# Features are standardised, so the grid spans five standard deviations in each direction: 41 cells per axis.
_GRID_STEP, _GRID_REACH = 0.25, 20
_MAX_DIMENSIONS = 3
_STARTS, _SEED_PASSES = 12, 40
_CONVERGENCE_TOLERANCE = 0.005


def find_nearest_centre(
    feature_columns: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """Return the 1-based index of each point's nearest centre. Ties resolve to the lowest index."""
    distances = F.array(
        *(
            reduce(
                operator.add,
                (
                    F.pow(F.col(name) - float(value), 2)
                    for name, value in zip(feature_columns, centre)
                ),
            )
            for centre in centres
        )
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _init_centres(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-inertia centres from several weighted k-means++ runs on the grid cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
        while len(centres) < min(k, len(cells)):
            sampling_weights = weights * squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    cells[
                        rng.choice(
                            len(cells), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        for _ in range(_SEED_PASSES):
            labels = squared_distances(centres).argmin(axis=1)
            for i in np.unique(labels):
                centres[i] = np.average(
                    cells[labels == i], axis=0, weights=weights[labels == i]
                )
        return centres

    runs = (run_kmeans() for _ in range(_STARTS))
    return min(
        runs, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )


def fit_centres(
    points: DataFrame, feature_columns: Sequence[str], k: int
) -> list[list[float]]:
    """Fit up to ``k`` centres to points with standardised features. ``points`` is scanned several times.

    Iteration stops once every centre moves less than 0.005 standard deviations on each axis. The centres
    are sorted by their cluster's mean on the last feature.
    """
    if len(feature_columns) > _MAX_DIMENSIONS:
        raise ValueError(
            f"The seeding grid is bounded for at most {_MAX_DIMENSIONS} coordinates."
        )
    cell_indices = [
        F.least(
            F.greatest(F.round(F.col(name) / _GRID_STEP), F.lit(-_GRID_REACH)),
            F.lit(_GRID_REACH),
        )
        for name in feature_columns
    ]
    grid = np.array(sorted(count_by(points, *cell_indices).collect()), dtype=float)
    if not len(grid):
        return []
    means = _init_centres(grid[:, :-1] * _GRID_STEP, grid[:, -1], k)

    # Fixed-point sums (integer millionths) are exact, so the means do not depend on summation order.
    mean_exprs = [
        F.sum(F.floor(F.col(name) * 1e6)) / F.count("*") / 1e6
        for name in feature_columns
    ]
    while True:
        centres = means.copy()
        for cluster_id, *mean in (
            points.groupBy(find_nearest_centre(feature_columns, centres))
            .agg(*mean_exprs)
            .collect()
        ):
            means[cluster_id - 1] = mean
        if np.abs(means - centres).max() < _CONVERGENCE_TOLERANCE:
            return centres[means[:, -1].argsort(kind="stable")].tolist()
