"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``ridge`` is the L2 penalty on leaf values; a split must reduce the loss by ``min_gain``."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 5
    ridge: float = 2.0
    min_gain: float = 0.5


@dataclass(frozen=True)
class TreeEnsemble:
    """Node arrays for all trees. A row goes ``left`` if its ``feature`` is at most the ``threshold``, else ``right``.

    Leaves point to themselves, so all rows traverse all trees in ``depth`` vectorised steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of ``features``."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            left_mask = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(left_mask, self.left[nodes], self.right[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit trees to boolean ``labels`` using Newton steps on the logistic loss.

    Each feature's constraint makes the probability non-decreasing (1), non-increasing (-1) or unconstrained (0) in it.
    With no training rows, the model always predicts 0.5.
    """
    bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    builder = _TreeBuilder(
        features, labels, np.asarray(monotonic_constraints), bias, params
    )
    roots = [builder.add_tree() for _ in range(params.trees)]
    return TreeEnsemble(
        bias,
        params.depth,
        np.array(roots),
        *map(np.array, zip(*builder.nodes, strict=True)),
    )


class _TreeBuilder:
    """Grows trees depth first on binned features, appending (feature, threshold, left, right, value) to ``nodes``."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        monotonic_constraints: np.ndarray,
        bias: float,
        how: BoostingParams,
    ):
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self._labels = labels
        self._directions = monotonic_constraints
        self._how = how
        self._cuts = [_cuts(column, how.bins) for column in features.T]
        self._bins = np.column_stack(
            [
                np.searchsorted(*pair)
                for pair in zip(self._cuts, features.T, strict=True)
            ]
        )
        self._margins = np.full(len(labels), bias)

    def add_tree(self) -> int:
        """Fit another tree to the current residuals and return its root index."""
        predicted = _sigmoid(self._margins)
        # Per-row statistics: negative gradient, Hessian, and 1 for the row count.
        stats = np.stack(
            [
                self._labels - predicted,
                predicted * (1 - predicted),
                np.ones(len(predicted)),
            ]
        )
        return self._grow(
            np.arange(len(predicted)), stats, self._how.depth, (-math.inf, math.inf)
        )

    def _grow(
        self,
        row_indices: np.ndarray,
        stats: np.ndarray,
        depth: int,
        bounds: tuple[float, float],
    ) -> int:
        node = len(self.nodes)
        value, gain = self._step(stats.sum(axis=1), bounds)
        self.nodes.append((0, 0.0, node, node, value * self._how.learning_rate))
        split = (
            self._best_split(row_indices, stats, bounds, gain + self._how.min_gain)
            if depth
            else None
        )
        if split is None:
            self._margins[row_indices] += value * self._how.learning_rate
            return node
        feature, split_bin, midpoint = split
        # For a constrained split, the midpoint is an upper bound on one subtree's leaves and a lower bound on the other's.
        lower_range = (bounds[0], midpoint)
        upper_range = (midpoint, bounds[1])
        bounds_by_direction = {
            1: (lower_range, upper_range),
            -1: (upper_range, lower_range),
            0: (bounds, bounds),
        }
        left_bounds, right_bounds = bounds_by_direction[self._directions[feature]]
        left_mask = self._bins[row_indices, feature] <= split_bin
        left = self._grow(
            row_indices[left_mask], stats[:, left_mask], depth - 1, left_bounds
        )
        right = self._grow(
            row_indices[~left_mask], stats[:, ~left_mask], depth - 1, right_bounds
        )
        self.nodes[node] = (feature, self._cuts[feature][split_bin], left, right, 0.0)
        return node

    def _best_split(
        self,
        row_indices: np.ndarray,
        stats: np.ndarray,
        bounds: tuple[float, float],
        gain_threshold: float,
    ) -> tuple[int, int, float] | None:
        """Return the best valid split as (feature, last left bin, midpoint of the child values), or None."""
        shape = len(self._cuts), self._how.bins
        bin_indices = (self._bins[row_indices] + np.arange(shape[0]) * shape[1]).ravel()
        histograms = np.stack(
            [
                np.bincount(bin_indices, np.repeat(stat, shape[0]), math.prod(shape))
                for stat in stats
            ]
        )
        left = histograms.reshape(len(stats), *shape).cumsum(axis=2)
        right = left[:, :, -1:] - left
        (left_values, left_gains), (right_values, right_gains) = self._step(
            left, bounds
        ), self._step(right, bounds)
        is_valid = np.minimum(left[2], right[2]) >= max(self._how.min_leaf_rows, 1)
        is_valid &= (right_values - left_values) * self._directions[:, None] >= 0
        gains = np.where(is_valid, left_gains + right_gains, -math.inf)
        best = np.unravel_index(gains.argmax(), shape)
        return (
            (*best, (left_values[best] + right_values[best]) / 2)
            if gains[best] > gain_threshold
            else None
        )

    def _step(
        self, stat_sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the optimal leaf value within ``bounds`` and its loss reduction from summed row statistics."""
        negative_gradient = stat_sums[0]
        hessian = stat_sums[1] + self._how.ridge
        value = np.clip(negative_gradient / hessian, *bounds)
        return value, negative_gradient * value - hessian * value**2 / 2


def _cuts(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Choose bin thresholds between adjacent values: at quantiles, and in the widest gaps to isolate outliers."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    widest_gap_indices = np.argsort(np.diff(distinct), kind="stable")[
        len(midpoints) - n_bins // 4 :
    ]
    quantile_ranks = np.linspace(
        0, len(values), n_bins - len(widest_gap_indices), endpoint=False
    )[1:]
    quantile_indices = np.minimum(
        np.searchsorted(np.cumsum(counts), quantile_ranks), len(midpoints) - 1
    )
    return midpoints[np.union1d(widest_gap_indices, quantile_indices)]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
