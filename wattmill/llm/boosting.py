"""Gradient-boosted trees for binary classification, with monotonic constraints.

Trees are grown on histograms with Newton steps on the logistic loss. A split on a constrained
feature must order its child values in the required direction, and their midpoint bounds all
descendant values, so the whole model is monotonic in that feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size, tree growth and regularization."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 5
    l2_penalty: float = 2.0
    min_gain: float = 2.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays. A leaf is its own left and right child."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, vectorized over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit a forest with per-feature monotonic constraints: 1 increasing, -1 decreasing, 0 none.

    With no training rows, every predicted probability is 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, constraints, settings)
    margins = np.full(len(labels), bias)
    roots = []
    for _ in range(settings.trees):
        probabilities = _sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += builder.add_tree(
            labels - probabilities, probabilities * (1 - probabilities)
        )
    return Forest(
        bias, settings.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values, at even quantiles and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    quantiles = np.quantile(
        values, np.linspace(0, 1, bins - bins // 4, endpoint=False)[1:]
    )
    quantile_indices = np.searchsorted(midpoints, quantiles).clip(
        max=len(midpoints) - 1
    )
    widest_gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: bins // 4]
    return midpoints[np.union1d(quantile_indices, widest_gap_indices)]


class _TreeBuilder:
    """Grows trees on binned features, appending their nodes to one list."""

    def __init__(
        self,
        features: np.ndarray,
        constraints: Sequence[int],
        settings: BoostingSettings,
    ):
        self._settings = settings
        self._directions = np.array(constraints)
        self._cuts = [
            _compute_bin_edges(column, settings.bins) for column in features.T
        ]
        self._bins = np.array([*map(np.searchsorted, self._cuts, features.T)])
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Grow one tree and return each row's leaf value."""
        leaf_values = np.zeros(len(residuals))

        def build_node(rows: np.ndarray, depth: int, low: float, high: float) -> int:
            node_id = len(self.nodes)
            node_stats = (residuals[rows], hessians[rows])
            value = self._newton_step(
                node_stats[0].sum(), node_stats[1].sum(), low, high
            )
            leaf_values[rows] = value = value * self._settings.learning_rate
            self.nodes.append((0, 0.0, node_id, node_id, value))
            if depth and (split := self._best_split(rows, *node_stats, low, high)):
                feature, last_bin, midpoint = split
                lower = (low, midpoint)
                upper = (midpoint, high)
                inherited = (low, high)
                bounds = {
                    1: (lower, upper),
                    -1: (upper, lower),
                    0: (inherited, inherited),
                }
                left_bounds, right_bounds = bounds[self._directions[feature]]
                left_mask = self._bins[feature, rows] <= last_bin
                left = build_node(rows[left_mask], depth - 1, *left_bounds)
                right = build_node(rows[~left_mask], depth - 1, *right_bounds)
                self.nodes[node_id] = (
                    feature,
                    self._cuts[feature][last_bin],
                    left,
                    right,
                    value,
                )
            return node_id

        build_node(np.arange(len(residuals)), self._settings.depth, -np.inf, np.inf)
        return leaf_values

    def _newton_step(
        self, residual: np.ndarray, hessian: np.ndarray, low: float, high: float
    ) -> np.ndarray:
        return np.clip(residual / (hessian + self._settings.l2_penalty), low, high)

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and child-value midpoint, or None."""
        settings = self._settings
        binned = self._bins[:, rows]
        histograms = [
            [np.bincount(bins, weights, settings.bins) for bins in binned]
            for weights in (residuals, hessians, None)
        ]
        left = np.cumsum(histograms, axis=2)
        total = left[:, :, -1:]
        residual, hessian, count = np.stack(
            np.broadcast_arrays(left, total - left, total), axis=1
        )
        value = self._newton_step(residual, hessian, low, high)
        score = 2 * residual * value - (hessian + settings.l2_penalty) * value**2

        is_valid = np.minimum(count[0], count[1]) >= max(settings.min_leaf_rows, 1)
        is_valid &= self._directions[:, None] * (value[1] - value[0]) >= 0
        gains = np.where(is_valid, score[0] + score[1] - score[2], -np.inf)
        feature, last_bin = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, last_bin] <= settings.min_gain:
            return None
        return int(feature), int(last_bin), float(value[:2, feature, last_bin].mean())
