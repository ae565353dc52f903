"""Gradient-boosted trees for binary classification, stored as flat arrays for batch scoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble as flat node arrays. Leaves point to themselves for fixed-depth traversal."""

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per row, traversing all trees one level at a time."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. If `bins` is None, every possible split point is evaluated."""

    trees: int
    depth: int
    bins: int | None
    learning_rate: float = 0.2
    min_leaf_rows: int = 3
    l2: float = 1.0

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: Sequence[int] | None = None,
    ) -> Forest:
        """Fit the ensemble by minimising log loss with Newton steps.

        `constraints` sets a monotonic constraint per feature: 1 for non-decreasing, -1 for
        non-increasing and 0 for none. With no training rows, every predicted probability is 0.5.
        """
        grower = _TreeGrower(self, features, constraints or [0] * features.shape[1])
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins, roots = np.full(len(labels), prior), []
        for _ in range(self.trees):
            predicted = sigmoid(margins)
            roots.append(len(grower.nodes))
            margins += grower.add_tree(predicted - labels, predicted * (1 - predicted))
        columns = map(np.array, zip(*grower.nodes, strict=True))
        return Forest(prior, self.depth, np.array(roots), *columns)


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    right: int
    value: float


class _Split(NamedTuple):
    gain: float
    feature: int
    last_left_bin: int
    middle: float


_Range = tuple[float, float]


class _TreeGrower:
    """Grows trees on binned features using gradient histograms."""

    def __init__(
        self, settings: BoostingConfig, features: np.ndarray, constraints: Sequence[int]
    ) -> None:
        self.nodes: list[_Node] = []
        self._settings = settings
        self._directions = constraints
        self._cuts = [
            _compute_bin_thresholds(column, settings.bins) for column in features.T
        ]
        self._bins = list(map(np.searchsorted, self._cuts, features.T))
        self._gradients = self._curvatures = self._steps = np.zeros(len(features))

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Append one tree to `nodes` and return its output for each training row."""
        self._gradients, self._curvatures = gradients, hessians
        self._steps = np.zeros(len(gradients))
        self._grow(np.arange(len(gradients)), self._settings.depth, (-np.inf, np.inf))
        return self._steps

    def _grow(self, rows: np.ndarray, remaining_depth: int, bounds: _Range) -> int:
        node_id = len(self.nodes)
        step, gain = self._step(
            self._gradients[rows].sum(), self._curvatures[rows].sum(), bounds
        )
        self._steps[rows] = value = self._settings.learning_rate * float(step)
        self.nodes.append(_Node(0, 0.0, node_id, node_id, value))
        split = self._best_split(rows, bounds) if remaining_depth else None
        if split and split.gain > gain + 1e-9:
            # Enforce monotonic constraints by bounding each subtree's leaf values at the midpoint.
            lower = (bounds[0], split.middle)
            upper = (split.middle, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}
            left_bounds, right_bounds = child_bounds[self._directions[split.feature]]
            left_mask = self._bins[split.feature][rows] <= split.last_left_bin
            left = self._grow(rows[left_mask], remaining_depth - 1, left_bounds)
            right = self._grow(rows[~left_mask], remaining_depth - 1, right_bounds)
            threshold = self._cuts[split.feature][split.last_left_bin]
            self.nodes[node_id] = _Node(split.feature, threshold, left, right, 0.0)
        return node_id

    def _step(
        self, gradient_sum: np.ndarray, hessian_sum: np.ndarray, bounds: _Range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within `bounds` and the resulting loss reduction."""
        regularised_hessian = hessian_sum + self._settings.l2
        step = np.clip(-gradient_sum / regularised_hessian, *bounds)
        return step, -step * (gradient_sum + 0.5 * regularised_hessian * step)

    def _best_split(self, rows: np.ndarray, bounds: _Range) -> _Split | None:
        weights = None, self._gradients[rows], self._curvatures[rows]
        min_rows = self._settings.min_leaf_rows
        splits = []
        for feature, constraint in enumerate(self._directions):
            bins = self._bins[feature][rows]
            histograms = [np.bincount(bins, weight) for weight in weights]
            if len(nonempty_bins := np.flatnonzero(histograms[0])) < 2:
                continue
            counts, gradients, hessians = (
                np.cumsum(hist[nonempty_bins]) for hist in histograms
            )
            left, left_gain = self._step(gradients, hessians, bounds)
            right_sums = gradients[-1] - gradients, hessians[-1] - hessians
            right, right_gain = self._step(*right_sums, bounds)
            has_min_rows = (counts >= min_rows) & (counts <= len(rows) - min_rows)
            is_valid = has_min_rows & (constraint * (right - left) >= 0)
            gains = np.where(is_valid, left_gain + right_gain, -np.inf)[:-1]
            best = int(np.argmax(gains))
            split_bin = (nonempty_bins[best] + nonempty_bins[best + 1] - 1) // 2
            splits.append(
                _Split(gains[best], feature, split_bin, (left[best] + right[best]) / 2)
            )
        return max(splits, default=None)


def _compute_bin_thresholds(values: np.ndarray, max_bins: int | None) -> np.ndarray:
    """Return the midpoints between adjacent distinct values, limited to `max_bins` bins.

    When over the limit, half of the thresholds come from quantiles and half from the widest gaps.
    """
    distinct, counts = np.unique(values, return_counts=True)
    thresholds = (distinct[1:] + distinct[:-1]) / 2
    if max_bins is None or len(thresholds) < max_bins:
        return thresholds
    quantile_bins = np.cumsum(counts[:-1]) * (max_bins // 2) // len(values)
    by_frequency = np.flatnonzero(np.diff(quantile_bins, prepend=0))
    by_width = np.argsort(np.diff(distinct), kind="stable")[-(max_bins // 2) :]
    return thresholds[np.union1d(by_frequency, by_width)]
