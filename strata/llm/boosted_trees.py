"""Gradient-boosted trees for two classes, in plain arrays.

All trees have one depth, so the children of node ``i`` are ``2 * i + 1`` and
``2 * i + 2`` and no links are stored.  A node that is not split sends everything to
its left child, which has the same value.  Rows walk down all trees at once.

A feature marked with -1 never raises the prediction as it grows, one with 1
never lowers it: splits that would do so are refused, and values below a split
stay on their side of the middle between both children."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

BINS = 64
DEPTH = 4
TREES = 60
RATE = 0.15
PENALTY = 1.0         # keeps values of small leaves near zero
LEAST_WEIGHT = 5.0    # of the rows on either side of a split


class Trees(NamedTuple):
    """Features and thresholds of all inner nodes, values of all leaves, and the
    prediction without trees."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Of the class 1, for each row of features."""
        total, number = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            at = np.zeros(len(rows), dtype=np.int64)
            while len(at) and at[0] < len(feature):     # all rows are on one level
                at = 2 * at + 1 + (rows[number, feature[at]] > threshold[at])
            total += value[at - len(feature)]
        return total


def _best_split(slope: np.ndarray, weight: np.ndarray, low: float, high: float,
                directions: np.ndarray) -> tuple[float, int, int, float, float] | None:
    """Gain, feature, bin, and the values on both sides; the arguments are sums
    for each feature and bin."""
    left_slope, left_weight = np.cumsum(slope, 1)[:, :-1], np.cumsum(weight, 1)[:, :-1]
    right_slope, right_weight = slope.sum(1)[:, None] - left_slope, weight.sum(1)[:, None] - left_weight
    left = np.clip(left_slope / (left_weight + PENALTY), low, high)
    right = np.clip(right_slope / (right_weight + PENALTY), low, high)

    def worth(total: np.ndarray, mass: np.ndarray, value: np.ndarray) -> np.ndarray:
        return total * value - (mass + PENALTY) * value ** 2 / 2

    whole = np.clip(slope[0].sum() / (weight[0].sum() + PENALTY), low, high)
    gain = worth(left_slope, left_weight, left) + worth(right_slope, right_weight, right) \
        - worth(slope[0].sum(), weight[0].sum(), whole)
    allowed = (left_weight >= LEAST_WEIGHT) & (right_weight >= LEAST_WEIGHT) & ((right - left) * directions[:, None] >= 0)
    gain = np.where(allowed, gain, 0.0)
    at = np.unravel_index(np.argmax(gain), gain.shape)
    return (gain[at], *map(int, at), left[at], right[at]) if gain[at] > 1e-6 else None


def fit(rows: np.ndarray, classes: np.ndarray, directions: Sequence[int], trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Trees for rows of finite features of class 0 or 1.  Without rows of both
    classes there are no trees, and both are equally likely."""
    share = classes.mean() if len(classes) else 0.0
    inner = 2 ** depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold, value = np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if not 0 < share < 1:
        return Trees(feature[:0], threshold[:0], value[:0], 0.0)
    directions = np.asarray(directions)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T)], 1)
    places = bins + BINS * np.arange(rows.shape[1])
    base = float(np.log(share / (1 - share)))
    score = np.full(len(rows), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight, at = classes - chance, chance * (1 - chance), np.zeros(len(rows), dtype=np.int64)
        limits, values = {0: (-4.0, 4.0)}, np.zeros(2 * inner + 1)
        for node in range(inner):
            low, high = limits[node]
            own = np.flatnonzero(at == node)
            sums = [np.bincount(places[own].ravel(), np.repeat(part[own], rows.shape[1]), BINS * rows.shape[1])
                    .reshape(-1, BINS) for part in (slope, weight)]
            found = _best_split(*sums, low, high, directions) if len(own) else None
            if found is None:
                if not node:
                    values[0] = np.clip(slope.sum() / (weight.sum() + PENALTY), low, high)
                values[2 * node + 1] = values[2 * node + 2] = values[node]
                limits[2 * node + 1] = limits[2 * node + 2] = (values[node], values[node])
                at[own] = 2 * node + 1
                continue
            _, column, cut, left, right = found
            feature[tree, node], threshold[tree, node] = column, cuts[column][cut]
            values[2 * node + 1], values[2 * node + 2] = left, right
            middle, way = (left + right) / 2, directions[column]
            limits[2 * node + 1] = (low, middle) if way > 0 else (middle, high) if way < 0 else (low, high)
            limits[2 * node + 2] = (middle, high) if way > 0 else (low, middle) if way < 0 else (low, high)
            at[own] = 2 * node + 1 + (bins[own, column] > cut)
        value[tree] = RATE * values[inner:]
        score += value[tree, at - inner]
    return Trees(feature, threshold, value, base)
