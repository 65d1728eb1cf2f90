"""Histogram gradient-boosted trees for two classes, as flat arrays.

Every tree is a complete binary tree of fixed depth, so that a whole forest is
three arrays and scoring walks all rows one level at a time. Training sorts each
feature into at most ``BINS`` bins once and grows trees level by level from sums
of gradients in the bins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Forest:
    """features and limits have one entry per inner node, values one per leaf; a row goes right above the limit."""

    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        total, inner = np.full(len(rows), self.prior), self.features.shape[1]
        every = np.arange(len(rows))
        for features, limits, values in zip(self.features, self.limits, self.values):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += values[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        least: float = 5.0, smooth: float = 1.0) -> Forest:
    """Fit a forest; without rows it gives every text the score 1/2."""
    width, inner = rows.shape[1], (1 << depth) - 1
    forest = (np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(rows):
        return Forest(*forest, prior)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(edge, column, "left") for edge, column in zip(edges, rows.T)], axis=1)
    total = np.full(len(rows), prior)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            best_gain = np.full(count, 1e-6)
            best = np.zeros((2, count), np.int64)
            best[1] = BINS
            for feature in range(width):
                place = (node - first) * BINS + binned[:, feature]
                g, h, n = (np.bincount(place, weight, count * BINS).reshape(count, BINS).cumsum(axis=1)
                           for weight in (slope, bend, None))
                rest_g, rest_h, rest_n = g[:, -1:] - g, h[:, -1:] - h, n[:, -1:] - n
                gain = g**2 / (h + smooth) + rest_g**2 / (rest_h + smooth) - g[:, -1:]**2 / (h[:, -1:] + smooth)
                gain[(n < least) | (rest_n < least)] = 0
                top = gain.argmax(axis=1)
                better = gain[np.arange(count), top] > best_gain
                best_gain[better] = gain[np.arange(count), top][better]
                best[0][better], best[1][better] = feature, top[better]
            for k in range(count):
                feature, bound = best[:, k]
                forest[0][tree, first + k] = feature
                if bound < len(edges[feature]):
                    forest[1][tree, first + k] = edges[feature][bound]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(len(rows)), best[0][own]] > best[1][own])
        leaf = node - inner
        g, h = (np.bincount(leaf, weight, inner + 1) for weight in (slope, bend))
        forest[2][tree] = rate * g / (h + smooth)
        total += forest[2][tree][leaf]
    return Forest(*forest, prior)
