"""Gradient-boosted trees on histograms, stored in flat arrays.

Values are binned once, so finding a split is a sum over bins. A tree of depth d
is a row of 2**d - 1 splits and 2**d leaves in heap order, and a batch of rows
walks down all trees together in d vectorised steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Splits send a row right if its value is above the threshold."""

    base: float
    features: np.ndarray  # trees x splits
    thresholds: np.ndarray  # trees x splits
    leaves: np.ndarray  # trees x leaves

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of feature values."""
        trees, splits = self.features.shape
        tree = np.arange(trees)
        at = np.zeros((len(rows), trees), dtype=np.int64)
        row = np.arange(len(rows))[:, None]
        for _ in range((splits + 1).bit_length() - 1):
            at = 2 * at + 1 + (rows[row, self.features[tree, at]] > self.thresholds[tree, at])
        return 1 / (1 + np.exp(-self.base - self.leaves[tree, at - splits].sum(axis=1)))


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64,
    smoothing: float = 5.0,
) -> Forest:
    """Fit to 0/1 labels by Newton steps on the log loss. Without rows the forest says 0.5."""
    count, width = rows.shape
    splits = (1 << depth) - 1
    features = np.zeros((trees, splits), dtype=np.int64)
    thresholds = np.full((trees, splits), np.inf)
    leaves = np.zeros((trees, splits + 1))
    share = (labels.sum() + 1) / (count + 2)
    base = float(np.log(share / (1 - share)))
    if not count:
        return Forest(base, features, thresholds, leaves)
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").T
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(width)], axis=1)
    cell = binned + np.arange(width) * bins
    raw = np.full(count, base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-raw))
        slope, curve = labels - chance, chance * (1 - chance)
        at = np.zeros(count, dtype=np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            place = ((at - first)[:, None] * (width * bins) + cell).ravel()
            g, h = (
                np.bincount(place, np.repeat(x, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2)
                for x in (slope, curve)
            )
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smoothing) + (g_all - g) ** 2 / (h_all - h + smoothing) - g_all**2 / (h_all + smoothing)
            gain = gain[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            feature, edge = best // (bins - 1), best % (bins - 1)
            useful = gain[np.arange(nodes), best] > 1e-9
            features[tree, first : first + nodes] = feature
            thresholds[tree, first : first + nodes] = np.where(useful, edges[feature, edge], np.inf)
            at = 2 * at + 1 + (rows[np.arange(count), features[tree, at]] > thresholds[tree, at])
        leaf = at - splits
        g, h = (np.bincount(leaf, x, splits + 1) for x in (slope, curve))
        leaves[tree] = rate * g / (h + smoothing)
        raw += leaves[tree, leaf]
    return Forest(base, features, thresholds, leaves)
