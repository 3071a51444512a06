"""Gradient-boosted trees on histograms, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth; node ``i`` has the children ``2i+1`` and ``2i+2``.

    ``feature`` and ``threshold`` have a row per tree and a column per inner node,
    ``leaf`` a column per leaf.  A node that doesn't split has an infinite threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; all rows walk down a tree together."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: int = 20) -> Trees:
    """Fit trees to 0/1 labels with the logistic loss.

    Features are cut at quantiles into ``bins``; a split needs ``least`` rows on either
    side.  With one label only, or no rows, the score is the same for every row.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)])
    total = np.full(len(rows), base)
    features, thresholds, values = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-6)
            for f, column in enumerate(binned):
                place = node * bins + column
                sums = [np.bincount(place, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (slope, bend, np.ones(len(rows)))]
                (g, h, n), (g_all, h_all, n_all) = sums, [s[:, -1:] for s in sums]
                gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
                gain[(n < least) | (n_all - n < least)] = 0
                gain = gain[:, : len(edges[f])]
                if gain.shape[1]:
                    cut = gain.argmax(axis=1)
                    won = np.flatnonzero(gain[np.arange(width), cut] > best)
                    best[won] = gain[won, cut[won]]
                    features[tree, first + won], thresholds[tree, first + won] = f, edges[f][cut[won]]
            node = 2 * node + (rows[np.arange(len(rows)), features[tree, first + node]] > thresholds[tree, first + node])
        g, h = np.bincount(node, slope, leaves), np.bincount(node, bend, leaves)
        values[tree] = rate * g / (h + 1)
        total += values[tree][node]
    return Trees(base, features, thresholds, values)
