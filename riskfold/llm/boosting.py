"""Gradient-boosted trees over binned features, kept as flat arrays.

All trees have the same depth. Node ``n`` has the children ``2n + 1`` and
``2n + 2``, so a batch of rows walks a tree with one array lookup per level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class BoostedTrees(NamedTuple):
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray  # trees x inner nodes; a row goes right if its value is greater
    leaves: np.ndarray  # trees x leaves
    prior: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        total = np.full(len(rows), self.prior)
        index = np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[index, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 120,
    depth: int = 4,
    rate: float = 0.1,
    bins: int = 64,
    least_weight: float = 4.0,
    penalty: float = 1.0,
) -> BoostedTrees:
    """Fit log-loss trees to bounded rows; split points are quantiles of each feature.

    With no rows or one label only, the trees are flat and give the label's share.
    """
    n, width = rows.shape
    share = (labels.sum() + 0.5) / (n + 1)
    prior = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    model = BoostedTrees(
        np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), prior
    )
    if n == 0 or labels.min() == labels.max():
        return model
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(width)])
    total = np.full(n, prior)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            best = np.full(nodes, 1e-6)
            for f in range(width):
                cell = (node - first) * bins + binned[f]
                gains = [np.bincount(cell, w, nodes * bins).reshape(nodes, bins).cumsum(1) for w in (slope, curve)]
                (left, left_w), (whole, whole_w) = gains, [g[:, -1:] for g in gains]
                right, right_w = whole - left, whole_w - left_w
                gain = (
                    left**2 / (left_w + penalty) + right**2 / (right_w + penalty) - whole**2 / (whole_w + penalty)
                )
                gain[(left_w < least_weight) | (right_w < least_weight)] = 0
                cut = gain[:, : len(edges[f])].argmax(1) if len(edges[f]) else np.zeros(nodes, np.int64)
                value = gain[np.arange(nodes), cut]
                for k in np.flatnonzero(value > best) if len(edges[f]) else ():
                    best[k] = value[k]
                    model.features[tree, first + k], model.thresholds[tree, first + k] = f, edges[f][cut[k]]
            chosen = rows[np.arange(n), model.features[tree, node]]
            node = 2 * node + 1 + (chosen > model.thresholds[tree, node])
        leaf = node - inner
        sums = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        model.leaves[tree] = rate * sums[0] / (sums[1] + penalty)
        total += model.leaves[tree, leaf]
    return model
