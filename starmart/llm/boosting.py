"""Gradient-boosted decision trees for small labelled samples with few features; fitted on the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 3
ROUNDS = 40
RATE = 0.3
MIN_WEIGHT = 1.0  # least sum of second derivatives in a leaf; keeps single rows from having one
MAX_CUTS = 32


@dataclass
class Tree:
    """A full tree of DEPTH levels: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), int)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), self.features[node]] > self.cuts[node])
        return node - len(self.features)


def _best_split(rows: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Feature and cut that lower the loss most; a cut that nothing exceeds if none does."""
    best, split = 1e-9, (0, np.inf)
    whole = slope.sum() ** 2 / (weight.sum() + 1)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        if len(values) > MAX_CUTS:
            values = np.unique(np.quantile(values, np.linspace(0, 1, MAX_CUTS), method="nearest"))
        for cut in values[:-1]:
            right = rows[:, feature] > cut
            s, w = slope[right].sum(), weight[right].sum()
            other_s, other_w = slope.sum() - s, weight.sum() - w
            gain = s**2 / (w + 1) + other_s**2 / (other_w + 1) - whole
            if gain > best and min(w, other_w) >= MIN_WEIGHT:
                best, split = gain, (feature, float(cut))
    return split


def fit(rows: np.ndarray, labels: np.ndarray) -> list[Tree]:
    """Trees whose sum predicts the log odds of label 1, by Newton steps on the logistic loss."""
    trees, scores = [], np.zeros(len(rows))
    for _ in range(ROUNDS):
        chance = 1 / (1 + np.exp(-scores))
        slope, weight = labels - chance, chance * (1 - chance)
        inner = 2**DEPTH - 1
        tree = Tree(np.zeros(inner, int), np.full(inner, np.inf), np.zeros(inner + 1))
        node = np.zeros(len(rows), int)
        for i in range(inner):
            held = node == i
            if held.any():
                tree.features[i], tree.cuts[i] = _best_split(rows[held], slope[held], weight[held])
                node[held] = 2 * i + 1 + (rows[held, tree.features[i]] > tree.cuts[i])
        leaf = node - inner
        sums, weights = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, weight, inner + 1)
        tree.leaves = RATE * sums / (weights + 1)
        scores += tree.leaves[leaf]
        trees.append(tree)
    return trees


def predict(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each row."""
    scores = sum((tree.leaves[tree.leaf_of(rows)] for tree in trees), np.zeros(len(rows)))
    return 1 / (1 + np.exp(-scores))
