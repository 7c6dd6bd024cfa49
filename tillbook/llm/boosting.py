"""Histogram gradient-boosted trees for two classes, in numpy.

Features are cut into quantile bins once; every split is chosen from per-bin sums of
gradients.  All trees are complete and have the same depth, so a forest is three
arrays and a whole batch of rows walks down a tree in ``depth`` array steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    start: float
    feature: np.ndarray  # (trees, 2 ** depth - 1)
    threshold: np.ndarray  # as feature; larger values go right
    leaf: np.ndarray  # (trees, 2 ** depth)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, smooth: float = 5.0) -> BoostedTrees:
    """Fit ``trees`` trees to features ``x`` (rows, features) and 0/1 labels ``y``.

    Without rows, or with one class only, the score is the (smoothed) share of class 1.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = BoostedTrees(
        float(np.log(share / (1 - share))),
        np.zeros((trees, 2**depth - 1), np.int64),
        np.full((trees, 2**depth - 1), np.inf),
        np.zeros((trees, 2**depth)),
    )
    if len(np.unique(y)) < 2:
        return model
    cuts = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
    total = np.full(len(y), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            gain = np.zeros(count)
            for f, cut in enumerate(cuts):
                at = (node - first) * bins + binned[:, f]
                g = np.bincount(at, gradient, count * bins).reshape(count, bins).cumsum(axis=1)
                h = np.bincount(at, weight, count * bins).reshape(count, bins).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                better = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
                better = better[:, : len(cut)]
                best = better.argmax(axis=1)
                for k in np.flatnonzero(better[np.arange(count), best] > gain + 1e-9):
                    gain[k] = better[k, best[k]]
                    model.feature[t, first + k], model.threshold[t, first + k] = f, cut[best[k]]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[t, node]] > model.threshold[t, node])
        node -= 2**depth - 1
        g, h = (np.bincount(node, v, 2**depth) for v in (gradient, weight))
        model.leaf[t] = rate * g / (h + smooth)
        total += model.leaf[t, node]
    return model
