"""Gradient-boosted decision trees for two classes, trained and applied with array operations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth in heap order: ``feature`` and ``above`` of each split (a row goes right if
    its value lies above), and the values of the leaves, which add up to log-odds."""

    base: float
    feature: np.ndarray
    above: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        depth = self.leaves.shape[1].bit_length() - 1
        for feature, above, leaves in zip(self.feature, self.above, self.leaves, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (rows[every, feature[at]] > above[at])
            total += leaves[at - len(feature)]
        return total


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
          bins: int = 32, smooth: float = 5.0) -> BoostedTrees:
    """Fit ``trees`` trees to the logistic loss by Newton steps, with values cut into ``bins`` quantiles."""
    n, width = rows.shape
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f], "left") for f in range(width)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(n, base)
    inner, every = 2**depth - 1, np.arange(n)
    model = BoostedTrees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        at, split_bin = np.zeros(n, np.int64), np.full(inner, bins)
        for level in range(depth):
            first, size = 2**level - 1, 2**level
            best = np.full(size, 1e-6)
            for f in range(width):
                cell = (at - first) * bins + binned[:, f]
                g = np.bincount(cell, slope, size * bins).reshape(size, bins).cumsum(axis=1)
                h = np.bincount(cell, bend, size * bins).reshape(size, bins).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = (g**2 / (h + smooth) + (all_g - g)**2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth))[:, :-1]
                cut = gain.argmax(axis=1)
                better = gain[np.arange(size), cut] > best
                best[better] = gain[np.arange(size), cut][better]
                where = first + np.flatnonzero(better)
                model.feature[t, where], split_bin[where] = f, cut[better]
                model.above[t, where] = cuts[f, cut[better]]
            at = 2 * at + 1 + (binned[every, model.feature[t, at]] > split_bin[at])
        leaf = at - inner
        step = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + smooth)
        model.leaves[t] = step
        score += step[leaf]
    return model
