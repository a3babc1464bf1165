"""Gradient-boosted trees over binned features, kept as flat arrays.

Trees are complete binary trees of one depth: node i has the children 2i + 1
and 2i + 2, so many rows walk a tree together by plain array indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Split feature, split value and leaf value of every tree, and the score all rows start from."""

    feature: np.ndarray
    value: np.ndarray
    leaf: np.ndarray
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        score = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, value, leaf in zip(self.feature, self.value, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > value[node])
            score += leaf[node - inner]
        return 1 / (1 + np.exp(-score))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
              bins: int = 64, ridge: float = 1.0) -> Trees:
    """Fit log-loss boosting; every split is chosen from per-bin sums of gradients and curvatures.

    ``labels`` lie between 0 and 1. Without rows the probability is one half.
    """
    inner, width = 2 ** depth - 1, rows.shape[1]
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(mean / (1 - mean)))
    if not len(rows):
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    ordered = np.sort(rows.astype(float), axis=0)
    at = np.linspace(0, len(rows) - 1, bins + 1)[1:-1].astype(int)
    edges = np.stack([(column[at] + column[np.minimum(np.searchsorted(column, column[at], side="right"), len(rows) - 1)]) / 2
                      for column in ordered.T])  # halfway to the next larger value
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
    edges = np.column_stack((edges, np.full(width, np.inf)))
    cell = binned + np.arange(width) * bins
    score = np.full(len(rows), start)
    found = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = p - labels, p * (1 - p)
        feature, value = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (width * bins) + cell).ravel()
            sums = [np.bincount(at, np.repeat(x, width), minlength=count * width * bins)
                    .reshape(count, width, bins).cumsum(axis=2) for x in (slope, curve)]
            gain = 0
            for g, h in ((sums[0], sums[1]), tuple(s[:, :, -1:] - s for s in sums)):
                gain = gain + g ** 2 / (h + ridge)
            gain = gain.reshape(count, -1)
            best = gain.argmax(axis=1)
            whole = sums[0][:, 0, -1] ** 2 / (sums[1][:, 0, -1] + ridge)
            split = gain[np.arange(count), best] > whole + 1e-9
            here = slice(first, first + count)
            feature[here] = best // bins
            value[here] = np.where(split, edges[best // bins, best % bins], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > value[node])
        g, h = (np.bincount(node - inner, x, minlength=inner + 1) for x in (slope, curve))
        leaf = -rate * g / (h + ridge)
        score += leaf[node - inner]
        found.append((feature, value, leaf))
    return Trees(*(np.stack(x) for x in zip(*found, strict=True)), start)
