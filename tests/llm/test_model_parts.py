"""Boosted trees and the noisy-or against plain versions that go row by row."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rillet.llm.boosting import fit_trees
from rillet.llm.toxicity import noisy_or


@pytest.fixture
def labelled():
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 9, (60, 3)).astype(float)
    return rows, (rows[:, 1] + rng.normal(0, 2, 60) > 4).astype(float)


def test_trees_walked_row_by_row(labelled):
    trees = fit_trees(*labelled, trees=7, depth=3)
    for row, got in zip(labelled[0], trees.probability(labelled[0]), strict=True):
        score = trees.start
        for feature, value, leaf in zip(trees.feature, trees.value, trees.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > value[node] else 1)
            score += leaf[node - len(feature)]
        assert got == pytest.approx(1 / (1 + math.exp(-score)))


def test_first_split_is_the_best_of_all(labelled):
    rows, labels = labelled
    tree = fit_trees(rows, labels, trees=1, depth=1, ridge=1.0)
    p = 1 / (1 + math.exp(-tree.start))

    def gain(feature, value):
        right = rows[:, feature] > value
        return sum((p - labels[side]).sum() ** 2 / (side.sum() * p * (1 - p) + 1.0) for side in (right, ~right))

    best = max(gain(f, v) for f in range(3) for v in np.arange(-0.5, 9))
    assert gain(tree.feature[0, 0], tree.value[0, 0]) == pytest.approx(best)


def test_noisy_or_is_one_minus_the_product():
    odds = np.array([-3.0, 0.5, -1.0])
    assert noisy_or(odds) == pytest.approx(1 - math.prod(1 - 1 / (1 + math.exp(-x)) for x in odds))
