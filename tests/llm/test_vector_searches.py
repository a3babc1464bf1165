"""Vector searches against brute force, with vectors that take no part and repeated ones."""

from __future__ import annotations

import numpy as np

from rillet.llm.neighbours import nearest_neighbours
from rillet.llm.top_products import essential_terms, largest_products


def vectors(spark):
    draw = np.random.default_rng(1).normal(size=(600, 16))
    draw[50:70] = draw[0]
    rows = [(i, v.tolist()) for i, v in enumerate(draw)]
    odd = [(700, None), (800, [0.0] * 16), (801, [float("nan")] * 16), (900, [None] * 16), (802, [])]
    return draw, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_neighbours_reach_nine_tenths_recall(spark):
    draw, table = vectors(spark)
    got = nearest_neighbours(table).collect()
    assert {r.query_id for r in got} == set(range(0, 600, 100))
    hits = 0
    for query in range(0, 600, 100):
        distance = np.sqrt(((draw - draw[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(600), distance)) if i != query][:10]
        hits += len(set(best) & {r.vec_id for r in got if r.query_id == query})
    assert hits >= 54
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0] == list(range(50, 60))


def test_products_are_exact(spark):
    draw, table = vectors(spark)
    whole = np.floor(1024 * draw).astype(int)
    got = largest_products(table).collect()
    for query in range(0, 600, 100):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:10]
        found = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        assert found == [(n, i, scores[i]) for n, i in enumerate(best, 1)]


def test_essential_terms_follow_the_score_to_reach():
    least, bound = np.array([-5, -3, -1]), np.array([5, 3, 1])
    assert [essential_terms(least, bound, enough) for enough in (10, 9, 0, -1, -7, -8, -np.inf)] == [0, 1, 1, 2, 3, 3, 3]
