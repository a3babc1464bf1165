"""Price estimates, similar titles and the choice of a rating model, against plain versions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from rillet.learn import similarity
from rillet.learn.group_regression import within_group_estimates
from rillet.plans import ratings as r
from rillet.plans import vehicles as v


def direct_fit(rows, group, features, target):
    """Estimates from one least-squares problem with an indicator column for each group."""
    groups = sorted({x[group] for x in rows if x[target] is not None})
    table = np.array([[float(x[group] == g) for g in groups] + [float(x[f]) for f in features] for x in rows])
    scale = np.abs(table).max(axis=0)
    known = [i for i, x in enumerate(rows) if x[target] is not None]
    fit = np.linalg.lstsq(table[known] / scale, np.array([float(rows[i][target]) for i in known]), rcond=None)[0]
    return [e if x[group] in groups else None for x, e in zip(rows, table / scale @ fit, strict=True)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_price_estimates_equal_a_direct_fit(spark, request, which):
    base = request.getfixturevalue(which)
    rows = [x.asDict() | {"key": x.make.lower()} for x in v.feature_rows(v.listings(spark, base), "make", "price").collect()]
    want = {(x["file_name"], x["line_no"]): e for x, e in zip(rows, direct_fit(rows, "key", v.FEATURES, "price"), strict=True)}
    got = v.vehicle_price_estimates(spark, base).collect()
    assert len(got) == len(want) > 0
    for row in got:
        assert row.estimate == pytest.approx(want[row.file_name, row.line_no], rel=1e-6)
        assert row.price_ratio == (row.price / row.estimate if row.price is not None and (row.estimate or 0) > 0 else None)


def test_estimates_with_equal_features_and_groups_without_a_target(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0, 10), ("a", 2.0, 4.0, 20), ("b", 1.0, 2.0, 5), ("b", 3.0, 6.0, None), ("c", 1.0, 2.0, None)],
                                 "g string, x double, twice double, y int")
    got = {(x.g, x.x): x.estimate for x in within_group_estimates(rows, "g", ["x", "twice"], "y").collect()}
    assert got.pop(("c", 1.0)) is None
    assert got == pytest.approx({("a", 1.0): 10, ("a", 2.0): 20, ("b", 1.0): 5, ("b", 3.0): 25})
    assert within_group_estimates(rows.limit(0), "g", ["x"], "y").count() == 0


def test_similar_items_do_not_depend_on_blocks(spark, small_dir, monkeypatch):
    known = r.factor_input(spark, small_dir)
    want = sorted(similarity.similar_items(known).collect())
    monkeypatch.setattr(similarity, "BLOCK_ITEMS", 300)
    monkeypatch.setattr(similarity, "PART_RATINGS", 1000)
    assert sorted(similarity.similar_items(known).collect()) == want
    assert similarity.similar_items(known.limit(0)).count() == 0


def test_similar_items_are_exchanged_three_times(spark, small_dir):
    """Ratings to their blocks, sums to their item and the best of them to be ranked; norms are few and join in place."""
    plan = similarity.similar_items(r.factor_input(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange" in line and "BroadcastExchange" not in line for line in plan.splitlines()) == 3


@pytest.mark.parametrize("block_items", [1, 2048])
def test_ratings_without_a_user_count_as_one_users(spark, monkeypatch, block_items):
    monkeypatch.setattr(similarity, "BLOCK_ITEMS", block_items)
    rows = spark.createDataFrame([(1, 10, 8.0), (1, 20, 6.0), (None, 10, 6.0), (None, 30, 2.0), (2, 40, 5.0)], "user_id long, item_id long, rating double")
    got = {(x.item_id, x.rank, x.similar_item_id, x.similarity) for x in similarity.similar_items(rows).collect()}
    assert got == {(10, 1, 20, 0.8), (20, 1, 10, 0.8), (10, 2, 30, 0.6), (30, 1, 10, 0.6)}


def test_products_in_small_steps(monkeypatch):
    rng = np.random.default_rng(1)
    user, item = np.unique(rng.integers(0, 12, (90, 2)), axis=0).T
    table = pa.table({"user_id": user, "item_id": item, "rating": rng.integers(1, 11, len(user)).astype(float)})
    matrix = np.zeros((12, 12))
    matrix[user, item] = table["rating"].to_numpy()
    want = {(i, j): s for (i, j), s in np.ndenumerate(matrix.T @ matrix) if i < j and s}
    for products in (1, 7, 10_000):
        monkeypatch.setattr(similarity, "_PRODUCTS", products)
        got = similarity.shared_products(table, table).to_pylist()
        assert {(x["item_id"], x["other_id"]): x["shared"] for x in got} == want
