"""Rating factors: ids of any size, predictions, and recommendations against a plain search of every title."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from rillet.plans import ratings as r


def plain_search(users, titles, rated, n):
    """(user, rank, title) by scoring every title that the user has not rated."""
    out = []
    for user, vector in users.items():
        scored = sorted((-float(np.dot(vector, v)), t) for t, v in titles.items() if (user, t) not in rated)
        out += [(user, rank, t) for rank, (_, t) in enumerate(scored[:n], 1)]
    return sorted(out)


def test_title_recommendations(spark, small_dir, monkeypatch):
    r.title_rating_factors(spark, small_dir)
    monkeypatch.setattr(r, "fit_factors", None)  # the stored factors must do
    got = r.title_recommendations(spark, small_dir)
    assert got.columns == ["user_id", "rank", "item_id", "title", "prediction"]
    rows = got.collect()
    pairs = r.pairs(spark, small_dir).collect()
    model = r.stored_factors(spark, small_dir)
    names = {x.item_id: x.title for x in r.titles(spark, small_dir).collect()}
    titles = {x.item_id: np.array(x.features, float) for x in model.titles.collect() if x.item_id in names}
    users = {x.user_id: np.array(x.features, float) for x in model.users.collect()}
    assert sorted((x.user_id, x["rank"], x.item_id) for x in rows) == plain_search(users, titles, {(x.user_id, x.item_id) for x in pairs}, 10)
    assert all(x.title == names[x.item_id] for x in rows) and {x.user_id for x in rows} == {x.user_id for x in pairs}
    mean = {t: np.mean([x.rating for x in pairs if x.item_id == t]) for t in {x.item_id for x in rows}}
    assert np.mean([mean[x.item_id] for x in rows]) >= np.mean([x.rating for x in pairs]) - 0.01


def test_factors_job_reports_the_fit_error(spark, small_dir, scratch):
    out = os.path.join(scratch, "factors")
    report = r.factors_job(spark, small_dir, out)
    pairs = {(x.user_id, x.item_id): x.rating for x in r.pairs(spark, small_dir).collect()}
    users = {x.user_id: np.array(x.features, float) for x in spark.read.parquet(f"{out}/users").collect()}
    titles = {x.item_id: np.array(x.features, float) for x in spark.read.parquet(f"{out}/titles").collect()}
    assert set(users) == {u for u, _ in pairs} and set(titles) == {t for _, t in pairs}
    errors = [x - users[u] @ titles[t] for (u, t), x in pairs.items()]
    assert report["rmse"] == pytest.approx(np.sqrt(np.mean(np.square(errors)))) and report["rmse"] <= 2.0
