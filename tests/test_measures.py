"""Fuel-economy, flower and bank jobs: SQL parity, model laws and bounds."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from table_comparison import assert_same_rows, duck_rows
from rillet.plans import bank, flowers, fuel_economy as fe

CASES = [
    (fe.fuel_economy_impute_horsepower, fe.FUEL_ECONOMY_IMPUTE_SQL, ["fuel_economy"]),
    (fe.fuel_economy_column_stats, fe.FUEL_ECONOMY_COLUMN_STATS_SQL, ["fuel_economy"]),
    (fe.fuel_economy_correlations, fe.FUEL_ECONOMY_CORRELATIONS_SQL, ["fuel_economy"]),
    (fe.fuel_economy_label_correlation, fe.FUEL_ECONOMY_LABEL_CORRELATION_SQL, ["fuel_economy"]),
    (fe.fuel_economy_split, fe.FUEL_ECONOMY_SPLIT_SQL, ["fuel_economy"]),
    (flowers.flower_column_stats, flowers.FLOWER_COLUMN_STATS_SQL, ["flowers"]),
    (flowers.flower_species_encode, flowers.FLOWER_SPECIES_ENCODE_SQL, ["flowers"]),
    (flowers.flower_species_index, flowers.FLOWER_SPECIES_INDEX_SQL, ["flowers"]),
    (bank.bank_feature_table, bank.BANK_FEATURE_TABLE_SQL, ["bank_contacts"]),
    (bank.bank_column_stats, bank.BANK_COLUMN_STATS_SQL, ["bank_contacts"]),
    (bank.bank_outcome_by_segment, bank.BANK_OUTCOME_BY_SEGMENT_SQL, ["bank_contacts"]),
]


@pytest.mark.parametrize("query,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql, tables):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), sql, base, tables)


def test_regression_matches_least_squares(spark, small_dir):
    result = fe.fit_mpg_regression(spark, small_dir)
    rows = duck_rows("""
        SELECT mpg, cylinders, coalesce(TRY_CAST(trim(horsepower, ' ') AS DOUBLE), 80.0), model_year,
               CAST(('0x' || substr(md5('42:' || CAST(test_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 10
        FROM fuel_economy WHERE mpg IS NOT NULL""", small_dir, ["fuel_economy"])
    train = np.array([r[:4] for r in rows if not r[4]], dtype=float)
    x = np.column_stack([np.ones(len(train)), train[:, 1:]])
    coef, *_ = np.linalg.lstsq(x, train[:, 0], rcond=None)
    assert result.intercept == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
    assert list(result.coefficients.values()) == pytest.approx(list(coef[1:]), rel=1e-6, abs=1e-8)
    assert result.predictions.count() == sum(1 for r in rows if r[4])
    assert result.r2 is not None and result.r2 <= 1.0


def test_impute_edge_values(spark):
    df = spark.createDataFrame([(1, "?"), (2, " 130"), (3, "130.0"), (4, None), (5, "")],
                               "test_id long, horsepower string")
    got = dict(df.select("test_id", fe.horsepower_number().alias("h")).collect())
    assert got == {1: 80.0, 2: 130.0, 3: 130.0, 4: 80.0, 5: 80.0}


def test_species_index_ties_alphabetical(spark, scratch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(["b", "a", "c", "c", None])],
                               "sample_id long, species string")
    df.write.parquet(f"{scratch}/flowers.parquet")
    got = sorted(flowers.flower_species_index(spark, scratch).collect())
    assert [(r.species, r.rows, r.label_index) for r in got] == [("a", 1, 1.0), ("b", 1, 2.0), ("c", 2, 0.0)]


def test_pca_variances_match_numpy(spark, small_dir):
    got = bank.bank_pca_components(spark, small_dir).orderBy("component").collect()
    rows = np.array(duck_rows(bank.BANK_FEATURE_TABLE_SQL, small_dir, ["bank_contacts"]), dtype=float)[:, 2:]
    eig = np.sort(np.linalg.eigvalsh(np.cov(rows, rowvar=False)))[::-1]
    assert [r.variance for r in got] == pytest.approx(list(eig[:3]), rel=1e-9)
    assert got[0].share == pytest.approx(eig[0] / eig.sum(), rel=1e-9)


def test_confusion_matrices_match_predictions(spark, small_dir):
    for predictions, confusion in [
        (bank.bank_forest_outcome, bank.bank_forest_confusion),
        (flowers.flower_decision_tree, flowers.flower_tree_confusion),
    ]:
        preds = predictions(spark, small_dir)
        counts = {(r.label, r.prediction): r["count"] for r in confusion(spark, small_dir).collect()}
        want = {}
        for r in preds.collect():
            want[(r.label, r.prediction)] = want.get((r.label, r.prediction), 0) + 1
        assert counts == want


def test_regression_job(spark, small_dir, scratch):
    path = os.path.join(scratch, "mpg")
    report = fe.mpg_regression_job(spark, small_dir, path)
    stored = PipelineModel.load(path).stages[-1]
    assert stored.intercept == report["intercept"] and list(stored.coefficients) == list(report["coefficients"].values())
    rows = fe.mpg_linear_regression(spark, small_dir).collect()
    mpg, predicted = np.array([(r.mpg, r.prediction) for r in rows]).T
    assert report["r2"] == pytest.approx(1 - ((mpg - predicted) ** 2).sum() / ((mpg - mpg.mean()) ** 2).sum())


def test_tree_report(spark, small_dir):
    report = flowers.flower_tree_report(spark, small_dir)
    cells = Counter((r.label, r.prediction) for r in flowers.flower_decision_tree(spark, small_dir).collect())
    assert {c[:2]: c[2] for c in report["confusion"]} == cells
    assert report["accuracy"] == pytest.approx(sum(n for (a, b), n in cells.items() if a == b) / cells.total())
    assert report["depth"] <= 2 and report["node_count"] in (1, 3, 5, 7)


def test_forest_job(spark, small_dir, scratch):
    path = os.path.join(scratch, "forest")
    report = bank.bank_forest_job(spark, small_dir, path)
    held_out = bank.held_out_features(spark, small_dir).where("_test")
    cells = Counter((r.label, r.prediction) for r in bank.predict_bank(PipelineModel.load(path), held_out).collect())
    assert {c[:2]: c[2] for c in report["confusion"]} == cells
    assert report["accuracy"] == pytest.approx(sum(n for (a, b), n in cells.items() if a == b) / cells.total())


@pytest.mark.parametrize("n", [0, 3, 10, 47])
def test_campaign_gains_by_hand(spark, n):
    rows = [(i * 7 % 50, float(i % 3 == 0), (i % 5) / 4) for i in range(n)]
    want, reached = {}, 0
    for place, (_, _, label) in enumerate(sorted((-p, i, label) for i, label, p in rows)):
        group = want.setdefault(place * 10 // n + 1, [0, 0, 0.0, 0.0])
        group[0] += 1
        group[1] += int(label)
        reached += label
        group[2:] = group[1] / group[0], reached / sum(r[1] for r in rows)
    got = bank.campaign_gains(spark.createDataFrame(rows, "contact_id long, label double, probability double"))
    assert {r.group_no: list(r)[1:] for r in got.collect()} == want


def test_campaign_gains_bound(spark, data_root):
    gains = {r.group_no: r for r in bank.bank_campaign_gains(spark, f"{data_root}/sf0.1").collect()}
    assert sum(r.contacts for r in gains.values()) >= 5000 and gains[5].reached > 0.5 and gains[10].reached == 1
