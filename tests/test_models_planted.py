"""Models on planted signal: small tables built here whose answer is known."""

from __future__ import annotations

import os
import random

import pytest
from rillet.plans import fuel_economy as fe, vehicles as v


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_regression_recovers_planted_coefficients(spark, scratch):
    rnd = random.Random(1)
    rows = []
    for i in range(400):
        cyl, hp, year = rnd.choice([4, 6, 8]), rnd.uniform(60, 200), rnd.randint(2000, 2025)
        mpg = 3.0 + 2.0 * cyl - 0.1 * hp + 0.5 * (year - 2000)
        rows.append((i, mpg, cyl, 100.0, str(round(hp, 6)) if i % 50 else "?", 2000, 15.0, year, "x"))
    # The '?' rows carry the fill value 80, which the planted formula must use too.
    rows = [(i, 3.0 + 2.0 * c - 0.1 * (80.0 if h == "?" else float(h)) + 0.5 * (y - 2000), c, d, h, w, a, y, n)
            for (i, _, c, d, h, w, a, y, n) in rows]
    _table(spark, scratch, "fuel_economy", rows,
           "test_id long, mpg double, cylinders int, displacement double, horsepower string, "
           "weight int, acceleration double, model_year int, name string")
    result = fe.fit_mpg_regression(spark, scratch)
    assert result.coefficients["cylinders"] == pytest.approx(2.0, abs=1e-6)
    assert result.coefficients["horsepower"] == pytest.approx(-0.1, abs=1e-6)
    assert result.coefficients["model_year"] == pytest.approx(0.5, abs=1e-6)
    assert result.r2 == pytest.approx(1.0, abs=1e-9)


def test_kmeans_finds_planted_groups(spark, scratch):
    rnd = random.Random(3)
    rows = []
    groups = {}
    for i in range(300):
        g = i % 3
        hp, rpm, mpg = [(60, 4000, 45), (150, 5000, 30), (260, 6500, 15)][g]
        line = f"make{g},gas,std,{'two' if g else 'four'},{'sedan' if g == 1 else 'wagon'},fwd,four," \
               f"{hp + rnd.randint(-3, 3)},{rpm + rnd.randint(-30, 30)},{mpg + rnd.randint(-1, 1)},40,9000"
        rows.append(("f.csv", i + 2, line))
        groups[i + 2] = g
    _table(spark, scratch, "vehicle_lines", [("f.csv", 1, v.HEADER)] + rows,
           "file_name string, line_no long, line string")
    assigned = {row.line_no: row.cluster for row in v.vehicle_kmeans_clusters(spark, scratch).collect()}
    by_cluster = {}
    for line_no, cluster in assigned.items():
        by_cluster.setdefault(cluster, set()).add(groups[line_no])
    assert len(by_cluster) == 3 and all(len(g) == 1 for g in by_cluster.values())
