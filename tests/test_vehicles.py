"""Dealer listing jobs against SQL statements of the same results, plus laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from table_comparison import assert_same_rows
from rillet.learn.clustering import kmeans_assign
from rillet.plans import vehicles as v

CASES = [
    (v.vehicle_lines_parse, v.VEHICLE_LINES_PARSE_SQL),
    (v.vehicle_high_hp_sql, v.VEHICLE_HIGH_HP_SQL),
    (v.vehicle_distinct_makes, v.VEHICLE_DISTINCT_MAKES_SQL),
    (v.vehicle_hp_by_make, v.VEHICLE_HP_BY_MAKE_SQL),
    (v.vehicle_city_mpg_guarded_mean, v.VEHICLE_CITY_MPG_GUARDED_MEAN_SQL),
    (v.vehicle_cleanse_export, v.VEHICLE_CLEANSE_EXPORT_SQL),
    (v.vehicle_body_term_counts, v.VEHICLE_BODY_TERM_COUNTS_SQL),
    (v.vehicle_lines_containing, v.VEHICLE_LINES_CONTAINING_SQL),
    (v.vehicle_shortest_line, v.VEHICLE_SHORTEST_LINE_SQL),
    (v.vehicle_lines_tab_separated, v.VEHICLE_LINES_TAB_SEPARATED_SQL),
    (v.vehicle_feature_stats, v.VEHICLE_FEATURE_STATS_SQL),
    (v.vehicle_standardized_features, v.VEHICLE_STANDARDIZED_FEATURES_SQL),
    (v.vehicle_field_pairs_udtf, v.VEHICLE_FIELD_PAIRS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), sql, base, ["vehicle_lines"])


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_csv_rule(spark):
    rows = [("f", 1, v.HEADER),
            ("f", 2, '"ostrava, works",gas,std,two,sedan,fwd,four, 95,5000,31,38,9000'),
            ("f", 3, '"the ""velora"" line",gas,std,?,Sedan,rwd,four,100,5000,?,38,'),
            ("f", 4, ",,,,,,,,,,,"),
            ("f", 5, "a,b,c"),
            ("f", 6, "   "),
            ("f", 7, v.HEADER)]
    parsed = {r["line_no"]: r for r in v.parse_listings(_lines(spark, rows)).collect()}
    assert set(parsed) == {2, 3, 4}
    assert parsed[2]["make"] == "ostrava, works" and parsed[2]["hp"] == 95
    assert parsed[3]["make"] == 'the "velora" line' and parsed[3]["mpg_city"] is None
    assert parsed[3]["price"] is None and parsed[4]["make"] == ""
    rejected = v.rejected_lines(_lines(spark, rows)).collect()
    assert [(r["line_no"], r["field_count"]) for r in rejected] == [(5, 3)]


def test_field_pairs_function():
    assert list(v.listing_line_fields(v.HEADER)) == []
    assert list(v.listing_line_fields("a,b")) == []
    pairs = list(v.listing_line_fields('"x, y",gas,std,two,sedan,fwd,four,1,2,3,4,5'))
    assert pairs[0] == ("MAKE", "x, y") and pairs[-1] == ("PRICE", "5") and len(pairs) == 12


def test_kmeans_fixed_point_law(spark, small_dir):
    assigned, centres = v.vehicle_clusters(spark, small_dir)
    scaled, _ = v.standardized_features(spark, small_dir)
    z = [c + "_z" for c in v.FEATURES]
    rows = scaled.join(assigned, v.LINE_ID).collect()
    means = {}
    for r in rows:
        means.setdefault(r["cluster"], []).append([r[c] for c in z])
    means = {k: [sum(col) / len(pts) for col in zip(*pts)] for k, pts in means.items()}
    assert len(means) == 3
    for r in rows:
        point = [r[c] for c in z]
        own = math.dist(point, means[r["cluster"]])
        assert all(own <= math.dist(point, m) + 1e-6 for m in means.values())
    assert centres.count() == 3


def test_kmeans_independent_of_row_order(spark):
    pts = [(i, float(i % 7), float((i * 3) % 11)) for i in range(200)]
    df = spark.createDataFrame(pts, "id long, a double, b double")
    one, _ = kmeans_assign(df, ["id"], ["a", "b"], k=3)
    two, _ = kmeans_assign(df.orderBy(F.rand(5)).repartition(3), ["id"], ["a", "b"], k=3)
    groups = lambda d: sorted(sorted(r.ids) for r in d.groupBy("cluster").agg(F.collect_list("id").alias("ids")).collect())
    assert groups(one) == groups(two)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_rejected_lines_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(v.vehicle_rejected_lines(spark, base), v.VEHICLE_REJECTED_LINES_SQL, base, ["vehicle_lines"])


def test_cluster_centres_are_assignment_means(spark, small_dir):
    assigned, centres = v.vehicle_clusters(spark, small_dir)
    rows = v.feature_rows(v.listings(spark, small_dir)).join(assigned, v.LINE_ID)
    means = {r["cluster"]: r for r in rows.groupBy("cluster").agg(
        *[F.avg(c).alias(c) for c in v.FEATURES]).collect()}
    for c in centres.collect():
        for f in v.FEATURES:
            assert c[f] == pytest.approx(means[c["cluster"]][f], rel=1e-9, abs=1e-9)


def test_listings_job_from_files(spark, scratch):
    import os
    folder = os.path.join(scratch, "exports", "dealer-1")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write(v.HEADER + "\n" + '"ostrava, works",gas,std,two,sedan,fwd,four,95,5000,31,38,9000\n'
                 + "\n" + v.HEADER + "\n" + "x,hatchback\n" + "velora,gas,std,four,hatchback,rwd,six,99,1,2,3,4\n")
    out, rej = os.path.join(scratch, "listings"), os.path.join(scratch, "rejects")
    counters = v.listings_job(spark, os.path.join(scratch, "exports"), out, rej)
    assert counters == {"sedan": 1, "hatchback": 2}
    got = sorted((r.file_name, r.line_no, r.make) for r in spark.read.parquet(out).collect())
    assert got == [("dealer-1/a.csv", 2, "ostrava, works"), ("dealer-1/a.csv", 6, "velora")]
    assert [(r.line_no, r.field_count) for r in spark.read.parquet(rej).collect()] == [(5, 2)]


def test_cleanse_export_job_writes_ordered_text(spark, small_dir, scratch):
    import os
    path = os.path.join(scratch, "cleansed")
    v.cleanse_export_job(spark, small_dir, path)
    written = [r.value for r in spark.read.text(path).collect()]
    want = [r.line for r in v.vehicle_cleanse_export(spark, small_dir).orderBy(*v.LINE_ID).collect()]
    assert sorted(written) == sorted(want)


def test_kmeans_keeps_clusters_non_empty(spark):
    # Far outliers plus a dense blob: a poor start can empty a cluster.
    pts = [(i, 0.0 + (i % 5) * 1e-3, 0.0) for i in range(100)] + [(1000, 50.0, 50.0), (1001, -50.0, 50.0)]
    df = spark.createDataFrame(pts, "id long, a double, b double")
    assigned, centres = kmeans_assign(df, ["id"], ["a", "b"], k=3)
    assert assigned.select("cluster").distinct().count() == 3


def test_kmeans_tiny_inputs(spark):
    empty = spark.createDataFrame([], "id long, a double, b double")
    assigned, centres = kmeans_assign(empty, ["id"], ["a", "b"], k=3)
    assert assigned.count() == 0 and centres.count() == 0
    same = spark.createDataFrame([(i, 1.0, 1.0) for i in range(4)], "id long, a double, b double")
    assigned, _ = kmeans_assign(same, ["id"], ["a", "b"], k=3)
    assert assigned.select("cluster").distinct().count() == 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_make_price_summary_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(v.vehicle_make_price_summary(spark, base), v.VEHICLE_MAKE_PRICE_SUMMARY_SQL, base,
                     ["vehicle_lines"])


def test_shortest_line_tie_goes_to_later_line(spark, scratch):
    import os
    rows = [("a.csv", 1, v.HEADER), ("a.csv", 2, "bb,c"), ("a.csv", 3, "dd,e"), ("a.csv", 4, ""),
            ("a.csv", 5, "longer,line"), ("b.csv", 1, v.HEADER), ("b.csv", 2, "")]
    spark.createDataFrame(rows, "file_name string, line_no long, line string") \
        .write.parquet(os.path.join(scratch, "vehicle_lines.parquet"))
    got = [(r.file_name, r.line_no, r.line, r.length) for r in v.vehicle_shortest_line(spark, scratch).collect()]
    assert got == [("a.csv", 3, "dd,e", 4)]
