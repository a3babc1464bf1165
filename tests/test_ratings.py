"""Rating jobs: SQL parity, approximation bounds, model error and merge laws."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from table_comparison import assert_same_rows, duck_rows, normalised
from rillet.plans import ratings as r

CASES = [
    (r.ratings_latest_per_pair, r.RATINGS_LATEST_PER_PAIR_SQL),
    (r.title_popularity, r.TITLE_POPULARITY_SQL),
    (r.genre_year_rating_summary, r.GENRE_YEAR_RATING_SUMMARY_SQL),
    (r.user_rating_activity, r.USER_RATING_ACTIVITY_SQL),
    (r.most_rated_titles, r.MOST_RATED_TITLES_SQL),
    (r.ratings_distinct_rows, r.RATINGS_DISTINCT_ROWS_SQL),
    (r.titles_first_n, r.TITLES_FIRST_N_SQL),
    (r.ratings_stream_replay, r.RATINGS_STREAM_REPLAY_SQL),
    (r.ratings_upsert_merge, r.RATINGS_UPSERT_MERGE_SQL),
    (r.rating_median_approx, r.RATING_MEDIAN_SQL),
    (r.similar_titles, r.SIMILAR_TITLES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), sql, base, ["ratings", "titles"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sorted_export_positions(spark, request, which):
    base = request.getfixturevalue(which)
    got = r.ratings_sorted_export(spark, base)
    want = duck_rows(r.RATINGS_SORTED_EXPORT_SQL, base, ["ratings"])
    assert normalised(got.collect()) == normalised(want)


def test_sorted_export_job_file_order(spark, small_dir, scratch):
    path = os.path.join(scratch, "export")
    r.sorted_export_job(spark, small_dir, path)
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    positions = []
    for f in files:
        positions += [row.pos for row in spark.read.parquet(os.path.join(path, f)).collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_distinct_users_approx_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = dict(r.ratings_distinct_users_approx(spark, base).collect())
    exact = dict(duck_rows("SELECT item_id, count(DISTINCT user_id) FROM ratings GROUP BY item_id",
                           base, ["ratings"]))
    assert set(got) == set(exact)
    errs = [abs(got[k] - v) / v for k, v in exact.items()]
    assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs) and max(errs) <= 0.15


def test_median_approx_rank_bound(spark, small_dir):
    got = {row.genre: (row.pairs, row.median_approx) for row in r.rating_median_approx(spark, small_dir).collect()}
    rows = duck_rows(r._PAIRS_SQL + """
        , g AS (SELECT DISTINCT item_id, unnest(genres) AS genre FROM titles)
        SELECT g.genre, list(p.rating ORDER BY p.rating) FROM pairs p JOIN g USING (item_id) GROUP BY g.genre""",
                     small_dir, ["ratings", "titles"])
    assert len(rows) == len(got)
    for genre, values in rows:
        n, median = got[genre]
        assert n == len(values)
        target = -(-n // 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_rated_probes_are_told_from_others(spark, scratch):
    """More titles than one number has bits, titles outside the catalogue, unusable and repeated ratings."""
    rows = [(u, t, 1.0 + (u * t) % 10, T1) for u in range(40) for t in range(80) if (u * 7 + t * 3) % 5 < 3]
    rows += rows[:50] + [(u, t, None, T1) for u in range(40) for t in range(80) if (u * 7 + t * 3) % 5 == 3] + [(99, 500, 5.0, T1)]
    spark.createDataFrame(rows, r.RATINGS_SCHEMA).write.parquet(f"{scratch}/ratings.parquet")
    spark.createDataFrame([(t, str(t)) for t in range(75)], "item_id long, title string").write.parquet(f"{scratch}/titles.parquet")
    found = r.title_rating_predictions(spark, scratch, 70)
    rated = {(u, t) for u, t, rating, _ in rows if rating}
    got = found.collect()
    assert len(got) == 40 * 70 == len({(x.user_id, x.item_id) for x in got})
    assert all(x.rated == ((x.user_id, x.item_id) in rated) for x in got)
    # Sets of titles per user would be sorted, and spilled, once a task has more than a few users.
    assert "ObjectHashAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_user_activity_adds_up_after_pairs_have_met(spark, small_dir):
    plan = r.user_rating_activity(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Aggregate" not in plan.rsplit("Exchange hashpartitioning", 1)[1]


T1, T2 = datetime(2026, 1, 1), datetime(2026, 2, 1)


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_batches_are_merged_in_one_exchange(spark, small_dir, scratch):
    assert exchanges(r.pair_state(r.ratings(spark, small_dir), ranked=True)) == 1
    assert exchanges(r.merge_states(spark.createDataFrame([], r.STATE_SCHEMA).union(spark.createDataFrame([(1, 1, T1, 5.0, 1)], r.STATE_SCHEMA)))) == 1
    log = r.merge_rating_files(spark, small_dir, f"{scratch}/log", f"{scratch}/checkpoint", glob="ratings.parquet")
    assert exchanges(r.merged_pairs(log)) == 0


def test_pairs_with_repeated_rows_and_without_a_time(spark):
    rows = [(1, 1, 5.0, T2), (1, 1, 5.0, T2), (1, 1, 8.0, T2), (1, 1, 9.0, T1), (1, 1, 9.0, None), (2, 1, 4.0, None), (2, 1, 6.0, None),
            (None, 1, 3.0, T1), (None, 1, 7.0, T2), (3, None, 2.0, T1), (3, 1, None, T2), (3, 1, 11.0, T2)]
    table = spark.createDataFrame(rows, r.RATINGS_SCHEMA)
    want = {(1, 1, 6.0, T2), (2, 1, None, None), (None, 1, 7.0, T2), (3, None, 2.0, T1)}
    assert {tuple(x) for x in r.pair_ratings(table).collect()} == want
    # The same in batches, which are merged after each was reduced on its own.
    halves = [r.pair_state(r.usable(table.where(F.pmod(F.xxhash64("rating", "rated_at"), F.lit(2)) == k)), ranked=True).select(*r.STATE_SCHEMA.fieldNames()) for k in range(2)]
    assert {tuple(x) for x in r.state_ratings(r.merge_states(halves[0].union(halves[1]))).collect()} == want


def test_merge_laws(spark, scratch):
    src = os.path.join(scratch, "in")
    batches = [[(1, 10, 5.0, T2), (1, 10, 7.0, T2)], [(1, 10, 9.0, T1), (2, 10, 11.0, T1)],
               [(2, 10, 3.0, T1), (1, 10, None, T2)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, r.RATINGS_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
    root = os.path.join(scratch, "m")
    log = r.merge_rating_files(spark, src + "/*", f"{root}/log", f"{root}/ckpt")
    got = sorted((x.user_id, x.item_id, x.rating) for x in r.merged_pairs(log).collect())
    assert got == [(1, 10, 6.0), (2, 10, 3.0)]
    assert log.append(1, spark.createDataFrame([(1, 10, 1.0, T2)], r.RATINGS_SCHEMA)) is False
    log = r.merge_rating_files(spark, src + "/*", f"{root}/log", f"{root}/ckpt")
    assert sorted((x.user_id, x.item_id, x.rating) for x in r.merged_pairs(log).collect()) == got
    # Compaction keeps the result; batches after the snapshot still merge in.
    r.compact_ratings(log)
    assert sorted((x.user_id, x.item_id, x.rating) for x in r.merged_pairs(log).collect()) == got
    spark.createDataFrame([(1, 10, 2.0, T2), (3, 11, 4.0, T1)], r.RATINGS_SCHEMA).coalesce(1) \
        .write.parquet(os.path.join(src, "b9"))
    log = r.merge_rating_files(spark, src + "/*", f"{root}/log", f"{root}/ckpt")
    assert sorted((x.user_id, x.item_id, x.rating) for x in r.merged_pairs(log).collect()) == \
        [(1, 10, 14.0 / 3), (2, 10, 3.0), (3, 11, 4.0)]


def test_replay_equals_batch_whatever_the_slicing(spark, scratch, small_dir):
    src = os.path.join(scratch, "slices")
    r.ratings(spark, small_dir).repartition(5).write.parquet(src)
    one = r.replay_title_totals(spark, src, os.path.join(scratch, "a"), files_per_batch=1)
    two = r.replay_title_totals(spark, src, os.path.join(scratch, "b"), files_per_batch=3)
    want = duck_rows(r.RATINGS_STREAM_REPLAY_SQL, small_dir, ["ratings"])
    assert normalised(one.collect()) == normalised(want) == normalised(two.collect())


def test_a_table_of_many_files_makes_few_batches(spark, scratch):
    base = os.path.join(scratch, "tables")
    rows = [(user, user % 3, 5.0, T1) for user in range(40)]
    spark.createDataFrame(rows, r.RATINGS_SCHEMA).repartition(20, "user_id").write.option("maxRecordsPerFile", 2).parquet(f"{base}/ratings.parquet")
    for query in (r.ratings_stream_replay, r.ratings_upsert_merge):
        found = query(spark, base)
        assert len({os.path.dirname(os.path.dirname(f)) for f in found.inputFiles()}) == 1
    assert found.count() == 40


def test_factor_fit_report(spark, small_dir):
    row = r.ratings_factor_fit(spark, small_dir).first()
    assert row.pairs == r.pairs(spark, small_dir).count() and row.rmse <= 2.0


def test_replay_resumes_after_stop(spark, scratch, small_dir):
    rows = r.ratings(spark, small_dir)
    src = os.path.join(scratch, "arriving")
    early, late = rows.randomSplit([0.6, 0.4], seed=11)
    early.repartition(3).write.parquet(os.path.join(src, "part-a"))
    root = os.path.join(scratch, "replay")
    r.replay_title_totals(spark, src + "/*", root, files_per_batch=2)
    late.repartition(2).write.parquet(os.path.join(src, "part-b"))
    resumed = r.replay_title_totals(spark, src + "/*", root, files_per_batch=2)
    want = duck_rows(r.RATINGS_STREAM_REPLAY_SQL, small_dir, ["ratings"])
    assert normalised(resumed.collect()) == normalised(want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_monthly_volume_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(r.ratings_monthly_volume(spark, base), r.RATINGS_MONTHLY_VOLUME_SQL, base, ["ratings"])
