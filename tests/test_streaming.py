"""Streaming jobs: final state equals the batch statement, whatever the
batching, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_comparison import assert_same_rows, duck_rows, normalised
from rillet.plans import employee_history as history
from rillet.plans import scorecards as sc
from rillet.plans import texts as tx
from rillet.streaming import live_posts as lp
from rillet.streaming import scorecards as scs

CASES = [
    (lp.live_post_ingest, lp.LIVE_POST_INGEST_SQL),
    (lp.live_post_word_counts_per_batch, lp.LIVE_POST_WORD_COUNTS_SQL),
    (lp.live_post_running_line_count, lp.LIVE_POST_RUNNING_LINE_COUNT_SQL),
    (lp.live_post_sliding_window_counts, lp.LIVE_POST_SLIDING_WINDOW_COUNTS_SQL),
    (lp.live_post_event_time_counts, lp.LIVE_POST_EVENT_TIME_COUNTS_SQL),
    (lp.live_post_late_rows, lp.LIVE_POST_LATE_ROWS_SQL),
    (lp.live_post_trending_words, lp.LIVE_POST_TRENDING_WORDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), sql, base, ["live_posts"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_scorecard_stream_equals_batch(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(scs.scorecard_stream_totals(spark, base), sc.SCORECARD_PLAYER_TOTALS_SQL, base,
                     ["scorecards"])


def _arrivals(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files, one after another in ``order_col`` order,
    the way files of a stream arrive."""
    tiles = df.withColumn("_tile", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        tiles.where(F.col("_tile") == i).drop("_tile").coalesce(1).write.parquet(
            os.path.join(folder, f"arrival-{i:03d}"))
    return folder + "/*"


def test_scorecard_stream_restart_and_redelivery(spark, small_dir, scratch):
    src = os.path.join(scratch, "cards")
    spark.read.parquet(f"{small_dir}/scorecards.parquet").repartition(3).write.parquet(os.path.join(src, "a"))
    root = os.path.join(scratch, "state")
    first = scs.stream_player_totals(spark, src + "/*", root, glob=None, files_per_batch=1)
    # The same lines delivered again in a new file, after a stop: nothing changes.
    spark.read.parquet(f"{small_dir}/scorecards.parquet").limit(50).write.parquet(os.path.join(src, "b"))
    again = scs.stream_player_totals(spark, src + "/*", root, glob=None, files_per_batch=2)
    want = duck_rows(sc.SCORECARD_PLAYER_TOTALS_SQL.replace("FROM scorecards", f"FROM '{small_dir}/scorecards.parquet'"),
                     small_dir, [])
    assert normalised(first.collect()) == normalised(want) == normalised(again.collect())


def test_window_counts_do_not_depend_on_batching(spark, small_dir, scratch):
    src = _arrivals(spark.read.parquet(f"{small_dir}/live_posts.parquet"), os.path.join(scratch, "posts"),
                    4, "received_at")
    one = lp.word_counts_per_batch(spark, src, os.path.join(scratch, "w1"), glob=None, files_per_batch=1)
    many = lp.word_counts_per_batch(spark, src, os.path.join(scratch, "w4"), glob=None, files_per_batch=4)
    assert normalised(one.collect()) == normalised(many.collect())
    want = duck_rows(lp.LIVE_POST_WORD_COUNTS_SQL, small_dir, ["live_posts"])
    assert normalised(one.collect()) == normalised(want)
    lines = lp.running_line_count(spark, src, os.path.join(scratch, "l1"), glob=None, files_per_batch=1)
    assert normalised(lines.collect()) == normalised(
        duck_rows(lp.LIVE_POST_RUNNING_LINE_COUNT_SQL, small_dir, ["live_posts"]))
    result = lp.event_time_counts(spark, src, os.path.join(scratch, "e1"), glob=None, files_per_batch=1)
    assert result.late.count() == 0
    assert normalised(result.counts.collect()) == normalised(
        duck_rows(lp.LIVE_POST_EVENT_TIME_COUNTS_SQL, small_dir, ["live_posts"]))


def test_posts_in_any_file_order_give_the_same_tables(spark, small_dir, scratch):
    posts = spark.read.parquet(f"{small_dir}/live_posts.parquet")
    parts = os.path.join(scratch, "parts")
    posts.repartition(6, "post_id").write.parquet(os.path.join(parts, "live_posts.parquet"))
    newest_first = _arrivals(posts, os.path.join(scratch, "newest-first"), 5, F.col("received_at").desc())
    for name, stream, sql in [
            ("ingest", lp.ingest_posts, lp.LIVE_POST_INGEST_SQL),
            ("words", lp.word_counts_per_batch, lp.LIVE_POST_WORD_COUNTS_SQL),
            ("lines", lp.running_line_count, lp.LIVE_POST_RUNNING_LINE_COUNT_SQL),
            ("sliding", lp.sliding_window_counts, lp.LIVE_POST_SLIDING_WINDOW_COUNTS_SQL),
            ("event", lambda *a, **k: lp.event_time_counts(*a, **k).counts, lp.LIVE_POST_EVENT_TIME_COUNTS_SQL)]:
        want = normalised(duck_rows(sql, small_dir, ["live_posts"]))
        assert normalised(stream(spark, parts, os.path.join(scratch, f"{name}-1")).collect()) == want, name
        assert normalised(stream(spark, newest_first, os.path.join(scratch, f"{name}-2"), glob=None).collect()) == want, name


def test_late_posts_of_each_run(spark, scratch):
    # Made-up posts: the window of 00:00 ends at 00:10, so 01:10 is in time and a second later is late.
    def write(name, rows):
        (spark.createDataFrame(rows, "post_id long, received_at string, posted_at string, author string, text string")
         .withColumns({c: F.col(c).cast("timestamp") for c in ("received_at", "posted_at")})
         .coalesce(1).write.parquet(os.path.join(scratch, "late", name)))

    def run():
        return lp.late_posts(spark, os.path.join(scratch, "late/*"), os.path.join(scratch, "r"), timedelta(hours=1), glob=None)

    write("a", [(1, "2026-03-02 01:10:00", "2026-03-02 00:03:00", "a", "x"), (2, "2026-03-02 01:10:01", "2026-03-02 00:03:00", "a", "x"),
                (3, "2026-03-02 09:00:00", None, "a", "x")])
    first = run()
    assert (first.found, [r.post_id for r in first.rows.collect()]) == (1, [2])
    write("b", [(2, "2026-03-02 01:10:01", "2026-03-02 00:03:00", "a", "x"), (4, "2026-03-03 00:00:00", "2026-03-02 00:00:00", "b", None)])
    second = run()
    assert (second.found, sorted(r.post_id for r in second.rows.collect())) == (1, [2, 4])


def test_live_scoring_equals_batch_scoring(spark, small_dir, scratch):
    model_path = os.path.join(scratch, "model")
    tx.sentiment_model_job(spark, small_dir, model_path)
    src = _arrivals(spark.read.parquet(f"{small_dir}/live_posts.parquet"), os.path.join(scratch, "posts"),
                    3, "received_at")
    live = lp.score_stream(spark, src, model_path, os.path.join(scratch, "s"), glob=None)
    model = PipelineModel.load(model_path)
    batch = tx.score_texts(model, spark.read.parquet(src).where("text IS NOT NULL")
                           .dropDuplicates(["post_id"]).select("post_id", "received_at", "text"))
    assert normalised(live.collect()) == normalised(
        batch.select("post_id", "received_at", "prediction", "text").collect())


def test_continuous_scoring_picks_up_new_files(spark, small_dir, scratch):
    model_path = os.path.join(scratch, "model")
    tx.sentiment_model_job(spark, small_dir, model_path)
    posts = spark.read.parquet(f"{small_dir}/live_posts.parquet")
    src = os.path.join(scratch, "incoming")
    cut = posts.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    first, second = posts.where(F.col("received_at") < cut), posts.where(F.col("received_at") >= cut)
    first.coalesce(1).write.parquet(os.path.join(src, "f1"))
    root = os.path.join(scratch, "live")
    query = lp.start_live_scoring(spark, src + "/*", model_path, root, every="200 milliseconds", glob=None)
    try:
        query.processAllAvailable()
        second.coalesce(1).write.parquet(os.path.join(src, "f2"))
        query.processAllAvailable()
    finally:
        query.stop()
    want = posts.where("text IS NOT NULL").select("post_id").distinct().count()
    assert lp.read_predictions(spark, root).count() == want


def _halves(spark, small_dir, folder):
    posts = spark.read.parquet(f"{small_dir}/live_posts.parquet")
    cut = posts.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    early = posts.where(F.col("received_at") < cut)
    late = posts.where(F.col("received_at") >= cut)
    return early, late


def test_ingest_resumes_without_loss_or_duplicates(spark, small_dir, scratch):
    early, late = _halves(spark, small_dir, scratch)
    src = os.path.join(scratch, "in")
    early.coalesce(1).write.parquet(os.path.join(src, "a"))
    root = os.path.join(scratch, "ingest")
    lp.ingest_posts(spark, src + "/*", root, glob=None)
    late.coalesce(1).write.parquet(os.path.join(src, "b"))
    table = lp.ingest_posts(spark, src + "/*", root, glob=None)
    want = duck_rows(lp.LIVE_POST_INGEST_SQL, small_dir, ["live_posts"])
    assert normalised(table.collect()) == normalised(want)


def test_running_total_survives_restart(spark, small_dir, scratch):
    early, late = _halves(spark, small_dir, scratch)
    src = os.path.join(scratch, "in")
    early.coalesce(1).write.parquet(os.path.join(src, "a"))
    root = os.path.join(scratch, "lines")
    lp.running_line_count(spark, src + "/*", root, glob=None)
    late.coalesce(1).write.parquet(os.path.join(src, "b"))
    resumed = lp.running_line_count(spark, src + "/*", root, glob=None)
    want = duck_rows(lp.LIVE_POST_RUNNING_LINE_COUNT_SQL, small_dir, ["live_posts"])
    assert normalised(resumed.collect()) == normalised(want)


def test_micro_batch_word_counts_reset_every_batch(spark, scratch):
    from rillet.streaming.text_lines import micro_batch_word_counts
    src = os.path.join(scratch, "lines")
    os.makedirs(src)
    # Made-up lines for the test, one file per arrival.
    for i, text in enumerate(["a b a\n", "b  b\n", "A, a\n"]):
        path = os.path.join(src, f"f{i}.txt")
        with open(path, "w") as fh:
            fh.write(text)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    counts = micro_batch_word_counts(spark, src, os.path.join(scratch, "wc"))
    got = sorted((r.batch_id, r.word, r["count"]) for r in counts.collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "", 1), (1, "b", 2), (2, "A,", 1), (2, "a", 1)]


def test_scorecard_stream_with_a_hot_group_of_copies(spark, scratch):
    src = os.path.join(scratch, "hot")
    # One line repeated as a third of all rows, spread over several files.
    rows = [("s", 1, "Game=1,Goals=3,Ann=3")] * 600 + [("s", i, f"Game={i},Goals=1,P{i % 9}=1") for i in range(2, 1202)]
    spark.createDataFrame(rows, "source string, line_no long, line string").repartition(6).write.parquet(src)
    want = sorted(sc.player_totals(sc.distinct_lines(
        spark.createDataFrame(rows, "source string, line_no long, line string"))).collect())
    for files in (1, 3):
        got = scs.stream_player_totals(spark, src, os.path.join(scratch, f"st-{files}"), glob=None, files_per_batch=files)
        assert sorted(got.collect()) == want


def test_scorecard_stream_stopped_between_its_two_logs(spark, scratch, monkeypatch):
    # Made-up lines for the test; their numbers lie in several ranges of the ledger.
    rows = [("s", i, f"Game={i},P{i % 9}=1") for i in [*range(1, 60), 32768, 32769, 65536, 65537, 10 ** 12]]
    src, root = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    lines = spark.createDataFrame(rows, "source string, line_no long, line string")
    lines.coalesce(1).write.parquet(os.path.join(src, "a"))
    want = sorted(sc.player_totals(lines).collect())
    append, appended = scs.MergeLog.append, []

    def stop_at_second(log, *args):
        appended.append(log.root)
        if len(appended) == 2:
            raise RuntimeError("stopped")
        return append(log, *args)

    monkeypatch.setattr(scs.MergeLog, "append", stop_at_second)
    with pytest.raises(Exception, match="stopped"):
        scs.stream_player_totals(spark, src + "/*", root, glob=None)
    monkeypatch.setattr(scs.MergeLog, "append", append)
    assert sorted(scs.stream_player_totals(spark, src + "/*", root, glob=None).collect()) == want
    more = spark.createDataFrame([*rows[20:], ("s", 60, "P1=5"), ("t", 1, "P1=7")], lines.schema)
    more.coalesce(1).write.parquet(os.path.join(src, "b"))
    want = sorted(sc.player_totals(lines.union(more).distinct()).collect())
    monkeypatch.setattr(scs, "DEFAULT_MAX_PARTS", 1)
    assert sorted(scs.stream_player_totals(spark, src + "/*", root, glob=None).collect()) == want
    ledger = scs.MergeLog(spark, f"{root}/ledger")
    assert ledger.part_count() == 1 and ledger.read(scs.LEDGER_SCHEMA).count() == 5


def test_trending_words_do_not_depend_on_arrival(spark, small_dir, scratch):
    posts = spark.read.parquet(f"{small_dir}/live_posts.parquet")
    src, root = os.path.join(scratch, "posts"), os.path.join(scratch, "state")
    _arrivals(posts.where("post_id % 3 > 0"), src, 3, F.desc("received_at"))
    lp.trending_words(spark, src + "/*", root, glob=None)
    # After a stop, the other posts come with copies of earlier ones.
    posts.where("post_id % 3 = 0 OR post_id % 5 = 0").coalesce(1).write.parquet(os.path.join(src, "later"))
    got = lp.trending_words(spark, src + "/*", root, glob=None)
    assert normalised(got.collect()) == normalised(duck_rows(lp.LIVE_POST_TRENDING_WORDS_SQL, small_dir, ["live_posts"]))


def test_late_versions_correct_the_history(spark, scratch):
    src, root = os.path.join(scratch, "feed"), os.path.join(scratch, "state")

    # Made-up employee versions: (day of January, department) of one person.
    def deliver(name, *versions):
        rows = ", ".join(f"(1L, 'Ann', 'female', '{dept}', '40', CAST(NULL AS STRING), TIMESTAMP '2024-01-{day:02d}')" for day, dept in versions)
        spark.sql(f"SELECT * FROM VALUES {rows}").toDF(*history.COLUMNS).coalesce(1).write.parquet(os.path.join(src, name))
        found = history.merge_history(spark, src + "/*", root).orderBy("valid_from").collect()
        return [(x.valid_from.day, x.valid_to and x.valid_to.day, x.deptid) for x in found]

    assert deliver("a", (2, "10"), (6, "10")) == [(2, None, "10")]
    assert deliver("b", (4, "20")) == [(2, 4, "10"), (4, 6, "20"), (6, None, "10")]
    assert deliver("c", (1, "10"), (4, "20"), (8, "10")) == [(1, 4, "10"), (4, 6, "20"), (6, None, "10")]
