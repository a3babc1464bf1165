"""Live film posts: ingest, per-batch and windowed counts, live scoring.

About one post in a hundred is redelivered (an exact copy, same ``post_id``).
Every job reads the files as a stream with an explicit schema and a bounded
number of files per micro-batch, keeps its progress in a checkpoint and commits
its output per batch id, so a stop and restart neither loses nor repeats rows.

Files may come in any order. A micro-batch is therefore reduced on its own (to
counts, or to one row per post) and merged with the others when the table is
read: no watermark drops a row, and no state is held in memory between batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.texts import plain_words
from rillet.operators.mergelog import DEFAULT_MAX_PARTS, MergeLog
from rillet.operators.positions import running_total
from rillet.plans.texts import trained_sentiment_model
from rillet.session import work_dir
from rillet.streaming.feeds import FILES_PER_BATCH, file_stream, logged, run_available, run_reduced, start_stream

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("posted_at", T.TimestampType()), T.StructField("author", T.StringType()),
    T.StructField("text", T.StringType()),
])
COLUMNS = [f.name for f in POST_SCHEMA.fields]
TABLE_GLOB = "live_posts.parquet"
# How long after its end a posting-time window counts as final.
POSTING_LATENESS = timedelta(hours=12)


def post_stream(spark: SparkSession, source_dir: str, glob: str | None = TABLE_GLOB,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Live posts as a file stream with the post schema."""
    return file_stream(spark, source_dir, POST_SCHEMA, glob=glob, max_files_per_trigger=files_per_batch)


def one_per_post(posts: DataFrame) -> DataFrame:
    """One row per post_id; copies of a post are identical."""
    return posts.dropDuplicates(["post_id"])


def added_up(*keys: str, count: str):
    """Merge step of counts: the sum of ``count`` for each of ``keys``."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum(count).alias(count))


def ingest_posts(spark: SparkSession, source_dir: str, root: str, glob: str | None = TABLE_GLOB,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream posts into a posts table without redelivered copies."""
    stream = post_stream(spark, source_dir, glob, files_per_batch).select(*COLUMNS)
    return run_reduced(spark, stream, root, one_per_post, one_per_post)


def live_post_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The posts table after the whole stream has arrived."""
    return ingest_posts(spark, base_dir, work_dir(spark, "live-ingest"))


def words(text: F.Column) -> F.Column:
    """Split at every single space; empty words count; null text gives none."""
    return F.split(text, " ", -1)


def word_counts_per_batch(spark: SparkSession, source_dir: str, root: str, glob: str | None = TABLE_GLOB,
                          files_per_batch: int = FILES_PER_BATCH, batch_seconds: int = 3) -> DataFrame:
    """Word counts within each arrival interval, reset every interval."""
    def count(posts: DataFrame) -> DataFrame:
        return (posts.select(F.window("received_at", f"{batch_seconds} seconds").start.alias("batch_start"),
                             F.explode(words(F.col("text"))).alias("word"))
                .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count")))

    return run_reduced(spark, post_stream(spark, source_dir, glob, files_per_batch), root, count,
                       added_up("batch_start", "word", count="count"))


def live_post_word_counts_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts within each 3-second arrival batch."""
    return word_counts_per_batch(spark, base_dir, work_dir(spark, "live-words"))


def batch_line_counts(spark: SparkSession, source_dir: str, root: str, glob: str | None = TABLE_GLOB,
                      files_per_batch: int = FILES_PER_BATCH, batch_seconds: int = 3) -> DataFrame:
    """Rows per arrival interval, continued across restarts."""
    def count(posts: DataFrame) -> DataFrame:
        return (posts.groupBy(F.window("received_at", f"{batch_seconds} seconds").alias("w"))
                .agg(F.count(F.lit(1)).alias("lines"))
                .select(F.col("w.start").alias("batch_start"), "lines"))

    return run_reduced(spark, post_stream(spark, source_dir, glob, files_per_batch), root, count,
                       added_up("batch_start", count="lines"))


def running_line_count(spark: SparkSession, source_dir: str, root: str, glob: str | None = TABLE_GLOB,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rows per 3-second arrival batch and the running total so far."""
    counts = batch_line_counts(spark, source_dir, root, glob, files_per_batch)
    return running_total(counts, "batch_start", "lines", "total").select("batch_start", "lines", "total")


def live_post_running_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per arrival batch and the running total of posts seen so far."""
    return running_line_count(spark, base_dir, work_dir(spark, "live-lines"))


def sliding_window_counts(spark: SparkSession, source_dir: str, root: str, glob: str | None = TABLE_GLOB,
                          files_per_batch: int = FILES_PER_BATCH, length: int = 6, slide: int = 3) -> DataFrame:
    """Rows per ``length``-second arrival window, sliding every ``slide`` seconds."""
    def count(posts: DataFrame) -> DataFrame:
        return (posts.groupBy(F.window("received_at", f"{length} seconds", f"{slide} seconds").alias("w"))
                .agg(F.count(F.lit(1)).alias("lines"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines"))

    return run_reduced(spark, post_stream(spark, source_dir, glob, files_per_batch), root, count,
                       added_up("window_start", "window_end", count="lines"))


def live_post_sliding_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per 6-second arrival window, sliding every 3 seconds."""
    return sliding_window_counts(spark, base_dir, work_dir(spark, "live-sliding"))


def trending_words(spark: SparkSession, source_dir: str, root: str, glob: str | None = TABLE_GLOB,
                   files_per_batch: int = FILES_PER_BATCH, n: int = 10) -> DataFrame:
    """For every clock hour of arrival but the first, the ``n`` words that gained most posts on the hour before.

    A gain is divided by the square root of the earlier number of posts plus one, so that a common word
    needs a larger one. A post counts once for each of its words, however often it arrives.
    """
    def post_words(posts: DataFrame) -> DataFrame:
        said = F.array_distinct(F.coalesce(plain_words(F.col("text")), F.array().cast("array<string>")))
        return one_per_post(posts.where(F.col("received_at").isNotNull())
                            .select("post_id", F.window("received_at", "1 hour").start.alias("hour_start"), said.alias("words")))

    posts = run_reduced(spark, post_stream(spark, source_dir, glob, files_per_batch), root, post_words, one_per_post)
    counts = (posts.select("hour_start", F.explode("words").alias("word"))
              .groupBy("hour_start", "word").agg(F.count(F.lit(1)).alias("posts")))
    # An hour's counts are also the next hour's counts of before.
    both = counts.select("hour_start", "word", "posts", F.lit(0).cast("bigint").alias("posts_before")).unionByName(
        counts.select((F.col("hour_start") + F.lit(timedelta(hours=1))).alias("hour_start"), "word",
                      F.lit(0).cast("bigint").alias("posts"), F.col("posts").alias("posts_before")))
    gain = F.round((F.col("posts") - F.col("posts_before")) / F.sqrt(F.col("posts_before") + 1), 6)
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("score"), "word"))
    return (both.groupBy("hour_start", "word").agg(F.sum("posts").alias("posts"), F.sum("posts_before").alias("posts_before"))
            .withColumn("score", gain)
            .where((F.col("score") > 0) & (F.col("hour_start") > posts.select(F.min("hour_start")).scalar()))
            .withColumn("rank", rank).where(F.col("rank") <= n)
            .select("hour_start", "rank", "word", "posts", "posts_before", "score"))


def live_post_trending_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour by hour, the ten words whose use in posts has risen most."""
    return trending_words(spark, base_dir, work_dir(spark, "live-trends"))


def with_posting_window(posts: DataFrame, minutes: int = 10) -> DataFrame:
    """Posts that have a posting time, with the start of their window of it."""
    return (posts.where(F.col("posted_at").isNotNull())
            .withColumn("window_start", F.window("posted_at", f"{minutes} minutes").start))


def is_late(lateness: timedelta, minutes: int = 10) -> F.Column:
    """Whether a post arrived after its window's end plus ``lateness``."""
    return F.col("received_at") > F.col("window_start") + F.lit(timedelta(minutes=minutes) + lateness)


@dataclass
class EventTimeResult:
    counts: DataFrame
    late: DataFrame


def event_time_counts(spark: SparkSession, source_dir: str, root: str, glob: str | None = TABLE_GLOB,
                      files_per_batch: int = FILES_PER_BATCH, minutes: int = 10,
                      lateness: timedelta = POSTING_LATENESS) -> EventTimeResult:
    """Distinct posts per window of posting time, late arrivals in their own window.

    ``late`` holds the posts that came after their window was final, that is
    later than ``lateness`` after its end; they count in their window all the same.
    """
    def keys(posts: DataFrame) -> DataFrame:
        return one_per_post(with_posting_window(posts, minutes).select("post_id", "window_start", "received_at"))

    posts = run_reduced(spark, post_stream(spark, source_dir, glob, files_per_batch), root, keys, one_per_post)
    return EventTimeResult(posts.groupBy("window_start").agg(F.count(F.lit(1)).alias("posts")),
                           posts.where(is_late(lateness, minutes)))


def live_post_event_time_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per 10-minute window of posting time."""
    return event_time_counts(spark, base_dir, work_dir(spark, "live-event-time")).counts


@dataclass
class LatePosts:
    rows: DataFrame
    found: int


def late_posts(spark: SparkSession, source_dir: str, root: str, lateness: timedelta,
               glob: str | None = TABLE_GLOB, files_per_batch: int = FILES_PER_BATCH) -> LatePosts:
    """Posts that arrive later than ``lateness`` after the end of their posting-time window.

    ``rows`` are those of all runs so far, ``found`` is the number that this run added.
    """
    def late(posts: DataFrame) -> DataFrame:
        return one_per_post(with_posting_window(posts).where(is_late(lateness))
                            .select("post_id", "window_start", "posted_at", "received_at"))

    stream = post_stream(spark, source_dir, glob, files_per_batch)
    before = one_per_post(logged(spark, stream, root, late)).count()
    rows = run_reduced(spark, stream, root, late, one_per_post)
    return LatePosts(rows, rows.count() - before)


def live_post_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts that arrive more than an hour after their 10-minute posting-time window."""
    return late_posts(spark, base_dir, work_dir(spark, "live-late"), timedelta(hours=1)).rows


def score_into(log: MergeLog, model: PipelineModel):
    """Micro-batch step: score posts that have text, one row per post, and log the predictions.

    The log is folded now and then, so that a stream that runs for long leaves few parts to read.
    """
    def commit(batch: DataFrame, batch_id: int) -> None:
        posts = one_per_post(batch.where(F.col("text").isNotNull()).select("post_id", "received_at", "text"))
        log.append(batch_id, model.transform(posts).select("post_id", "received_at", "prediction", "text"))
        if batch_id % DEFAULT_MAX_PARTS == DEFAULT_MAX_PARTS - 1:
            log.maybe_compact(PREDICTION_SCHEMA, one_per_post)

    return commit


def start_live_scoring(spark: SparkSession, source_dir: str, model_path: str, root: str,
                       every: str = "1 second", glob: str | None = TABLE_GLOB,
                       files_per_batch: int = FILES_PER_BATCH):
    """Keep scoring arriving posts every ``every``; returns the running query.

    Predictions accumulate in the merge log under ``root``/predictions; read
    them with :func:`read_predictions`.
    """
    commit = score_into(MergeLog(spark, f"{root}/predictions"), PipelineModel.load(model_path))
    return start_stream(post_stream(spark, source_dir, glob, files_per_batch), f"{root}/checkpoint", commit,
                        every=every, name="live_post_scoring")


PREDICTION_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("prediction", T.DoubleType()), T.StructField("text", T.StringType()),
])


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Committed predictions, one row per post_id."""
    log = MergeLog(spark, f"{root}/predictions")
    predictions = log.read(PREDICTION_SCHEMA)
    return one_per_post(predictions) if log.part_count() > 1 else predictions


def score_stream(spark: SparkSession, source_dir: str, model_path: str, root: str,
                 glob: str | None = TABLE_GLOB, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Score arriving posts with a stored text model; write predictions per batch.

    The model (features with their stored document frequencies, and the
    classifier) is loaded once and applied row by row, so a post's
    prediction does not depend on what else is in its batch.
    """
    commit = score_into(MergeLog(spark, f"{root}/predictions"), PipelineModel.load(model_path))
    run_available(post_stream(spark, source_dir, glob, files_per_batch), f"{root}/checkpoint", commit)
    return read_predictions(spark, root)


def live_post_sentiment_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and store the sentiment model, then score the live posts with it."""
    model_path = trained_sentiment_model(spark, base_dir)
    return score_stream(spark, base_dir, model_path, work_dir(spark, "live-scoring"))


# --- SQL statements of the same results, for checking -------------------------

LIVE_POST_INGEST_SQL = """
SELECT DISTINCT ON (post_id) post_id, received_at, posted_at, author, text FROM live_posts
"""

LIVE_POST_WORD_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch_us(received_at) / 3000000) * 3) AS batch_start, word, count(*) AS count
FROM (SELECT received_at, unnest(string_split(text, ' ')) AS word FROM live_posts WHERE text IS NOT NULL)
GROUP BY 1, 2
"""

LIVE_POST_RUNNING_LINE_COUNT_SQL = """
WITH b AS (SELECT to_timestamp(floor(epoch_us(received_at) / 3000000) * 3) AS batch_start, count(*) AS lines
           FROM live_posts GROUP BY 1)
SELECT batch_start, lines, CAST(sum(lines) OVER (ORDER BY batch_start) AS BIGINT) AS total FROM b
"""

LIVE_POST_SLIDING_WINDOW_COUNTS_SQL = """
WITH k AS (SELECT CAST(floor(epoch_us(received_at) / 3000000) AS BIGINT) AS k FROM live_posts),
w AS (SELECT k AS s FROM k UNION ALL SELECT k - 1 FROM k)
SELECT to_timestamp(s * 3) AS window_start, to_timestamp(s * 3 + 6) AS window_end, count(*) AS lines
FROM w GROUP BY s
"""

LIVE_POST_TRENDING_WORDS_SQL = r"""
WITH p AS (SELECT DISTINCT post_id, date_trunc('hour', received_at) AS h, text FROM live_posts),
w AS (SELECT h, word, count(*) AS posts
      FROM (SELECT DISTINCT post_id, h, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')) AS word FROM p) GROUP BY h, word),
s AS (SELECT w.h, w.word, w.posts, coalesce(b.posts, 0) AS before,
             round((w.posts - coalesce(b.posts, 0)) / sqrt(coalesce(b.posts, 0) + 1), 6) AS score
      FROM w LEFT JOIN w b ON b.word = w.word AND b.h = w.h - INTERVAL 1 HOUR),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY score DESC, word) AS rank
      FROM s WHERE score > 0 AND h > (SELECT min(h) FROM p))
SELECT h AS hour_start, rank, word, posts, before AS posts_before, score FROM r WHERE rank <= 10
"""

LIVE_POST_EVENT_TIME_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch_us(posted_at) / 600000000) * 600) AS window_start, count(*) AS posts
FROM (SELECT DISTINCT ON (post_id) post_id, posted_at FROM live_posts WHERE posted_at IS NOT NULL)
GROUP BY 1
"""

LIVE_POST_LATE_ROWS_SQL = """
SELECT post_id, window_start, posted_at, received_at
FROM (SELECT DISTINCT ON (post_id) post_id, posted_at, received_at,
             to_timestamp(floor(epoch_us(posted_at) / 600000000) * 600) AS window_start
      FROM live_posts WHERE posted_at IS NOT NULL)
WHERE epoch_us(received_at) > epoch_us(window_start) + 4200000000
"""
