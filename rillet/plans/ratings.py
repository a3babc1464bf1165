"""Film rating jobs: current pair ratings, title and user summaries,
approximate statistics, ordered export and matrix factorisation.

Usable ratings are non-null and within 1..10. A user may re-rate a title;
the pair's rating is the mean of its usable rows at the latest ``rated_at``.
The pair table is two partial aggregates: per (user, title, time), which
collapses exact repeats in every task before its exchange, then latest time
per (user, title) over those already reduced rows. One title draws about a
tenth of all rows, but (user, title) keys spread it evenly; title-level
summaries are partial aggregates, so the hot title is pre-summed in every
task, and the title catalogue joins only aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.sampling import is_held_out
from rillet.learn.evaluation import root_mean_squared_error
from rillet.learn.factors import RatingFactors, fit_rating_factors, product, recommend
from rillet.learn.similarity import similar_items
from rillet.learn.store import model_root, save_committed, stored_at
from rillet.operators.mergelog import MergeLog
from rillet.operators.positions import with_positions
from rillet.session import work_dir
from rillet.sources.tables import read_table, table_path
from rillet.streaming.feeds import FILES_PER_BATCH, file_stream, run_available, run_update_aggregate

PAIR = ["user_id", "item_id"]
RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("rated_at", T.TimestampType()),
])
ALS_RANK = 10
ALS_ITERATIONS = 5
ALS_REG = 0.1
ALS_SEED = 42
PROBE_TITLES = 20
# Titles whose bits share one number.
PROBE_BITS = 63
# Rows whose pairs one task adds up.
PART_ROWS = 500_000


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ratings").select("user_id", "item_id", "rating", "rated_at")


def titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "titles")


def usable(df: DataFrame) -> DataFrame:
    """Ratings that are present and within 1..10."""
    return df.where(F.col("rating").isNotNull() & (F.col("rating") >= 1) & (F.col("rating") <= 10))


def pair_state(rows: DataFrame, ranked: bool = False) -> DataFrame:
    """Per pair: latest rated_at with the sum and count of ratings at that time.

    Sums and counts (not the mean) are kept so states of separately merged
    batches combine exactly. ``ranked`` finds the latest rows before they are added
    up, which takes one exchange instead of two but sends every repeat of them.
    """
    rating_rows = F.count(F.lit(1)).alias("rating_rows")
    if ranked:
        return newest_rows_state(rows, F.sum(timed("rating")).alias("rating_sum"), rating_rows)
    return latest_time_state(rows.groupBy(*PAIR, "rated_at").agg(F.sum("rating").alias("rating_sum"), rating_rows))


def latest_time_state(per_time: DataFrame) -> DataFrame:
    """Per pair, the (rated_at, rating_sum, rating_rows) row with the latest time.

    Times are unique per pair here, so ``max_by`` is deterministic; its
    buffers are fixed-width, so this is a hash aggregate with a partial step.
    """
    return per_time.groupBy(*PAIR).agg(
        F.max("rated_at").alias("rated_at"),
        F.max_by("rating_sum", "rated_at").alias("rating_sum"),
        F.max_by("rating_rows", "rated_at").alias("rating_rows"))


def newest_rows_state(rows: DataFrame, *sums: F.Column) -> DataFrame:
    """Per pair: its latest rated_at, and ``sums`` over its rows of that time.

    Every task drops older rows before the exchange, which the ranks and the sums share.
    """
    newest_first = Window.partitionBy(*PAIR).orderBy(F.desc_nulls_last("rated_at"))
    return (rows.withColumn("_age", F.rank().over(newest_first)).where(F.col("_age") == 1)
            .groupBy(*PAIR, "rated_at").agg(*sums))


def timed(column: str) -> F.Column:
    """``column``, or null without a ``rated_at``: a pair that was never rated at a known time has no current rating."""
    return F.when(F.col("rated_at").isNotNull(), F.col(column))


def pair_ratings(raw: DataFrame) -> DataFrame:
    """(user_id, item_id, rating, rated_at): the current rating of each pair."""
    return (pair_state(usable(raw))
            .select(*PAIR, (F.col("rating_sum") / F.col("rating_rows")).alias("rating"), "rated_at"))


def pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current pair ratings of the stored ratings table."""
    return pair_ratings(ratings(spark, base_dir))


def dealt_by_pair(rows: DataFrame) -> DataFrame:
    """``rows`` in parts of about ``PART_ROWS``, each pair in one of them.

    Pairs hardly repeat, so adding them up before an exchange would hold nearly every row that a task
    reads and spare the exchange nothing. Here all aggregates per pair share one exchange.
    """
    return rows.repartition(rows.count() // PART_ROWS + rows.sparkSession.sparkContext.defaultParallelism, *PAIR)


def ratings_latest_per_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rating of every user and title pair."""
    return pairs(spark, base_dir)


def title_stats(pair_df: DataFrame) -> DataFrame:
    """Per item: raters (pairs) and the sum of pair ratings."""
    return pair_df.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters"),
                                          F.sum("rating").alias("rating_total"))


def title_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per title: raters, mean pair rating and the title text."""
    stats = title_stats(pairs(spark, base_dir))
    return (stats.join(titles(spark, base_dir).select("item_id", "title"), "item_id")
            .select("item_id", "title", "raters",
                    (F.col("rating_total") / F.col("raters")).alias("mean_rating")))


def title_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """(item_id, genre, release_year): one row per distinct genre of a title."""
    return (titles(spark, base_dir)
            .select("item_id", "release_year", F.explode(F.array_distinct("genres")).alias("genre")))


def genre_year_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs and mean pair rating per genre and release year.

    Pair ratings are first summed per title, so only one row per title
    meets the genre table.
    """
    stats = title_stats(pairs(spark, base_dir))
    return (stats.join(title_genres(spark, base_dir), "item_id")
            .groupBy("genre", "release_year")
            .agg(F.sum("raters").cast("bigint").alias("pairs"), F.sum("rating_total").alias("t"))
            .select("genre", "release_year", "pairs", (F.col("t") / F.col("pairs")).alias("mean_rating")))


def user_rating_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: rated titles, mean pair rating, first and last usable rating time.

    Each pair carries its earliest and latest usable time through the pair
    aggregate, so the per-user step needs no join back to the raw rows.
    """
    per_time = (dealt_by_pair(usable(ratings(spark, base_dir))).groupBy(*PAIR, "rated_at")
                .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_rows")))
    per_pair = per_time.groupBy(*PAIR).agg(
        F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"),
        F.max_by("rating_sum", "rated_at").alias("rating_sum"),
        F.max_by("rating_rows", "rated_at").alias("rating_rows"))
    return (per_pair.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.avg(F.col("rating_sum") / F.col("rating_rows")).alias("mean_rating"),
                 F.min("first_at").alias("first_rated_at"), F.max("last_at").alias("last_rated_at")))


def ratings_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable ratings per calendar month of rated_at (in the session time
    zone, UTC by default): rows, distinct raters and mean rating; repeats
    and re-ratings all count."""
    month = F.date_trunc("month", F.col("rated_at"))
    return (usable(ratings(spark, base_dir)).groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.countDistinct("user_id").alias("raters"),
                 F.avg("rating").alias("mean_rating")))


def ratings_distinct_users_approx(spark: SparkSession, base_dir: str,
                                  lg_size: int = 12) -> DataFrame:
    """Approximate distinct raters per title, from sketches of up to 2 ** ``lg_size`` slots that stay small for small titles."""
    return (ratings(spark, base_dir).groupBy("item_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_size)).alias("users_approx")))


def rating_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair count and median pair rating (the lower one of two) per genre.

    Pairs are counted per title and rating before they meet the genres. Ratings take few
    distinct values, so the running counts per genre are short and the median is exact.
    """
    counts = pairs(spark, base_dir).groupBy("item_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    per_genre = (counts.join(title_genres(spark, base_dir).select("item_id", "genre"), "item_id")
                 .groupBy("genre", "rating").agg(F.sum("n").alias("n")))
    genre = Window.partitionBy("genre")
    return (per_genre.select("genre", "rating", F.sum("n").over(genre).alias("pairs"), F.sum("n").over(genre.orderBy("rating")).alias("_upto"))
            .where(F.col("_upto") * 2 >= F.col("pairs"))
            .groupBy("genre").agg(F.max("pairs").alias("pairs"), F.min("rating").alias("median_approx")))


def most_rated(spark: SparkSession, base_dir: str, n: int) -> DataFrame:
    """The ``n`` catalogue titles with the most raters, ties to smaller ids."""
    stats = title_stats(pairs(spark, base_dir)).join(
        titles(spark, base_dir).select("item_id", "title"), "item_id")
    return stats.orderBy(F.desc("raters"), F.asc("item_id")).limit(n)


def most_rated_titles(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` titles by raters, with their rank."""
    top = most_rated(spark, base_dir, n)
    # The window sees only the n rows left after the distributed top-n.
    rank = F.row_number().over(Window.orderBy(F.desc("raters"), "item_id"))
    return top.select(rank.cast("int").alias("rank"), "item_id", "title", "raters")


def ratings_distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ratings with whole-row repeats removed."""
    return ratings(spark, base_dir).distinct()


def titles_first_n(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` catalogue titles with the smallest ids."""
    return titles(spark, base_dir).select("item_id", "title", "genres", "release_year") \
        .orderBy("item_id").limit(n)


def sort_order() -> list[F.Column]:
    """user, title and time ascending, then rating with nulls first."""
    return [F.asc("user_id"), F.asc("item_id"), F.asc("rated_at"), F.asc_nulls_first("rating")]


def ratings_sorted_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating with its 1-based position in (user, item, time, rating) order."""
    return with_positions(ratings(spark, base_dir), sort_order(), "pos") \
        .select("pos", "user_id", "item_id", "rating", "rated_at")


def sorted_export_job(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the ordered ratings as files whose name order follows the sort order."""
    ratings_sorted_export(spark, base_dir).orderBy("pos").write.mode("errorifexists").parquet(path)


# --- matrix factorisation ---------------------------------------------------------

def factor_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user_id, item_id, rating) of every pair.

    Equal ratings and titles stand together, which makes the blocks that a fit shuffles compress well.
    """
    known = pair_ratings(dealt_by_pair(ratings(spark, base_dir))).select(*PAIR, "rating")
    return known.sortWithinPartitions("rating", "item_id", "user_id")


def fit_factors(spark: SparkSession, base_dir: str) -> RatingFactors:
    """Explicit-feedback factors (rank 10, 5 iterations, regularisation 0.1) of the pair ratings."""
    return fit_rating_factors(factor_input(spark, base_dir), ALS_RANK, ALS_ITERATIONS, ALS_REG, ALS_SEED)


def factor_model_root(spark: SparkSession, base_dir: str) -> str:
    """Where factor models fitted on these ratings with these settings are stored."""
    return model_root(spark, "rating-factors", [table_path(base_dir, "ratings")], ALS_RANK, ALS_ITERATIONS, ALS_REG, ALS_SEED)


def stored_factors(spark: SparkSession, base_dir: str) -> RatingFactors:
    """The stored factor model for these ratings, fitted and stored if absent."""
    path = stored_at(spark, factor_model_root(spark, base_dir), lambda: fit_factors(spark, base_dir))
    return RatingFactors.load(spark, path, ALS_RANK)


def title_rating_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank-10 user factors of the rating matrix; they are stored together with the title factors."""
    path = save_committed(spark, fit_factors(spark, base_dir), factor_model_root(spark, base_dir))
    return RatingFactors.load(spark, path, ALS_RANK).users


def factors_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Fit, write user and title factors under ``out_dir``, report the fit error."""
    fit_factors(spark, base_dir).save(out_dir)
    scored = RatingFactors.load(spark, out_dir, ALS_RANK).transform(factor_input(spark, base_dir))
    return {"rmse": root_mean_squared_error(scored, "rating", "prediction"), "out_dir": out_dir}


def ratings_factor_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit error of the stored rank-10 factors: pairs and root mean square error."""
    scored = stored_factors(spark, base_dir).transform(factor_input(spark, base_dir))
    return scored.agg(F.count(F.lit(1)).alias("pairs"),
                      F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("rmse"))


def title_rating_predictions(spark: SparkSession, base_dir: str, n: int = PROBE_TITLES) -> DataFrame:
    """Predicted rating of every rating user for each of the ``n`` most rated titles.

    The ``n`` titles and their factors are a bounded summary brought to the
    driver. One aggregate per user tells which of them the user has rated, a bit for each.
    """
    model = stored_factors(spark, base_dir)
    top = most_rated(spark, base_dir, n).join(model.titles, "item_id").select("item_id", "features").collect()
    catalogue = titles(spark, base_dir).select("item_id")
    # A pair is rated if any of its rows is usable, so the rows need not be made one per pair.
    known = usable(ratings(spark, base_dir)).join(catalogue, "item_id", "left_semi")
    if not top:
        return known.select("user_id", F.lit(0).cast("bigint").alias("item_id"), F.lit(False).alias("rated"),
                            F.lit(0.0).alias("prediction")).limit(0)
    bits = [(r, k // PROBE_BITS, 1 << k % PROBE_BITS) for k, r in enumerate(top)]
    own = [F.coalesce(*(F.when(F.col("item_id") == r.item_id, F.lit(bit).cast("bigint")) for r, at, bit in bits if at == word),
                      F.lit(0).cast("bigint")) for word in range(bits[-1][1] + 1)]
    users = known.groupBy("user_id").agg(*(F.bit_or(x).alias(f"_rated_{word}") for word, x in enumerate(own)))
    probes = F.array(*(F.struct(F.lit(r.item_id).alias("item_id"), F.array(*map(F.lit, r.features)).alias("_title"),
                                F.col(f"_rated_{word}").bitwiseAND(F.lit(bit).cast("bigint")).alias("_rated")) for r, word, bit in bits))
    return (users.join(model.users, "user_id").select("user_id", "features", F.inline(probes))
            .select("user_id", "item_id", (F.col("_rated") != 0).alias("rated"),
                    product(F.col("features"), F.col("_title"), ALS_RANK).alias("prediction")))


def recommendations_job(spark: SparkSession, base_dir: str, path: str, n: int = 10) -> None:
    """Write for every user the ``n`` titles not yet rated that the stored factors rate highest."""
    catalogue = titles(spark, base_dir).select("item_id", "title")
    best = recommend(stored_factors(spark, base_dir), catalogue, pairs(spark, base_dir).select(*PAIR), n)
    best.join(catalogue, "item_id").select("user_id", "rank", "item_id", "title", "prediction").write.parquet(path)


def title_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every user, the ten titles not yet rated that they should like best."""
    path = work_dir(spark, "recommendations")
    recommendations_job(spark, base_dir, path)
    return spark.read.parquet(path)


def similar_titles(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """For every title, the ``n`` titles most alike by the ratings of the users they share."""
    catalogue = titles(spark, base_dir).select("item_id", "title")
    known = factor_input(spark, base_dir).join(catalogue, "item_id", "left_semi")
    return (similar_items(known, n).join(catalogue.toDF("similar_item_id", "similar_title"), "similar_item_id")
            .select("item_id", "rank", "similar_item_id", "similar_title", "similarity"))


# --- choosing the settings of the factor model ------------------------------------------

CHOICE_RANKS = (5, 10, 20)
CHOICE_REGULARISATIONS = (0.05, 0.1, 0.2)
CHOICE_SCHEMA = "rank int, regularisation double, scored_pairs bigint, rmse double, chosen boolean"


def chosen_model_root(spark: SparkSession, base_dir: str) -> str:
    """Where the factor models with the settings chosen for these ratings are stored."""
    return model_root(spark, "chosen-rating-factors", [table_path(base_dir, "ratings")],
                      CHOICE_RANKS, CHOICE_REGULARISATIONS, ALS_ITERATIONS, ALS_SEED)


def rating_model_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error on held-out pairs of factor models with each rank and regularisation, and which is best.

    A tenth of the pairs is held out by key. Those whose user and title both have other pairs are scored.
    The best setting is fitted again on all pairs and stored under :func:`chosen_model_root`. Without a
    scored pair there is no error, so no setting is chosen and none is stored.
    """
    path = work_dir(spark, "rating-split")
    held_out = is_held_out(F.concat_ws(":", *PAIR), 10)
    factor_input(spark, base_dir).withColumn("held_out", held_out).write.parquet(path)
    known = spark.read.parquet(path)
    train = known.where(~F.col("held_out")).drop("held_out")
    scored = known.where("held_out").drop("held_out")
    for key in PAIR:
        scored = scored.join(train.select(key).distinct(), key, "left_semi")
    scored.write.parquet(f"{path}-scored")
    scored = spark.read.parquet(f"{path}-scored")
    count = scored.count()
    settings = [(rank, regularisation) for rank in CHOICE_RANKS for regularisation in CHOICE_REGULARISATIONS]
    if not count:
        return spark.createDataFrame([(*s, 0, None, False) for s in settings], CHOICE_SCHEMA)
    errors = {(rank, regularisation): root_mean_squared_error(
        fit_rating_factors(train, rank, ALS_ITERATIONS, regularisation, ALS_SEED).transform(scored), "rating", "prediction")
        for rank, regularisation in settings}
    best = min(settings, key=lambda s: (errors[s], s[0], -s[1]))
    save_committed(spark, fit_rating_factors(known.drop("held_out"), best[0], ALS_ITERATIONS, best[1], ALS_SEED),
                   chosen_model_root(spark, base_dir))
    return spark.createDataFrame([(*s, count, errors[s], s == best) for s in settings], CHOICE_SCHEMA)


# --- merging rating batches ----------------------------------------------------------

STATE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("rated_at", T.TimestampType()), T.StructField("rating_sum", T.DoubleType()),
    T.StructField("rating_rows", T.LongType()),
])


def merge_states(states: DataFrame) -> DataFrame:
    """Combine pair states: sums and counts at equal times add, the latest time wins.

    Associative and commutative, so batches and snapshots merge in any order
    and grouping.
    """
    return newest_rows_state(states, F.sum(timed("rating_sum")).alias("rating_sum"),
                             F.sum("rating_rows").cast("bigint").alias("rating_rows")).select(*STATE_SCHEMA.fieldNames())


def state_ratings(states: DataFrame) -> DataFrame:
    """Pair states to (user_id, item_id, rating, rated_at)."""
    return states.select(*PAIR, (F.col("rating_sum") / F.col("rating_rows")).alias("rating"), "rated_at")


def merged_pairs(log: MergeLog) -> DataFrame:
    """The current-ratings table over the newest snapshot and later batches; a single part has each pair once."""
    states = log.read(STATE_SCHEMA)
    return state_ratings(merge_states(states) if log.part_count() > 1 else states)


def compact_ratings(log: MergeLog) -> str:
    """Fold every committed batch into a new snapshot of pair states."""
    return log.compact(STATE_SCHEMA, merge_states)


def merge_rating_files(spark: SparkSession, source_dir: str, log_root: str, checkpoint_dir: str,
                       glob: str | None = None, files_per_batch: int = 1) -> MergeLog:
    """Stream rating files into the current-ratings merge log, a bounded batch at a time.

    Each micro-batch is reduced to pair states (latest time, rating sum and
    row count there) before it is committed once under its batch id.
    """
    stream = usable(file_stream(spark, source_dir, RATINGS_SCHEMA, glob=glob,
                                max_files_per_trigger=files_per_batch))
    log = MergeLog(spark, log_root)
    run_available(stream, checkpoint_dir,
                  lambda batch, batch_id: log.append(batch_id, pair_state(batch, ranked=True).select(*STATE_SCHEMA.fieldNames())))
    log.maybe_compact(STATE_SCHEMA, merge_states)
    return log


def ratings_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-ratings table after merging all rating batches by (user, title)."""
    root = work_dir(spark, "ratings-merge")
    log = merge_rating_files(spark, base_dir, f"{root}/log", f"{root}/checkpoint", glob="ratings.parquet",
                             files_per_batch=FILES_PER_BATCH)
    return merged_pairs(log)


# --- replaying stored ratings through a streaming aggregate -------------------------

def replay_title_totals(spark: SparkSession, source_dir: str, root: str, glob: str | None = None,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream rating files into per-title totals; return the final totals.

    The streaming aggregate keeps running (count, sum) per title in the
    checkpointed state store; each micro-batch's changed titles are written
    under its batch id, and the current total of a title is the one from its
    latest batch. A restart resumes from the checkpoint, and a replayed batch
    id is skipped, so no row counts twice.
    """
    stream = file_stream(spark, source_dir, RATINGS_SCHEMA, glob=glob,
                         max_files_per_trigger=files_per_batch)
    totals = (stream.where(F.col("rating").isNotNull()).groupBy("item_id")
              .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum")))
    final = run_update_aggregate(spark, totals, ["item_id"], root)
    return final.select("item_id", "ratings", "rating_sum",
                        (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"))


def ratings_stream_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-title rating totals after replaying the stored ratings as a stream."""
    return replay_title_totals(spark, base_dir, work_dir(spark, "ratings-replay"), glob="ratings.parquet")



# --- SQL statements of the same results, for checking -------------------------

_PAIRS_SQL = """
WITH u AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 10),
lt AS (SELECT user_id, item_id, max(rated_at) AS t FROM u GROUP BY user_id, item_id),
pairs AS (
  SELECT u.user_id, u.item_id, avg(u.rating) AS rating, lt.t AS rated_at
  FROM u JOIN lt ON u.user_id = lt.user_id AND u.item_id = lt.item_id AND u.rated_at = lt.t
  GROUP BY u.user_id, u.item_id, lt.t
)
"""

RATINGS_LATEST_PER_PAIR_SQL = _PAIRS_SQL + "SELECT user_id, item_id, rating, rated_at FROM pairs"

RATINGS_UPSERT_MERGE_SQL = RATINGS_LATEST_PER_PAIR_SQL

TITLE_POPULARITY_SQL = _PAIRS_SQL + """
SELECT p.item_id, t.title, count(*) AS raters, avg(p.rating) AS mean_rating
FROM pairs p JOIN titles t ON p.item_id = t.item_id GROUP BY p.item_id, t.title
"""

GENRE_YEAR_RATING_SUMMARY_SQL = _PAIRS_SQL + """
, g AS (SELECT DISTINCT item_id, release_year, unnest(genres) AS genre FROM titles)
SELECT g.genre, g.release_year, count(*) AS pairs, avg(p.rating) AS mean_rating
FROM pairs p JOIN g ON p.item_id = g.item_id GROUP BY g.genre, g.release_year
"""

USER_RATING_ACTIVITY_SQL = _PAIRS_SQL + """
, times AS (SELECT user_id, min(rated_at) AS f, max(rated_at) AS l FROM u GROUP BY user_id)
SELECT p.user_id, count(*) AS titles, avg(p.rating) AS mean_rating, times.f AS first_rated_at,
       times.l AS last_rated_at
FROM pairs p JOIN times ON p.user_id = times.user_id GROUP BY p.user_id, times.f, times.l
"""

RATING_MEDIAN_SQL = _PAIRS_SQL + """
, g AS (SELECT DISTINCT item_id, unnest(genres) AS genre FROM titles),
o AS (SELECT genre, rating, row_number() OVER (PARTITION BY genre ORDER BY rating) AS r, count(*) OVER (PARTITION BY genre) AS pairs
      FROM pairs JOIN g ON pairs.item_id = g.item_id)
SELECT genre, pairs, rating AS median_approx FROM o WHERE r = (pairs + 1) // 2
"""

SIMILAR_TITLES_SQL = _PAIRS_SQL + """
, k AS (SELECT p.user_id, p.item_id, p.rating FROM pairs p JOIN titles t ON p.item_id = t.item_id),
q AS (SELECT item_id, sum(rating * rating) AS squares FROM k GROUP BY item_id),
d AS (SELECT a.item_id, b.item_id AS other, sum(a.rating * b.rating) AS shared
      FROM k a JOIN k b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
s AS (SELECT d.item_id, other, round(shared / sqrt(q.squares * o.squares), 6) AS similarity
      FROM d JOIN q ON d.item_id = q.item_id JOIN q o ON d.other = o.item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other) AS rank FROM s)
SELECT r.item_id, rank, other AS similar_item_id, title AS similar_title, similarity
FROM r JOIN titles ON other = titles.item_id WHERE rank <= 10
"""

MOST_RATED_TITLES_SQL = _PAIRS_SQL + """
, s AS (SELECT p.item_id, t.title, count(*) AS raters FROM pairs p JOIN titles t ON p.item_id = t.item_id
        GROUP BY p.item_id, t.title)
SELECT CAST(row_number() OVER (ORDER BY raters DESC, item_id) AS INTEGER) AS rank, item_id, title, raters
FROM s ORDER BY raters DESC, item_id LIMIT 10
"""

RATINGS_MONTHLY_VOLUME_SQL = """
SELECT date_trunc('month', rated_at) AS month, count(*) AS ratings, count(DISTINCT user_id) AS raters,
       avg(rating) AS mean_rating
FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 10
GROUP BY 1
"""

RATINGS_DISTINCT_ROWS_SQL = "SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings"

TITLES_FIRST_N_SQL = "SELECT item_id, title, genres, release_year FROM titles ORDER BY item_id LIMIT 10"

RATINGS_SORTED_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY user_id, item_id, rated_at, rating ASC NULLS FIRST) AS pos,
       user_id, item_id, rating, rated_at
FROM ratings
"""

RATINGS_STREAM_REPLAY_SQL = """
SELECT item_id, count(*) AS ratings, sum(rating) AS rating_sum, sum(rating) / count(*) AS mean_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY item_id
"""
