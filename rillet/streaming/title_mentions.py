"""Films that live posts speak of, and how kindly.

A post speaks of a title when the title's words stand in it next to each
other, in order; case, punctuation and spacing do not matter. Not every title
is held against every post: each title is found by its rarest word (the one that
fewest titles have), and only where a post has that word are its neighbours compared.

A micro-batch is reduced to one row per post and title, with the post's
sentiment, and committed under its batch id. A post that comes again brings rows
that are there already, so arrival order, batching and restarts change nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.texts import plain_words
from rillet.plans.texts import trained_sentiment_model
from rillet.session import work_dir
from rillet.sources.tables import read_table
from rillet.streaming.feeds import FILES_PER_BATCH, run_reduced
from rillet.streaming.live_posts import TABLE_GLOB, one_per_post, post_stream


def title_phrases(titles: DataFrame) -> DataFrame:
    """(item_id, title, phrase): a title's words joined by blanks; titles without words are left out."""
    return titles.select("item_id", "title", F.array_join(plain_words(F.col("title")), " ").alias("phrase")).where("phrase <> ''")


def phrase_index(phrases: DataFrame) -> DataFrame:
    """(word, before, after, phrase): the rarest word of every phrase, and how many words stand around it there."""
    words = phrases.select("phrase").distinct().select("phrase", F.posexplode(F.split("phrase", " ")).alias("before", "word"))
    rarity = words.groupBy("word").agg(F.count_distinct("phrase").alias("phrases"))
    rarest = F.min(F.struct("phrases", (-F.length("word")).alias("length"), "word", "before"))
    return (words.join(rarity, "word").groupBy("phrase").agg(rarest.alias("_r"), F.count(F.lit(1)).alias("size"))
            .select("_r.word", "_r.before", (F.col("size") - F.col("_r.before") - 1).cast("int").alias("after"), "phrase"))


def phrase_mentions(posts: DataFrame, index: DataFrame, before: int, after: int) -> DataFrame:
    """(post_id, phrase) for every phrase of ``index`` in a post.

    A word travels with the ``before`` words in front of it and the ``after`` words behind it, the most that
    any phrase needs, so a long post costs no more per word than a short one.
    """
    padded = posts.select("post_id", F.concat(F.array_repeat(F.lit(""), before), plain_words(F.col("text"))).alias("_words"))
    spoken = padded.select("post_id", F.inline(F.transform(
        F.slice("_words", before + 1, F.size("_words")),
        lambda word, at: F.struct(word.alias("word"), F.slice("_words", at + 1, before + 1 + after).alias("_near")))))
    at = F.slice("_near", before - F.col("before") + 1, F.col("before") + 1 + F.col("after"))
    return spoken.join(index, "word").where(F.array_join(at, " ") == F.col("phrase")).select("post_id", "phrase").distinct()


def title_sentiment(spark: SparkSession, source_dir: str, titles: DataFrame, model_path: str, root: str,
                    glob: str | None = TABLE_GLOB, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """(item_id, title, posts, positive) over all posts that have arrived, for titles with a post.

    ``titles`` (item_id, title) are looked for in posts as they arrive; a title that is new in a
    later run is found in the posts of that run and after. Titles with equal words share their posts.
    """
    phrases = title_phrases(titles)
    path = work_dir(spark, "title-index")
    phrase_index(phrases).write.parquet(path)
    index = spark.read.parquet(path)
    before, after = index.agg(F.coalesce(F.max("before"), F.lit(0)), F.coalesce(F.max("after"), F.lit(0))).first()
    model = PipelineModel.load(model_path)

    def mentions(batch: DataFrame) -> DataFrame:
        posts = one_per_post(batch.where(F.col("text").isNotNull()).select("post_id", "text"))
        found = phrase_mentions(posts, index, before, after)
        scored = model.transform(posts.join(found, "post_id", "left_semi"))
        return found.join(scored.select("post_id", (F.col("prediction") == 0).alias("positive")), "post_id")

    rows = run_reduced(spark, post_stream(spark, source_dir, glob, files_per_batch), root, mentions,
                       lambda found: found.dropDuplicates(["post_id", "phrase"]))
    counts = rows.groupBy("phrase").agg(F.count(F.lit(1)).alias("posts"), F.count_if("positive").alias("positive"))
    return phrases.join(counts, "phrase").select("item_id", "title", "posts", "positive")


def live_post_title_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts that speak of each film, and how many of them the stored sentiment model finds positive."""
    return title_sentiment(spark, base_dir, read_table(spark, base_dir, "titles"), trained_sentiment_model(spark, base_dir),
                           work_dir(spark, "title-sentiment"))
