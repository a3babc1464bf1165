"""Posts that speak of films, against a plain search for every title in every post."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rillet.plans import texts as tx
from rillet.sources.tables import read_table
from rillet.streaming import live_posts as lp
from rillet.streaming import title_mentions as tm


def plain_words(text):
    spaced = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text.lower())
    return re.sub(" +", " ", f" {spaced} ")


def plain_search(posts, titles, sentiment):
    """{item_id: (title, posts, positive)} by looking for every title in every post."""
    texts = {p.post_id: plain_words(p.text) for p in posts if p.text is not None}
    found = {}
    for title in titles:
        words = plain_words(title.title)
        hits = [i for i, text in texts.items() if words.strip() and words in text]
        if hits:
            found[title.item_id] = (title.title, len(hits), sum(sentiment[i] == 0 for i in hits))
    return found


def by_title(df):
    return {r.item_id: tuple(r)[1:] for r in df.collect()}


@pytest.fixture(scope="module")
def model_path(spark, data_root):
    return tx.trained_sentiment_model(spark, f"{data_root}/sf0.001")


@pytest.fixture()
def predicted(spark, model_path):
    def run(posts):
        rows = posts.where("text IS NOT NULL").dropDuplicates(["post_id"])
        return Counter({r.post_id: r.prediction for r in PipelineModel.load(model_path).transform(rows).collect()})
    return run


def test_made_up_posts_and_titles(spark, scratch, model_path, predicted):
    # Made-up posts and titles for the test.
    titles = spark.createDataFrame(
        [(1, "The Red House"), (2, "the RED house!"), (3, "The"), (4, "..."), (5, "House the House"), (6, "Été 42"), (7, "Red"), (8, "İzmir"),
         (9, "never mentioned"), (10, "the the"), (11, "a b c d e f g h i j the")], "item_id long, title string")
    texts = ["THE red, House", "the redhouse", "red the house", "house-the--house the red house", "été 42 été", "ete 42", None, "", "İZMIR İzmir",
             "the, the the", "a b c d e f g h i j the", "b c d e f g h i j the", "the red", "x " * 3000 + "the red house", "the_red_house"]
    posts = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)] + [(0, "a", texts[0])], "post_id long, author string, text string")
    src = os.path.join(scratch, "posts")
    posts.withColumns({"received_at": F.lit(None).cast("timestamp"), "posted_at": F.lit(None).cast("timestamp")}
                      ).select(*lp.COLUMNS).repartition(4).write.parquet(src)
    want = plain_search(posts.collect(), titles.collect(), predicted(posts))
    assert want[1][1] == want[2][1] == 4 and 4 not in want and 9 not in want and want[10][1] == 1
    for files in (1, 4):
        got = tm.title_sentiment(spark, src, titles, model_path, os.path.join(scratch, f"s{files}"), glob=None, files_per_batch=files)
        assert by_title(got) == want


def test_stored_posts_with_a_restart(spark, small_dir, scratch, model_path, predicted):
    posts = spark.read.parquet(f"{small_dir}/live_posts.parquet")
    titles = read_table(spark, small_dir, "titles")
    src, root = os.path.join(scratch, "posts"), os.path.join(scratch, "s")
    posts.where("post_id % 3 > 0").repartition(3).write.parquet(os.path.join(src, "a"))
    tm.title_sentiment(spark, src + "/*", titles, model_path, root, glob=None)
    posts.where("post_id % 3 < 2").repartition(2).write.parquet(os.path.join(src, "b"))
    got = by_title(tm.title_sentiment(spark, src + "/*", titles, model_path, root, glob=None))
    assert got == plain_search(posts.collect(), titles.collect(), predicted(posts))
    assert got == by_title(tm.live_post_title_sentiment(spark, small_dir))
