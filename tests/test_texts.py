"""Text jobs: SQL parity where SQL can state the result, laws and bounds otherwise."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from table_comparison import assert_same_rows
from rillet.learn.token_bayes import fit_token_bayes
from rillet.plans import texts as tx

CASES = [
    (tx.sms_tokens, tx.SMS_TOKENS_SQL, ["sms_messages"]),
    (tx.sms_term_frequency, tx.SMS_TERM_FREQUENCY_SQL, ["sms_messages"]),
    (tx.sms_tf_idf, tx.SMS_TF_IDF_SQL, ["sms_messages"]),
    (tx.corpus_vocabulary_union, tx.CORPUS_VOCABULARY_UNION_SQL, ["sms_messages", "opinion_posts"]),
    (tx.corpus_vocabulary_intersect, tx.CORPUS_VOCABULARY_INTERSECT_SQL, ["sms_messages", "opinion_posts"]),
    (tx.opinion_char_frequency, tx.OPINION_CHAR_FREQUENCY_SQL, ["opinion_posts"]),
]


@pytest.mark.parametrize("query,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql, tables):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), sql, base, tables)


def test_token_rule(spark):
    # Made-up messages for the test.
    df = spark.createDataFrame([(1, "  Hi,\tTHERE\r\nhi  "), (2, ""), (3, "   "), (4, "İstanbul ÉTÉ")],
                               "id long, m string")
    got = dict(df.select("id", tx.word_tokens(F.col("m"))).collect())
    assert got == {1: ["hi,", "there", "hi"], 2: [], 3: [], 4: ["i̇stanbul", "été"]}


def test_normaliser_laws(spark, small_dir):
    out = tx.opinion_text_normalise_udf(spark, small_dir)
    rows = out.collect()
    assert len(rows) == tx.posts(spark, small_dir).count()
    for row in rows[:200]:
        assert tx.normalise_text(row.text_norm) == row.text_norm
    assert tx.normalise_text("  A  B\tcé ") == "a b cé"


def test_sentiment_model_saved_with_idf(spark, small_dir, scratch):
    path = os.path.join(scratch, "sentiment")
    report = tx.sentiment_model_job(spark, small_dir, path)
    model = PipelineModel.load(path)
    assert any(type(stage).__name__ == "IDFModel" for stage in model.stages)
    assert {tuple(c[:2]) for c in report["confusion"]} <= {(a, b) for a in (0.0, 1.0) for b in (0.0, 1.0)}
    # Scoring one post alone gives the same prediction as scoring it with all others.
    all_scored = dict((r.post_id, r.prediction) for r in tx.score_texts(
        model, tx.posts(spark, small_dir).select("post_id", "text")).collect())
    one = tx.posts(spark, small_dir).select("post_id", "text").limit(1)
    (pid, pred), = [(r.post_id, r.prediction) for r in tx.score_texts(model, one).collect()]
    assert all_scored[pid] == pred


def test_spam_confusion_from_stored_model(spark, small_dir):
    preds = tx.sms_spam_classifier(spark, small_dir)
    counts = {(r.label, r.prediction): r["count"] for r in tx.sms_spam_confusion(spark, small_dir).collect()}
    assert counts == Counter((r.label, r.prediction) for r in preds.collect())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_spam_top_terms_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(tx.sms_spam_top_terms(spark, base), tx.SMS_SPAM_TOP_TERMS_SQL, base, ["sms_messages"])


def test_spam_filter_job(spark, small_dir, scratch):
    path = os.path.join(scratch, "filter")
    report = tx.spam_filter_job(spark, small_dir, path)
    cells = {c[:2]: c[2] for c in report["confusion"]}
    assert report["accuracy"] == sum(n for (a, b), n in cells.items() if a == b) / sum(cells.values())
    held_out = tx.labelled_sms(spark, small_dir).where("_test").select("msg_id", "label")
    scored = tx.score_sms(spark, small_dir, path).join(held_out, "msg_id").collect()
    assert cells == Counter((r.label, r.prediction) for r in scored)


def test_word_weights_by_hand(spark):
    # Made-up messages for the test.
    rows = [(1, 1.0, "Win win cash"), (2, 1.0, "cash"), (3, 0.0, "home"), (4, 0.0, ""), (5, 0.0, "home CASH")]
    model = fit_token_bayes(spark.createDataFrame(rows, "id long, label double, text string"), "id", "text")
    idf = {w: math.log(6 / (n + 1)) for w, n in {"win": 1, "cash": 3, "home": 2}.items()}
    ones, zeros = {"win": 2, "cash": 2, "home": 0}, {"win": 0, "cash": 1, "home": 2}
    total = [sum(c[w] * idf[w] for w in idf) + 3 for c in (ones, zeros)]
    weight = {w: math.log((ones[w] * idf[w] + 1) / total[0]) - math.log((zeros[w] * idf[w] + 1) / total[1]) for w in idf}
    assert {r.term: r.weight for r in model.terms.collect()} == pytest.approx(weight)
    assert model.prior == math.log(3 / 4)
    new = spark.createDataFrame([(1, "unknown words"), (2, None), (3, "WIN"), (4, "home win")], "id long, text string")
    score = {3: idf["win"] * weight["win"], 4: idf["win"] * weight["win"] + idf["home"] * weight["home"]}
    assert dict(model.transform(new).collect()) == {1: 0.0, 2: 0.0} | {k: float(v + model.prior > 0) for k, v in score.items()}


def test_texts_are_dealt_out_by_their_characters(spark, monkeypatch):
    monkeypatch.setattr(tx, "PART_CHARS", 1000)
    docs = spark.createDataFrame([(i, "ab" * 50) for i in range(100)], "post_id long, text string").coalesce(1)
    parts = tx.dealt_out(docs, "post_id", "text")
    assert parts.rdd.getNumPartitions() == 11 and sorted(parts.collect()) == sorted(docs.collect())
    assert tx.dealt_out(docs.limit(0), "post_id", "text").count() == 0
