"""Text jobs: tokens, term frequencies, TF-IDF, vocabularies and the two
naive Bayes text classifiers (word-level spam filter, character-level
sentiment model).

Word tokens are the maximal runs of characters other than space, tab,
newline and carriage return, after full Unicode lower-casing. Characters
are Unicode code points as stored. Per-document counts explode tokens and
aggregate by (document, term); since a document's tokens come from one row,
the partial aggregate in each task already yields final counts, so the
exchange carries one row per distinct term of a document.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IDF, RegexTokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.sampling import is_held_out
from rillet.functions.texts import word_tokens
from rillet.learn.evaluation import accuracy, confusion_matrix
from rillet.learn.pipelines import fit_cached, pipeline_settings
from rillet.learn.store import model_root, save_committed, stored_at
from rillet.learn.token_bayes import TokenBayes, fit_token_bayes
from rillet.operators.udf import map_text
from rillet.sources.tables import read_table, table_path

CHAR_PATTERN = r"(?s)."
TEST_PERCENT = 10
SPLIT_SEED = 42
SMOOTHING = 1.0
# Every code point there is, so that the vocabulary leaves none out.
CHAR_FEATURES = 0x110000
# Characters of text that one task holds as lists of characters.
PART_CHARS = 2_000_000


def code_points(text: Column) -> Column:
    """The text as an array of one-code-point strings."""
    return F.regexp_extract_all(text, F.lit(CHAR_PATTERN), 0)


def sms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sms_messages")


def posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "opinion_posts")


def term_counts(docs: DataFrame, id_col: str, terms: Column, term_name: str = "term",
                count_name: str = "tf") -> DataFrame:
    """(id, term, count) for every term occurring in a document."""
    return (docs.select(id_col, F.explode(terms).alias(term_name))
            .groupBy(id_col, term_name).agg(F.count(F.lit(1)).alias(count_name)))


# --- SMS tokens, frequencies and weights ---------------------------------------

def sms_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased word tokens of each message."""
    return (sms(spark, base_dir).where(F.col("message").isNotNull())
            .select("msg_id", word_tokens(F.col("message")).alias("tokens")))


def sms_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw count of each word in each message."""
    messages = sms(spark, base_dir).where(F.col("message").isNotNull())
    return term_counts(messages, "msg_id", word_tokens(F.col("message")))


def tf_idf(tf: DataFrame, id_col: str, documents: Column | int) -> DataFrame:
    """Add df (documents containing the term) and tf * ln((N + 1) / (df + 1)).

    ``documents`` (N) may be a number or a scalar column such as a scalar
    subquery, which keeps the count inside the same plan. Document
    frequencies are one row per term; a very common term is a hot join key,
    which adaptive execution splits (skew join) rather than sending to one
    task.
    """
    df_table = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n = documents if isinstance(documents, Column) else F.lit(documents)
    idf = F.log((n + 1) / (F.col("df") + 1))
    return tf.join(df_table, "term").select(id_col, "term", "tf", "df", (F.col("tf") * idf).alias("tfidf"))


def sms_tf_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weight of every word in every message."""
    messages = sms(spark, base_dir).where(F.col("message").isNotNull())
    n = messages.select(F.count(F.lit(1))).scalar()
    return tf_idf(term_counts(messages, "msg_id", word_tokens(F.col("message"))), "msg_id", n)


# --- vocabularies ------------------------------------------------------------------

def vocabulary(docs: DataFrame, text_col: str) -> DataFrame:
    """One row per word token of every document (duplicates kept)."""
    return docs.select(F.explode(word_tokens(F.col(text_col))).alias("term"))


def corpus_vocabulary_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct word tokens of the film posts and the SMS messages together."""
    return vocabulary(posts(spark, base_dir), "text").union(
        vocabulary(sms(spark, base_dir).where(F.col("message").isNotNull()), "message")).distinct()


def corpus_vocabulary_intersect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct word tokens found in both the film posts and the SMS messages.

    One aggregate over both sides, so a frequent word leaves each task once.
    """
    both = vocabulary(posts(spark, base_dir), "text").withColumn("_sms", F.lit(False)).union(
        vocabulary(sms(spark, base_dir).where(F.col("message").isNotNull()), "message").withColumn("_sms", F.lit(True)))
    return (both.groupBy("term").agg(F.bool_or("_sms").alias("_in_sms"), F.bool_and("_sms").alias("_only_sms"))
            .where("_in_sms AND NOT _only_sms").select("term"))


# --- characters and normalisation ------------------------------------------------

def opinion_char_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of each code point in each labelled film post."""
    return term_counts(posts(spark, base_dir), "post_id", code_points(F.col("text")), "ch", "n")


_SPACES = re.compile(r"\s+")


def normalise_text(text: str) -> str:
    """NFC, full lower-casing, white-space runs to one space, ends trimmed."""
    return _SPACES.sub(" ", unicodedata.normalize("NFC", text).lower()).strip(" ")


def opinion_text_normalise_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every film post through the per-row text normaliser (vectorised UDF)."""
    return posts(spark, base_dir).select("post_id", map_text(normalise_text)(F.col("text")).alias("text_norm"))


# --- spam filter -------------------------------------------------------------------

@dataclass
class TextModelResult:
    model: PipelineModel | TokenBayes
    predictions: DataFrame


def labelled_sms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages with a label (ham 0, anything else 1) and their split side."""
    label = F.when(F.lower(F.trim(F.col("label"))) == "ham", 0.0).otherwise(1.0)
    return (sms(spark, base_dir).where(F.col("label").isNotNull() & F.col("message").isNotNull())
            .select("msg_id", "message", label.alias("label"),
                    is_held_out("msg_id", TEST_PERCENT, SPLIT_SEED).alias("_test")))


def fit_spam_filter(spark: SparkSession, base_dir: str) -> TextModelResult:
    """Fit the spam filter on the training side; predict the held-out messages."""
    rows = labelled_sms(spark, base_dir)
    model = fit_token_bayes(rows.where(~F.col("_test")), "msg_id", "message", smoothing=SMOOTHING)
    predictions = model.transform(rows.where(F.col("_test"))).select("msg_id", "label", "prediction")
    return TextModelResult(model, predictions)


def sms_spam_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the SMS spam filter; the fitted filter is stored."""
    result = fit_spam_filter(spark, base_dir)
    save_committed(spark, result.model, spam_model_root(spark, base_dir))
    return result.predictions


def spam_filter_job(spark: SparkSession, base_dir: str, model_path: str) -> dict:
    """Fit, save features and model together, report accuracy and confusion matrix."""
    result = fit_spam_filter(spark, base_dir)
    result.model.save(model_path)
    return {"accuracy": accuracy(result.predictions), "model_path": model_path,
            "confusion": [tuple(r) for r in confusion_matrix(result.predictions).collect()]}


def score_sms(spark: SparkSession, base_dir: str, model_path: str) -> DataFrame:
    """Score every message with the stored spam model; labels are not read."""
    model = TokenBayes.load(spark, model_path)
    messages = sms(spark, base_dir).where(F.col("message").isNotNull()).select("msg_id", "message")
    return model.transform(messages).select("msg_id", "prediction")


def spam_model_root(spark: SparkSession, base_dir: str) -> str:
    """Where spam filters fitted on these messages are stored."""
    return model_root(spark, "spam-words", [table_path(base_dir, "sms_messages")], SMOOTHING, TEST_PERCENT, SPLIT_SEED)


def stored_spam_model(spark: SparkSession, base_dir: str) -> str:
    """Path of the stored spam filter for these messages, fitted if absent."""
    return stored_at(spark, spam_model_root(spark, base_dir), lambda: fit_spam_filter(spark, base_dir).model)


def sms_spam_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """(label, prediction, count) of the stored spam filter on the held-out messages."""
    model = TokenBayes.load(spark, stored_spam_model(spark, base_dir))
    rows = labelled_sms(spark, base_dir).where(F.col("_test"))
    return confusion_matrix(model.transform(rows).select("label", "prediction"))


def sms_spam_top_terms(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` words that speak most strongly for spam in the stored spam filter, with their weights."""
    model = TokenBayes.load(spark, stored_spam_model(spark, base_dir))
    return spark.createDataFrame(model.top_terms(n), "rank int, term string, weight double")


def sms_score_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all messages with the stored spam model (fitted and stored first if absent)."""
    return score_sms(spark, base_dir, stored_spam_model(spark, base_dir))


# --- character-level sentiment model ----------------------------------------------

def labelled_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts labelled positive (0) or negative (1), with their split side."""
    sentiment = F.lower(F.trim(F.col("sentiment")))
    label = F.when(sentiment == "positive", 0.0).when(sentiment == "negative", 1.0)
    return (posts(spark, base_dir).withColumn("label", label).where(F.col("label").isNotNull())
            .withColumn("_test", is_held_out("post_id", TEST_PERCENT, SPLIT_SEED)))


def sentiment_pipeline(max_chars: int = CHAR_FEATURES) -> Pipeline:
    """Code-point counts, IDF (terms in fewer than two texts weigh 0), naive Bayes.

    Characters form a small, bounded alphabet, so each code point gets its
    own feature (a fitted vocabulary) rather than a hashed bucket shared with
    others; characters never seen in training carry no weight.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="chars", pattern=CHAR_PATTERN, gaps=False,
                       toLowercase=False, minTokenLength=1),
        CountVectorizer(inputCol="chars", outputCol="tf", vocabSize=max_chars, minDF=1.0),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
    ])


def dealt_out(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` in parts of about ``PART_CHARS`` characters.

    Texts are small in a file, but not as lists of characters, so a task must not take a whole file's.
    """
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    return docs.repartition(chars // PART_CHARS + 1, id_col)


def fit_sentiment_model(spark: SparkSession, base_dir: str) -> TextModelResult:
    """Fit the sentiment pipeline on the training side; predict the held-out posts."""
    rows = labelled_posts(spark, base_dir)
    model = fit_cached(sentiment_pipeline(), dealt_out(rows.where(~F.col("_test")), "post_id", "text"))
    predictions = model.transform(rows.where(F.col("_test"))).select("post_id", "label", "prediction")
    return TextModelResult(model, predictions)


def sentiment_model_job(spark: SparkSession, base_dir: str, model_path: str) -> dict:
    """Fit, save the model with its document frequencies, report the confusion matrix."""
    result = fit_sentiment_model(spark, base_dir)
    result.model.write().save(model_path)
    return {"accuracy": accuracy(result.predictions), "model_path": model_path,
            "confusion": [tuple(r) for r in confusion_matrix(result.predictions).collect()]}


def sentiment_model_root(spark: SparkSession, base_dir: str) -> str:
    """Where sentiment models fitted on these posts are stored."""
    return model_root(spark, "sentiment", [table_path(base_dir, "opinion_posts")],
                      pipeline_settings(sentiment_pipeline()), TEST_PERCENT, SPLIT_SEED)


def sentiment_model_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the sentiment model, store it, and return its held-out predictions."""
    result = fit_sentiment_model(spark, base_dir)
    save_committed(spark, result.model, sentiment_model_root(spark, base_dir))
    return result.predictions


def trained_sentiment_model(spark: SparkSession, base_dir: str) -> str:
    """Path of the stored sentiment model for these posts, fitted if absent."""
    return stored_at(spark, sentiment_model_root(spark, base_dir), lambda: fit_sentiment_model(spark, base_dir).model)


def score_texts(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a stored text pipeline; the result adds ``prediction``."""
    return model.transform(df)


def opinion_sentiment_batch_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labelled post scored with the stored sentiment model."""
    model = PipelineModel.load(trained_sentiment_model(spark, base_dir))
    return score_texts(model, posts(spark, base_dir).select("post_id", "text")) \
        .select("post_id", "prediction", "text")


# --- SQL statements of the same results, for checking -------------------------
# DuckDB's lower() maps 'İ' to a plain 'i'; full Unicode lower-casing gives
# 'i' followed by a combining dot (U+0307), so the statements map it first.

_SMS_TOKENS_SQL = """
WITH t AS (
  SELECT msg_id, list_filter(regexp_split_to_array(lower(replace(message, 'İ', 'i\u0307')), '[ \\t\\n\\r]+'), lambda x: x <> '') AS tokens
  FROM sms_messages WHERE message IS NOT NULL
)
"""

SMS_TOKENS_SQL = _SMS_TOKENS_SQL + "SELECT msg_id, tokens FROM t"

SMS_TERM_FREQUENCY_SQL = _SMS_TOKENS_SQL + """
SELECT msg_id, term, count(*) AS tf FROM (SELECT msg_id, unnest(tokens) AS term FROM t) GROUP BY msg_id, term
"""

SMS_TF_IDF_SQL = _SMS_TOKENS_SQL + """
, tf AS (SELECT msg_id, term, count(*) AS tf FROM (SELECT msg_id, unnest(tokens) AS term FROM t) GROUP BY msg_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM t)
SELECT tf.msg_id, tf.term, tf.tf, df.df, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS tfidf
FROM tf JOIN df USING (term), n
"""

_SPAM_COUNTS_SQL = """
WITH m AS (
  SELECT msg_id, lower(trim(label)) <> 'ham' AS spam,
         list_filter(regexp_split_to_array(lower(replace(message, 'İ', 'i\u0307')), '[ \\t\\n\\r]+'), lambda x: x <> '') AS tokens
  FROM sms_messages WHERE label IS NOT NULL AND message IS NOT NULL
    AND CAST(('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 >= 10
),
c AS (
  SELECT term, ln(((SELECT count(*) FROM m) + 1.0) / (count(DISTINCT msg_id) + 1.0)) AS idf,
         count(*) FILTER (spam) AS spam, count(*) FILTER (NOT spam) AS ham
  FROM (SELECT msg_id, spam, unnest(tokens) AS term FROM m) GROUP BY term
)
"""

SMS_SPAM_TOP_TERMS_SQL = _SPAM_COUNTS_SQL + """
, w AS (SELECT term, round(ln((spam * idf + 1) / ((SELECT sum(spam * idf) FROM c) + (SELECT count(*) FROM c)))
                           - ln((ham * idf + 1) / ((SELECT sum(ham * idf) FROM c) + (SELECT count(*) FROM c))), 6) AS weight FROM c)
SELECT CAST(row_number() OVER (ORDER BY weight DESC, term) AS INTEGER) AS rank, term, weight
FROM w ORDER BY weight DESC, term LIMIT 20
"""

_VOCAB_SQL = """
WITH p AS (SELECT DISTINCT unnest(list_filter(regexp_split_to_array(lower(replace(text, 'İ', 'i\u0307')), '[ \\t\\n\\r]+'), lambda x: x <> '')) AS term
           FROM opinion_posts),
s AS (SELECT DISTINCT unnest(list_filter(regexp_split_to_array(lower(replace(message, 'İ', 'i\u0307')), '[ \\t\\n\\r]+'), lambda x: x <> '')) AS term
      FROM sms_messages WHERE message IS NOT NULL)
"""

CORPUS_VOCABULARY_UNION_SQL = _VOCAB_SQL + "SELECT term FROM p UNION SELECT term FROM s"

CORPUS_VOCABULARY_INTERSECT_SQL = _VOCAB_SQL + "SELECT term FROM p INTERSECT SELECT term FROM s"

OPINION_CHAR_FREQUENCY_SQL = """
SELECT post_id, ch, count(*) AS n
FROM (SELECT post_id, unnest(regexp_extract_all(text, '(?s).')) AS ch FROM opinion_posts)
GROUP BY post_id, ch
"""
