"""A naive Bayes text classifier for two labels, held as a table of words.

Every word of the training texts is a feature of its own. Training is a few
aggregates, and scoring is a join of a text's words with their weights, so
the vocabulary never has to fit into the driver, and the weights can be read
like any other table.

A word counts in a text as often as it occurs there times
ln((texts + 1) / (texts with the word + 1)), and its weight is the logarithm of
how much more probable it is in texts labelled 1 than in those labelled 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.texts import word_tokens
from rillet.session import checkpoint_root

#: Weights are added up as whole numbers of this size, so that the order of a text's words cannot matter.
_UNIT = 1e-9
#: Largest vocabulary that is sent to every task; a larger one is joined by shuffling.
MAX_BROADCAST_TERMS = 2_000_000


@dataclass(frozen=True)
class TokenBayes:
    """``terms``: term, df, weight, points (what one occurrence adds to a text's score, in billionths);
    ``prior``: the score of a text without known words."""

    terms: DataFrame
    prior: float
    id_col: str
    text_col: str

    def save(self, path: str) -> None:
        """Write the words and the rest of the model into folders under ``path``."""
        self.terms.write.parquet(f"{path}/terms")
        self.terms.sparkSession.createDataFrame([(self.prior, self.id_col, self.text_col)], "prior double, id_col string, text_col string"
                                                ).write.parquet(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TokenBayes:
        return cls(spark.read.parquet(f"{path}/terms"), *spark.read.parquet(f"{path}/model").first())

    def transform(self, texts: DataFrame) -> DataFrame:
        """``texts`` with a prediction (0 or 1) in place of the text column.

        Ids are unique. Words that were not trained on say nothing.
        """
        others = [c for c in texts.columns if c != self.text_col]
        points = self.terms.select("term", "points")
        if self.terms.count() <= MAX_BROADCAST_TERMS:
            points = F.broadcast(points)
        words = texts.select(*others, F.explode_outer(word_tokens(F.col(self.text_col))).alias("term"))
        score = F.coalesce(F.sum("points"), F.lit(0)) * F.lit(_UNIT) + F.lit(self.prior)
        return words.join(points, "term", "left").groupBy(*others).agg((score > 0).cast("double").alias("prediction"))

    def top_terms(self, n: int, digits: int = 6) -> list[tuple[int, str, float]]:
        """(rank, term, weight) of the ``n`` words that speak most strongly for label 1; equal rounded weights by term."""
        rounded = self.terms.select("term", F.round("weight", digits).alias("weight"))
        return [(rank, x.term, x.weight) for rank, x in enumerate(rounded.orderBy(F.desc("weight"), "term").limit(n).collect(), 1)]


def fit_token_bayes(texts: DataFrame, id_col: str, text_col: str, label: str = "label", smoothing: float = 1.0) -> TokenBayes:
    """Fit on ``texts`` with labels 0 and 1.

    A text's words are counted in the task that reads it, so a word reaches the
    exchange once per text at most, and a frequent one once per task.
    """
    checkpoint_root(texts.sparkSession)
    n = {x[0]: x[1] for x in texts.groupBy(F.col(label).cast("int")).count().collect()}
    per_text = (texts.select(id_col, F.col(label).alias("label"), F.explode(word_tokens(F.col(text_col))).alias("term"))
                .groupBy(id_col, "label", "term").agg(F.count(F.lit(1)).alias("tf")))
    idf = F.log(F.lit(sum(n.values()) + 1) / (F.count(F.lit(1)) + 1))
    counts = (per_text.groupBy("term").agg(F.count(F.lit(1)).alias("df"), idf.alias("idf"), *(
        (F.sum(F.when(F.col("label") == k, F.col("tf")).otherwise(0)) * idf).alias(f"mass_{k}") for k in (0, 1)))).checkpoint()
    terms, *mass = counts.agg(F.count(F.lit(1)), *(F.coalesce(F.sum(f"mass_{k}"), F.lit(0.0)) for k in (0, 1))).first()
    share = [F.log((F.col(f"mass_{k}") + smoothing) / F.lit(mass[k] + smoothing * terms)) for k in (0, 1)]
    weighted = counts.withColumn("weight", share[1] - share[0])
    prior = math.log((n.get(1, 0) + smoothing) / (n.get(0, 0) + smoothing))
    return TokenBayes(weighted.select("term", "df", "weight", F.round(F.col("idf") * F.col("weight") / _UNIT).cast("bigint").alias("points")),
                      prior, id_col, text_col)
