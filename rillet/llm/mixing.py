"""Mixing a corpus to target shares of domains whose members are only known in part.

A classifier fitted to a labelled table gives every document, by its mix of
letters, a probability for each domain, so a document belongs to all of them to some degree. Every
document gets a rate, the expected number of times it is used. Rates are the
least-squares solution that brings the expected tokens of each domain to its
target while staying near 1, found by projected gradient steps.

One step moves each rate by a weighted sum of the document's own probabilities,
and the weights are the same for all documents. So a step is one aggregate over
the corpus, a few numbers per domain, and a document's rate follows from its
probabilities and the weights of all steps: no rates are stored in between.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.boosting import Trees, fit_trees
from rillet.llm.labelled import bounded_sample
from rillet.llm.staging import staged
from rillet.llm.statistics import LETTER_FEATURES, letter_statistics, with_statistics
from rillet.sources.tables import read_table

#: Pull of the rates towards 1, against relative errors of the domains' totals; largest number of steps.
_RIDGE, _STEPS = 1e-3, 40


@dataclass(frozen=True)
class Step:
    """What a gradient step takes off a rate per unit of each probability, and the momentum of the next one."""

    weights: np.ndarray
    momentum: float


def rates(members: np.ndarray, steps: list[Step], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rates of documents with the given domain probabilities after all steps, and the point the next step starts from."""
    rate = ahead = np.ones(len(members))
    for step in steps:
        new = np.maximum(least, ahead - members @ step.weights - _RIDGE * (ahead - 1))
        ahead, rate = new + step.momentum * (new - rate), new
    return rate, ahead


def _classify(models: list[Trees]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, LETTER_FEATURES)
            chance = np.column_stack([m.probability(rows) for m in models]) + 1e-9
            chance /= chance.sum(axis=1, keepdims=True)
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(models))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows[:, 0].astype(np.int64)),
                 pa.ListArray.from_arrays(offsets, pa.array(chance.ravel()))], ["doc_id", "n_tokens", "members"])
    return run


def _totals(steps: list[Step], least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Expected tokens per domain at the point the next step starts from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                members = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
                sums = (rates(members, steps, least)[1] * batch.column(0).to_numpy()) @ members
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], ["domain", "tokens"])
    return run


def _rate(steps: list[Step], least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                members = batch.column(2).flatten().to_numpy().reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates(members, steps, least)[0])],
                                                 ["doc_id", "n_tokens", "members", "rate"])
    return run


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], growth: float = 1.0,
                 least: float = 0.0, most_rows: int = 50_000) -> DataFrame:
    """How often to use each document so that the domains' expected token shares match ``targets``.

    ``docs`` needs doc_id and text, ``labelled`` doc_id and domain; labels of
    other domains and null ones are ignored. ``targets`` maps domains to
    shares, which are scaled to sum to 1. The mixed corpus is to have
    ``growth`` times the tokens (words) of ``docs``. No rate falls below
    ``least``; with 1, no document is lost and rare domains are repeated.
    The classifier is fitted to about ``most_rows`` labelled documents at most.

    Returns one row per input row: doc_id, n_tokens, members (probability of
    each domain, in the order of ``targets``), rate, and copies, the whole
    number of uses: the rate rounded up or down by a hash of doc_id with the odds
    of its fraction. Null and empty texts have no tokens; their rates follow
    from their probabilities like all others.
    """
    domains = list(targets)
    described = staged(with_statistics(docs, letter_statistics), "letter-statistics")
    known = (labelled.select(F.col("doc_id").cast("bigint").alias("doc_id"), "domain").filter(F.col("domain").isin(domains))
             .dropDuplicates(["doc_id", "domain"]))
    sample = bounded_sample(described.join(known, "doc_id"), most_rows).select("features", "domain").toArrow().combine_chunks()
    rows = (np.concatenate([c.flatten().to_numpy() for c in sample.column(0).chunks] + [np.zeros(0, np.float32)])
            .reshape(-1, LETTER_FEATURES))
    names = np.array(sample.column(1).to_pylist(), dtype=object)
    models = [fit_trees(rows, (names == domain).astype(float), trees=30, depth=3) for domain in domains]
    members = staged(described.mapInArrow(_classify(models), "doc_id long, n_tokens long, members array<double>"), "domain-members")

    def totals(steps: list[Step]) -> np.ndarray:
        sums = (members.select("n_tokens", "members").mapInArrow(_totals(steps, least), "domain int, tokens double")
                .groupBy("domain").agg(F.sum("tokens").alias("tokens")).collect())
        out = np.zeros(len(domains))
        for domain, tokens in sums:
            out[domain] = tokens
        return out

    steps: list[Step] = []
    start = now = totals(steps)
    wanted = np.array(list(targets.values())) / sum(targets.values()) * growth * start.sum()
    scale = np.maximum(start, max(1.0, start.sum() / 100))  # a domain without documents stays one
    for count in range(1, _STEPS + 1):
        weights = (now - wanted) / scale / max(1.0, growth)
        steps.append(Step(weights, (count - 1) / (count + 2)))
        before, now = now, totals(steps)
        if np.abs(now - before).max() <= 1e-4 * max(1.0, start.sum()):
            break
    part = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return (members.mapInArrow(_rate(steps, least), "doc_id long, n_tokens long, members array<double>, rate double")
            .withColumn("copies", F.floor(F.col("rate") + F.coalesce(part, F.lit(0.5))).cast("int")))


#: Token shares of the mixed corpus: the smaller languages get more weight than they have.
TARGET_SHARES = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}


def document_mixing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates and copies of every one of ``documents`` for a corpus of the same size with the target shares of languages."""
    docs = read_table(spark, base_dir, "documents")
    return mixing_rates(docs, docs.select("doc_id", F.col("lang").alias("domain")), TARGET_SHARES)
