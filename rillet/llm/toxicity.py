"""Toxicity of documents and of their sentences, learned from document labels alone.

A document is toxic if one of its sentences is. Sentences have no labels, so a
sentence model is fitted through the documents: a document's probability is the
noisy-or of its sentences', 1 - (1 - p1)(1 - p2)..., and the gradient of the
document's loss goes to the sentences that raise it. The same sentence scores
then show where the toxic text is.

A sentence is scored by its words and their beginnings, which also catch
inflected and compound forms. Only those that are unusually frequent or rare in
toxic documents get a weight.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.labelled import bounded_sample, in_fold, label_of
from rillet.llm.staging import staged
from rillet.llm.word_numbers import WordNumbers, text_slices
from rillet.sources.tables import read_table

_LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings, and bits of a feature's hash.
_BEGINNINGS, _HASH_BITS = (4, 5, 6), 22
#: Features with a weight at most, and the fewest documents that must hold one.
_MOST_FEATURES, _LEAST_DOCUMENTS = 4096, 5


def word_features(word: str) -> list[int]:
    """Hashes of the letter runs in a word and of their beginnings."""
    return [zlib.crc32(f"{n}:{run[:n]}".encode()) >> (32 - _HASH_BITS)
            for run in _LETTERS.findall(word) for n in (*(k for k in _BEGINNINGS if k < len(run)), len(run) + 100)]


def ends_sentence(word: str) -> bool:
    return word[-1] in ".!?"


@dataclass(frozen=True)
class SentenceModel:
    """Weights of hashed features, and the log-odds of a sentence without any."""

    features: np.ndarray
    weights: np.ndarray
    start: float

    @cached_property
    def words(self) -> WordNumbers:
        return WordNumbers(self._weigh, np.float32)

    def _weigh(self, words: list[str]) -> Iterator[tuple[float, bool]]:
        weight = dict(zip(self.features.tolist(), self.weights.tolist(), strict=True))
        return ((sum(weight.get(f, 0.0) for f in word_features(word)), ends_sentence(word)) for word in words)

    def sentences(self, texts: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """The words of each text, where its sentences start, and the sentences' log-odds."""
        texts = [text.split() for text in texts]
        for words, numbers in zip(texts, self.words.of_texts([[w.lower() for w in words] for words in texts]), strict=True):
            weight, last = numbers.reshape(-1, 2).T
            starts = np.concatenate(([0], np.flatnonzero(last[:-1]) + 1)) if words else np.zeros(0, np.int64)
            yield words, starts, self.start + np.add.reduceat(weight, starts, dtype=float) if words else np.zeros(0)


def noisy_or(log_odds: np.ndarray) -> float:
    """Probability that at least one of the sentences is toxic."""
    return float(-np.expm1(-np.logaddexp(0, log_odds).sum()))


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct features."""
    known = WordNumbers(lambda words: map(word_features, words))
    for batch in batches:
        for part, texts in text_slices(batch, 0):
            lists = [np.unique(x) for x in known.of_texts([text.lower().split() for text in texts])]
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists))), part.column(1)], ["features", "label"])


def _sentence_features(chosen: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document its label, its number of sentences, and (sentence, feature) for the chosen features in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {f: i for i, f in enumerate(chosen.tolist())}
        known = WordNumbers(lambda words: ([ends_sentence(w), len(own := [place[f] for f in word_features(w) if f in place]), *own]
                                           for w in words))
        for batch in batches:
            for part, texts in text_slices(batch, 0):
                rows = []
                for numbers in known.of_texts([text.lower().split() for text in texts]):
                    numbers, at, sentence, found, ended = numbers.tolist(), 0, 0, [], True
                    while at < len(numbers):
                        last, count = numbers[at:at + 2]
                        found += [x for f in numbers[at + 2:at + 2 + count] for x in (sentence, f)]
                        ended, sentence, at = bool(last), sentence + last, at + 2 + count
                    rows.append((sentence + (not ended), found))
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.int32()))],
                    ["label", "sentences", "found"])
    return run


def fit_noisy_or(labels: np.ndarray, sentences: np.ndarray, document: np.ndarray, sentence: np.ndarray, feature: np.ndarray,
                 n_features: int, steps: int = 300, rate: float = 0.1, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and starting log-odds that minimise the documents' log-loss, by gradient steps with momentum.

    ``document``, ``sentence`` and ``feature`` name one occurrence each;
    ``sentences`` counts each document's sentences, those without features too.
    """
    spots, spot = np.unique(np.column_stack((document, sentence)), axis=0, return_inverse=True)
    spot = spot.ravel()
    owner = spots[:, 0].astype(np.int64)
    plain = sentences - np.bincount(owner, minlength=len(labels))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    values = np.append(np.zeros(n_features), np.log(share / max(1.0, sentences.mean())))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        odds = values[-1] + np.bincount(spot, values[feature], minlength=len(spots))
        none = plain * np.logaddexp(0, values[-1]) + np.bincount(owner, np.logaddexp(0, odds), minlength=len(labels))
        p = np.clip(-np.expm1(-none), 1e-9, 1 - 1e-9)
        slope = (1 - labels) - labels * (1 - p) / p
        by_spot = slope[owner] / (1 + np.exp(-odds))
        gradient = np.append(np.bincount(feature, by_spot[spot], minlength=n_features),
                             by_spot.sum() + (slope * plain).sum() / (1 + np.exp(-values[-1]))) / len(labels)
        gradient[:-1] += ridge * values[:-1] / 100
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        values -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return values[:-1], float(values[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "toxic",
                 most_rows: int = 20_000) -> SentenceModel:
    """Fit the sentence model to at most about ``most_rows`` labelled documents for which ``usable`` holds."""
    known = label_of(labels, label)
    known = bounded_sample(known if usable is None else known.filter(usable), most_rows)
    sample = staged(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
                    .join(known, "doc_id").select("text", "label"), "toxicity-sample")
    total, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not total:
        return SentenceModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    share = (toxic + 0.5) / (total + 1)
    counts = (sample.mapInArrow(_document_features, "features array<int>, label double")
              .select(F.explode("features").alias("feature"), "label").groupBy("feature")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).filter(F.col("n") >= _LEAST_DOCUMENTS))
    surprise = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    chosen = np.sort(counts.orderBy(surprise.desc(), "feature").limit(_MOST_FEATURES).select("feature").toArrow().column(0).to_numpy())
    rows = sample.mapInArrow(_sentence_features(chosen), "label double, sentences int, found array<int>").toArrow()
    found = rows.column("found").combine_chunks()
    pairs = found.flatten().to_numpy().reshape(-1, 2)
    document = np.repeat(np.arange(len(rows)), np.diff(found.offsets.to_numpy()) // 2)
    weights, start = fit_noisy_or(rows.column("label").to_numpy(), rows.column("sentences").to_numpy(), document,
                                  pairs[:, 0], pairs[:, 1], len(chosen))
    return SentenceModel(chosen, weights, start)


_HELD: dict[bytes, SentenceModel] = {}


def _in_this_worker(model: SentenceModel) -> SentenceModel:
    """The first of equal models, which keeps the words it has weighed between tasks."""
    key = model.weights.tobytes()
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = model
    return _HELD[key]


def _score(model: SentenceModel, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    spots = pa.list_(pa.struct([("sentence", pa.int32()), ("score", pa.float64()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _in_this_worker(model)
        for batch in batches:
            for part, texts in text_slices(batch, 1):
                scores, offending = [], []
                for words, starts, odds in own.sentences(texts):
                    scores.append(noisy_or(odds))
                    stops = np.append(starts[1:], len(words))
                    offending.append([{"sentence": int(i), "score": float(1 / (1 + np.exp(-odds[i]))),
                                       "text": " ".join(words[starts[i]:stops[i]])}
                                      for i in np.flatnonzero(odds >= np.log(threshold / (1 - threshold)))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(scores, pa.float64()), pa.array(offending, spots)], ["doc_id", "score", "offending"])
    return run


def with_toxicity(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """doc_id, score (0 to 1) and offending sentences of every document.

    ``offending`` lists the sentences that are toxic with a probability of
    ``threshold`` or more: number from 0, score and text (with single blanks).
    Sentences end with a word that ends in a full stop, exclamation or question
    mark. Null and empty texts have no sentence and score 0.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _score(model, threshold), "doc_id long, score double, offending array<struct<sentence:int,score:double,text:string>>")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every one of ``documents``; a third of the ids is held out from fitting."""
    docs, held_out = read_table(spark, base_dir, "documents"), in_fold(3, 1)
    model = fit_toxicity(docs, read_table(spark, base_dir, "labels"), ~held_out)
    return with_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= 0.7).cast("int").alias("predicted"), "offending")
