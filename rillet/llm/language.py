"""Language identification with unigram models that sum over all segmentations.

A language is a probability for every piece of one fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, which
a forward pass over its characters gives; a text's is the product over its
words. The piece probabilities are fitted by expectation-maximisation: every
piece is counted by the share of segmentations that use it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.labelled import in_fold, sample_of_each
from rillet.llm.pieces import MODEL_FILE, PieceModel
from rillet.llm.word_numbers import WordNumbers, text_slices
from rillet.sources.tables import read_table

UNDETERMINED = "und"
#: Runs of letters, and of signs such as ² that are neither letters nor decimal digits.
_LETTERS = re.compile(r"[^\W\d_]+")
#: Characters after which sums over segmentations are scaled, which keeps products of probabilities in range.
_STRIDE = 16
_BLANK = "▁"
#: Pseudo-count of every piece, and passes of the fit.
_SMOOTHING, _PASSES = 0.1, 2


def letter_runs(word: str) -> list[str]:
    """The maximal runs of letters in a word."""
    runs = _LETTERS.findall(word)
    return runs if all(map(str.isalpha, runs)) else "".join(c if c.isalpha() else " " for c in word).split()


class Lattice:
    """All pieces found in many runs of letters, ready for passes over all of them at once."""

    def __init__(self, runs: list[str], automaton: ahocorasick.Automaton, single: dict[str, int], unknown: int) -> None:
        text = "".join(f"{_BLANK}{run}" for run in runs)
        lengths = np.array([len(run) + 1 for run in runs])
        self.first = np.cumsum(lengths + 1) - lengths - 1
        self.last = self.first + lengths
        own = np.repeat(np.arange(len(runs)), lengths)
        found = [(end, piece, length) for end, (piece, length) in automaton.iter(text)]
        end, piece, length = np.array(found, np.int64).reshape(-1, 3).T
        start = end - length + 1
        inside = own[start] == own[end]
        piece = np.concatenate((piece[inside], np.array([single.get(c, unknown) for c in text], np.int64)))
        start = np.concatenate((start[inside], np.arange(len(text))))
        end = np.concatenate((end[inside], np.arange(len(text))))
        run = own[start]
        self.start, self.end, self.piece, self.run = start + run, end + run + 1, piece, run
        self.nodes, self.reach = len(text) + len(runs), int(length.max(initial=1))

    def _pass(self, odds: np.ndarray, begin: np.ndarray, source: np.ndarray, target: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
        """Logarithms of the sums over all paths from ``begin``, taking the pieces by the depth of their target.

        In long runs, the sums that later pieces start from are scaled now and then, and the scale is kept beside them.
        """
        total = np.zeros((self.nodes, odds.shape[1]))
        scale, lengths = np.zeros_like(total), self.last - self.first
        owner, latest = np.repeat(np.arange(len(lengths)), lengths + 1), np.zeros((len(lengths), odds.shape[1]))
        total[begin] = 1
        order = np.argsort(depth * self.nodes + target)
        source, target, depth, odds = source[order], target[order], depth[order], odds[order]
        steps = np.flatnonzero(np.diff(depth, prepend=-1, append=-1))
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            new = np.flatnonzero(np.diff(target[a:b], prepend=-1))
            reached = target[a:b][new]
            total[reached] = np.add.reduceat(total[source[a:b]] * odds[a:b], new, axis=0)
            if depth[a] > _STRIDE:
                scale[reached] = latest[owner[reached]]
            if depth[a] % _STRIDE == 0:
                runs = np.flatnonzero(lengths > depth[a])
                near = begin[runs, None] + step * np.arange(max(depth[a] - self.reach, 0), depth[a] + 1)
                most = total[near].max(axis=1)
                total[near] /= most[:, None]
                latest[runs] += np.log(most)
                scale[near] = latest[runs][:, None]
        with np.errstate(divide="ignore"):
            return np.log(total) + scale

    def forward(self, odds: np.ndarray) -> np.ndarray:
        return self._pass(odds, self.first, self.start, self.end, self.end - self.first[self.run], 1)

    def backward(self, odds: np.ndarray) -> np.ndarray:
        return self._pass(odds, self.last, self.end, self.start, self.last[self.run] - self.start, -1)


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities per language: one row per piece (the last for unknown characters), one column per language."""

    pieces: tuple[str, ...]
    languages: tuple[str, ...]
    odds: np.ndarray

    @cached_property
    def _finder(self) -> tuple[ahocorasick.Automaton, dict[str, int], int]:
        automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if len(piece) > 1:
                automaton.add_word(piece, (i, len(piece)))
        automaton.make_automaton()
        return automaton, {p: i for i, p in enumerate(self.pieces) if len(p) == 1}, len(self.pieces)

    def lattice(self, runs: list[str]) -> Lattice:
        return Lattice(runs, *self._finder)

    @cached_property
    def words(self) -> WordNumbers:
        return WordNumbers(self._score_words, np.float32)

    def _score_words(self, words: list[str]) -> np.ndarray:
        """Per word the number of its letters and its log-probability in every language."""
        runs = [letter_runs(word) for word in words]
        flat = [run for word in runs for run in word]
        out = np.zeros((len(words), 1 + len(self.languages)))
        if flat:
            lattice = self.lattice(flat)
            log = lattice.forward(self.odds[lattice.piece])[lattice.last]
            word = np.repeat(np.arange(len(words)), [len(r) for r in runs])
            np.add.at(out, word, np.column_stack(([len(run) for run in flat], log)))
        return out

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability; undetermined with 0 without letters or languages."""
        found = []
        for numbers in self.words.of_texts([text.lower().split() for text in texts]):
            sums = numbers.reshape(-1, 1 + len(self.languages)).sum(axis=0, dtype=float)
            if sums[0] and self.languages:
                best = int(sums[1:].argmax())
                found.append((self.languages[best], float(1 / np.exp(sums[1:] - sums[1 + best]).sum())))
            else:
                found.append((UNDETERMINED, 0.0))
        return found

    def expected_counts(self, language: int, words: Counter[str]) -> np.ndarray:
        """How often each piece is used in ``words``, by the share of segmentations."""
        runs: Counter[str] = Counter()
        for word, times in words.items():
            for run in letter_runs(word):
                runs[run] += times
        if not runs:
            return np.zeros(len(self.odds))
        lattice = self.lattice(list(runs))
        odds = self.odds[lattice.piece, language:language + 1]
        before, after = lattice.forward(odds), lattice.backward(odds)
        share = np.exp(before[lattice.start] + after[lattice.end] - before[lattice.last[lattice.run]]).ravel() * odds.ravel()
        return np.bincount(lattice.piece, share * np.array(list(runs.values()))[lattice.run], minlength=len(self.odds))


def _count_pieces(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Expected piece counts of each batch, per language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = {name: Counter() for name in model.languages}
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words[name].update(text.lower().split())
            for i, name in enumerate(model.languages):
                counts = model.expected_counts(i, words[name])
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), i, np.int32)), pa.array(used.astype(np.int32)), pa.array(counts[used])],
                    ["language", "piece", "times"])
    return run


def fit_languages(docs: DataFrame, model_path: str | None = None, most_rows: int = 10_000) -> LanguageModel:
    """Fit one model per value of ``lang``; rows without text or lang are left out.

    Every language has an equal share of about ``most_rows`` documents, and a
    hundred at least; those with fewer are used whole.

    The pieces are those of the vocabulary at ``model_path`` (by default
    ``MODEL_FILE`` in the folder TOKENIZER_DIR) that consist of letters.
    """
    vocabulary = PieceModel.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    pieces = tuple(p for p, kind in zip(vocabulary.pieces, vocabulary.kinds, strict=True)
                   if kind == "t" and p == p.lower() and (p.lstrip(_BLANK).isalpha() or p == _BLANK))
    known, languages = sample_of_each(
        docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text").dropna(subset=["lang", "text"]), "lang", most_rows)
    model = LanguageModel(pieces, languages, np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1)))
    for _ in range(_PASSES if languages else 0):
        counts = known.select("lang", "text").mapInArrow(_count_pieces(model), "language int, piece int, times double")
        sums = counts.groupBy("language", "piece").agg(F.sum("times").alias("times")).toArrow()
        odds = np.full(model.odds.shape, _SMOOTHING)
        odds[sums.column("piece").to_numpy(), sums.column("language").to_numpy()] += sums.column("times").to_numpy()
        model = LanguageModel(pieces, languages, odds / odds.sum(axis=0))
    return model


_HELD: dict[str, LanguageModel] = {}


def _in_this_worker(model: LanguageModel) -> LanguageModel:
    """The first of equal models, which keeps the words it has scored between tasks."""
    key = hashlib.sha256(model.odds.tobytes() + repr((model.languages, model.pieces)).encode()).hexdigest()
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = model
    return _HELD[key]


def _predict(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _in_this_worker(model)
        for batch in batches:
            for part, texts in text_slices(batch, 1):
                languages, scores = zip(*own.predict(texts), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"])
    return run


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document, from its whole text alone.

    Null texts and those without a letter are undetermined (``und``) with
    score 0, and so is every text if no language has been learned.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(_predict(model), "doc_id long, lang_pred string, score double")


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every one of ``documents``; a fifth of the ids is held out from fitting."""
    docs, held_out = read_table(spark, base_dir, "documents"), in_fold(5, 0)
    return with_language(docs, fit_languages(docs.filter(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
