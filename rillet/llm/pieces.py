"""SentencePiece BPE encoding and decoding with a prefix table.

Merging pairs step by step, as BPE is defined, is replaced by one pass. Every
prefix of a text has one encoding, and so one last piece. That piece ends where
the prefix ends and is compatible with the last piece of what lies before it:
two pieces are compatible if merging their joined text gives them back.
An automaton finds the pieces of two characters and more that end at a position,
the table stores the one that is compatible (or else the character alone), and the ids are read off backwards from the end.

Models of type BPE are supported that change nothing but blanks: no
normalisation rules, a blank put in front, none removed, bytes for unknown
characters. Other models are refused.
"""

from __future__ import annotations

import codecs
import heapq
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.word_numbers import WordNumbers, id_lists, text_slices
from rillet.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: The character that stands for a blank inside pieces.
_BLANK = "▁"
#: In a prefix table: the last piece is the last character alone.
_ONE_CHARACTER = -1
#: Pairs of pieces whose compatibility is remembered at most.
_MOST_PAIRS = 1_000_000


def _one_by_one(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace-each-byte", _one_by_one)


@dataclass(frozen=True)
class PieceModel:
    """The pieces of a vocabulary with their scores; ``kinds`` has t for text, b for a byte, u for unknown, c for control."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: str

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file of the sentencepiece library."""
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        model = cls(tuple(library.id_to_piece(i) for i in ids), tuple(library.get_score(i) for i in ids),
                    "".join("b" if library.is_byte(i) else "u" if library.is_unknown(i) else
                            "c" if library.is_control(i) else "t" for i in ids))
        probe = "  The  ﬁrst Été\t12½ 　word́ \U0001f9ff "
        if model.encode([probe])[0].tolist() != library.encode(probe):
            raise ValueError("only BPE models without normalisation, with byte fallback and a leading blank are supported")
        return model

    @cached_property
    def id_of(self) -> dict[str, int]:
        return {p: i for i, p in enumerate(self.pieces) if self.kinds[i] == "t"}

    @cached_property
    def byte_ids(self) -> list[int]:
        return [i for i, kind in enumerate(self.kinds) if kind == "b"]

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            if len(piece) > 1:
                found.add_word(piece, (i, len(piece)))
        found.make_automaton()
        return found

    @cached_property
    def surfaces(self) -> list[bytes]:
        """What each id stands for in a decoded text."""
        first = self.byte_ids[0]
        surface = {"t": lambda i: self.pieces[i].replace(_BLANK, " ").encode(), "b": lambda i: bytes([i - first]),
                   "u": lambda i: " ⁇ ".encode(), "c": lambda i: b""}
        return [surface[kind](i) for i, kind in enumerate(self.kinds)]

    @cached_property
    def pairs(self) -> dict[tuple[int, int], bool]:
        return {}

    @cached_property
    def words(self) -> WordNumbers:
        return WordNumbers(self.encode_words)

    def merge(self, text: str) -> list[str]:
        """The pieces of a text by definition: join the best-scored pair of neighbours, the left one if equal, until none is left."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, str, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                joined = parts[left] + parts[right]
                if joined in self.id_of:
                    heapq.heappush(heap, (-self.scores[self.id_of[joined]], left, joined, right))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, left, joined, right = heapq.heappop(heap)
            if parts[left] is None or parts[right] is None or after[left] != right or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two pieces can stand side by side in an encoding; below 0, ``left`` is the inverse of a character."""
        wanted = [self.pieces[left] if left >= 0 else chr(~left), self.pieces[right]]
        return self.merge("".join(wanted)) == wanted

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of each word with a blank in front of it."""
        runs = [word for word in words if word[:1] == " " or not word]
        plain = [word for word in words if word and word[0] != " "]
        by_word = {word: self._ids(self.merge(_BLANK + word.replace(" ", _BLANK))) for word in runs}
        text = "".join(f"\0{_BLANK}{word}" for word in plain)
        last, pairs = [_ONE_CHARACTER] * len(text), self.pairs
        if len(pairs) > _MOST_PAIRS:
            pairs.clear()
        for end, (piece, length) in self.automaton.iter(text):
            if last[end] < 0:
                before = last[end - length]
                pair = before if before >= 0 else ~ord(text[end - length]), piece
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self.compatible(*pair)
                if fits:
                    last[end] = piece
        start = 0
        for word in plain:
            stop = start + len(word) + 1
            ids, at = [], stop
            while at > start:
                piece = last[at]
                if piece < 0:
                    ids += reversed(self._ids([text[at]]))
                    at -= 1
                else:
                    ids.append(piece)
                    at -= len(self.pieces[piece])
            by_word[word] = ids[::-1]
            start = stop + 1
        return (by_word[word] for word in words)

    def _ids(self, pieces: list[str]) -> list[int]:
        return [i for p in pieces for i in ([self.id_of[p]] if p in self.id_of else [self.byte_ids[b] for b in p.encode()])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without begin or end ids."""
        words = [text.replace(_BLANK, " ").split(" ") if text else [] for text in texts]
        return list(self.words.of_texts([list(_with_blank_runs(w)) if "" in w else w for w in words]))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become U+FFFD each."""
        ids = ids.tolist()
        text = b"".join(map(self.surfaces.__getitem__, ids))
        if ids and self.kinds[ids[0]] == "t" and self.pieces[ids[0]][0] == _BLANK:
            text = text[1:]
        return text.decode("utf-8", "replace-each-byte")


def _with_blank_runs(words: list[str]) -> Iterator[str]:
    """Words split at single blanks, with further blanks put in front of the word that follows them."""
    run = 0
    for word in words[:-1]:
        if word:
            yield " " * run + word
            run = 0
        else:
            run += 1
    yield " " * run + words[-1]


@lru_cache(maxsize=1)
def _in_this_worker(model: PieceModel) -> PieceModel:
    """The first of equal models, which keeps what it has learned between tasks."""
    return model


def _encode_and_decode(model: PieceModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _in_this_worker(model)
        for batch in batches:
            for part, texts in text_slices(batch, 1):
                ids = own.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), id_lists(ids), pa.array([own.decode(x) for x in ids], pa.string())],
                    ["doc_id", "ids", "decoded"])
    return run


def with_piece_ids(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Every document's ids in a SentencePiece BPE vocabulary, and the text they decode to.

    ``docs`` needs doc_id and text; others are ignored. ``model_path`` is read
    on the driver and defaults to ``MODEL_FILE`` in the folder TOKENIZER_DIR.
    Returns one row per input row: doc_id, ids (array<int>) and decoded. Null
    and empty texts have no ids and decode to an empty text.
    """
    model = PieceModel.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    plain = PieceModel(model.pieces, model.scores, model.kinds)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(_encode_and_decode(plain), "doc_id long, ids array<int>, decoded string")


def document_piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of pieces of each of ``documents``, with digests of their ids and of the decoded text."""
    return with_piece_ids(read_table(spark, base_dir, "documents")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
