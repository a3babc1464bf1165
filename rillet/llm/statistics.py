"""Numbers that describe a text: its mix of characters, words and repeats.

They are computed over the byte buffer of many texts at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.arrays import row_slices, text_buffer, word_hashes

#: Classes of bytes whose shares are counted; what none of them holds is in class 0.
_BYTE_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "blank": b" \t", "line_end": b"\n\r", "stop": b".?", "comma": b",;:", "shout": b"!", "bar": b"|",
    "symbol": b"#$%&*+=@^~\\/", "bracket": b"<>(){}[]", "quote": b"\"'`-_", "beyond_ascii": bytes(range(128, 256)),
}
_CLASS_OF = np.zeros(256, np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES.values(), 1):
    _CLASS_OF[list(_members)] = _number
FEATURES = ("n_bytes", "n_words", "word_length", "same_as_last", "distinct_words",
            *(f"{name}_share" for name in _BYTE_CLASSES))
_SLICE_BYTES = 2_000_000


def byte_counts(data: np.ndarray, offsets: np.ndarray, class_of: np.ndarray) -> np.ndarray:
    """Per text, how many of its bytes are in each class; ``class_of`` maps all 256 byte values."""
    rows, kinds = len(offsets) - 1, int(class_of.max()) + 1
    row = np.repeat(np.arange(rows) * kinds, np.diff(offsets))
    return np.bincount(row + class_of[data], minlength=rows * kinds).reshape(rows, kinds)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; shares of an empty text are 0."""
    rows, lengths = len(offsets) - 1, np.diff(offsets)
    shares = byte_counts(data, offsets, _CLASS_OF)
    hashes, words = word_hashes(data, offsets)
    row = np.repeat(np.arange(rows), words)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    seen = np.sort((row.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(seen), bool)
    new[1:] = seen[1:] != seen[:-1]
    distinct = np.bincount((seen[new] >> np.uint64(40)).astype(np.int64), minlength=rows)
    some_words, some_bytes = np.maximum(words, 1), np.maximum(lengths, 1)
    return np.column_stack((
        lengths, words, (lengths - shares[:, 4] - shares[:, 5]) / some_words,
        np.bincount(row[again], minlength=rows) / some_words, distinct / some_words,
        shares[:, 1:] / some_bytes[:, None])).astype(np.float32)


#: Letters without accents, and the last bytes of accented Latin ones, whose mix differs between languages.
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(1, 27)
_LETTERS[128:192] = 27 + np.arange(64) % 32
LETTER_FEATURES = int(_LETTERS.max()) + 1


def letter_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: its number of words, and the share of each letter among its letters."""
    counts = byte_counts(data, offsets, _LETTERS)[:, 1:]
    return np.column_stack((word_hashes(data, offsets)[1], counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))).astype(np.float32)


def _describe(statistics: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for start, stop in row_slices(offsets, _SLICE_BYTES):
                values = statistics(data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]),
                                                 pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), lists], ["doc_id", "features"])
    return run


def with_statistics(docs: DataFrame, statistics: Callable[[np.ndarray, np.ndarray], np.ndarray] = text_statistics) -> DataFrame:
    """doc_id and features (array<float>, a row of ``statistics``) of every document; null counts as empty."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(_describe(statistics), "doc_id long, features array<float>")
