"""Importance resampling: documents that look like a target are drawn more often.

A text's features are its runs of one to three words, hashed into buckets. A
bucket's gain is the logarithm of how much more often the target uses it than
the documents do, as a whole number of thousandths, and a document's weight is
the sum of gains over its features. Adding random (Gumbel) noise to the weights and taking
the highest sums draws without replacement, in proportion to the weights.

Weights are exact whole numbers, computed on bit planes: plane j of a
document has one bit per bucket, bit j of its count there, and gains are sliced in the same way.
The bits that two planes have in common are counted and worth a power of two.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrays import LOWER, row_slices, text_buffer, word_bounds
from rillet.llm.staging import staged
from rillet.operators.positions import with_positions
from rillet.sources.tables import read_table

_U32 = np.uint32
_SLICE_BYTES = 2_000_000
#: Bytes between words: ASCII signs other than digits and letters; looked up after lower-casing.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=_U32)
    for _ in range(8):
        table = (table >> _U32(1)) ^ (_U32(0xEDB88320) * (table & _U32(1)))
    return table


_CRC = _crc_table()


def _looked_up(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A linear map of 32 bits, given as tables for each of the four bytes (..., 4, 256), applied to ``values``."""
    return (tables[..., 0, :][..., values & _U32(255)] ^ tables[..., 1, :][..., (values >> _U32(8)) & _U32(255)]
            ^ tables[..., 2, :][..., (values >> _U32(16)) & _U32(255)] ^ tables[..., 3, :][..., values >> _U32(24)])


def _shift_tables(levels: int = 8) -> np.ndarray:
    """What d * 16**level zero bytes after a text do to its checksum, as tables (level, d, byte, value)."""
    every = np.arange(256, dtype=_U32)
    step = np.stack([_CRC, every, every << _U32(8), every << _U32(16)])
    out = np.zeros((levels, 16, 4, 256), _U32)
    for level in range(levels):
        out[level, 0] = np.stack([every << _U32(8 * k) for k in range(4)])
        for d in range(1, 16):
            out[level, d] = _looked_up(step, out[level, d - 1])
        step = _looked_up(step, out[level, 15])
    return out


_SHIFTS = _shift_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Part of the checksum of a text followed by ``lengths`` more bytes; XOR with those bytes' own gives the whole."""
    out, left, level = crcs, lengths, 0
    while left.any():
        at = np.flatnonzero(left) if level else slice(None)
        flat, base = _SHIFTS[level].reshape(-1), (left[at] % 16) * 1024
        value = out[at].astype(np.int64)
        moved = (flat[base + (value & 255)] ^ flat[base + 256 + ((value >> 8) & 255)]
                 ^ flat[base + 512 + ((value >> 16) & 255)] ^ flat[base + 768 + (value >> 24)])
        if level:
            out = out.copy()
            out[at] = moved
        else:
            out = moved
        left, level = left // 16, level + 1
    return out


def word_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, together: int = 64) -> np.ndarray:
    """CRC-32 of every word: byte by byte for all words at once, or one by one where they are long."""
    order = np.argsort(-lengths, kind="stable")
    at, sizes = starts[order], lengths[order]
    state = np.full(len(order), 0xFFFFFFFF, _U32)
    long = int(np.searchsorted(-sizes, -together))
    active = np.searchsorted(-sizes, -np.arange(together), side="left")
    for k in range(together):
        some = slice(long, int(active[k]))
        if some.start >= some.stop:
            break
        state[some] = _CRC[(state[some] ^ data[at[some] + k]) & _U32(255)] ^ (state[some] >> _U32(8))
    state = ~state
    view = memoryview(np.ascontiguousarray(data))
    for i in range(long):
        state[i] = zlib.crc32(view[at[i]:at[i] + sizes[i]])
    out = np.empty_like(state)
    out[order] = state
    return out


def feature_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int, longest: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every feature, and the number of words of each row.

    Features are runs of one to ``longest`` words joined by a blank; the bucket is the CRC-32 of its bytes, modulo ``buckets``.
    """
    data = LOWER[data]
    starts, stops, count = word_bounds(data, offsets, _BETWEEN)
    row, lengths = np.repeat(np.arange(len(count)), count), stops - starts
    crcs = word_checksums(data, starts, lengths)
    after_blank = shifted(np.full(len(crcs), zlib.crc32(b" "), _U32), lengths) ^ crcs
    rows, found, run = [row], [crcs], crcs
    for words in range(2, longest + 1):
        run = shifted(run[:-1], lengths[words - 1:] + 1) ^ after_blank[words - 1:]
        whole = row[:len(run)] == row[words - 1:]
        rows.append(row[:len(run)][whole])
        found.append(run[whole])
    return np.concatenate(rows), (np.concatenate(found) % _U32(buckets)).astype(np.int64), count


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit j of every value in plane j, packed into 64-bit words along the last axis: (planes, ..., words)."""
    width = -values.shape[-1] % 64
    planes = [np.packbits(np.pad((values >> j) & 1, [(0, 0)] * (values.ndim - 1) + [(0, width)]).astype(bool), axis=-1)
              for j in range(int(values.max(initial=0)).bit_length())]
    return np.stack(planes).view(np.uint64) if planes else np.zeros((0, *values.shape[:-1], (values.shape[-1] + width) // 64), np.uint64)


def summed_gains(rows: np.ndarray, found: np.ndarray, n_rows: int, gains: np.ndarray) -> np.ndarray:
    """For each row, the sum of gains over its features, from the bits that planes of counts and of gains share."""
    cells, times = np.unique(rows * len(gains) + found, return_counts=True)
    signed = [(1, bit_planes(np.maximum(gains, 0))), (-1, bit_planes(np.maximum(-gains, 0)))]
    weights, width = np.zeros(n_rows, np.int64), len(gains) + -len(gains) % 64
    for j in range(int(times.max(initial=0)).bit_length()):
        set_here = cells[(times >> j) & 1 == 1]
        some, at = np.unique(set_here // len(gains), return_inverse=True)
        bits = np.zeros((len(some), width), bool)
        bits[at, set_here % len(gains)] = True
        plane = np.packbits(bits, axis=1).view(np.uint64)
        for sign, gain_planes in signed:
            for k, gain_plane in enumerate(gain_planes):
                weights[some] += sign * (np.bitwise_count(plane & gain_plane).sum(axis=1, dtype=np.int64) << (j + k))
    return weights


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    data, offsets = text_buffer(batch.column(column))
    for start, stop in row_slices(offsets, _SLICE_BYTES):
        yield batch.slice(start, stop - start), data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]


def feature_counts(texts: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How often each bucket occurs in the column ``text``; every task sends one row per bucket it has seen."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in _slices(batch, 0):
                total += np.bincount(feature_buckets(data, offsets, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    sums = (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(buckets, np.int64)
    out[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target share over document share in each bucket, with one added to every count."""
    all_documents, all_target = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def _noise(seed: int, doc_id: int | None) -> int:
    """Thousandths of a Gumbel draw that depends on the seed and the id alone."""
    draw = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def _weigh(gains: np.ndarray, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in _slices(batch, 1):
                rows, found, words = feature_buckets(data, offsets, len(gains))
                weights = summed_gains(rows, found, part.num_rows, gains)
                noise = np.array([_noise(seed, i) for i in part.column(0).to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, (words, np.bincount(rows, minlength=part.num_rows), weights, weights + noise))],
                    ["doc_id", "n_words", "n_features", "weight", "score"])
    return run


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000,
                      seed: int = 42) -> DataFrame:
    """Draw ``percent`` % of the documents so that their words resemble those of ``target``.

    ``docs`` needs doc_id and text, ``target`` text; other columns are ignored.
    Words are runs of digits, letters (A-Z lowered) and characters beyond ASCII. Only
    documents of ``least_words`` words or more are drawn from, and counted for the percentage.

    Returns one row per input row: doc_id, n_features, weight, score (weight
    and noise) and rank: 1 for the highest score drawn, ties to the smaller
    doc_id, null if not drawn. Null and empty texts have no features and the
    weight 0. Rows that repeat a doc_id have the same noise. Without a target every gain
    reflects the documents' own counts alone; an empty table gives an empty result.
    """
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))
    scored = staged(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
                    .mapInArrow(_weigh(gains, seed), "doc_id long, n_words long, n_features long, weight long, score long"), "weights")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.filter(long_enough).count() * percent // 100
    ranked = with_positions(scored, [long_enough.desc(), F.desc("score"), F.asc_nulls_last("doc_id")])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("pos") <= drawn, F.col("pos")).alias("rank"))


def document_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """A twentieth of ``documents``, drawn to resemble the texts of ``benchmark``."""
    return importance_sample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
