"""What text filters remove together: an audit of every order in which they can run.

Rows that fail a filter are kept as a posting list, a sorted list of row
numbers, for every part of the table and every range of numbers. Merging the
lists of a range gives the size of the union for each set of filters. These
sizes add up over ranges, and all figures of the audit follow from them: what a
filter removes after others is the growth of the union when its list joins theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrays import row_slices, text_buffer, word_hashes
from rillet.llm.staging import staged
from rillet.sources.tables import read_table

#: Row numbers that share all but this many bits form a range, which bounds the length of a posting list.
_RANGE_BITS = 16
_SLICE_BYTES = 2_000_000
#: Needles that are looked up together.
_STRIDE = 64


def gallop(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` would stand in ``ids``, both sorted.

    From the place of the last needle, steps double until the next needles are
    passed; only what lies between is searched. Long stretches without a needle are skipped.
    """
    found, at = np.zeros(len(wanted), np.int64), 0
    for start in range(0, len(wanted), _STRIDE):
        needles, step = wanted[start:start + _STRIDE], _STRIDE
        while at + step < len(ids) and ids[at + step] < needles[-1]:
            step *= 2
        found[start:start + _STRIDE] = at + np.searchsorted(ids[at:at + step + 1], needles)
        at = int(found[start + len(needles) - 1])
    return found


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The union of two sorted lists without repeats."""
    long, short = (one, other) if len(one) >= len(other) else (other, one)
    at = gallop(long, short)
    new = np.ones(len(short), bool)
    inside = at < len(long)
    new[inside] = long[at[inside]] != short[inside]
    return np.insert(long, at[new], short[new])


def common(one: np.ndarray, other: np.ndarray) -> int:
    """How many members two sorted lists share."""
    long, short = (one, other) if len(one) >= len(other) else (other, one)
    at = gallop(long, short)
    inside = at < len(long)
    return int((long[at[inside]] == short[inside]).sum())


def union_sizes(lists: list[np.ndarray], marks: list[np.ndarray]) -> np.ndarray:
    """For every set of ``lists`` (bit i stands for list i): the size of its union, and how many of each of ``marks`` it holds."""
    unions = [np.zeros(0, np.int64)]
    for number in range(1, 1 << len(lists)):
        last = number.bit_length() - 1
        unions.append(merged(unions[number ^ (1 << last)], lists[last]))
    return np.array([[len(u), *(common(u, m) for m in marks)] for u in unions], np.int64)


def _merge_lists(filters: int, marks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Union sizes of every range of a part: one row per set of filters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lists = [batch.column(2 + i)[row].values.to_numpy() for i in range(filters + marks)]
                sizes = union_sizes(lists[:filters], lists[filters:])
                part = pa.array([batch.column(0)[row].as_py()] * len(sizes), pa.string())
                total = np.where(np.arange(len(sizes)) == 0, batch.column(1)[row].as_py(), 0)
                yield pa.RecordBatch.from_arrays([part, pa.array(np.arange(len(sizes))), pa.array(total), *map(pa.array, sizes.T)],
                                                 ["part", "filters", "n", *(f"_{i}" for i in range(marks + 1))])
    return run


def _report(names: tuple[str, ...], marks: tuple[str, ...], columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All orders and steps of every part, from its union sizes."""
    every, all_orders = (1 << len(names)) - 1, list(permutations(range(len(names))))
    one = np.array([1 << f for order in all_orders for f in order])
    before = np.concatenate([np.cumsum([0, *(1 << f for f in order[:-1])]) for order in all_orders])
    texts = ["".join(names[f] for f in order) for order in all_orders for _ in order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.zeros((every + 1, 1 + len(marks)), np.int64)
                for x in row["sizes"]:
                    sizes[x["filters"]] = [x[f"_{i}"] for i in range(1 + len(marks))]
                union = sizes[:, 0]
                gone = sizes[before | one] - sizes[before]
                removed = gone[:, 0]
                share = np.bincount(one, removed, minlength=every + 1).astype(np.int64)
                values = [row["n"] - union[before | one], removed, union[one] - removed, union[every] - union[every ^ one],
                          *gone[:, 1:].T, share[one]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(one), pa.string()), pa.array(texts),
                     pa.array(np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(all_orders))), *map(pa.array, values)], columns)
    return run


def audit_filters(rows: DataFrame, part: Column, fails: Mapping[str, Column], marks: Mapping[str, Column]) -> DataFrame:
    """What every filter removes in every order, for each part of a table.

    ``part`` tells the part of a row (null: empty text), ``fails`` holds for
    each filter's letter whether a row fails it, and ``marks`` names kinds of rows whose
    loss is reported; null counts as false. There are as many orders as
    permutations, so this is meant for six filters at most.

    Returns for every part, filter_order (letters, applied left to right) and
    step (from 1): kept after the step, removed in it, redundant (fail this
    filter but were removed earlier), unique_fails (fail this filter only),
    ``<mark>_lost`` (removed in it), and shapley: what the filter removes, summed over
    all orders. Repeated rows count each; an empty table gives no rows.
    """
    names, kinds = tuple(fails), tuple(marks)
    number = F.col("_number")
    listed = {f"_{i}": F.coalesce(flag, F.lit(False)) for i, flag in enumerate([*fails.values(), *marks.values()])}
    flags = rows.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), *(c.alias(n) for n, c in listed.items()),
                        F.monotonically_increasing_id().alias("_number"))
    postings = flags.groupBy("part", F.shiftright(number, _RANGE_BITS).alias("range")).agg(
        F.count(F.lit(1)).alias("n"), *(F.sort_array(F.collect_list(F.when(F.col(n), number))).alias(n) for n in listed))
    counts = [f"_{i}" for i in range(1 + len(kinds))]
    sizes = postings.drop("range").mapInArrow(
        _merge_lists(len(names), len(kinds)), "part string, filters long, n long, " + ", ".join(f"{c} long" for c in counts))
    summed = sizes.groupBy("part", "filters").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in counts))
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *(f"{k}_lost" for k in kinds), "shapley"]
    return (summed.groupBy("part").agg(F.sum("n").alias("n"), F.collect_list(F.struct("filters", *counts)).alias("sizes"))
            .mapInArrow(_report(names, kinds, columns), "part string, filter_order string, step int, "
                        + ", ".join(f"{c} long" for c in columns[3:])))


_CONTINUED, _CAPITAL, _SYMBOL = (np.zeros(256, bool) for _ in range(3))
_CONTINUED[128:192] = True
_CAPITAL[65:91] = True
_SYMBOL[list(b"#$%&*|")] = True


def _distinct(words: np.ndarray, count: np.ndarray) -> np.ndarray:
    """How many different words each row has; sorts the words of every row in place."""
    bounds = np.concatenate(([0], np.cumsum(count)))
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        words[start:stop].sort()
    new = np.ones(len(words), bool)
    new[1:] = words[1:] != words[:-1]
    new[bounds[:-1][count > 0]] = True
    return np.diff(np.concatenate(([0], np.cumsum(new)))[bounds])


def _text_checks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The checks that a text alone decides, and a digest of it."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(2))
        for start, stop in row_slices(offsets, _SLICE_BYTES):
            part, bounds = data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
            words, count = word_hashes(part, bounds, lower=False)
            characters, capitals, symbols = (np.diff(np.concatenate(([0], np.cumsum(x)))[bounds])
                                             for x in (~_CONTINUED[part], _CAPITAL[part], _SYMBOL[part]))
            view = memoryview(np.ascontiguousarray(part))
            digests = [hashlib.blake2b(view[a:b], digest_size=16).digest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            rows = batch.slice(start, stop - start)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(count < 200), pa.array(100 * _distinct(words, count) < 50 * count),
                 pa.array(100 * capitals > 2 * characters), pa.array(symbols > 0), pa.array(digests, pa.binary())],
                ["doc_id", "source", "few_words", "repetitive", "many_capitals", "symbols", "digest"])


def text_filter_flags(docs: DataFrame) -> DataFrame:
    """Which of five filters every document fails: doc_id, source and one boolean column for each.

    few_words: under 200 words; repetitive: under half of the words differ;
    many_capitals: over 2 % of the characters are A-Z; symbols: any of
    ``#$%&*|``; copy: a document with a smaller id has the same text. Null
    texts count as empty; a null id is never a copy's, nor its first.
    """
    checked = staged(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                 F.col("text").cast("string").alias("text"))
                     .mapInArrow(_text_checks, "doc_id long, source string, few_words boolean, repetitive boolean, "
                                 "many_capitals boolean, symbols boolean, digest binary"), "text-checks")
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).filter("_first < _last")
    return (checked.join(first, "digest", "left").withColumn("copy", F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False)))
            .drop("digest", "_first", "_last"))


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """All orders of the five text filters over ``documents``, with the good and toxic documents that each step costs."""
    labels = read_table(spark, base_dir, "labels").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = text_filter_flags(read_table(spark, base_dir, "documents")).join(labels, "doc_id", "left")
    fails = dict(zip("ABCDE", map(F.col, ("few_words", "repetitive", "many_capitals", "symbols", "copy")), strict=True))
    return audit_filters(flags, F.col("source"), fails, {"good": F.col("good"), "toxic": F.col("toxic")})
