"""Near-duplicate documents by short signatures and an index over their parts.

A document is the set of its distinct word shingles. Its signature has one
byte for each of ``_SYMBOLS`` hash functions, taken from the set's smallest
value (MinHash), so two signatures differ in about as large a share of places as their
sets do. The join finds every pair of signatures within a fixed number of differences:

1. Signatures are cut into so many chunks that such a pair differs in at most
   one place of some chunk. Each chunk is indexed once for each of its
   places, with that place left out, which lists all single errors.
2. Index entries of two sets and more are kept; of those with the same
   members, one is enough. The signatures in an entry are compared in full.
3. What remains is compared exactly, on the whole sets.

The number of differences allowed is such that a pair of sets just as alike as
asked for exceeds it with a probability under one in a million.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.arrays import mix64, row_slices, text_buffer, whole_groups
from rillet.llm.near_duplicates import confirmed_groups, distinct_sets, keyed_texts, set_digests, shingle_sets
from rillet.llm.staging import staged
from rillet.sources.tables import read_table

_U64, _U32 = np.uint64, np.uint32
_SLICE_BYTES = 2_000_000
_SYMBOLS = 128
#: Odd multipliers that stand for the hash functions.
_FACTORS = (mix64(np.arange(1, _SYMBOLS + 1)) >> _U64(32)).astype(_U32) | _U32(1)
#: Signatures that are compared with each other in one go.
_BLOCK_SETS = 4096


def most_differences(percent: int, symbols: int = _SYMBOLS, missed: float = 1e-6) -> int:
    """Differences that signatures of sets ``percent`` % alike exceed with a probability below ``missed``."""
    apart, below = 1 - percent / 100, 0.0
    for differences in range(symbols + 1):
        below += math.comb(symbols, differences) * apart ** differences * (1 - apart) ** (symbols - differences)
        if 1 - below < missed:
            return differences
    return symbols


def signatures(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of ``_SYMBOLS`` bytes for every set; that of an empty set is all zero."""
    out = np.zeros((len(sizes), _SYMBOLS), np.uint8)
    some = np.flatnonzero(sizes)
    if len(some):
        first = (np.cumsum(sizes) - sizes)[some]
        values = (tokens >> _U64(32)).astype(_U32)
        for k, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(values * factor, first)
            out[some, k] = mix64(least) >> _U64(56)
    return out


def chunk_keys(signature: np.ndarray, differences: int) -> np.ndarray:
    """The index keys of every signature: for each place, its chunk without that place.

    Two signatures with at most ``differences`` differences have a key in common.
    """
    chunks = differences // 2 + 1
    chunk = np.arange(_SYMBOLS) * chunks // _SYMBOLS
    places = np.arange(_SYMBOLS, dtype=_U64)
    values = mix64((places << _U64(8)) | signature)
    whole = np.add.reduceat(values, np.searchsorted(chunk, np.arange(chunks)), axis=1)
    return mix64((whole[:, chunk] - values) ^ mix64(~places))


def _sign(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for start, stop in row_slices(offsets, _SLICE_BYTES):
                tokens, sizes = shingle_sets(data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start], width)
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(sizes), *map(pa.array, set_digests(tokens, sizes)),
                     pa.array(list(map(bytes, signatures(tokens, sizes))), pa.binary())],
                    ["doc_id", "key", "n_shingles", "set_a", "set_b", "signature"])
    return run


def _signature_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return text_buffer(column)[0].reshape(-1, _SYMBOLS)


def _index(differences: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = chunk_keys(_signature_rows(batch.column(1)), differences).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), _SYMBOLS))], ["entry", "set_a"])
    return run


def spread_links(signature: np.ndarray, differences: int) -> np.ndarray:
    """For every signature, the position of the first one that steps of at most ``differences`` lead to."""
    group, left = np.arange(len(signature)), np.arange(len(signature))
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = (signature[left] != signature[queue.pop()]).sum(axis=1) <= differences
            group[left[near]] = root
            queue.extend(left[near])
            left = left[~near]
    return group


def _compare(differences: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links (src, dst) between the signatures of each entry; entries of two sets, most of them, are compared all at once."""
    order = ["entry", "block_a", "block_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, order, least_rows=5000):
            signature, own = _signature_rows(table.column("signature")), table.column("set_a").to_numpy()
            new = np.ones(len(own), bool)
            new[1:] = np.any([x[1:] != x[:-1] for x in (table.column(c).to_numpy() for c in order)], axis=0)
            starts = np.flatnonzero(new)
            sizes = np.diff(np.append(starts, len(own)))
            first = np.repeat(starts, sizes)
            group = np.where((signature != signature[first]).sum(axis=1) <= differences, first, np.arange(len(own)))
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                if (group[start:start + size] != start).any():
                    group[start:start + size] = start + spread_links(signature[start:start + size], differences)
            linked = np.flatnonzero(group != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[group[linked]])], ["src", "dst"])
    return run


def shared_entries(entries: DataFrame) -> DataFrame:
    """The rows (entry, set_a) of entries that two sets and more are in.

    Nearly all entries have one set, so adding them up in every task before the exchange would
    hold each of them there and spare the exchange nothing.
    """
    whole = Window.partitionBy("entry")
    return (entries.withColumns({"_first": F.min("set_a").over(whole), "_last": F.max("set_a").over(whole)})
            .filter("_first < _last").select("entry", "set_a"))


def signature_links(members: DataFrame, differences: int) -> DataFrame:
    """Links (src, dst, as ``set_a``) that connect all sets whose signatures have at most ``differences`` differences.

    A set is in an entry once, so even one that all sets are in has a small share of the rows. The
    members of an entry with very many sets are compared in blocks.
    """
    signed = members.select("set_a", "signature")
    entries = signed.mapInArrow(_index(differences), "entry long, set_a long")
    listed = staged(shared_entries(entries), "signature-entries")
    alike = listed.groupBy("entry").agg(F.count(F.lit(1)).alias("sets"), F.bit_xor("set_a").alias("_one"),
                                         F.bit_xor(F.xxhash64("set_a")).alias("_two"))
    kept = alike.groupBy("sets", "_one", "_two").agg(F.min("entry").alias("entry")).select(
        "entry", F.ceil(F.col("sets") / _BLOCK_SETS).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("set_a"), "blocks").cast("int"), F.col("_other")
    dealt = (listed.join(kept, "entry").withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("entry", F.least(own, other).alias("block_a"), F.greatest(own, other).alias("block_b"), "set_a").join(signed, "set_a"))
    order = ["entry", "block_a", "block_b"]
    return dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(_compare(differences), "src long, dst long").distinct()


def signature_groups(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of documents whose word-shingle sets are at least ``percent`` % alike, found by their signatures.

    ``docs`` needs doc_id and text; others are ignored. Words are runs of bytes
    other than ASCII white space, with A-Z lowered. Returns one row per input
    row: doc_id, n_shingles (size of its set) and component_id, the smallest doc_id that links lead to.

    Null and empty texts, and those of white space only, have an empty set and
    link with nothing. Rows that repeat a doc_id each keep their own row; with
    equal texts they share a group. A null doc_id never names a group unless
    all of the group's ids are null. An empty table gives an empty result.
    """
    texts = keyed_texts(docs)
    described = staged(texts.mapInArrow(_sign(width), "doc_id long, key long, n_shingles long, set_a long, set_b long, signature binary"),
                       "signatures")
    members = distinct_sets(described, "signature")
    # A set links with a different one only if it can miss one shingle of the union.
    able = members.filter(F.col("n_shingles") * 100 >= percent * (F.col("n_shingles") + 1))
    return confirmed_groups(texts, described, members, lambda: signature_links(able, most_differences(percent)), percent, width)


def document_signature_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of ``documents`` whose three-word shingles are at least 85 % alike; the smallest id of each is kept."""
    groups = signature_groups(read_table(spark, base_dir, "documents"), percent=85, width=3)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
