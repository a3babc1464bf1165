"""Near-duplicate documents by an exact Jaccard join over word shingles.

A document is the set of its distinct word shingles. Two documents link when
their sets' Jaccard similarity reaches a whole-number percentage, and linked
documents form groups. The join finds every link without comparing all pairs:

1. Sets are dealt into size bands. Two linked sets with the smaller one in a
   given band differ in at most H elements. Elements are hashed into segments,
   and each set is indexed under the contents of its segments, in its own band
   and, where a smaller partner is possible, in the band below.
2. What is indexed depends on what it costs. Large sets get more segments than
   H + 1, so linked sets have several equal ones. Empty segments say nothing
   and have no entry; two sets that both have very many of them are compared if
   they share one. Small sets get only H / 2 + 1 segments, which are longer and
   so shared by fewer other sets. Linked sets then have a segment that differs by
   one element at most, which is found by indexing it with each element left out.
3. Linked sets share a known number of entries. Lines and passages that many
   documents have in common make fewer, so pairs below that number are no
   candidates. Pairs are counted in entries of up to ``_SHORT_ENTRY`` sets. Longer
   entries are not paired: a set can only owe its links to them if they make up
   half of that number, and such sets are simply joined to the first one in the entry.
4. Candidates are compared exactly, together with the candidates of their
   candidates, so each set is sent once, however many entries it shares.

Copies with equal sets are reduced to one representative before the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.arrays import BASE, list_column, mix64, ranges, row_slices, text_buffer, whole_groups, word_hashes
from rillet.llm.components import connected_components
from rillet.llm.staging import settled, staged
from rillet.sources.tables import read_table

_U64 = np.uint64
#: Bytes of text worked on at a time, and shingles compared in one task.
_SLICE_BYTES, _BLOCK_ELEMENTS = 2_000_000, 4_000_000
#: Sets up to this size are indexed with one-deletion neighbourhoods.
_SMALL_SET = 40
#: Sets in an index entry whose pairs are counted.
_SHORT_ENTRY = 8
#: Distinct sets that a task remembers as indexed.
_REMEMBERED = 1_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row, one row after the other, and the rows' set sizes.

    A row with fewer words than ``width`` has its whole word sequence as its
    only shingle; one without words has an empty set.
    """
    words, count = word_hashes(data, offsets)
    shingles = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    first = np.cumsum(count) - count
    at = ranges(first, shingles)
    length = np.repeat(np.minimum(count, width), shingles)
    values = mix64(length)
    padded = np.concatenate((words, np.zeros(width, _U64)))
    for k in range(width):
        values = mix64(values * _U64(BASE) + np.where(k < length, padded[at + k], _U64(0)))
    bounds = np.concatenate(([0], np.cumsum(shingles)))
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        values[start:stop].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][shingles > 0]] = True
    sizes = np.diff(np.concatenate(([0], np.cumsum(new)))[bounds])
    return values[new], sizes


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Upper ends of the size bands up to ``largest``; a linked partner is at most one band away."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, (ends[-1] + 1) * 100 // percent))
    return np.array(ends, np.int64)


def allocation(ends: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per band: segments, empty segments that are harmless, entries that linked sets share at least, and whether
    one-deletion neighbourhoods are indexed.

    Linked sets have at least ``segments - H`` equal segments. Unless both
    have more empty ones than is harmless, ``shared`` of them are not empty.
    """
    apart = ends * (100 - percent) // percent
    small = ends <= _SMALL_SET
    shared = apart // 5 + 3
    harmless = np.zeros(len(ends), np.int64)
    for _ in range(8):  # more segments leave more of them empty
        segments = apart + shared + harmless
        harmless = np.ceil(1.5 * segments * np.exp(-ends * percent / 100 / segments)).astype(np.int64) + 1
    segments = apart + shared + harmless
    return np.where(small, apart // 2 + 1, segments), harmless, np.where(small, 1, shared), small


def index_entries(tokens: np.ndarray, sizes: np.ndarray, percent: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """(row, key) of every set's index entries.

    ``keys`` hold the contents of segments; ``loose_keys`` name the empty ones
    of sets that have too many of them.
    """
    ends = size_bands(int(sizes.max(initial=1)), percent)
    segments, harmless, _, neighbours = allocation(ends, percent)
    own = np.searchsorted(ends, sizes)
    below = np.maximum(own - 1, 0)
    first = np.cumsum(sizes) - sizes
    found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {"keys": [], "loose_keys": []}
    for band, wanted in ((own, sizes > 0), (below, (own > 0) & (sizes * percent <= 100 * ends[below]))):
        rows = np.flatnonzero(wanted & (ends[band] * (100 - percent) >= percent))
        if not len(rows):
            continue
        band, count = band[rows], segments[band[rows]]
        token = tokens[ranges(first[rows], sizes[rows])]
        row = np.repeat(np.arange(len(rows)), sizes[rows])
        base = np.cumsum(count) - count
        owner = np.repeat(np.arange(len(rows)), count)
        salt = mix64((band[owner] << 32) + np.arange(len(owner)) - base[owner])
        cell = base[row] + (((mix64(token + _U64(1)) >> _U64(32)) * count[row].astype(_U64)) >> _U64(32)).astype(np.int64)
        part = mix64(token ^ _U64(BASE))
        content = np.zeros(len(owner), _U64)
        np.add.at(content, cell, part)
        empty = np.bincount(cell, minlength=len(owner)) == 0
        near = neighbours[band]
        whole = np.flatnonzero(~empty | near[owner])
        found["keys"].append((rows[owner[whole]], mix64(content[whole] ^ salt[whole])))
        out = np.flatnonzero(near[row])
        found["keys"].append((rows[row[out]], mix64((content[cell[out]] - part[out]) ^ salt[cell[out]])))
        hollow = np.flatnonzero(empty & ~near[owner])
        key, holder = mix64(~salt[hollow]), owner[hollow]
        loose = (np.bincount(holder, minlength=len(rows)) > harmless[band])[holder]
        found["loose_keys"].append((rows[holder[loose]], key[loose]))
    none = [(np.zeros(0, np.int64), np.zeros(0, _U64))]
    return {name: tuple(np.concatenate(x) for x in zip(*none, *parts, strict=True)) for name, parts in found.items()}


def set_digests(tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit digests of every set."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = []
    for seed in (3, 5):
        sums = sizes.astype(_U64)
        np.add.at(sums, row, mix64(tokens * _U64(BASE) + _U64(seed)))
        out.append(mix64(sums + _U64(seed)).view(np.int64))
    return out[0], out[1]


def _describe(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size, digests and index entries of every document's set; copies in one task are indexed once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for start, stop in row_slices(offsets, _SLICE_BYTES):
                tokens, sizes = shingle_sets(data[offsets[start]:offsets[stop]],
                                             offsets[start:stop + 1] - offsets[start], width)
                one, two = set_digests(tokens, sizes)
                if len(seen) > _REMEMBERED:
                    seen.clear()
                new = np.array([not (x in seen or seen.add(x)) for x in one.tolist()])
                entries = index_entries(tokens[np.repeat(new, sizes)], np.where(new, sizes, 0), percent)
                ends = size_bands(int(sizes.max(initial=1)), percent)
                own = np.searchsorted(ends, sizes)
                shared = allocation(ends, percent)[2]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), batch.column(2).slice(start, stop - start),
                     pa.array(sizes), pa.array(one), pa.array(two),
                     pa.array(np.minimum(shared[own], shared[np.maximum(own - 1, 0)]).astype(np.int32)),
                     *(list_column(rows, keys.view(np.int64), stop - start) for rows, keys in entries.values())],
                    ["doc_id", "key", "n_shingles", "set_a", "set_b", "shared", *entries])
    return run


def _candidate_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingles themselves, for the rows whose set is the wanted one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(batch.schema.get_field_index("text")))
            for start, stop in row_slices(offsets, _SLICE_BYTES):
                tokens, sizes = shingle_sets(data[offsets[start]:offsets[stop]],
                                             offsets[start:stop + 1] - offsets[start], width)
                one, two = set_digests(tokens, sizes)
                part = batch.slice(start, stop - start)
                right = pa.array((one == part.column(part.schema.get_field_index("set_a")).to_numpy())
                                 & (two == part.column(part.schema.get_field_index("set_b")).to_numpy()))
                bounds = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32) * 8
                packed = pa.BinaryArray.from_buffers(pa.binary(), len(sizes),
                                                     [None, pa.py_buffer(bounds), pa.py_buffer(tokens)])
                names = ["cluster", "blocks", "key", "set_a", "set_b"]
                yield pa.RecordBatch.from_arrays(
                    [part.column(part.schema.get_field_index(n)) for n in names] + [packed],
                    [*names, "shingles"]).filter(right)
    return run


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, the position of the first set in its group of linked sets.

    Spreads from one set at a time. Linked sets share ``percent`` % of either one's
    elements at least, so if each set's elements are sorted from rare to frequent, they have one
    in common among the first that are left over by that share. Only sets
    that have such an element in common and were not yet reached are compared.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(times, kind="stable")] = np.arange(len(times))
    owner = np.repeat(np.arange(len(sets)), sizes)
    ids = np.sort(owner * len(times) + rank[ids]) - owner * len(times)
    first = np.cumsum(sizes) - sizes
    leading = np.minimum(sizes + percent * sizes // -100 + 1, sizes)
    key = ids[ranges(first, leading)]
    holders = np.repeat(np.arange(len(sets)), leading)[np.argsort(key, kind="stable")]
    ends = np.concatenate(([0], np.cumsum(np.bincount(key, minlength=len(times)))))
    marks = np.zeros(len(times), np.int32)
    group = np.full(len(sets), -1)
    listed = left = len(sets)
    for root in range(len(sets)):
        if group[root] >= 0:
            continue
        group[root], queue = root, [root]
        left -= 1
        while queue and left:
            if 2 * left < listed:
                kept = group[holders] < 0
                ends = np.concatenate(([0], np.cumsum(kept)))[ends]
                holders, listed = holders[kept], left
            one = queue.pop()
            own = ids[first[one]:first[one] + sizes[one]]
            rare = own[:leading[one]]
            near = holders[ranges(ends[rare], ends[rare + 1] - ends[rare])]
            near = np.unique(near[(group[near] < 0) & (100 * np.minimum(sizes[near], sizes[one]) >= percent * np.maximum(sizes[near], sizes[one]))])
            if not len(near):
                continue
            marks[own] = 1
            shared = np.add.reduceat(marks[ids[ranges(first[near], sizes[near])]], np.cumsum(sizes[near]) - sizes[near])
            marks[own] = 0
            near = near[100 * shared >= percent * (sizes[one] + sizes[near] - shared)]
            group[near] = root
            left -= len(near)
            queue.extend(near.tolist())
    return group


def _link(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    keys = ["cluster", "block_a", "block_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, least_rows=1000):
            sets = [np.frombuffer(x, _U64) for x in table.column("shingles").to_pylist()]
            own = table.column("key").to_numpy()
            new = np.zeros(len(sets), bool)
            new[0] = True
            for key in keys:
                values = table.column(key).to_numpy()
                new[1:] |= values[1:] != values[:-1]
            starts = np.append(np.flatnonzero(new), len(sets))
            group = np.concatenate([a + linked_groups(sets[a:b], percent)
                                    for a, b in zip(starts[:-1], starts[1:], strict=True)])
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(own[group])], ["src", "dst"])
    return run


def candidate_links(described: DataFrame) -> DataFrame:
    """Pairs of sets (src, dst) whose clusters hold every linked pair; see step 3 of the module's description."""
    def entries(kind: str, *more: str) -> DataFrame:
        return described.select("set_a", *more, F.explode(kind).alias("key"))

    whole = Window.partitionBy("key")
    row = whole.orderBy("set_a")
    loose = entries("loose_keys").select(F.col("set_a").alias("src"), F.lag("set_a").over(row).alias("dst")).filter("src <> dst")
    common = staged(entries("keys", "shared").withColumns({"_first": F.min("set_a").over(whole), "_last": F.max("set_a").over(whole)})
                    .filter("_first < _last").select("key", "set_a", "shared").distinct(), "shared-entries")
    lengths = common.groupBy("key").agg(F.count(F.lit(1)).alias("sets"))
    short = common.join(lengths.filter(F.col("sets") <= _SHORT_ENTRY), "key")
    pairs = (short.select("key", F.col("set_a").alias("src"), F.col("shared").alias("_one"))
             .join(short.select("key", F.col("set_a").alias("dst"), F.col("shared").alias("_other")), "key").filter("src > dst")
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times"), F.first(F.least("_one", "_other")).alias("shared"))
             .filter("2 * times >= shared").select("src", "dst"))
    long = common.join(lengths.filter(F.col("sets") > _SHORT_ENTRY), "key")
    bound = long.groupBy("set_a").agg(F.count(F.lit(1)).alias("times"), F.first("shared").alias("_own")).filter(
        2 * F.col("times") >= F.col("_own")).select("set_a")
    joined = long.join(bound, "set_a").select(F.col("set_a").alias("src"), F.min("set_a").over(whole).alias("dst")).filter("src <> dst")
    return pairs.union(joined).union(loose)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, text and key: the id, or a hash of the text where it is null, to find a text again."""
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .withColumn("key", F.coalesce("doc_id", F.xxhash64("text"))))


def distinct_sets(described: DataFrame, *more: str) -> DataFrame:
    """One row per set that is not empty: its digests, size, smallest doc_id and smallest key, and any value of ``more``."""
    return staged(described.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.min("key").alias("first_key"),
        *(F.first(c).alias(c) for c in ("n_shingles", *more))), "shingle-sets")


def confirmed_groups(texts: DataFrame, described: DataFrame, members: DataFrame, candidates: Callable[[], DataFrame],
                     percent: int, width: int) -> DataFrame:
    """doc_id, n_shingles and component_id of every row, from candidates that are compared exactly.

    ``candidates`` gives pairs of the digests ``set_a`` of sets (src, dst). Sets that they
    connect are compared with each other, in blocks of bounded size.
    """
    clusters = settled(lambda: connected_components(candidates()), "candidate-clusters")
    wanted = members.join(clusters.select(F.col("node").alias("set_a"), F.col("component").alias("cluster")), "set_a")
    blocks = wanted.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / F.lit(_BLOCK_ELEMENTS)).cast("int").alias("blocks"))
    wanted = wanted.join(blocks, "cluster").select("cluster", "blocks", F.col("first_key").alias("key"), "set_a", "set_b")

    sets = texts.select("key", "text").join(wanted, "key").mapInArrow(
        _candidate_sets(width), "cluster long, blocks int, key long, set_a long, set_b long, shingles binary")
    own, other = F.pmod("set_b", "blocks").cast("int"), F.col("_other")
    paired = (sets.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("cluster", F.least(own, other).alias("block_a"), F.greatest(own, other).alias("block_b"), "key", "shingles"))
    order = ["cluster", "block_a", "block_b"]
    links = staged(paired.repartition(*order).sortWithinPartitions(*order, "key")
                   .mapInArrow(_link(percent), "src long, dst long"), "shingle-links")
    groups = settled(lambda: members.select("set_a", "set_b", "first_id", "first_key").join(
        connected_components(links).select(F.col("node").alias("first_key"), "component"), "first_key"), "shingle-groups")
    names = groups.groupBy("component").agg(F.min("first_id").alias("_group"))
    named = groups.join(names, "component").select("set_a", "set_b", "_group").union(
        members.join(groups, ["set_a", "set_b"], "left_anti").select("set_a", "set_b", "first_id"))
    return (described.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("_group", "doc_id").alias("component_id")))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of documents whose word-shingle sets are at least ``percent`` % alike.

    ``docs`` needs the columns doc_id (bigint) and text; others are ignored.
    Words are runs of bytes other than ASCII white space, with A-Z lowered.
    Returns one row per input row: doc_id, n_shingles (size of its set) and
    component_id, the smallest doc_id that links lead to.

    Null and empty texts, and those of white space only, have an empty set and
    link with nothing. Rows that repeat a doc_id each keep their own row; with
    equal texts they share a group. A null doc_id never names a group unless
    all of the group's ids are null. An empty table gives an empty result.
    """
    texts = keyed_texts(docs)
    described = staged(texts.mapInArrow(
        _describe(width, percent), "doc_id long, key long, n_shingles long, set_a long, set_b long, shared int, keys array<long>, loose_keys array<long>"),
        "shingle-index")
    return confirmed_groups(texts, described, distinct_sets(described), lambda: candidate_links(described), percent, width)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of ``documents`` whose three-word shingles are at least 90 % alike."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), percent=90, width=3)
