"""Removal of passages that occur more than once anywhere in a collection.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else, in the same document or another one. Such strings are adjacent
in the sorted order of the collection's suffixes, where their common prefix
reaches ``length``. The order is built column by column over many documents:
every round puts one more symbol in front of each document's current suffix
and updates the order (the column of the Burrows-Wheeler transform) and the
common prefixes of neighbours from those of the round before.

To spread that work, each window of ``length`` bytes is keyed by its anchor, the
substring of ``ANCHOR`` bytes with the smallest hash in it. Equal windows have
equal anchors, so occurrences of one anchor with the text around them form a
collection of their own, aligned at the anchor; a round then touches one symbol
per occurrence instead of all suffixes so far. Occurrences with equal
surroundings are represented by two of them, which is enough to find each other.
A frequent anchor's occurrences are dealt out by the text next to it: half of
what a window holds besides the anchor lies on one side at least, so equal
windows meet among those with equal text after the anchor or before it. Their columns lie in a temporary file
that is read in sequence, so a group's memory is a few numbers per occurrence.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrays import BASE, INVERSE, group_parts, mix64, powers, row_slices, text_buffer
from rillet.llm.staging import settled, staged
from rillet.sources.tables import read_table

_U64 = np.uint64
#: Bytes of an anchor; shorter ones are shared by more unrelated texts.
ANCHOR = 32
#: Bytes of text worked on at a time; positions in them fit the low bits of a hash.
_SLICE_BYTES, _POSITION_BITS = 2_000_000, 22
#: Occurrences from which on an anchor's surroundings are dealt out by the text next to it.
_FREQUENT = 1000
#: Never part of UTF-8 text; stands for what lies outside a document.
_OUTSIDE = 255


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(_U64).max, _U64)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, first: int = 0, last: int | None = None
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the windows inside the rows that start at positions ``first`` to ``last - 1``.

    Returns their positions and hashes, and a hash of the surroundings that a
    window around them can reach.
    """
    n = len(data)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, _U64), np.zeros(0, _U64)
    sums = np.zeros(n + 1, _U64)
    np.cumsum((data.astype(_U64) + _U64(1)) * powers(BASE, n), out=sums[1:])
    back = powers(INVERSE, n + 1)
    hashes = mix64((sums[ANCHOR:] - sums[:-ANCHOR]) * back[:n + 1 - ANCHOR])
    places = np.arange(len(hashes), dtype=_U64)
    least = _smallest(((hashes >> _U64(_POSITION_BITS)) << _U64(_POSITION_BITS)) | places, length - ANCHOR + 1)
    room = np.maximum(np.diff(offsets) - length + 1, 0)
    inside = np.zeros(n + 1, np.int64)
    np.add.at(inside, offsets[:-1][room > 0], 1)
    np.add.at(inside, (offsets[:-1] + room)[room > 0], -1)
    used = np.cumsum(inside)[:len(least)] > 0
    used[:first] = False
    used[len(least) if last is None else last:] = False
    least = least[used]
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    at = (least[new] & _U64((1 << _POSITION_BITS) - 1)).astype(np.int64)
    row = np.searchsorted(offsets, at, side="right") - 1
    before = np.minimum(at - offsets[row], length - ANCHOR)
    after = np.minimum(offsets[row + 1] - at, length)
    around = mix64((sums[at + after] - sums[at - before]) * back[at - before]) + mix64((before << 32) + after)
    return at, hashes[at], around


def _pieces(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int | None]]:
    """Byte ranges to work on, and where the windows in them start; a long row makes several, with margins."""
    for start, stop in row_slices(offsets, _SLICE_BYTES):
        low, high = int(offsets[start]), int(offsets[stop])
        if high - low <= _SLICE_BYTES:
            yield low, high, 0, None
            continue
        for at in range(low, high, _SLICE_BYTES):
            begin = max(low, at - length)
            yield begin, min(high, at + _SLICE_BYTES + 2 * length), at - begin, at - begin + _SLICE_BYTES


def _find_anchors(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "text_key", "anchor", "around", "position"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            latest = -1
            for low, high, first, last in _pieces(offsets, length):
                bounds = np.unique(np.clip(offsets, low, high)) - low
                at, hashes, around = anchors(data[low:high], bounds, length, first, last)
                new = at + low > latest
                if not new.any():
                    continue
                at = at[new] + low
                latest = at[-1]
                row = np.searchsorted(offsets, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                     pa.array(hashes[new].view(np.int64)), pa.array(around[new].view(np.int64)),
                     pa.array(at - offsets[row])], names)
    return run


def _sides(cut: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows with enough text after the anchor, then those with enough before it, and hashes of that text."""
    reach, half = length - ANCHOR, (length - ANCHOR + 1) // 2
    for salt, first in enumerate((reach + ANCHOR, reach - half)):
        side = cut[:, first:first + half]
        rows = np.flatnonzero((side != _OUTSIDE).all(axis=1))
        yield rows, mix64((side[rows] + _U64(1)) @ powers(BASE, half) + _U64(salt)).view(np.int64)


def _cut_surroundings(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bytes around each wanted anchor, as rows of one width; those of a frequent anchor once for each side."""
    reach = length - ANCHOR
    names = ["anchor", "side", "around", "bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            wanted = batch.column(1)
            rows = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy()))
            position, anchor, around, frequent = wanted.flatten().flatten()
            frequent = frequent.to_numpy(zero_copy_only=False)
            place = position.to_numpy() + offsets[rows]
            for i in range(0, len(rows), 4096):
                at = place[i:i + 4096, None] + np.arange(-reach, length)
                outside = (at < offsets[rows[i:i + 4096], None]) | (at >= offsets[rows[i:i + 4096] + 1, None])
                cut = data[np.clip(at, 0, len(data) - 1)]
                cut[outside] = _OUTSIDE
                many = np.flatnonzero(frequent[i:i + 4096])
                single = np.flatnonzero(~frequent[i:i + 4096])
                for at, side in [(single, np.zeros(len(single), np.int64)), *((many[rows], key) for rows, key in _sides(cut[many], length))]:
                    if len(at):
                        packed = pa.FixedSizeBinaryArray.from_buffers(
                            pa.binary(reach + length), len(at), [None, pa.py_buffer(np.ascontiguousarray(cut[at]))])
                        yield pa.RecordBatch.from_arrays(
                            [anchor.take(pa.array(at + i)), pa.array(side), around.take(pa.array(at + i)), packed.cast(pa.binary())], names)
    return run


class Columns:
    """Rows of equal width in a temporary file, read back one column at a time."""

    def __init__(self, width: int) -> None:
        self.width, self.parts, self.file = width, [], tempfile.TemporaryFile()

    def add(self, rows: np.ndarray) -> None:
        self.file.write(np.ascontiguousarray(rows.T))
        self.parts.append(len(rows))

    def backwards(self) -> Iterator[np.ndarray]:
        """Every column, the last one first."""
        self.file.flush()
        starts = np.cumsum([0, *self.parts[:-1]]) * self.width
        views = [np.memmap(self.file, np.uint8, "r", int(at), (self.width, n))
                 for at, n in zip(starts, self.parts, strict=True)]
        for column in range(self.width - 1, -1, -1):
            yield np.concatenate([view[column] for view in views])


def repeated_windows(columns: Iterator[np.ndarray], group: np.ndarray, width: int, length: int
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, last): runs of columns at which rows begin with ``length`` symbols that another row of their group has there.

    ``columns`` come last one first; ``group`` is sorted. ``order`` lists the
    rows of each group by their suffix from the current column on, and
    ``common`` holds the length of the prefix that each shares with the one before.
    """
    m = len(group)
    order, common = np.arange(m), np.zeros(m, np.int32)
    first_of_group = np.ones(m, bool)
    first_of_group[1:] = group[1:] != group[:-1]
    group = np.cumsum(first_of_group) - 1
    repeated, ends = np.zeros(m, bool), np.zeros(m, np.int64)
    found = []
    for column, symbols in zip(range(width - 1, -1, -1), columns, strict=True):
        symbol = symbols[order]
        same = np.zeros(m, bool)
        same[1:] = (symbol[1:] == symbol[:-1]) & (symbol[1:] != _OUTSIDE)
        same &= ~first_of_group
        new = np.where(same, common + 1, 0)
        falls = np.flatnonzero((symbol[1:] < symbol[:-1]) & ~first_of_group[1:]) + 1
        if len(falls):
            resorted = np.zeros(group[-1] + 1, bool)
            resorted[group[falls]] = True
            at = np.flatnonzero(resorted[group])
            key = group[at] * 256 + symbol[at]
            by_symbol = np.argsort(key, kind="stable")
            old, key = at[by_symbol], key[by_symbol]
            meet = np.flatnonzero((key[1:] == key[:-1]) & (key[1:] % 256 != _OUTSIDE)) + 1
            new[at] = 0
            if len(meet):
                between = np.stack((old[meet - 1] + 1, old[meet] + 1), axis=1).ravel()
                new[at[meet]] = np.minimum.reduceat(np.append(common, 0), between)[::2] + 1
            order[at] = order[old]
        common = new
        if column <= width - length:
            hits = np.flatnonzero(common >= length)
            now = np.zeros(m, bool)
            now[order[hits]] = now[order[hits - 1]] = True
            ends[now & ~repeated] = column
            over = np.flatnonzero(repeated & ~now)
            found.append((over, np.full(len(over), column + 1), ends[over]))
            repeated = now
    over = np.flatnonzero(repeated)
    found.append((over, np.zeros(len(over), np.int64), ends[over]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _compare_surroundings(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    reach = length - ANCHOR
    width = reach + length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, keys = Columns(width), []
        for part in group_parts(batches, ["anchor", "side"], least_rows=20_000):
            if part is not None:
                data, offsets = text_buffer(part.column(3))
                columns.add(data.reshape(len(part), width))
                keys.append([part.column(k).to_numpy() for k in range(3)])
                continue
            anchor, side, around = (np.concatenate(x) for x in zip(*keys, strict=True))
            group = np.cumsum((np.diff(anchor, prepend=anchor[0]) != 0) | (np.diff(side, prepend=side[0]) != 0))
            row, first, last = repeated_windows(columns.backwards(), group, width, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[row]), pa.array(around[row]), pa.array((first - reach).astype(np.int32)),
                 pa.array((last - reach + length).astype(np.int32))], ["anchor", "around", "from", "to"])
            columns, keys = Columns(width), []
    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans to be removed, and keep the bytes between them."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        kept, removed = [], []
        for row, spans in enumerate(batch.column(2).to_pylist()):
            text = data[offsets[row]:offsets[row + 1]]
            runs: list[list[int]] = []
            for span in sorted((s["from"], s["to"]) for s in spans or ()):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append(list(span))
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"from": a, "to": b} for a, b in runs])
        spans = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(offsets)), pa.array(removed, spans), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"])


def surroundings(keyed: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """The bytes around anchors that occur more than once: two occurrences of equal surroundings, one of others.

    ``keyed`` has text_key and text, ``found`` the anchors in them. Rows are to be
    compared if anchor and side are equal.
    """
    place = F.struct("text_key", "position")
    kinds = found.groupBy("anchor", "around").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
    several = staged(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("_all")).filter("_all > 1")
                     .select("anchor", (F.col("_all") >= _FREQUENT).alias("frequent")), "repeated-anchors")
    wanted = (kinds.join(several, "anchor").select("anchor", "around", "frequent", F.explode(F.array_distinct(F.array("_first", "_last"))).alias("at"))
              .groupBy("at.text_key").agg(F.collect_list(F.struct("at.position", "anchor", "around", "frequent")).alias("wanted")))
    return keyed.join(wanted, "text_key").select("text", "wanted").mapInArrow(
        _cut_surroundings(length), "anchor long, side long, around long, bytes binary")


def repeated_spans(keyed: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """For each anchor with its surroundings, the spans near it that occur again; one row for any number of occurrences."""
    compared = surroundings(keyed, found, length).repartition("anchor", "side").sortWithinPartitions("anchor", "side").mapInArrow(
        _compare_surroundings(length), "anchor long, around long, from int, to int")
    return compared.groupBy("anchor", "around").agg(F.collect_set(F.struct("from", "to")).alias("near"))


def without_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document without the bytes that a string of ``length`` bytes found elsewhere covers.

    ``docs`` needs the columns doc_id (bigint) and text; others are ignored.
    All occurrences go, the first one too; overlapping ones count, and strings
    are judged on the input, not on what is left. Returns one row per input
    row: doc_id, n_bytes of the text in UTF-8, removed (array of from and to,
    byte positions in ascending order) and kept (binary, the remaining bytes).

    Null texts count as empty. Repeated rows are copies of each other, so
    all of their text of ``length`` bytes or more goes.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = docs.withColumn("text_key", F.xxhash64("doc_id", "text"))
    found = staged(keyed.select("doc_id", "text_key", "text").mapInArrow(
        _find_anchors(length), "doc_id long, text_key long, anchor long, around long, position long")
        .drop("doc_id"), "anchors")
    # The surroundings are the largest shuffle; its files go before the texts are shuffled again to be cut.
    spans = settled(lambda: repeated_spans(keyed, found, length), "repeated-spans")
    moved = F.transform("near", lambda s: F.struct((s["from"] + F.col("position")).alias("from"), (s["to"] + F.col("position")).alias("to")))
    by_text = (found.join(spans, ["anchor", "around"]).groupBy("text_key").agg(F.flatten(F.collect_set(moved)).alias("spans")))
    return keyed.join(by_text, "text_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut_out, "doc_id long, n_bytes long, removed array<struct<from:long,to:long>>, kept binary")


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each of ``documents`` without 400-byte strings that occur again: sizes and a digest."""
    cut = without_repeated_passages(read_table(spark, base_dir, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
