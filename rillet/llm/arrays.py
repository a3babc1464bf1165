"""Texts as flat byte arrays, and small numpy helpers shared by the operators.

Arrow hands a batch of texts to Python as one byte buffer with row offsets.
Working on that buffer directly keeps per-row Python out of the hot loops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U64 = np.uint64
#: Multipliers of the 64-bit finaliser in splitmix64.
_MIX_1, _MIX_2 = _U64(0xBF58476D1CE4E5B9), _U64(0x94D049BB133111EB)
#: Odd base of polynomial hashes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Every byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that any bits of the result can be used."""
    x = values.astype(_U64, copy=True)
    x ^= x >> _U64(30)
    x *= _MIX_1
    x ^= x >> _U64(27)
    x *= _MIX_2
    x ^= x >> _U64(31)
    return x


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the ``len + 1`` offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer row stands alone."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), rows)
        yield start, stop
        start = stop


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range [start, start + length), one range after the other."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
    return np.arange(total, dtype=np.int64) + shift


def list_column(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.ListArray:
    """An Arrow list column that puts each value into the list of its row."""
    order = np.argsort(rows, kind="stable")
    offsets = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=n_rows)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[order]))


def group_parts(batches: Iterator[pa.RecordBatch], keys: list[str], least_rows: int) -> Iterator[pa.RecordBatch | None]:
    """The batches, sorted by ``keys``, with None wherever a key ends and ``least_rows`` rows have passed.

    What lies between two Nones never splits a key, and holds many small
    groups at once, so that numpy can work on them together.
    """
    last, rows = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(key)) for key in keys]
        if rows >= least_rows and last != [c[0] for c in columns]:
            yield None
            rows = 0
        changed = np.zeros(batch.num_rows, bool)
        for values in (c.to_numpy(zero_copy_only=False) for c in columns):
            changed[1:] |= values[1:] != values[:-1]
        cut = int(np.flatnonzero(changed)[-1]) if changed.any() else 0
        if cut and rows + cut >= least_rows:
            yield batch.slice(0, cut)
            yield None
            batch, rows = batch.slice(cut), 0
        yield batch
        rows += batch.num_rows
        last = [c[-1] for c in columns]
    if rows:
        yield None


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], least_rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``least_rows`` rows that never split a key, from batches sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    for part in group_parts(batches, keys, least_rows):
        if part is not None:
            held.append(part)
        elif held:
            yield pa.Table.from_batches(held)
            held = []


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2**64."""
    out = np.full(count, base, _U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last position (exclusive) of every word, and the number of words of each row.

    Words are runs of bytes for which ``between``, a table of 256 flags, does not hold; none crosses a row's end.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    space = between[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts, stops = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    return starts, stops, np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, by default in lower case (A-Z only), and the number of words of each row."""
    n = len(data)
    data = LOWER[data] if lower else data
    starts, stops, count = word_bounds(data, offsets, _SPACE)
    sums = np.zeros(n + 1, _U64)
    np.cumsum((data.astype(_U64) + _U64(1)) * powers(BASE, n), out=sums[1:])
    return mix64((sums[stops] - sums[starts]) * powers(INVERSE, n)[starts]), count
