"""Numbers for texts that are put together from those of their words.

A text's token ids, for example, are those of its words one after the other
where no token reaches across a word's start. Each distinct word is then worked
out once per Python worker instead of once per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from rillet.llm.arrays import row_slices, text_buffer


class WordNumbers:
    """Remembers the numbers of words; forgets all of them once ``most`` words are held."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[float]]], kind: type = np.int32,
                 most: int = 700_000) -> None:
        self.encode, self.kind, self.most = encode, kind, most
        self.known: dict[str, bytes] = {}

    def of_texts(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """For each text, given as its words, their numbers one after the other.

        Words not seen before are worked out together for all texts.
        """
        if len(self.known) > self.most:
            self.known.clear()
        new = list(set().union(*texts).difference(self.known))
        self.known.update(zip(new, (np.array(x, self.kind).tobytes() for x in self.encode(new)), strict=True))
        return (np.frombuffer(b"".join(map(self.known.__getitem__, words)), self.kind) for words in texts)


def text_slices(batch: pa.RecordBatch, column: int, limit: int = 2_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of a batch of about ``limit`` bytes of text with the texts as strings; null becomes an empty text."""
    _, offsets = text_buffer(batch.column(column))
    for start, stop in row_slices(offsets, limit):
        part = batch.slice(start, stop - start)
        yield part, [text or "" for text in part.column(column).to_pylist()]


def id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    """An Arrow list column with one list of ids per text."""
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
