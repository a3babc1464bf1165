"""Token ids in Parquet files: one list per document, in the order of doc_id.

Ids are dictionary-encoded and the whole-number columns delta-encoded. Small row
groups and pages with indexes let a reader that asks for some ids, or for
document lengths alone, skip the rest of the files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm.arrays import ranges, row_slices, text_buffer
from rillet.llm.staging import staged
from rillet.session import work_dir
from rillet.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Bytes of a row group and of a page.
ROW_GROUP_BYTES, PAGE_BYTES = 32 << 20, 256 << 10
#: Bytes of text encoded at a time, words encoded in one piece, and words that a worker remembers.
_SLICE_BYTES, _TOGETHER, _REMEMBERED = 4_000_000, 2000, 700_000
#: Last bytes of characters after which a blank starts a new word: none that white space can end with.
_INSIDE = np.ones(256, bool)
_INSIDE[[*range(33), 127, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False
#: First bytes of characters of two bytes that are not white space, whatever their last byte is.
_TWO_BYTES = np.zeros(256, bool)
_TWO_BYTES[0xC3:0xE0] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Signs that start a new word after a letter (an apostrophe can belong to both), and the end of a line.
_SIGNS = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\n'


def word_starts(data: np.ndarray, offsets: np.ndarray, signs: bytes = _SIGNS) -> np.ndarray:
    """Where words start, and the end of the data.

    Words are the parts of a text that a byte-level BPE tokenizer encodes
    independently: each starts with a blank after a character other than white space,
    with one of ``signs`` after a letter, or with a letter after a single line end.
    """
    apart = np.zeros(256, bool)
    apart[list(signs)] = True
    new = np.zeros(len(data) + 1, bool)
    inside = _INSIDE[data]
    inside[1:] |= _TWO_BYTES[data[:-1]]
    letter = _LETTER[data]
    new[1:-1] = (data[1:] == 32) & inside[:-1] | apart[data[1:]] & letter[:-1]
    if apart[10]:
        new[2:-1] |= letter[2:] & (data[1:-1] == 10) & inside[:-2]
    new[offsets] = True
    return np.flatnonzero(new)


class WordIds:
    """Ids of words by the tokenizers library, which also finds special tokens in a text; remembers words it has encoded."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        special = {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        words = self.tokenizer.get_vocab(with_added_tokens=False)
        self.lengths = np.zeros(max([*words.values(), *special], default=0) + 1, np.int64)
        self.lengths[list(words.values())] = [len(word) for word in words]  # one character for each byte
        self.lengths[list(special)] = list(special.values())
        used = {byte for token in self.tokenizer.get_added_tokens_decoder().values() for byte in token.content.encode()}
        self.signs = bytes(sign for sign in _SIGNS if sign not in used)  # others could split a special token
        self.known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        return (np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False))

    def learn(self, words: list[bytes]) -> None:
        """Encode words not seen before. Most are put together to one text, whose ids are dealt out by their lengths in bytes."""
        alone, joined = [], []
        for word in words:
            (joined if word[0] == 32 and (_INSIDE[word[-1]] or _TWO_BYTES[word[-2:][0]]) else alone).append(word)
        groups = [joined[i:i + _TOGETHER] for i in range(0, len(joined), _TOGETHER)]
        for group, ids in zip(groups, self._encode([b"".join(group) for group in groups]), strict=True):
            ends, wanted = np.cumsum(self.lengths[ids]), np.cumsum([len(word) for word in group])
            last = np.searchsorted(ends, wanted)
            if last[-1] < len(ends) and (ends[last] == wanted).all():
                packed, cuts = ids.tobytes(), [0, *(4 * (last + 1)).tolist()]
                self.known.update(zip(group, (packed[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)), strict=True))
            else:
                alone += group
        self.known.update(zip(alone, (ids.tobytes() for ids in self._encode(alone)), strict=True))

    def of_texts(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, each closed by ``end_id``, and how many each text has."""
        starts = word_starts(data, offsets, self.signs)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        letters, bounds = text_buffer(coded.dictionary)
        letters, bounds = letters.tobytes(), bounds.tolist()
        distinct = [letters[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        found = [self.known.get(word) for word in distinct]
        self.learn([word for word, ids in zip(distinct, found, strict=True) if ids is None])
        found = [self.known[word] if ids is None else ids for word, ids in zip(distinct, found, strict=True)] + [np.int32(end_id).tobytes()]
        sizes = np.array([len(x) // 4 for x in found])
        last = np.searchsorted(starts, offsets[1:])
        codes = np.insert(coded.indices.to_numpy(), last, len(distinct))
        ids = np.frombuffer(b"".join(found), np.int32)[ranges((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
        upto = np.concatenate(([0], np.cumsum(sizes[codes])))[last + np.arange(1, len(last) + 1)]
        return ids, np.diff(upto, prepend=0)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordIds:
    return WordIds(definition)


def _encode(definition: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = _encoder(definition)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for start, stop in row_slices(offsets, _SLICE_BYTES):
                ids, sizes = encoder.of_texts(np.ascontiguousarray(data[offsets[start]:offsets[stop]]), offsets[start:stop + 1] - offsets[start], end_id)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), pa.array(sizes), lists], ["doc_id", "n_tokens", "ids"])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 0) -> None:
    """Encode every document and write doc_id, n_tokens and ids to a new folder at ``path``.

    ``docs`` needs doc_id and text; others are ignored. The tokenizer is read
    on the driver, by default ``TOKENIZER_FILE`` in the folder TOKENIZER_DIR.
    ``end_id`` closes every document, also null and empty ones. A file holds a
    range of doc_id (null first), with its rows in order.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(_encode(definition, end_id), "doc_id long, n_tokens long, ids array<int>").write
     .option("parquet.writer.version", "PARQUET_2_0").option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES).option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, n_tokens and ids of the documents in token files, with the file and row they come from."""
    return (spark.read.schema("doc_id long, n_tokens long, ids array<int>").parquet(path)
            .select("doc_id", "n_tokens", "ids", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")))


def with_starts(tokens: DataFrame) -> DataFrame:
    """Adds start, the number of ids in all documents before, from the files' lengths; ``ids`` need not be read.

    Files follow each other by their smallest doc_id, null first.
    """
    earlier = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    files = tokens.groupBy("file").agg(F.sum("n_tokens").alias("_all"), F.min(F.coalesce("doc_id", F.lit(-2 ** 63))).alias("_first")).select(
        "file", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_before"))
    in_file = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    return (tokens.withColumn("_upto", F.sum("n_tokens").over(in_file)).join(files, "file")
            .withColumn("start", F.col("_before") + F.col("_upto") - F.col("n_tokens")).drop("_before", "_upto"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """CRC-32 of each list of ids as little-endian 32-bit integers."""
    for batch in batches:
        ids = batch.column(2)
        values, bounds = ids.flatten().to_numpy().astype("<u4"), ids.offsets.to_numpy() - ids.offsets[0].as_py()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "n_tokens", "file", "row"]).columns, pa.array(sums, pa.int64())],
                                         ["doc_id", "n_tokens", "file", "row", "ids_crc32"])


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write ``documents`` to token files, read them back and return each one's place, length and checksum."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path)
    sums = read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, n_tokens long, file string, row long, ids_crc32 long")
    return with_starts(staged(sums, "token-checksums")).select("doc_id", "start", "n_tokens", "ids_crc32")
