"""A set of query vectors against a table of vectors, block by block.

Vectors are packed into blocks of a fixed number of rows. Each pair of a query
block and a block of the table is one piece of work for numpy, which returns
the best rows of that block per query; the blocks' results are then merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one block.
BLOCK_ROWS = 8192
#: Returns the query numbers, row numbers and scores of the best rows of one block.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of usable vectors of one length each: ids and components as bytes."""
    held: dict[int, list[tuple[int, np.ndarray]]] = {}

    def block(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        ids, vectors = np.array([r[0] for r in rows], np.int64), np.stack([r[1] for r in rows])
        return pa.RecordBatch.from_arrays([pa.array([ids.tobytes()], pa.binary()), pa.array([vectors.tobytes()], pa.binary())],
                                          ["ids", "vectors"])

    for batch in batches:
        vectors = batch.column(1)
        lengths = np.diff(vectors.offsets.to_numpy())
        values = vectors.flatten().fill_null(np.nan).to_numpy(zero_copy_only=False)
        starts = np.cumsum(np.where(vectors.is_valid().to_numpy(zero_copy_only=False), lengths, 0)) - lengths
        usable = (vectors.is_valid().to_numpy(zero_copy_only=False) & (lengths > 0)
                  & batch.column(0).is_valid().to_numpy(zero_copy_only=False))
        ids = batch.column(0).fill_null(0).to_numpy()
        for row in np.flatnonzero(usable):
            vector = values[starts[row]:starts[row] + lengths[row]].astype(float)
            if np.isfinite(vector).all():
                same = held.setdefault(len(vector), [])
                same.append((ids[row], vector))
                if len(same) == BLOCK_ROWS:
                    yield block(held.pop(len(vector)))
    for rows in held.values():
        yield block(rows)


def _search(search: Search, score_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                query_ids, ids = (np.frombuffer(packed[i], np.int64) for i in (0, 2))
                queries, vectors = (np.frombuffer(packed[i + 1], float).reshape(len(n), -1) for i, n in ((0, query_ids), (2, ids)))
                if queries.shape[1] == vectors.shape[1]:
                    query, row, score = search(query_ids, queries, ids, vectors)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[query]), pa.array(ids[row]), pa.array(score).cast(score_type)], ["query_id", "vec_id", "score"])
    return run


def best_per_query(vectors: DataFrame, is_query: Column, search: Search, k: int, score_type: str, largest_first: bool) -> DataFrame:
    """The ``k`` best rows for each query: query_id, rank (from 1), vec_id and score; equal scores go by vec_id.

    ``vectors`` has vec_id and embedding. Vectors that are null or empty, or
    hold a null or a number that is not finite, take no part, nor do rows
    without an id. Vectors of different lengths are not compared.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    queries = rows.filter(is_query).dropDuplicates(["vec_id"]).mapInArrow(_pack, "query_ids binary, queries binary")
    blocks = rows.mapInArrow(_pack, "ids binary, vectors binary")
    found = queries.crossJoin(blocks).mapInArrow(_search(search, pa.float64() if score_type == "double" else pa.int64()),
                                                 f"query_id long, vec_id long, score {score_type}")
    score = F.col("score").desc() if largest_first else F.col("score")
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(score, "vec_id")))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def first_k(ids: np.ndarray, cost: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest costs, ties by id."""
    if len(cost) > k:
        near = np.flatnonzero(cost <= np.partition(cost, k - 1)[k - 1])
        return near[np.lexsort((ids[near], cost[near]))[:k]]
    return np.lexsort((ids, cost))
