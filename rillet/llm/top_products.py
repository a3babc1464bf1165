"""Exact search for the largest inner products with MaxScore.

Each component of a query is a term; a block of vectors keeps, per term, the
list of its vectors' values. A term can add no more than its bound to a score.
Terms are split by these bounds and the ``k``-th best score so far: a vector that
has no more than the least value in the essential terms cannot reach that score.
These terms are traversed for all vectors, and the others are looked up only for
vectors that could still enter the best ``k`` if every remaining term gave its bound.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.vector_blocks import Search, best_per_query, first_k
from rillet.sources.tables import read_table

#: Terms that are looked up at a time, and vectors between two updates of the split.
_TERMS, _VECTORS = 16, 1024


def essential_terms(least: np.ndarray, bound: np.ndarray, enough: float) -> int:
    """How many of the first terms it takes until their least values and the other terms' bounds stay below ``enough``."""
    reach = bound.sum() - np.cumsum(bound - least)
    return int(bound.sum() >= enough) + int(np.count_nonzero(reach[:-1] >= enough))


def max_score_search(k: int, scale: int) -> Search:
    """Search of one block, with components turned into whole numbers floor(scale * x)."""
    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        queries, vectors = np.floor(scale * queries), np.floor(scale * vectors)
        if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1] >= 2.0 ** 53:
            queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
        lists = np.ascontiguousarray(vectors.T)
        low, high = lists.min(axis=1), lists.max(axis=1)
        out = []
        for number, query in enumerate(queries):
            least, bound = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
            terms = np.argsort(least - bound, kind="stable")
            others = np.flatnonzero(ids != query_ids[number])
            found, scores = others[:8 * k], vectors[others[:8 * k]] @ query
            for begin in range(8 * k, len(others), _VECTORS):
                best = first_k(ids[found], -scores, k)
                found, scores = found[best], scores[best]
                enough = scores.min()
                rows = others[begin:begin + _VECTORS]
                stop = essential_terms(least[terms], bound[terms], enough)
                score = query[terms[:stop]] @ lists[np.ix_(terms[:stop], rows)]
                while True:
                    competitive = score + bound[terms[stop:]].sum() >= enough
                    rows, score = rows[competitive], score[competitive]
                    if stop >= len(terms) or not len(rows):
                        break
                    part = terms[stop:stop + _TERMS]
                    score = score + query[part] @ lists[np.ix_(part, rows)]
                    stop += len(part)
                found, scores = np.append(found, rows), np.append(scores, score)
            best = first_k(ids[found], -scores, k)
            out.append((np.full(len(best), number), found[best], scores[best].astype(np.int64)))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))
    return search


def largest_products(vectors: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` largest inner products for each query: query_id, rank (from 1), vec_id and score (a whole number).

    ``vectors`` has vec_id and embedding; every component x counts as
    floor(scale * x). Queries are the rows whose vec_id is divisible by
    ``every``, and all other rows are their candidates. Equal scores go by
    vec_id. Vectors that are null or empty, or hold a null or a number that is not
    finite, take no part.
    """
    return best_per_query(vectors, F.col("vec_id") % every == 0, max_score_search(k, scale), k, "long", largest_first=True)


def embedding_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten largest inner products of every hundredth of the ``embeddings`` with the others."""
    return largest_products(read_table(spark, base_dir, "embeddings"))
