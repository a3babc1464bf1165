"""Approximate nearest neighbours by cross-polytope hashing.

A hash rotates a unit vector at random and takes the nearest signed axis, so
vectors at a small angle often share it. The rotation is three rounds of random
sign flips and a fast Hadamard transform. Every block of vectors is indexed in
several hash tables; a query looks into the buckets of its nearest axes in each,
and what it finds is ranked by the exact distance of the original vectors.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.vector_blocks import Search, best_per_query, first_k
from rillet.sources.tables import read_table


@lru_cache(maxsize=4)
def _signs(size: int, tables: int) -> np.ndarray:
    """Sign flips of every table's three rounds."""
    return np.random.default_rng(size).choice([-1.0, 1.0], (tables, 3, size))


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation of unit vectors, padded with zeros to a power of two."""
    size = signs.shape[1]
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    for flips in signs:
        out *= flips
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(out), size)
            step *= 2
        out /= np.sqrt(size)
    return out


def hash_search(k: int, tables: int, probes: int) -> Search:
    """Search of one block; ``probes`` axes are looked up per table."""
    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_norm, norm = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
        used, asked = np.flatnonzero(norm > 0), np.flatnonzero(query_norm > 0)
        size = max(2, 1 << (vectors.shape[1] - 1).bit_length())
        found = np.zeros((len(asked), len(used)), bool)
        for signs in _signs(size, tables):
            turned = rotate(vectors[used] / norm[used, None], signs)
            axis = np.abs(turned).argmax(axis=1)
            axis = 2 * axis + (turned[np.arange(len(used)), axis] < 0)
            order = np.argsort(axis, kind="stable")
            bounds = np.searchsorted(axis[order], np.arange(2 * size + 1))
            turned = rotate(queries[asked] / query_norm[asked, None], signs)
            near = np.argsort(np.stack((-turned, turned), axis=2).reshape(len(asked), -1), axis=1)[:, :probes]
            for query, axes in enumerate(near):
                for a in axes:
                    found[query, order[bounds[a]:bounds[a + 1]]] = True
        out = []
        for query, hits in zip(asked, found, strict=True):
            rows = used[hits]
            rows = rows[ids[rows] != query_ids[query]]
            distance = np.sqrt(((vectors[rows] - queries[query]) ** 2).sum(axis=1))
            best = first_k(ids[rows], distance, k)
            out.append((np.full(len(best), query), rows[best], distance[best]))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, int),) * 2 + (np.zeros(0),)
    return search


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10, tables: int = 24, probes: int = 16) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank (from 1), vec_id and score, the Euclidean distance.

    ``vectors`` has vec_id and embedding; queries are the rows whose vec_id is
    divisible by ``every``, and all other rows are their candidates. Equal
    distances go by vec_id. Vectors that are null, zero or empty, or hold a null or a
    number that is not finite, take no part.
    """
    return best_per_query(vectors, F.col("vec_id") % every == 0, hash_search(k, tables, probes), k, "double", largest_first=False)


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten nearest ``embeddings`` of every hundredth one."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"))
