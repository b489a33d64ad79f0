"""Nearest neighbours by cosine: int8 products rule most pairs out, doubles decide the rest."""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.vector_blocks import finite_vectors, search_blocks

QUERY_TILE, DATA_TILE, EXACT_PAIRS = 256, 2_048, 1 << 15
ROUNDING = 1e-6


class Int8Vectors:
    """Unit vectors rounded to int8 with a scale each, and the exact length of what the rounding left over."""

    def __init__(self, vectors: np.ndarray):
        self.norm = np.sqrt((vectors * vectors).sum(axis=1))
        unit = vectors / self.norm[:, None]
        self.step = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.step[:, None]).astype(np.int8)
        self.rest = np.sqrt(((unit - self.codes * self.step[:, None]) ** 2).sum(axis=1))


def nearest_in_block(
    query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` vectors of largest cosine for each query, tile by tile.

    An int8 tile's product is off by at most the left-over lengths of the two vectors, so it bounds each
    cosine from both sides. Pairs whose upper bound reaches the k-th best so far are computed again from the
    original vectors and pushed into their query's heap of ``k``.
    """
    left, right = Int8Vectors(queries), Int8Vectors(vectors)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for q in range(0, len(query_ids), QUERY_TILE):
        rows = slice(q, q + QUERY_TILE)
        codes = left.codes[rows].astype(np.float32)
        for d in range(0, len(vec_ids), DATA_TILE):
            columns = slice(d, d + DATA_TILE)
            product = codes @ right.codes[columns].astype(np.float32).T
            cosine = product * left.step[rows, None] * right.step[columns]
            slack = left.rest[rows, None] + right.rest[columns] * (1 + left.rest[rows, None]) + ROUNDING
            own = query_ids[rows, None] == vec_ids[columns]
            lower, upper = np.where(own, -np.inf, cosine - slack), np.where(own, -np.inf, cosine + slack)
            least = np.array([h[0][0] if len(h) == k else -2.0 for h in heaps[rows]])
            if lower.shape[1] > k:
                least = np.maximum(least, np.partition(lower, -k, axis=1)[:, -k])
            near, far = np.nonzero(upper >= np.maximum(least, -2.0)[:, None])
            for i in range(0, len(near), EXACT_PAIRS):
                a, b = near[i : i + EXACT_PAIRS] + q, far[i : i + EXACT_PAIRS] + d
                exact = (queries[a] * vectors[b]).sum(axis=1) / (left.norm[a] * right.norm[b])
                for row, score, vec_id in zip(a.tolist(), exact.tolist(), vec_ids[b].tolist()):
                    if len(heaps[row]) < k:
                        heapq.heappush(heaps[row], (score, -vec_id))
                    elif (score, -vec_id) > heaps[row][0]:
                        heapq.heapreplace(heaps[row], (score, -vec_id))
    flat = [(row, -negative, score) for row, heap in enumerate(heaps) for score, negative in heap]
    return tuple(np.array(x) for x in zip(*flat)) if flat else (np.zeros(0, np.int64),) * 3


def nearest_by_cosine(queries: DataFrame, vectors: DataFrame, k: int, vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest vectors by cosine: query_id, rank, vec_id, score; ties go to the smaller vec_id.

    Exact: the scores are those of the original vectors in double precision. Vectors that are null, all
    zero, or hold a null or non-finite component take no part. With fewer candidates, all are returned.
    """
    usable = [finite_vectors(t, vector).where(F.exists("vector", lambda x: x != 0)) for t in (queries, vectors)]
    return search_blocks(*usable, k, nearest_in_block, "double")
