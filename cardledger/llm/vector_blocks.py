"""Top-k search of many queries over many vectors, block against block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DATA_BLOCK_ROWS = 8_192
QUERY_BLOCK_ROWS = 4_096

# (query ids, query matrix, vector ids, vector matrix, k) -> rows of the query matrix, vector ids and their scores
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows as (vec_id, vector of double), without vectors that are null or hold a null or non-finite component."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & values.isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector")
    )


def search_blocks(queries: DataFrame, vectors: DataFrame, k: int, search: BlockSearch, score_type: str) -> DataFrame:
    """The ``k`` best vectors of each query: query_id, ``rank`` (from 1), vec_id and ``score``, best first.

    Both tables hold (vec_id, vector). Vectors are dealt evenly into blocks by a hash of their id, queries likewise,
    and each pair of blocks is one small task that ``search`` works on; its best ``k`` a query are merged
    by score, then smaller vec_id. Only vectors of a query's own length are compared with it. A query is
    never its own neighbour; one without any candidate returns no row.
    """
    n_data = max(1, -(-vectors.count() // DATA_BLOCK_ROWS))
    n_query = max(1, -(-queries.count() // QUERY_BLOCK_ROWS))

    def blocks(table: DataFrame, is_query: bool, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return table.select(
            F.lit(is_query).alias("is_query"),
            "vec_id",
            "vector",
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other),
        )

    def best(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query").to_numpy()
        ids = table.column("vec_id").to_numpy()
        matrix = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        found = (np.zeros(0, np.int64),) * 3
        if is_query.any() and not is_query.all():
            found = search(ids[is_query], matrix[is_query], ids[~is_query], matrix[~is_query], k)
        rows, vec_ids, scores = found
        return pa.table({"query_id": ids[is_query][rows], "vec_id": vec_ids, "score": scores}).cast(
            pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", arrow_score)])
        )

    arrow_score = pa.int64() if score_type == "long" else pa.float64()
    sides = blocks(vectors, False, "data_block", n_data, "query_block", n_query).unionByName(
        blocks(queries, True, "query_block", n_query, "data_block", n_data)
    )
    found = sides.groupBy("data_block", "query_block", "length").applyInArrow(
        best, f"query_id long, vec_id long, score {score_type}"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
