"""Hard negatives for contrastive training: vectors of another label that score almost as high as an anchor's positives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 512
BUCKET_ROWS = 512
FOCUS = 6
SLACK = 1e-9

Best = tuple[np.ndarray, np.ndarray]  # scores and ids, best first


class LengthBuckets:
    """Vectors in buckets of falling length; each bucket keeps a sorted list of every coordinate of its unit vectors."""

    def __init__(self, vectors: np.ndarray):
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.buckets = []
        for start in range(0, len(order), BUCKET_ROWS):
            rows = order[start : start + BUCKET_ROWS]
            unit = vectors[rows] / np.maximum(lengths[rows], np.finfo(float).tiny)[:, None]
            places = np.argsort(unit, axis=0)
            self.buckets.append((rows, lengths[rows[0]], np.take_along_axis(unit, places, axis=0).T.copy(), places.T.copy()))

    def candidates(self, anchor: np.ndarray):
        """Yields row numbers, bucket by bucket, that may reach the least score sent in for the next bucket.

        A product of at least ``least`` needs a cosine of at least ``least`` divided by both lengths. For a cosine c, the
        angles of the two unit vectors to an axis differ by at most arccos(c), so each coordinate of the
        other vector lies in a known range. The ranges of the anchor's largest coordinates are cut out of the sorted lists,
        and only rows in all of them are left. Once a bucket's longest vector cannot reach ``least``, no later one can.
        """
        length = np.sqrt(anchor @ anchor)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        angles = np.arccos(np.clip(anchor[focus] / max(length, np.finfo(float).tiny), -1, 1))
        least = -np.inf
        for rows, longest, lists, places in self.buckets:
            if least > 0:
                if least > length * longest * (1 + SLACK):
                    return
                spread = np.arccos(min(least / (length * longest), 1.0))
                low = np.cos(np.minimum(angles + spread, np.pi)) - SLACK
                high = np.cos(np.maximum(angles - spread, 0)) + SLACK
                hits = np.zeros(len(rows), np.int8)
                for axis, a, b in zip(focus.tolist(), low, high):
                    hits[places[axis, np.searchsorted(lists[axis], a) : np.searchsorted(lists[axis], b, side="right")]] += 1
                rows = rows[hits == len(focus)]
            least = yield rows


def merge_best(best: Best, scores: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """The ``k`` highest of the best so far and some more; ties go to the smaller id."""
    scores, ids = np.append(best[0], scores), np.append(best[1], ids)
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


NONE: Best = np.zeros(0), np.zeros(0, np.int64)


def nearest_of_label(anchor_id: int, anchor: np.ndarray, ids: np.ndarray, vectors: np.ndarray, buckets: LengthBuckets, k: int) -> Best:
    """The anchor's ``k`` vectors of largest inner product, itself left out."""
    best, search = NONE, buckets.candidates(anchor)
    rows = next(search, None)
    while rows is not None:
        rows = rows[ids[rows] != anchor_id]
        best = merge_best(best, vectors[rows] @ anchor, ids[rows], k)
        try:
            rows = search.send(best[0][-1] if len(best[0]) == k else -np.inf)
        except StopIteration:
            break
    return best


def negatives_below(
    anchor: np.ndarray, positives: np.ndarray, other: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
    buckets: LengthBuckets, k: int, percent: int,
) -> list[Best]:
    """For each positive score, the ``k`` highest products among the ``other`` rows from ``percent`` % of that score up to it."""
    best, search = [NONE] * len(positives), buckets.candidates(anchor)
    rows = next(search, None)
    while rows is not None:
        rows = rows[other[rows]]
        scores = vectors[rows] @ anchor
        for i, positive in enumerate(positives):
            near = (percent * positive <= 100 * scores) & (scores <= positive)
            if near.any():
                best[i] = merge_best(best[i], scores[near], ids[rows[near]], k)
        wanted = [max(b[0][-1] if len(b[0]) == k else -np.inf, percent * p / 100) for b, p in zip(best, positives) if p >= 0]
        if not wanted:  # a negative score leaves no room between its share and itself
            break
        try:
            rows = search.send(min(wanted) * (1 - SLACK))
        except StopIteration:
            break
    return best


def usable_rows(table: DataFrame, scale: int, vector: str) -> DataFrame:
    """Rows as (vec_id, label, vector of whole numbers), without those that lack a value or hold a non-finite one."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & values.isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        F.transform(values, lambda x: F.floor(x * scale).cast("double")).alias("vector"),
    )


def _blocks(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
    """Deal rows into ``n_own`` blocks by their id and copy each to all ``n_other`` blocks of the other side."""
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
    return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn(other, everywhere)


def _sides(table: pa.Table) -> tuple[pa.Table, np.ndarray, pa.Table, np.ndarray]:
    """The anchors and the other rows of a block, each with their vectors as a matrix."""
    sides = []
    for is_anchor in (True, False):
        side = table.filter(pa.array(table.column("is_anchor").to_numpy() == is_anchor))
        values = side.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        sides += [side, values.reshape(len(side), -1) if len(side) else np.zeros((0, 1))]
    return tuple(sides)


def _ranked(found: DataFrame, by: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    vector: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best-scoring rows of other labels just below.

    Both tables hold vec_id, label and ``vector``. Scores are inner products of whole numbers, floor(``scale`` * x) for a
    component x, exact up to 2^53; ties go to the smaller vec_id. An anchor's positives are its ``positives``
    highest-scoring other rows of its label. A pair's hard negatives score between ``percent`` % of the positive's
    score and that score; the ``negatives`` highest are returned: anchor_id, positive_id, ``rank`` (from 1), negative_id,
    positive_score, negative_score. A pair without any has no row. Rows with a null id or label, or a vector that is
    null or holds a null or non-finite component, take no part. Only vectors of equal length are compared.
    Ids should be unique: repeated rows are candidates of their own, and no row is the positive of one with its id.

    Work is dealt into blocks by a hash of the id, within a label for the positives, so a label that holds a third of all
    rows is spread over many tasks.
    """
    rows, chosen = usable_rows(vectors, scale, vector), usable_rows(anchors, scale, vector).distinct()
    n_rows, n_anchors = (max(1, -(-t.count() // size)) for t, size in ((rows, BLOCK_ROWS), (chosen, BLOCK_ANCHORS)))
    none = F.array().cast("array<struct<id: long, score: double>>")
    pair_schema = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.float64())])
    found_schema = pair_schema.append(pa.field("negative_id", pa.int64())).append(pa.field("negative_score", pa.float64()))

    def blocks(asking: DataFrame) -> DataFrame:
        """Every pair of an anchor block and a row block."""
        data = _blocks(rows, "row_block", n_rows, "anchor_block", n_anchors).withColumn("pairs", none)
        own = _blocks(asking, "anchor_block", n_anchors, "row_block", n_rows)
        both = own.withColumn("is_anchor", F.lit(True)).unionByName(data.withColumn("is_anchor", F.lit(False)))
        return both.withColumn("length", F.size("vector"))

    def find_positives(table: pa.Table) -> pa.Table:
        asking, anchor_rows, data, matrix = _sides(table)
        ids, parts = data.column("vec_id").to_numpy(), []
        buckets = LengthBuckets(matrix)
        for anchor_id, anchor in zip(asking.column("vec_id").to_pylist(), anchor_rows):
            scores, near = nearest_of_label(anchor_id, anchor, ids, matrix, buckets, positives)
            parts.append(pa.table([np.full(len(near), anchor_id), near, scores], schema=pair_schema))
        return pa.concat_tables([pair_schema.empty_table(), *parts])

    def find_negatives(table: pa.Table) -> pa.Table:
        asking, anchor_rows, data, matrix = _sides(table)
        ids, labels, parts = data.column("vec_id").to_numpy(), data.column("label").to_numpy(zero_copy_only=False), []
        buckets = LengthBuckets(matrix)
        for row, anchor in zip(asking.select(["vec_id", "label", "pairs"]).to_pylist(), anchor_rows):
            scores = np.array([p["score"] for p in row["pairs"]])
            best = negatives_below(anchor, scores, labels != row["label"], ids, matrix, buckets, negatives, percent)
            for pair, (negative_scores, near) in zip(row["pairs"], best):
                n = len(near)
                columns = [np.full(n, row["vec_id"]), np.full(n, pair["id"]), np.full(n, pair["score"]), near, negative_scores]
                parts.append(pa.table(columns, schema=found_schema))
        return pa.concat_tables([found_schema.empty_table(), *parts])

    near = blocks(chosen.withColumn("pairs", none)).groupBy("label", "length", "row_block", "anchor_block").applyInArrow(
        find_positives, "anchor_id long, positive_id long, positive_score double"
    )
    pairs = (
        _ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("pairs"))
    )
    found = blocks(chosen.join(pairs, "vec_id")).groupBy("length", "row_block", "anchor_block").applyInArrow(
        find_negatives, "anchor_id long, positive_id long, positive_score double, negative_id long, negative_score double"
    )
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        F.col("positive_score").cast("long").alias("positive_score"),
        F.col("negative_score").cast("long").alias("negative_score"),
    )
