"""Exact search for the largest inner products by two cover trees, one over queries and one over vectors."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.vector_blocks import finite_vectors, search_blocks

LEAF_POINTS = 32
MAX_CHILDREN = 256
SCORED_AT_ONCE = 2_048
LONGEST = 2.0**63 - 1024


@dataclass
class Node:
    """Points within ``radius`` of ``centre``; a leaf has no children."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray) -> Node:
    """A tree in which each child covers points within half its parent's radius of its own centre.

    A node stays a leaf if it is small, or if its points lie so far apart that more than ``MAX_CHILDREN`` groups
    of half the radius would be needed; its points are then scored together.
    """
    squares = (vectors * vectors).sum(axis=1)

    def distances(centre: int, points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(squares[points] + squares[centre] - 2 * (vectors[points] @ vectors[centre]), 0))

    def node(centre: int, points: np.ndarray) -> Node:
        distance = distances(centre, points)
        radius = float(distance.max())
        made = Node(vectors[centre], radius * (1 + 1e-9) + 1e-6, points)
        if len(points) <= LEAF_POINTS or radius == 0:
            return made
        groups, left = [(centre, points[distance <= radius / 2])], points[distance > radius / 2]
        while len(left):
            if len(groups) > MAX_CHILDREN:
                return made
            near = distances(left[0], left) <= radius / 2
            near[0] = True
            groups.append((left[0], left[near]))
            left = left[~near]
        made.children = [node(c, p) for c, p in groups]
        return made

    return node(0, np.arange(len(vectors)))


def largest_products(
    query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` vectors of largest inner product for each query; ties go to the smaller id.

    Walks both trees together. No product between two nodes exceeds that of their centres by more than their radii
    allow, so a pair of nodes is dropped when that bound lies below the worst k-th best score in the query node.
    """
    scores = np.full((len(query_ids), k), -np.inf)
    found = np.full((len(query_ids), k), np.iinfo(np.int64).max)

    def promising(group: Node, nodes: list[Node]) -> list[tuple[float, Node]]:
        centres = np.array([n.centre for n in nodes])
        radii = np.array([n.radius for n in nodes])
        lengths = np.sqrt((centres**2).sum(axis=1))
        own_length = np.sqrt((group.centre**2).sum())
        bounds = centres @ group.centre + group.radius * lengths + radii * (own_length + group.radius)
        bounds += 1e-9 * (1 + np.abs(bounds))
        worst = scores[group.points, -1].min()
        return [(b, n) for b, n in zip(bounds.tolist(), nodes) if b >= worst]

    def score(group: Node, points: np.ndarray) -> None:
        products = queries[group.points] @ vectors[points].T
        products[query_ids[group.points, None] == vec_ids[points]] = -np.inf
        least = scores[group.points, -1]
        if len(points) > k:
            least = np.maximum(least, np.partition(products, -k, axis=1)[:, -k])
        some = (products >= least[:, None]).any(axis=0)
        merged = np.hstack([scores[group.points], products[:, some]])
        ids = np.hstack([found[group.points], np.broadcast_to(vec_ids[points[some]], (len(group.points), some.sum()))])
        best = np.lexsort((ids, -merged), axis=1)[:, :k]
        scores[group.points] = np.take_along_axis(merged, best, axis=1)
        found[group.points] = np.take_along_axis(ids, best, axis=1)

    def visit(group: Node, nodes: list[Node]) -> None:
        kept = promising(group, nodes)
        if group.children:
            nearer = [c for _, n in kept for c in (n.children or [n])]
            for child in group.children if nearer else []:
                visit(child, nearer)
            return
        while any(n.children for _, n in kept):
            kept = promising(group, [c for _, n in kept for c in (n.children or [n])])
        kept.sort(key=lambda x: -x[0])
        while kept:
            points = [kept[0][1].points]
            for _, n in kept[1:]:
                if sum(map(len, points)) >= SCORED_AT_ONCE:
                    break
                points.append(n.points)
            together = np.concatenate(points)
            for i in range(0, len(together), 4 * SCORED_AT_ONCE):
                score(group, together[i : i + 4 * SCORED_AT_ONCE])
            worst = scores[group.points, -1].min()
            kept = [(b, n) for b, n in kept[len(points) :] if b >= worst]

    visit(cover_tree(queries), [cover_tree(vectors)])
    rows, places = np.nonzero(scores > -np.inf)
    return rows, found[rows, places], np.clip(scores[rows, places], -LONGEST, LONGEST).astype(np.int64)


def largest_integer_products(
    queries: DataFrame, vectors: DataFrame, k: int, scale: int, vector: str = "embedding"
) -> DataFrame:
    """Each query's ``k`` vectors of largest integer inner product: query_id, rank, vec_id, score.

    Each component x counts as floor(``scale`` * x). Ties go to the smaller vec_id. Vectors that are null or hold a
    null or non-finite component take no part; all-zero ones do. With fewer candidates, all are returned. Scores are
    exact up to 2^53 and end at the range of a long.
    """
    usable = [
        finite_vectors(t, vector).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
        for t in (queries, vectors)
    ]
    return search_blocks(*usable, k, largest_products, "long")
