"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.session import materialize


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in its neighbourhood."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("smallest"))
    return (
        both.join(smallest, "node")
        .where("other > node")
        .select(F.col("other").alias("high"), F.least("node", "smallest").alias("low"))
        .distinct()
    )


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    below = edges.join(smallest, "high").where("low > smallest").select(F.col("low").alias("high"), "smallest")
    return below.union(smallest).toDF("high", "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node that has an edge to another, with the smallest node it is connected to: (node, component).

    ``edges`` has two columns of node ids, in any direction; repeats, loops and nulls do not matter. Two steps take
    turns until nothing changes: link larger neighbours to the smallest node around, then smaller ones to
    the smallest below. Paths shorten by a constant factor each time, so even long chains settle in a few
    passes. Edge tables are written to the shared work folder after each pass, and only their checksum
    comes back. Every sum runs per node with partial aggregation, so a node linked to a third of all others is no
    single task's work.
    """
    first, second = edges.columns
    ordered = edges.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("high"), F.least(first, second).alias("low")
    )
    current, seen = materialize(ordered.distinct(), "component-edges"), None
    while True:
        checksum = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if checksum == seen:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                current.select("low", "low").distinct()
            )
        seen = checksum
        current = materialize(_to_smallest_below(_to_smallest_neighbour(current)), "component-edges")
