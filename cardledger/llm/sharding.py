"""Stable assignment of rows to weighted shards, and shard files in a reading order of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 4_000


def rendezvous_shard(key: list[str], weights: dict[int, float]) -> Column:
    """The shard of each row: every shard draws a number from a hash of the key and its own id, and the best draw wins.

    A shard wins in proportion to its weight. Nobody's draw depends on the other shards, so a new shard only takes
    rows into itself, and the rows of a removed one go to those left. Rows with the same key, null included, share a
    shard.
    """

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(*key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.lit(float(weight)) / F.log(uniform)).alias("draw"), F.lit(shard).alias("shard"))

    if not weights or min(weights.values()) <= 0:
        raise ValueError("shards need weights above 0")
    return F.array_max(F.array(*[draw(shard, weight) for shard, weight in weights.items()]))["shard"]


def shard_rows(rows: DataFrame, key: list[str], weights: dict[int, float], order: list[str] | None = None) -> DataFrame:
    """Adds ``shard`` and ``slot``, the row's place in its shard: 0, 1, 2 and so on, without gaps.

    The order within a shard is random but fixed: by a hash of the ``order`` columns (the key, unless given). Name
    columns there that tell rows apart when many rows share a key, so that these are numbered in many tasks. Rows
    equal in them get neighbouring slots. Columns named shard or slot are replaced; an empty table stays empty.
    """
    order = order or key
    parts = 1 + rows.count() // (ROWS_PER_PART * len(weights))
    place = F.xxhash64(F.lit("slot"), *order)
    packed = rows.select(
        rendezvous_shard(key, weights).alias("shard"),
        F.pmod(place, F.lit(parts)).alias("part"),
        place.alias("place"),
        F.struct(*order).alias("order"),
        F.struct(*[F.col(c) for c in rows.columns if c.lower() not in ("shard", "slot")]).alias("row"),
    )
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = packed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    offsets = sizes.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("place", "order")
    numbered = packed.withColumn("number", F.row_number().over(within)).join(offsets, ["shard", "part"])
    return numbered.select("row.*", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard as Parquet files under ``folder/shard=N``; every file holds its rows in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
