"""What corrections of loaded transactions change: erasures, a batch taken back, and quarantined rows settled.

Each function derives a decision table from the stored facts, history and quarantine. The jobs in
``plans/corrections.py`` save that table and then write what follows from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.values import eq_null_safe_all
from cardledger.operators.incremental import payload_struct
from cardledger.schemas import HISTORY_UPDATE, KEY, PAYLOAD

INSERTED, UPDATED, KEPT, CONFLICT = "inserted", "updated", "kept", "conflict"


def _written() -> Column:
    # When the current version of a fact was written.
    return F.coalesce("upd_time", "ins_time")


def erasure_counts(keys: DataFrame, facts: DataFrame, history: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One row per KEY to erase with the rows it has in each table: (KEY, facts, versions, quarantined)."""
    tables = {"facts": facts, "versions": history, "quarantined": quarantine}
    rows = None
    for name, table in tables.items():
        tagged = table.select(*KEY, F.lit(name).alias("_table"))
        rows = tagged if rows is None else rows.unionByName(tagged)
    counts = rows.join(keys, KEY, "left_semi").groupBy(*KEY).agg(
        *[F.count(F.when(F.col("_table") == name, 1)).alias(name) for name in tables]
    )
    return keys.join(counts, KEY, "left").fillna(0, list(tables))


def versions_without(facts: DataFrame, history: DataFrame, start: dt.datetime) -> DataFrame:
    """All versions of the KEYs of which one began at ``start``; that one is marked ``taken``.

    ``history`` carries the ``run_id`` that ended each version. The version before a taken one lasts for as long as that
    one did, so it inherits its end (``operation``, ``finish_time``, ``run_id``). A version without an end is the KEY's
    fact. A fact deleted since therefore stays deleted. ``ins_time`` is the start of the first version left.
    """
    moment = F.lit(start).cast("timestamp_ntz")
    end = ["operation", "finish_time", "run_id"]
    live = facts.select(
        *KEY,
        *PAYLOAD,
        _written().alias("start_time"),
        F.lit(HISTORY_UPDATE).alias("operation"),
        F.lit(None).cast("timestamp_ntz").alias("finish_time"),
        F.lit(None).cast("int").alias("run_id"),
    )
    versions = live.unionByName(history.select(*live.columns))
    keys = versions.where(F.col("start_time") == moment).select(*KEY).distinct()
    by_key = Window.partitionBy(*KEY)
    taken = F.col("start_time") == moment
    following = F.lead(F.struct(taken.alias("taken"), *end)).over(by_key.orderBy("start_time"))
    return (
        versions.join(keys, KEY, "left_semi")
        .withColumns({"taken": taken, "_next": following, "ins_time": F.min(F.when(~taken, F.col("start_time"))).over(by_key)})
        .withColumns({c: F.when(F.col("_next.taken"), F.col(f"_next.{c}")).otherwise(F.col(c)) for c in end})
        .drop("_next")
    )


def settle_quarantine(quarantine: DataFrame, facts: DataFrame, marks: DataFrame) -> DataFrame:
    """One row per quarantined KEY: what becomes of it, its PAYLOAD afterwards, and the fact it had before (``_old``).

    Only the copies of the latest batch that quarantined the KEY count. If they differ, the KEY stays in ``conflict``.
    Otherwise they stand for one row, which is ``inserted`` or has ``updated`` the fact; the fact is ``kept`` if it is equal or
    was written by a run later than that batch's. Copies are reduced to their number, smallest and largest PAYLOAD
    before the shuffle, so a KEY of any number of copies is one small row.
    """
    copies = quarantine.withColumn("_p", payload_struct()).groupBy("batch_no", *KEY)
    per_batch = copies.agg(F.count(F.lit(1)).alias("copies"), F.min("_p").alias("_new"), F.max("_p").alias("_other"))
    latest = per_batch.groupBy(*KEY).agg(F.max_by(F.struct("batch_no", "copies", "_new", "_other"), "batch_no").alias("_q"))
    stored = facts.select(*KEY, F.struct(*PAYLOAD, "ins_time", "upd_time").alias("_old"))
    loaded = marks.groupBy("batch_no").agg(F.max("run_time").alias("_loaded"))
    rows = latest.select(*KEY, "_q.*").join(stored, KEY, "left").join(loaded, "batch_no", "left")
    outcome = (
        F.when(~eq_null_safe_all("_new", "_other", PAYLOAD), CONFLICT)
        .when(F.col("_old").isNull(), INSERTED)
        .when(eq_null_safe_all("_new", "_old", PAYLOAD), KEPT)
        .when(F.coalesce("_old.upd_time", "_old.ins_time") > F.col("_loaded"), KEPT)
        .otherwise(UPDATED)
    )
    rows = rows.withColumn("outcome", outcome)
    loads = F.col("outcome").isin(INSERTED, UPDATED)
    after = [F.when(loads, F.col(f"_new.{c}")).otherwise(F.col(f"_old.{c}")).alias(c) for c in PAYLOAD]
    return rows.select(*KEY, "batch_no", "copies", "outcome", *after, "_old")


def settled_facts(settled: DataFrame, now: dt.datetime) -> DataFrame:
    """The facts that settled KEYs write at ``now``."""
    moment, updated = F.lit(now).cast("timestamp_ntz"), F.col("outcome") == UPDATED
    return settled.where(F.col("outcome").isin(INSERTED, UPDATED)).select(
        *KEY,
        *PAYLOAD,
        F.when(updated, F.col("_old.ins_time")).otherwise(moment).alias("ins_time"),
        F.when(updated, moment).alias("upd_time"),
    )


def overwritten_versions(settled: DataFrame, now: dt.datetime) -> DataFrame:
    """The history rows of the facts that settled KEYs overwrite at ``now``."""
    return settled.where(F.col("outcome") == UPDATED).select(
        F.lit(HISTORY_UPDATE).alias("operation"),
        *KEY,
        *[F.col(f"_old.{c}").alias(c) for c in PAYLOAD],
        F.coalesce("_old.upd_time", "_old.ins_time").alias("start_time"),
        F.lit(now).cast("timestamp_ntz").alias("finish_time"),
    )
