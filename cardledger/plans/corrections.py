"""Jobs that correct a loaded warehouse: erase transactions, take back a batch, work off the quarantine.

Each is a run with an id of its own. It first saves its decisions under ``changes/run_id=N``, then writes new parts of the
months and of the history and quarantine runs they touch, and publishes all of them at one moment. Until then readers see the
warehouse as it was. A run that stopped is resumed by calling again with the same arguments; once published, a repeated call
only returns the decisions again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators import corrections
from cardledger.schemas import KEY, PAYLOAD
from cardledger.sources.warehouse import MONTH, Warehouse, rows_by_key, with_month

HISTORY, QUARANTINE = "transaction_hist", "transactions_bad"


def erase_transactions(wh: Warehouse, keys: DataFrame, run_id: int) -> DataFrame:
    """Remove every row with one of ``keys`` from facts, history and quarantine, and archive nothing.

    Returns each KEY with the number of rows removed per table. The files that held them stay on disk until someone deletes
    ``Warehouse.superseded_parts()`` and the working copies of earlier runs in ``changes`` and ``fact_changes``; an erasure
    is complete only then.
    """

    def decide() -> DataFrame:
        wanted = keys.select(*KEY).dropna().distinct()
        return corrections.erasure_counts(wanted, _months_of(wh, wanted), wh.history(), wh.quarantine())

    erased = _decisions(wh, run_id, decide)
    if not wh.is_published(run_id):
        rewritten = {}
        for table, rows in {HISTORY: wh.history(), QUARANTINE: wh.quarantine()}.items():
            gone = rows.join(erased.select(*KEY), KEY, "left_semi")
            rewritten[table] = _corrected_runs(wh, table, gone, rows.join(erased.select(*KEY), KEY, "left_anti"), run_id)
        wh.publish(run_id, _corrected_months(wh, erased.where(F.col("facts") > 0), None, run_id), rewritten=rewritten)
    return erased


def undo_batch(wh: Warehouse, batch_no: int, run_id: int) -> None:
    """Take back every fact version that the run of batch ``batch_no`` wrote, and its quarantined rows.

    The latest version left of each KEY becomes its fact again; a KEY without one has no fact. Versions written by later
    batches stay. The load's marks stay too, so the batch can be landed again, corrected, as late rows.
    """
    loaded = wh.marks().where(F.col("batch_no") == batch_no).agg(F.max("run_time")).first()[0]
    if loaded is None:
        raise ValueError(f"batch {batch_no} was never loaded")
    versions = _decisions(wh, run_id, lambda: corrections.versions_without(wh.facts(), wh.history(), loaded))
    if wh.is_published(run_id):
        return
    keys, left = versions.select(*KEY).distinct(), versions.where(~F.col("taken"))
    restored = left.where(F.col("finish_time").isNull()).select(
        *KEY, *PAYLOAD, "ins_time", F.when(F.col("start_time") > F.col("ins_time"), F.col("start_time")).alias("upd_time")
    )
    history, quarantine = wh.history(), wh.quarantine()
    past = left.where(F.col("finish_time").isNotNull()).select(*history.columns)
    gone = history.join(keys, KEY, "left_semi")
    kept = history.join(keys, KEY, "left_anti").unionByName(past)
    faulty = F.col("batch_no") == batch_no
    rewritten = {
        HISTORY: _corrected_runs(wh, HISTORY, gone, kept, run_id),
        QUARANTINE: _corrected_runs(wh, QUARANTINE, quarantine.where(faulty), quarantine.where(~faulty), run_id),
    }
    wh.publish(run_id, _corrected_months(wh, keys, restored, run_id), rewritten=rewritten)


def resolve_quarantine(wh: Warehouse, run_id: int, now: dt.datetime) -> DataFrame:
    """Load quarantined transactions whose copies agree; those that contradict each other stay for review.

    Returns the outcome per KEY with its fact's PAYLOAD afterwards. Overwritten versions go to history under ``run_id``.
    """

    def decide() -> DataFrame:
        quarantine = wh.quarantine()
        return corrections.settle_quarantine(quarantine, _months_of(wh, quarantine), wh.marks())

    settled = _decisions(wh, run_id, decide)
    if not wh.is_published(run_id):
        done = settled.where(F.col("outcome") != corrections.CONFLICT).select(*KEY)
        quarantine = wh.quarantine()
        gone, kept = (quarantine.join(done, KEY, how) for how in ("left_semi", "left_anti"))
        archived = corrections.overwritten_versions(settled, now).withColumn("run_id", F.lit(run_id))
        rewritten = {
            HISTORY: wh.write_runs(HISTORY, [run_id], archived, run_id),
            QUARANTINE: _corrected_runs(wh, QUARANTINE, gone, kept, run_id),
        }
        updated = settled.where(F.col("outcome") == corrections.UPDATED)
        months = _corrected_months(wh, updated, corrections.settled_facts(settled, now), run_id)
        wh.publish(run_id, months, rewritten=rewritten)
    return settled.drop("_old")


def _decisions(wh: Warehouse, run_id: int, decide: Callable[[], DataFrame]) -> DataFrame:
    # Saved once: after the tables changed, deciding again would find nothing left to do.
    path = wh.path(f"changes/run_id={run_id}")
    if "changes" not in wh.steps_done(run_id):
        decide().write.mode("overwrite").parquet(path)
        wh.record(run_id, "changes")
    return wh.spark.read.parquet(path)


def _months(rows: DataFrame) -> list[str]:
    return sorted(r[MONTH] for r in with_month(rows).select(MONTH).distinct().collect())


def _months_of(wh: Warehouse, rows: DataFrame) -> DataFrame:
    # The stored facts of the months that ``rows`` fall in.
    return wh.facts().where(F.col(MONTH).isin(_months(rows)))


def _corrected_months(wh: Warehouse, gone: DataFrame, added: DataFrame | None, run_id: int) -> dict[str, list[str]]:
    """Write facts without the KEYs in ``gone`` and with ``added``; months that only gain facts get a further part."""
    stored = wh.snapshot()["transactions"]
    rebuilt = set(_months(gone)) & set(stored)
    rows = rows_by_key(wh.facts().where(F.col(MONTH).isin(sorted(rebuilt))), gone, "left_anti")
    if added is not None:
        rows = rows.unionByName(with_month(added))
    written = wh.write_facts(rows, run_id)
    return {
        m: ([] if m in rebuilt else stored.get(m, [])) + ([str(run_id)] if m in written else []) for m in rebuilt | written
    }


def _corrected_runs(
    wh: Warehouse, table: str, gone: DataFrame, kept: DataFrame, run_id: int
) -> dict[str, str]:
    """Write anew the runs of ``table`` that hold rows of ``gone``, with their rows in ``kept``."""
    runs = sorted(r["run_id"] for r in gone.select("run_id").distinct().collect())
    return wh.write_runs(table, runs, kept.where(F.col("run_id").isin(runs)), run_id) if runs else {}
