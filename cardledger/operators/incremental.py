"""Incremental transaction load: quarantine repeated keys, append new rows, upsert late rows.

Rules of one load run over a landed batch, at the run's clock ``now``:

* A row with a NULL in KEY, or whose card (``user_id``, ``card_index``) is unknown, is *lost*.
* Every other row whose KEY occurs more than once in the batch is *quarantined*, exact copies
  included; none of them is loaded.
* A *singleton* whose time is after the high-water mark is *appended* without looking at the
  stored facts. One at or before the mark is *late*: it is *unchanged* when a stored fact has the
  same KEY and PAYLOAD (NULLs equal), *updated* when a stored fact has its KEY (all of PAYLOAD is
  overwritten, NULLs included, and the old version goes to history), and *inserted* otherwise.
* Afterwards the mark becomes the batch's latest time over all of its rows, lost and quarantined
  ones included; it stays put for a batch without times and may move backwards.

``replay_batches`` computes the outcome of loading many batches in order with one shuffle on KEY:
a KEY receives at most one singleton per batch, so the whole sequence of runs is a window over
each KEY's singletons ordered by batch. It gives the same facts, history, quarantine and marks as
running the per-batch job once per batch, and is the backfill path.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions.values import eq_null_safe_all
from cardledger.schemas import CARD_KEY, HISTORY_UPDATE, KEY, PAYLOAD, SEED_MARK
from cardledger.session import materialize

# Default clock of a replayed load: batch b runs at CLOCK_BASE + b days.
CLOCK_BASE = dt.datetime(2019, 1, 1, 0, 0, 0)
CLOCK_STEP = dt.timedelta(days=1)

LOST_NULL_KEY = "lost_null_key"
LOST_ORPHAN = "lost_orphan"
QUARANTINED = "quarantined"
SINGLETON = "singleton"

APPENDED = "appended"
INSERTED_LATE = "inserted_late"
UPDATED = "updated"
UNCHANGED = "unchanged"
CONFLICT = "conflict"  # appended onto a KEY already stored: the publish check refuses it


def known_cards(card_register: DataFrame) -> DataFrame:
    """Distinct card keys of a card table; rows with a NULL part are no card."""
    return (
        card_register.select(*CARD_KEY)
        .where(F.col("user_id").isNotNull() & F.col("card_index").isNotNull())
        .distinct()
    )


def null_key(prefix: str = "") -> Column:
    cond = F.lit(False)
    for k in KEY:
        cond = cond | F.col(prefix + k).isNull()
    return cond


def payload_struct() -> Column:
    return F.struct(*[F.col(c) for c in PAYLOAD])


def mark_lost(staged: DataFrame, card_register: DataFrame) -> DataFrame:
    """Tag each staged row ``_lost`` as NULL, ``lost_null_key`` or ``lost_orphan``.

    The card lookup is a left join on the card key. AQE broadcasts the card keys when their
    measured size allows and otherwise splits a hot card's partition (skew join).
    """
    known = known_cards(card_register).withColumn("_known", F.lit(True))
    joined = staged.join(known, CARD_KEY, "left")
    lost = F.when(null_key(), F.lit(LOST_NULL_KEY)).when(F.col("_known").isNull(), F.lit(LOST_ORPHAN))
    return joined.withColumn("_lost", lost).drop("_known")


def key_window() -> Window:
    return Window.partitionBy(*KEY).orderBy("batch_no")


def classify_rows(tagged: DataFrame) -> DataFrame:
    """Add ``_status``: lost, quarantined (KEY repeated within its batch) or singleton.

    One aggregation per (batch, KEY) counts the rows and carries one of them along, so the singletons, nearly all
    rows, come out of a single pass without a join. It is partially aggregated: a group of copies holding a large share of a batch
    is reduced to one row per task before the shuffle. Only the quarantined rows are looked up again, by
    their few KEYs. Lost rows (no usable KEY) never enter either.
    """
    kept = tagged.where(F.col("_lost").isNull())
    group = ["batch_no", *KEY]
    rest = [c for c in tagged.columns if c not in group]
    counted = kept.groupBy(*group).agg(F.count(F.lit(1)).alias("_copies"), F.first(F.struct(*rest)).alias("_row"))
    single = counted.where("_copies = 1").select(*group, "_row.*").withColumn("_status", F.lit(SINGLETON))
    repeated = kept.groupBy(*group).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1").drop("_copies")
    quarantined = kept.join(repeated, group, "left_semi").withColumn("_status", F.lit(QUARANTINED))
    lost = tagged.where(F.col("_lost").isNotNull()).withColumn("_status", F.col("_lost"))
    return single.unionByName(quarantined).unionByName(lost)


@dataclass
class BatchMarks:
    """Per-batch control data of a replayed load: the run clock and the mark before and after."""

    rows: list[tuple[int, dt.datetime, dt.datetime, dt.datetime]]  # batch_no, now, before, after

    def frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("batch_no", T.IntegerType()),
                T.StructField("_now", T.TimestampNTZType()),
                T.StructField("mark_before", T.TimestampNTZType()),
                T.StructField("mark_after", T.TimestampNTZType()),
            ]
        )
        return spark.createDataFrame(self.rows, schema)


def batch_marks(
    staged: DataFrame,
    seed: dt.datetime = SEED_MARK,
    clock_base: dt.datetime = CLOCK_BASE,
    clock_step: dt.timedelta = CLOCK_STEP,
    moves_back: bool = True,
) -> BatchMarks:
    """The mark before and after each batch, in batch order; without ``moves_back`` it never falls.

    Only one row per batch reaches the Spark driver (the partial aggregate runs on the
    executors).
    """
    stats = staged.groupBy("batch_no").agg(F.max("transaction_time").alias("latest")).where(
        F.col("batch_no").isNotNull()
    )
    collected = sorted(stats.collect(), key=lambda r: r["batch_no"])
    rows = []
    mark = seed
    for r in collected:
        before = mark
        after = r["latest"] if r["latest"] is not None else before
        if not moves_back:
            after = max(before, after)
        rows.append((int(r["batch_no"]), clock_base + clock_step * int(r["batch_no"]), before, after))
        mark = after
    return BatchMarks(rows)


# With more repeated KEYs than this, their hashes (then about 1 GB in memory) are too many to send to every executor.
MOST_REPEATED = 16_000_000


def set_repeated_apart(tagged: DataFrame, most: int = MOST_REPEATED) -> tuple[DataFrame | None, DataFrame]:
    """Split tagged rows of any number of batches into those whose KEY occurs once, and the rest (lost rows among them).

    Only a hash of each KEY is shuffled, to count it; rows that share a hash by chance go to the rest. The rest is small
    and written. With more than ``most`` repeated hashes nothing is split: the first part is None.
    """
    hashed = F.xxhash64(*KEY)
    counted = tagged.where(F.col("_lost").isNull()).groupBy(hashed.alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = materialize(counted.where("_rows > 1").select("_hash"), "repeated-keys")
    if repeated.count() > most:
        return None, tagged
    found = tagged.join(F.broadcast(repeated), hashed == F.col("_hash"), "left")
    is_once = F.col("_hash").isNull() & F.col("_lost").isNull()
    return found.where(is_once).drop("_hash"), materialize(found.where(~is_once).drop("_hash"), "repeated-rows")


def replay_batches(
    staged: DataFrame,
    card_register: DataFrame,
    marks: BatchMarks | None = None,
    seed: dt.datetime = SEED_MARK,
    clock_base: dt.datetime = CLOCK_BASE,
    clock_step: dt.timedelta = CLOCK_STEP,
    apart: bool = False,
) -> DataFrame:
    """The ledger of a load of every batch in ``staged``, in ``batch_no`` order, into empty facts.

    One row per staged row with ``_status`` and, for singletons, ``_class`` (appended,
    inserted_late, updated, unchanged or conflict), the run clock ``_now``, the stored version it
    replaced (``_prev``, ``_prev_start``) and, on a KEY's last singleton, the final fact's
    ``ins_time`` and ``upd_time`` (``_is_last``).

    With ``apart`` the rows whose KEY is repeated are found and written first. All others, nearly all rows of a usual load, are
    then decided where they are read, without a shuffle. Otherwise nothing is written and every row is shuffled by its KEY.
    """
    spark = staged.sparkSession
    if marks is None:
        marks = batch_marks(staged, seed, clock_base, clock_step)
    mark_df = marks.frame(spark).select("batch_no", "_now", "mark_before")

    once, tagged = None, mark_lost(staged, card_register)
    if apart:
        once, tagged = set_repeated_apart(tagged)
    rows = classify_rows(tagged).join(mark_df, "batch_no", "left")
    single = rows.where(F.col("_status") == SINGLETON)
    others = rows.where(F.col("_status") != SINGLETON)

    # Only singletons take part in the sequence of runs: at most one row per KEY and batch.
    w = key_window()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # The previous payload is put together after the shuffle, which so carries each payload once.
    previous = F.struct(*[F.lag(c).over(w).alias(c) for c in PAYLOAD])
    single = single.withColumns(
        {
            "_prior": F.count(F.lit(1)).over(before),
            "_prev": F.when(F.lag("transaction_time").over(w).isNotNull(), previous),
        }
    )
    is_append = F.col("transaction_time") > F.col("mark_before")
    same_payload = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_prev.{c}")) for c in PAYLOAD])
    cls = (
        F.when((F.col("_prior") == 0) & is_append, F.lit(APPENDED))
        .when(F.col("_prior") == 0, F.lit(INSERTED_LATE))
        .when(is_append, F.lit(CONFLICT))
        .when(same_payload, F.lit(UNCHANGED))
        .otherwise(F.lit(UPDATED))
    )
    single = single.withColumn("_class", cls)

    versioned = F.col("_class").isin(APPENDED, INSERTED_LATE, UPDATED)
    single = single.withColumns(
        {
            # Start of the stored version an update replaces: upd_time, else ins_time.
            "_prev_start": F.last(F.when(versioned, F.col("_now")), ignorenulls=True).over(before),
            "ins_time": F.first("_now").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "upd_time": F.max(F.when(F.col("_class") == UPDATED, F.col("_now"))).over(
                w.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_is_last": F.lead("batch_no").over(w).isNull(),
        }
    )
    ledger = single.unionByName(others, allowMissingColumns=True)
    if once is None:
        return ledger
    # A KEY's only row is new to the facts and stays as it is.
    once = once.join(mark_df, "batch_no", "left").withColumns(
        {
            "_status": F.lit(SINGLETON),
            "_class": F.when(is_append, F.lit(APPENDED)).otherwise(F.lit(INSERTED_LATE)),
            "_prior": F.lit(0).cast("long"),
            "ins_time": F.col("_now"),
            "_is_last": F.lit(True),
        }
    )
    return ledger.unionByName(once, allowMissingColumns=True)


def ledger_facts(ledger: DataFrame) -> DataFrame:
    """Final facts: each KEY's last singleton with its insert and update times."""
    return ledger.where(F.col("_is_last") | (F.col("_class") == CONFLICT)).select(
        *KEY, *PAYLOAD, "ins_time", F.when(F.col("_is_last"), F.col("upd_time")).alias("upd_time")
    )


def ledger_history(ledger: DataFrame, with_batch: bool = False) -> DataFrame:
    """One row per update: the replaced version and its validity ``[start_time, finish_time)``."""
    cols = [
        F.lit(HISTORY_UPDATE).alias("operation"),
        *[F.col(k) for k in KEY],
        *[F.col(f"_prev.{c}").alias(c) for c in PAYLOAD],
        F.col("_prev_start").alias("start_time"),
        F.col("_now").alias("finish_time"),
    ]
    if with_batch:
        cols.append(F.col("batch_no"))
    return ledger.where(F.col("_class") == UPDATED).select(*cols)


def ledger_quarantine(ledger: DataFrame) -> DataFrame:
    """Rows set aside because their KEY repeats within the batch; the staging id is not kept."""
    return ledger.where(F.col("_status") == QUARANTINED).select(
        F.col("batch_no").cast("int"), *KEY, *PAYLOAD
    )


def ledger_reconciliation(ledger: DataFrame) -> DataFrame:
    """Per-batch counts of every way a staged row can end; they sum to the staged rows."""

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    st, cl = F.col("_status"), F.col("_class")
    return ledger.groupBy(F.col("batch_no").cast("int").alias("batch_no")).agg(
        F.count(F.lit(1)).alias("staged"),
        n(st == LOST_NULL_KEY).alias("lost_null_key"),
        n(st == LOST_ORPHAN).alias("lost_orphan"),
        n(st == QUARANTINED).alias("quarantined"),
        n(cl.isin(APPENDED, CONFLICT)).alias("appended"),
        n(cl == INSERTED_LATE).alias("inserted_late"),
        n(cl == UPDATED).alias("updated"),
        n(cl == UNCHANGED).alias("unchanged"),
    )


def ledger_changes(ledger: DataFrame) -> DataFrame:
    """Each applied update with the PAYLOAD columns whose value changed, in PAYLOAD order."""
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"_prev.{c}").eqNullSafe(F.col(c)), F.lit(c))
                for c in PAYLOAD
            ]
        )
    )
    return ledger.where(F.col("_class") == UPDATED).select(
        F.col("batch_no").cast("int"), *KEY, changed.alias("changed")
    )


def marks_frame(spark: SparkSession, marks: BatchMarks) -> DataFrame:
    """The mark before and after each batch and whether it moved backwards."""
    return marks.frame(spark).select(
        "batch_no",
        "mark_before",
        "mark_after",
        (F.col("mark_after") < F.col("mark_before")).alias("moved_back"),
    )


def staged_duplicate_keys(staged: DataFrame) -> DataFrame:
    """KEYs found on two or more rows of one staged batch, with how many distinct payloads they carry.

    Two aggregation levels, each partially aggregated before its shuffle: (batch, KEY, PAYLOAD)
    counts, then per (batch, KEY) the row total and the number of distinct payloads.
    """
    complete = staged.where(~null_key())
    per_payload = complete.groupBy("batch_no", *KEY, *PAYLOAD).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_payload.groupBy("batch_no", *KEY)
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("payloads"))
        .where(F.col("rows") > 1)
        .select(F.col("batch_no").cast("int"), *KEY, "rows", "payloads")
    )


def quarantine_by_source(ledger: DataFrame) -> DataFrame:
    """Per landed file: quarantined rows, their distinct KEYs, and KEYs whose copies disagree.

    Copies disagree when the smallest and largest payload of the KEY within the batch differ
    (compared column by column, NULLs equal), which needs no per-KEY collection.
    """
    q = ledger.where(F.col("_status") == QUARANTINED).withColumn("_p", payload_struct())
    per_key = q.groupBy("batch_no", *KEY).agg(F.min("_p").alias("_lo"), F.max("_p").alias("_hi"))
    per_key = per_key.select("batch_no", *KEY, (~eq_null_safe_all("_lo", "_hi", PAYLOAD)).alias("_conflict"))
    per_file_key = q.groupBy("source_file", "batch_no", *KEY).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_file_key.join(per_key, ["batch_no", *KEY], "inner")
        .groupBy("source_file", "batch_no")
        .agg(
            F.sum("_n").cast("long").alias("quarantined"),
            F.count(F.lit(1)).alias("keys"),
            F.count(F.when(F.col("_conflict"), F.lit(1))).alias("conflicting_keys"),
        )
        .select("source_file", F.col("batch_no").cast("int"), "quarantined", "keys", "conflicting_keys")
    )


# ---------------------------------------------------------------------------
# One run over one landed batch, against stored facts
# ---------------------------------------------------------------------------

APPEND = "append"
INSERT = "insert"
UPDATE = "update"
KEEP = "unchanged"
QUARANTINE = "quarantine"

# Change-set actions that write a new fact version.
WRITES_FACT = [APPEND, INSERT, UPDATE, CONFLICT]


def batch_change_set(
    staged: DataFrame,
    card_register: DataFrame,
    stored: DataFrame,
    mark: dt.datetime,
    now: dt.datetime,
) -> DataFrame:
    """What one run does with each landed row, as data.

    ``stored`` holds the stored facts that can share a KEY with the batch (the caller prunes it
    to the months the batch touches). One row per landed row with ``_action`` (append, insert,
    update, unchanged, conflict, quarantine, or a lost reason), the new version's KEY, PAYLOAD,
    ``ins_time`` and ``upd_time``, and for updates the replaced version (``_old``, ``_old_start``).
    """
    now_lit = F.lit(now).cast("timestamp_ntz")
    rows = classify_rows(mark_lost(staged, card_register))
    old = stored.select(
        *KEY,
        payload_struct().alias("_old"),
        F.col("ins_time").alias("_old_ins"),
        F.col("upd_time").alias("_old_upd"),
        F.lit(True).alias("_stored"),
    )
    single = F.col("_status") == SINGLETON
    # Lost rows have no usable KEY; they skip the lookup instead of meeting in one NULL partition.
    joined = rows.where(F.col("_lost").isNull()).join(old, KEY, "left").unionByName(
        rows.where(F.col("_lost").isNotNull()), allowMissingColumns=True
    )
    after_mark = F.col("transaction_time") > F.lit(mark).cast("timestamp_ntz")
    same = eq_null_safe_all("_new", "_old", PAYLOAD)
    action = (
        F.when(~single, F.when(F.col("_status") == QUARANTINED, F.lit(QUARANTINE)).otherwise(F.col("_status")))
        .when(after_mark & F.col("_stored").isNull(), F.lit(APPEND))
        .when(after_mark, F.lit(CONFLICT))
        .when(F.col("_stored").isNull(), F.lit(INSERT))
        .when(same, F.lit(KEEP))
        .otherwise(F.lit(UPDATE))
    )
    joined = joined.withColumn("_new", payload_struct()).withColumn("_action", action)
    is_update = F.col("_action") == UPDATE
    return joined.select(
        "_action",
        F.col("batch_no").cast("int"),
        *KEY,
        *PAYLOAD,
        F.when(is_update, F.col("_old_ins")).otherwise(now_lit).alias("ins_time"),
        F.when(is_update, now_lit).alias("upd_time"),
        F.when(is_update, F.col("_old")).alias("_old"),
        F.when(is_update, F.coalesce("_old_upd", "_old_ins")).alias("_old_start"),
    )


def change_set_history(changes: DataFrame, now: dt.datetime) -> DataFrame:
    """History rows of a run: the version each update replaced, valid until the run's clock."""
    return changes.where(F.col("_action") == UPDATE).select(
        F.lit(HISTORY_UPDATE).alias("operation"),
        *KEY,
        *[F.col(f"_old.{c}").alias(c) for c in PAYLOAD],
        F.col("_old_start").alias("start_time"),
        F.lit(now).cast("timestamp_ntz").alias("finish_time"),
    )


def change_set_quarantine(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("_action") == QUARANTINE).select("batch_no", *KEY, *PAYLOAD)


def change_set_versions(changes: DataFrame) -> DataFrame:
    """New fact versions of a run (appends, late inserts and updates)."""
    return changes.where(F.col("_action").isin(WRITES_FACT)).select(*KEY, *PAYLOAD, "ins_time", "upd_time")


def change_set_problems(changes: DataFrame, required: list[str]) -> dict[str, int]:
    """Counts that must be zero before a run publishes: KEY conflicts and missing required values."""
    versions = F.col("_action").isin(WRITES_FACT)
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    row = changes.agg(
        F.count(F.when(F.col("_action") == CONFLICT, F.lit(1))).alias("key_conflicts"),
        F.count(F.when(versions & missing, F.lit(1))).alias("missing_required"),
    ).collect()[0]
    return {"key_conflicts": row["key_conflicts"], "missing_required": row["missing_required"]}
