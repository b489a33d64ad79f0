"""Jobs that read and write warehouse storage: the per-batch load run and the backfill.

``run_increment`` is the unit a scheduler triggers: one landed batch into the warehouse. Its
steps run in a fixed order and each is recorded in the journal once done:

1. ``changes``  - classify the landed rows against the mark and the stored facts of the months
   they touch, and save that change set. A retry reuses it: recomputing after the facts moved
   would find no changes and lose the history.
2. ``quarantine``, ``history`` - write the run's own partitions from the change set.
3. ``publish``  - refuse KEY conflicts and missing required values, then add the new versions to their months.
   Only months in which a KEY is replaced are rebuilt (stored rows minus replaced KEYs, plus new versions). All new parts
   become current at one moment; until then readers see the facts as they were.
4. ``mark``     - store the mark after the run.
5. ``staging``  - empty staging. The mark and the staging clear come last.

A run that stopped after any step is resumed by calling it again with the same run id and clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.operators import dimensions, export_repair, fraud, history, incremental, requests
from cardledger.sources.csv_files import (
    read_repaired_csv,
    read_transaction_csv,
    write_repaired_csv,
    write_report_csv,
    write_report_csvs,
)
from cardledger.schemas import FACT_REQUIRED, HISTORY_UPDATE, KEY, PAYLOAD, REPORT, SEED_MARK
from cardledger.session import write_in_place
from cardledger.sources.warehouse import MONTH, MOST_PARTS, Warehouse, rows_by_key, with_month

BACKFILL = "backfill"
STEPS = ["changes", "quarantine", "history", "publish", "mark", "staging"]


class PublishRefused(RuntimeError):
    """A run's new facts would break the KEY, or a required column where that is asked for; nothing was published."""


def run_increment(
    wh: Warehouse,
    card_register: DataFrame,
    run_id: int,
    now: dt.datetime,
    until: str | None = None,
    seed: dt.datetime = SEED_MARK,
    on_missing_required: str = "record",
    mark_moves_back: bool = True,
) -> dict[str, int]:
    """Load the batch waiting in staging as run ``run_id`` at clock ``now``.

    ``until`` names a step after which to stop (to inspect a change set before publishing, or
    to pause a run); calling again resumes. New fact versions lacking a required column are
    published and also recorded in ``missing_required/run_id=N``; with ``on_missing_required="refuse"`` they
    make the run refuse to publish. A KEY conflict always refuses.
    The mark after the run is the batch's latest time, even if that is earlier than before; with
    ``mark_moves_back=False`` it never falls, so rows sent again later cannot count as new.
    Returns the run's action counts.
    """
    spark = wh.spark
    done = wh.steps_done(run_id)

    def step(name: str) -> bool:
        return name not in done

    def finish(name: str) -> bool:
        wh.record(run_id, name)
        return until == name

    if step("changes"):
        mark, high = wh.current_mark(run_id, seed)
        staged = wh.staging()
        # Only these rows can meet a stored fact.
        probe = staged.where(F.col("transaction_time") <= F.lit(high).cast("timestamp_ntz"))
        months = [r[MONTH] for r in with_month(probe).select(MONTH).distinct().collect()]
        stored = wh.facts().limit(0)
        if months:
            stored = rows_by_key(wh.facts().where(F.col(MONTH).isin(months)), probe, "left_semi")
        changes = incremental.batch_change_set(staged, card_register, stored, mark, now)
        changes = changes.withColumn("_mark_before", F.lit(mark).cast("timestamp_ntz"))
        changes.write.mode("overwrite").parquet(wh.path(f"changes/run_id={run_id}"))
        if finish("changes"):
            return {}

    changes = wh.changes(run_id)
    summary = _summarize(changes)

    if step("quarantine"):
        wh.write_partition("transactions_bad", "run_id", run_id, incremental.change_set_quarantine(changes))
        if finish("quarantine"):
            return summary["actions"]

    if step("history"):
        wh.write_partition("transaction_hist", "run_id", run_id, incremental.change_set_history(changes, now))
        if finish("history"):
            return summary["actions"]

    if step("publish"):
        refuse = on_missing_required == "refuse"
        if summary["key_conflicts"] or (summary["missing_required"] and refuse):
            problems = {k: summary[k] for k in ("key_conflicts", "missing_required")}
            raise PublishRefused(f"run {run_id} not published: {problems}")
        versions = with_month(incremental.change_set_versions(changes))
        if summary["missing_required"]:
            missing = versions.where(_missing_required())
            missing.write.mode("overwrite").parquet(wh.path(f"missing_required/run_id={run_id}"))
        if not wh.is_published(run_id):
            versions.drop(MONTH).write.mode("overwrite").parquet(wh.path(f"fact_changes/run_id={run_id}"))
            stored = wh.snapshot()["transactions"]
            crowded = {m for m in summary["months"] if len(stored.get(m, [])) >= MOST_PARTS}
            rebuilt = set(summary["updated_months"]) | crowded
            if rebuilt:
                old = wh.facts().where(F.col(MONTH).isin(sorted(rebuilt)))
                replaced = changes.where(F.col("_action") == incremental.UPDATE).select(*KEY)
                versions = rows_by_key(old, replaced, "left_anti").unionByName(versions)
            written = wh.write_facts(versions, run_id) if summary["months"] else set()
            wh.publish(run_id, {m: ([] if m in rebuilt else stored.get(m, [])) + [str(run_id)] for m in written})
        if finish("publish"):
            return summary["actions"]

    if step("mark"):
        mark_before = summary["mark_before"]
        mark_after = summary["latest"] if summary["latest"] is not None else mark_before
        if not mark_moves_back:
            mark_after = max(mark_before, mark_after)
        row = [(mark_before, mark_after, now, summary["batch_no"])]
        spark.createDataFrame(row, MARK_ROW).write.mode("overwrite").parquet(wh.path(f"meta_increment/run_id={run_id}"))
        if finish("mark"):
            return summary["actions"]

    if step("staging"):
        wh.clear_staging()
        wh.record(run_id, "staging")
    return summary["actions"]


ACTIONS = [
    incremental.APPEND,
    incremental.INSERT,
    incremental.UPDATE,
    incremental.KEEP,
    incremental.CONFLICT,
    incremental.QUARANTINE,
    incremental.LOST_NULL_KEY,
    incremental.LOST_ORPHAN,
]

MARK_ROW = "mark_before timestamp_ntz, mark_after timestamp_ntz, run_time timestamp_ntz, batch_no int"


def _missing_required():
    missing = F.lit(False)
    for c in FACT_REQUIRED:
        missing = missing | F.col(c).isNull()
    return missing


def _summarize(changes: DataFrame) -> dict:
    """Everything the later steps need from a saved change set, in one aggregation.

    The result is a single row: counts per action, the publish checks, the batch's latest time
    and the months its new versions touch (at most a few hundred values).
    """
    writes = F.col("_action").isin(incremental.WRITES_FACT)
    row = with_month(changes).agg(
        *[F.count(F.when(F.col("_action") == a, F.lit(1))).alias(f"n_{a}") for a in ACTIONS],
        F.count(F.when(F.col("_action") == incremental.CONFLICT, F.lit(1))).alias("key_conflicts"),
        F.count(F.when(writes & _missing_required(), F.lit(1))).alias("missing_required"),
        F.max("transaction_time").alias("latest"),
        F.max("batch_no").alias("batch_no"),
        F.first("_mark_before", ignorenulls=True).alias("mark_before"),
        F.collect_set(F.when(writes, F.col(MONTH))).alias("months"),
        F.collect_set(F.when(F.col("_action") == incremental.UPDATE, F.col(MONTH))).alias("updated_months"),
    ).collect()[0]
    return {
        "actions": {a: row[f"n_{a}"] for a in ACTIONS if row[f"n_{a}"]},
        "key_conflicts": row["key_conflicts"],
        "missing_required": row["missing_required"],
        "latest": row["latest"],
        "batch_no": row["batch_no"],
        "mark_before": row["mark_before"],
        "months": sorted(row["months"]),
        "updated_months": sorted(row["updated_months"]),
    }


def load_batches_in_order(
    wh: Warehouse,
    staged: DataFrame,
    card_register: DataFrame,
    batches: Sequence[int],
    clock_base: dt.datetime = incremental.CLOCK_BASE,
    clock_step: dt.timedelta = incremental.CLOCK_STEP,
) -> None:
    """Land and run each batch in turn, run id = batch number, clock = base + batch steps."""
    for b in batches:
        if "staging" in wh.steps_done(b):
            continue
        if "changes" not in wh.steps_done(b):
            wh.land(staged.where(F.col("batch_no") == b))
        run_increment(wh, card_register, b, clock_base + clock_step * b)


def publish_backfill(
    wh: Warehouse,
    staged: DataFrame,
    card_register: DataFrame,
    clock_base: dt.datetime = incremental.CLOCK_BASE,
    clock_step: dt.timedelta = incremental.CLOCK_STEP,
    seed: dt.datetime = SEED_MARK,
    mark_moves_back: bool = True,
) -> None:
    """Load every staged batch into an empty warehouse in one pass and publish the result.

    The replay's ledger is written once (the backfill's change set), checked, and then split
    into facts by month, history and quarantine per batch, and one mark per batch. The landed
    staging is left empty, as after the last run of a batch-by-batch load.
    """
    spark = wh.spark
    if wh.is_published(BACKFILL):
        return
    marks = incremental.batch_marks(staged, seed, clock_base, clock_step, mark_moves_back)
    ledger_path = wh.path("changes/backfill")
    keep = ["batch_no", *KEY, *PAYLOAD, "_status", "_class", "_now", "_prev", "_prev_start", "ins_time", "upd_time", "_is_last"]
    replayed = incremental.replay_batches(staged, card_register, marks, apart=True)
    replayed.select(*keep).write.mode("overwrite").parquet(ledger_path)
    ledger = spark.read.parquet(ledger_path)

    facts = incremental.ledger_facts(ledger)
    check = ledger.agg(
        F.count(F.when(F.col("_class") == incremental.CONFLICT, F.lit(1))).alias("key_conflicts"),
        F.count(F.when(F.col("_is_last") & _missing_required(), F.lit(1))).alias("missing_required"),
    ).collect()[0]
    if check["key_conflicts"]:
        raise PublishRefused(f"backfill not published: {check.asDict()}")
    if check["missing_required"]:
        facts.where(_missing_required()).write.mode("overwrite").parquet(wh.path("missing_required/backfill"))

    months = wh.write_facts(with_month(facts), BACKFILL)
    versions = ledger.where(F.col("_class").isin(incremental.APPENDED, incremental.INSERTED_LATE, incremental.UPDATED))
    feed = versions.select(
        *KEY,
        *PAYLOAD,
        "ins_time",
        F.when(F.col("_class") == incremental.UPDATED, F.col("_now")).alias("upd_time"),
        F.col("batch_no").cast("int").alias("run_id"),
    )
    write_in_place(feed, ["run_id"], wh.path("fact_changes"))
    (
        incremental.ledger_history(ledger, with_batch=True)
        .withColumnRenamed("batch_no", "run_id")
        .write.mode("overwrite")
        .partitionBy("run_id")
        .parquet(wh.path("transaction_hist"))
    )
    (
        incremental.ledger_quarantine(ledger)
        .withColumn("run_id", F.col("batch_no"))
        .write.mode("overwrite")
        .partitionBy("run_id")
        .parquet(wh.path("transactions_bad"))
    )
    mark_rows = [(before, after, now, b, b) for (b, now, before, after) in marks.rows]
    spark.createDataFrame(
        mark_rows, "mark_before timestamp_ntz, mark_after timestamp_ntz, run_time timestamp_ntz, batch_no int, run_id int"
    ).write.mode("overwrite").partitionBy("run_id").parquet(wh.path("meta_increment"))
    wh.clear_staging()
    wh.publish(BACKFILL, {month: [BACKFILL] for month in months})


def published_facts(wh: Warehouse) -> DataFrame:
    """The stored facts without their storage column."""
    return wh.facts().drop(MONTH)


# ---------------------------------------------------------------------------
# Raw exports to staging
# ---------------------------------------------------------------------------


def repair_export(lines: DataFrame, repaired_dir: str) -> DataFrame:
    """Repair raw export lines, write them as CSV, and return the repaired rows read back."""
    write_repaired_csv(export_repair.repair_lines(lines), repaired_dir)
    return read_repaired_csv(lines.sparkSession, repaired_dir)


def stage_export(repaired: DataFrame, wh: Warehouse, batch_no: int = 1) -> int:
    """Parse repaired rows into the warehouse's staging table and its reject table.

    Parses once into a per-run folder, then splits that into accepted rows (landed in staging
    as batch ``batch_no``) and rejected rows with their failing column. Returns the number of
    accepted rows.
    """
    return _stage_parsed(wh, export_repair.parse_repaired(repaired), batch_no)


def stage_csv(wh: Warehouse, path: str, batch_no: int = 1) -> dict[str, int]:
    """Load transaction CSV files into staging by position; returns the lines ``loaded``, ``skipped`` and ``rejected``.

    Lines with too many values are skipped, short ones padded with NULLs, and lines with a value that does not parse go to
    the reject table. The same counts are written to ``stg_counts/batch_no=N``.
    """
    spark, lines = wh.spark, read_transaction_csv(wh.spark, path)
    seen = Observation()
    is_long = F.col("overlong")
    lines = lines.observe(seen, F.count(F.lit(1)).alias("lines"), F.count(F.when(is_long, 1)).alias("skipped"))
    loaded = _stage_parsed(wh, export_repair.parse_repaired(lines.where(~is_long)), batch_no)
    skipped = seen.get["skipped"]
    counts = {"loaded": loaded, "skipped": skipped, "rejected": seen.get["lines"] - skipped - loaded}
    row = spark.createDataFrame([tuple(counts.values())], "loaded long, skipped long, rejected long")
    row.write.mode("overwrite").parquet(wh.path(f"stg_counts/batch_no={batch_no}"))
    return counts


def _stage_parsed(wh: Warehouse, typed: DataFrame, batch_no: int) -> int:
    parsed_dir = wh.path(f"parsed/batch_no={batch_no}")
    typed.write.mode("overwrite").parquet(parsed_dir)
    parsed = wh.spark.read.parquet(parsed_dir)
    export_repair.parse_rejects(parsed).write.mode("overwrite").parquet(wh.path(f"stg_rejects/batch_no={batch_no}"))
    accepted = export_repair.staged_rows(parsed).withColumn("batch_no", F.lit(batch_no).cast("int"))
    counted = Observation()
    wh.land(accepted.observe(counted, F.count(F.lit(1)).alias("rows")))
    return counted.get["rows"]


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------


def load_user_dimension(wh: Warehouse, cardholders: DataFrame, now: dt.datetime) -> None:
    """Write the cardholder dimension and the refused export lines with their reason.

    Every line is tagged once (written beside the tables), then split into the two outputs.
    """
    tagged_path = wh.path("work/users_tagged")
    dimensions.cardholder_rejects_and_users(cardholders, now).write.mode("overwrite").parquet(tagged_path)
    users, rejects = dimensions.split_cardholders(wh.spark.read.parquet(tagged_path), now)
    wh.replace_tables(None, ["users"], lambda: [users])
    rejects.write.mode("overwrite").parquet(wh.path("rejects/users"))


def load_card_dimension(wh: Warehouse, card_register: DataFrame, users: DataFrame, now: dt.datetime) -> None:
    """Write the masked card dimension, the vault apart from it, and refused rows (restricted).

    Every row is tagged once into the restricted area (it holds real numbers), then split.
    """
    tagged_path = wh.path("restricted/work/cards_tagged")
    dimensions.card_rejects_and_cards(card_register, users).write.mode("overwrite").parquet(tagged_path)
    cards, vault, rejects = dimensions.split_cards(wh.spark.read.parquet(tagged_path), now)
    wh.replace_tables(None, ["cards", "restricted/pan"], lambda: [cards, vault])
    rejects.write.mode("overwrite").parquet(wh.path("restricted/card_rejects"))


def apply_user_change_feed(wh: Warehouse, changes: DataFrame, run_id: int | str, now: dt.datetime) -> None:
    """Apply the profile change feed to the stored users; ignored and rejected changes are kept.

    Like the card jobs below, a run that stopped is resumed by calling it again with the same ``run_id``.
    """

    def changed() -> list[DataFrame]:
        users = wh.users()
        outcomes = dimensions.classify_user_changes(users, changes).where(F.col("outcome") != "applied")
        outcomes.select("change_id", "user_id", "outcome", "reason").write.mode("overwrite").parquet(
            wh.path("rejects/user_changes")
        )
        return [dimensions.apply_user_changes(users, changes, now)]

    wh.replace_tables(run_id, ["users"], changed)


def apply_card_change_feed(wh: Warehouse, changes: DataFrame, run_id: int | str, now: dt.datetime) -> None:
    """Apply card updates and reissues to the stored cards and vault; rejected changes are kept."""

    def changed() -> list[DataFrame]:
        cards, vault, rejected = dimensions.apply_card_changes(wh.cards(), wh.vault(), changes, now)
        rejected.write.mode("overwrite").parquet(wh.path("rejects/card_changes"))
        return [cards, vault]

    wh.replace_tables(run_id, ["cards", "restricted/pan"], changed)


def mask_cards_by_position(wh: Warehouse, card_register: DataFrame, run_id: int | str) -> DataFrame:
    """Replace stored masks by positional ones in the cards and the vault together; returns each card's outcome."""
    masks_dir = wh.path(f"card_masks/run_id={run_id}")

    def remasked() -> list[DataFrame]:
        dimensions.positional_masks(wh.cards(), wh.vault(), card_register).write.mode("overwrite").parquet(masks_dir)
        masks = wh.spark.read.parquet(masks_dir)
        return [
            dimensions.replace_masks(wh.cards(), "card_number", masks),
            dimensions.replace_masks(wh.vault(), "card_number_dpan", masks),
        ]

    wh.replace_tables(run_id, ["cards", "restricted/pan"], remasked)
    return wh.spark.read.parquet(masks_dir)


def close_requested_cards(wh: Warehouse, facts: DataFrame, changes: DataFrame, run_id: int | str) -> DataFrame:
    """Decide each requested close, delete closed cards and their vault pairs, return the outcomes."""
    outcomes_dir = wh.path(f"card_closes/run_id={run_id}")

    def left() -> list[DataFrame]:
        dimensions.close_requests(wh.cards(), facts, changes).write.mode("overwrite").parquet(outcomes_dir)
        return list(dimensions.close_cards(wh.cards(), wh.vault(), wh.spark.read.parquet(outcomes_dir)))

    wh.replace_tables(run_id, ["cards", "restricted/pan"], left)
    return wh.spark.read.parquet(outcomes_dir)


# ---------------------------------------------------------------------------
# The whole build
# ---------------------------------------------------------------------------

BUILD_STEPS = ["initialize", "users", "cards", "transactions", "report", "report_csv"]


def build_warehouse(
    wh: Warehouse,
    cardholders: DataFrame,
    card_register: DataFrame,
    staged: DataFrame,
    start: str,
    end: str,
    report_now: dt.datetime,
    dimension_now: dt.datetime,
) -> DataFrame:
    """Build the warehouse from the exports and export the fraud report; returns the report.

    Users are loaded before cards and cards before transactions. Each finished step is
    journalled, so calling again after a failure resumes at the failed step.
    """
    spark = wh.spark
    done = wh.steps_done("build")

    def run(step: str, action) -> None:
        if step not in done:
            action()
            wh.record("build", step)

    run("initialize", wh.initialize)
    run("users", lambda: load_user_dimension(wh, cardholders, dimension_now))
    run("cards", lambda: load_card_dimension(wh, card_register, wh.users(), dimension_now))
    run("transactions", lambda: publish_backfill(wh, staged, card_register))
    report_dir = wh.path("fraud_report")
    run(
        "report",
        lambda: fraud.fraud_report(wh.facts(), card_register, start, end, report_now)
        .write.mode("overwrite")
        .parquet(report_dir),
    )
    run("report_csv", lambda: write_report_csv(spark.read.parquet(report_dir), wh.path("fraud_report_csv")))
    return spark.read.parquet(report_dir)


# ---------------------------------------------------------------------------
# Deletions
# ---------------------------------------------------------------------------


def delete_requested(
    wh: Warehouse, requests: DataFrame, run_id: int, now: dt.datetime, operation: str = HISTORY_UPDATE
) -> None:
    """Remove requested transactions from the stored facts, archiving each removed fact.

    Requests are KEYs; those matching no fact do nothing. The removed facts are written once
    (the run's change set), archived into history under ``run_id``, and the months they lived
    in are rebuilt without them; a month left with no facts is dropped. Steps are journalled
    like a load run, so a failed run is started again with the same arguments.
    """
    spark = wh.spark
    done = wh.steps_done(run_id)
    removed_path = wh.path(f"changes/run_id={run_id}")
    if "changes" not in done:
        keys = requests.select(*KEY).where(F.col("transaction_time").isNotNull()).distinct()
        months = [r[MONTH] for r in with_month(keys).select(MONTH).distinct().collect()]
        stored = wh.facts().where(F.col(MONTH).isin(months))
        rows_by_key(stored, keys, "left_semi").write.mode("overwrite").parquet(removed_path)
        wh.record(run_id, "changes")
    removed = spark.read.parquet(removed_path)
    if "history" not in done:
        _, archived = history.delete_transactions(removed.drop(MONTH), removed.select(*KEY), now, operation)
        wh.write_partition("transaction_hist", "run_id", run_id, archived)
        wh.record(run_id, "history")
    if "publish" not in done:
        months = sorted(r[MONTH] for r in removed.select(MONTH).distinct().collect())
        if months and not wh.is_published(run_id):
            kept = rows_by_key(wh.facts().where(F.col(MONTH).isin(months)), removed, "left_anti")
            left = wh.write_facts(kept, run_id)
            wh.publish(run_id, {m: [str(run_id)] if m in left else [] for m in months})
        wh.record(run_id, "publish")


# ---------------------------------------------------------------------------
# A month of operations
# ---------------------------------------------------------------------------

# Deletions of month N are archived in history as run DELETION_RUNS + N.
DELETION_RUNS = 1_000


def run_month(
    wh: Warehouse,
    month: dt.date,
    run_id: int,
    now: dt.datetime,
    staged: DataFrame,
    card_register: DataFrame,
    card_changes: DataFrame,
    deletions: DataFrame,
) -> None:
    """One month's work, in order: load its batch, maintain cards, delete requested facts, issue the fraud report.

    ``month`` is the month's first day. Of both feeds, what was changed or requested in the month is applied. The report covers the
    month, sees the facts and cards as they then stand, and is never revised: findings go to ``reports/period=YYYY-MM``
    and a CSV to ``report_csv/period=YYYY-MM``. A month that stopped anywhere is resumed by calling again with the
    same arguments; steps already done are passed over.
    """
    until = (month + dt.timedelta(days=31)).replace(day=1)
    period = f"period={month:%Y-%m}"

    def in_month(feed: DataFrame, moment: str) -> DataFrame:
        start, end = (F.lit(dt.datetime(d.year, d.month, 1)).cast("timestamp_ntz") for d in (month, until))
        return feed.where((F.col(moment) >= start) & (F.col(moment) < end))

    loaded = wh.steps_done(run_id)
    if "staging" not in loaded:
        if "changes" not in loaded:
            wh.land(staged)
        run_increment(wh, card_register, run_id, now)
    apply_card_change_feed(wh, in_month(card_changes, "changed_at"), f"cards-{run_id}", now)
    delete_requested(wh, in_month(deletions, "requested_at"), DELETION_RUNS + run_id, now)
    if "report" not in wh.steps_done(f"month-{run_id}"):
        report = fraud.fraud_report(wh.facts(), wh.cards(), month, until, now)
        report.write.mode("overwrite").parquet(wh.path(f"reports/{period}"))
        write_report_csv(wh.spark.read.parquet(wh.path(f"reports/{period}")), wh.path(f"report_csv/{period}"))
        wh.record(f"month-{run_id}", "report")


def issued_reports(wh: Warehouse) -> DataFrame:
    """All findings of the monthly reports, as issued."""
    schema = T.StructType([*REPORT.fields, T.StructField("period", T.StringType())])
    return wh.spark.read.schema(schema).parquet(wh.path("reports")).select("period", *REPORT.names)


# ---------------------------------------------------------------------------
# Analysts' report requests
# ---------------------------------------------------------------------------


def answer_requests(
    out_dir: str,
    facts: DataFrame,
    card_register: DataFrame,
    report_requests: DataFrame,
    now: dt.datetime,
) -> DataFrame:
    """Check every request, record rejected ones with their reason, and write one report CSV
    folder per valid request under ``out_dir/reports/request_id=N``. Returns all findings tagged
    with their request.

    The uses that any request covers are written once, and fraud is found once for all requests, however much they
    overlap. All report files are numbered and written in one more pass, and the header-only files of requests
    without findings in another.
    """
    spark = facts.sparkSession
    checked_path = f"{out_dir}/request_checks"
    requests.validate_requests(report_requests).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    periods = checked.where(F.col("status") == requests.VALID).select("request_id", "start_date", "end_date")
    uses_path = f"{out_dir}/report_uses"
    fraud.uses_in_periods(facts, periods).write.mode("overwrite").parquet(uses_path)
    findings_path = f"{out_dir}/findings"
    found = fraud.findings_per_period(spark.read.parquet(uses_path), card_register, periods, now, ["request_id"])
    found.write.mode("overwrite").parquet(findings_path)
    findings = spark.read.parquet(findings_path)
    write_report_csvs(findings, periods, "request_id", f"{out_dir}/reports")
    return findings.select("request_id", "fraud_dt", "client_id", "fraud_type", "report_dt")
