"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame over the feeds there.

The fixed parameters (periods, run clocks) are those of the warehouse's 2018 year-end run:
batches of 2018 are loaded one a day from 2019-01-02, and reports are stamped 2019-02-01.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import (
    activity,
    anomalies,
    dimensions,
    fraud,
    incremental,
    linkage,
    quality,
    requests,
    scoring,
)
from cardledger.operators import disputes as disputes_mod
from cardledger.plans import corrections, jobs
from cardledger.plans.jobs import publish_backfill, published_facts, run_increment
from cardledger.schemas import (
    CARD_TEXT_LIMITS,
    EXPORT_FIELDS,
    FACT_REQUIRED,
    HISTORY_DELETE,
    KEY,
    PAYLOAD,
    TXN_TEXT_LIMITS,
    USER_TEXT_LIMITS,
)
from cardledger.sources.csv_files import read_report_csv, write_report_csv
from cardledger.session import fresh_folder, materialize
from cardledger.streaming import alerts
from cardledger.sources.tables import read_feed

# Report clock and the yearly period.
REPORT_NOW = dt.datetime(2019, 2, 1, 0, 0, 0)
YEAR_START = "2018-01-01"
YEAR_END = "2019-01-01"


class LoadedWarehouse:
    """The state after loading every staged batch in order into an empty warehouse.

    Facts, history and quarantine all derive from one replay of the staged feed. A query that
    needs several of them asks for ``shared=True``: the replay's ledger is then written once to
    the shared work folder and read by each, so the staged rows are replayed only once. A query
    that needs one of them keeps the plan lazy; only the few rows with a repeated KEY are written.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, shared: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.staged = read_feed(spark, tables_dir, "staged_txns")
        self.card_register = read_feed(spark, tables_dir, "card_register")
        self.marks = incremental.batch_marks(self.staged)
        ledger = incremental.replay_batches(self.staged, self.card_register, self.marks, apart=True)
        self.ledger = materialize(ledger.drop("id", "source_file", "_prior"), "ledger") if shared else ledger

    def facts(self) -> DataFrame:
        return incremental.ledger_facts(self.ledger)

    def history(self) -> DataFrame:
        return incremental.ledger_history(self.ledger)

    def quarantine(self) -> DataFrame:
        return incremental.ledger_quarantine(self.ledger)


def loaded_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current facts after replaying every staged batch."""
    return LoadedWarehouse(spark, tables_dir).facts()


def report_set(wh: LoadedWarehouse, start: str, end: str) -> DataFrame:
    """The report set T of a period, written once: both fraud rules read it, so the load's
    replay behind it runs a single time, and only T's four columns are stored."""
    return materialize(fraud.report_set(wh.facts(), start, end), "report-set")


def fraud_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly fraud report for 2018 over the loaded facts: different cities and expired cards."""
    wh = LoadedWarehouse(spark, tables_dir)
    return fraud.fraud_findings(report_set(wh, YEAR_START, YEAR_END), wh.card_register, REPORT_NOW)


# ---------------------------------------------------------------------------
# The incremental load and its audit trail
# ---------------------------------------------------------------------------


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Superseded fact versions of the load of every batch, with validity intervals."""
    return LoadedWarehouse(spark, tables_dir).history()


def load_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the load set aside because their KEY repeats within their batch."""
    return LoadedWarehouse(spark, tables_dir).quarantine()


def watermark_after_each_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-water mark before and after each batch, flagging where it moves backwards."""
    staged = read_feed(spark, tables_dir, "staged_txns")
    return incremental.marks_frame(spark, incremental.batch_marks(staged))


def batch_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: staged rows split into lost, quarantined, appended, late-inserted, updated, unchanged."""
    return incremental.ledger_reconciliation(LoadedWarehouse(spark, tables_dir).ledger)


def late_update_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each late correction the load applied, with the payload columns it changed."""
    return incremental.ledger_changes(LoadedWarehouse(spark, tables_dir).ledger)


def quarantine_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows, keys and conflicting keys per landed file, for the sending system."""
    return incremental.quarantine_by_source(LoadedWarehouse(spark, tables_dir).ledger)


def staged_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KEYs repeated within a staged batch and how many distinct payloads their copies carry."""
    return incremental.staged_duplicate_keys(read_feed(spark, tables_dir, "staged_txns"))


# The moment after the sixth daily batch was loaded and before the seventh.
AS_OF = dt.datetime(2019, 1, 7, 12, 0, 0)


def monthly_city_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, distinct cards and distinct clients per month and merchant city."""
    return activity.monthly_city_activity(loaded_facts(spark, tables_dir))


def approx_distinct_cards_per_city_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cards per merchant city and day."""
    return activity.distinct_cards_per_city_day(loaded_facts(spark, tables_dir))


def approx_distinct_merchants_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct merchants each client used."""
    return activity.distinct_merchants_per_client(loaded_facts(spark, tables_dir))


def approx_top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 merchants with the most current transactions."""
    return activity.top_merchants(loaded_facts(spark, tables_dir), 100)


def approx_amount_quantiles_per_mcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile amount per merchant category."""
    return activity.amount_quantiles_per_mcc(loaded_facts(spark, tables_dir))


# ---------------------------------------------------------------------------
# Fraud reports
# ---------------------------------------------------------------------------

PAIRS_START = "2018-03-10"
PAIRS_END = "2018-03-12"


def city_change_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every same-card pair of uses in different cities within 24 hours, 2018-03-10 to 2018-03-12."""
    facts = loaded_facts(spark, tables_dir)
    return fraud.city_change_pairs(fraud.report_set(facts, PAIRS_START, PAIRS_END))


def expired_card_uses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-online use in 2018 of a card after an expiry it passed."""
    wh = LoadedWarehouse(spark, tables_dir)
    return fraud.expired_uses(fraud.report_set(wh.facts(), YEAR_START, YEAR_END), wh.card_register)


def month_periods(spark: SparkSession, year: int) -> DataFrame:
    """The twelve calendar months of ``year`` as report periods ``YYYY-MM`` with exclusive bounds."""
    rows = [
        (f"{year}-{m:02d}", dt.date(year, m, 1), dt.date(year + (m == 12), m % 12 + 1, 1)) for m in range(1, 13)
    ]
    return spark.createDataFrame(rows, "period string, start_date date, end_date date")


def fraud_report_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud report backfilled month by month for 2018, each month its own period."""
    wh = LoadedWarehouse(spark, tables_dir)
    periods = month_periods(spark, 2018)
    uses = materialize(fraud.uses_in_periods(wh.facts(), periods), "report-uses")
    return fraud.findings_per_period(uses, wh.card_register, periods, REPORT_NOW, ["period"])


def fraud_findings_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly findings per client and fraud type: how many, first and latest."""
    report = fraud_report(spark, tables_dir)
    return report.groupBy("client_id", "fraud_type").agg(
        F.count(F.lit(1)).alias("findings"), F.min("fraud_dt").alias("first"), F.max("fraud_dt").alias("latest")
    )


def validate_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysts' report requests checked: both bounds must be real ``YYYY-MM-DD`` dates."""
    return requests.validate_requests(read_feed(spark, tables_dir, "report_requests"))


def fraud_reports_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud report of every valid analyst request, each finding tagged with its request."""
    wh = LoadedWarehouse(spark, tables_dir)
    out = fresh_folder(spark, "requests")
    requests_feed = read_feed(spark, tables_dir, "report_requests")
    return jobs.answer_requests(out, wh.facts(), wh.card_register, requests_feed, REPORT_NOW)


def rule_hit_rate_on_disputes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many disputed transactions each fraud rule flags, per dispute outcome."""
    wh = LoadedWarehouse(spark, tables_dir)
    disputes = read_feed(spark, tables_dir, "disputes")
    facts = materialize(wh.facts(), "facts")
    return disputes_mod.rule_hit_rate(facts, wh.card_register, disputes, YEAR_START, YEAR_END)


def common_purchase_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants where cards were used before their first confirmed fraud, with the share of such cards."""
    facts = materialize(loaded_facts(spark, tables_dir).select(*KEY, "merchant_name"), "facts")
    return disputes_mod.common_purchase_points(facts, read_feed(spark, tables_dir, "disputes"))


def expiry_month_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly expired-card findings, reviewed for cards that are valid through their printed month."""
    wh = LoadedWarehouse(spark, tables_dir)
    return fraud.expiry_month_review(fraud.report_set(wh.facts(), YEAR_START, YEAR_END), wh.card_register)


# ---------------------------------------------------------------------------
# Jobs that write warehouse storage
# ---------------------------------------------------------------------------


FIRST_RUN = dt.datetime(2019, 1, 2, 0, 0, 0)
SECOND_RUN = dt.datetime(2019, 1, 3, 0, 0, 0)


# Where the resumed load is stopped: after the history write of the seventh batch.
RESUME_BATCH = 7
RESUME_STEP = "history"


# ---------------------------------------------------------------------------
# Raw exports, staging and the report file
# ---------------------------------------------------------------------------


def export_fraud_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly report written as CSV (numbered, in report order) and read back."""
    folder = fresh_folder(spark, "report")
    write_report_csv(fraud_report(spark, tables_dir), folder)
    return read_report_csv(spark, folder)


# ---------------------------------------------------------------------------
# Dimensions: cardholders, cards, the vault and their change feeds
# ---------------------------------------------------------------------------

# Clock of the dimension loads and change feeds.
DIMENSION_NOW = dt.datetime(2019, 2, 1, 0, 0, 0)


def cardholder_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users-export lines the cardholder load refuses, with the first rule each breaks."""
    _, rejects = dimensions.load_cardholders(read_feed(spark, tables_dir, "cardholders"), DIMENSION_NOW)
    return rejects


def mask_card_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct card number with its masked form (real numbers: restricted)."""
    return dimensions.masked_numbers(read_feed(spark, tables_dir, "card_register"))


def card_mask_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked numbers shared by different real numbers."""
    return dimensions.mask_collisions(read_feed(spark, tables_dir, "card_register"))


# ---------------------------------------------------------------------------
# Data-quality checks on the exports and staging
# ---------------------------------------------------------------------------


def required_field_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows missing a value the facts require, one row per missing column."""
    staged = read_feed(spark, tables_dir, "staged_txns")
    return quality.null_violations(staged, ["source_file", "id", "batch_no"], FACT_REQUIRED)


def duplicate_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated user ids, card keys and card numbers in the exports."""
    return quality.duplicate_keys(read_feed(spark, tables_dir, "cardholders"), read_feed(spark, tables_dir, "card_register"))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards of unknown users, and staged rows of unknown cards or users."""
    return quality.orphan_references(
        read_feed(spark, tables_dir, "cardholders"),
        read_feed(spark, tables_dir, "card_register"),
        read_feed(spark, tables_dir, "staged_txns"),
    )


def text_length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values longer than the warehouse column limits, per table, column and row."""
    staged = quality.length_violations(
        read_feed(spark, tables_dir, "staged_txns"),
        "staged_txns",
        F.concat_ws("#", F.col("source_file"), F.col("id").cast("string")),
        TXN_TEXT_LIMITS,
    )
    users = quality.length_violations(
        read_feed(spark, tables_dir, "cardholders"),
        "cardholders",
        F.concat_ws("#", F.col("source_file"), F.col("line_no").cast("string")),
        USER_TEXT_LIMITS,
    )
    cards = quality.length_violations(
        read_feed(spark, tables_dir, "card_register"),
        "card_register",
        F.concat_ws("/", F.col("user_id").cast("string"), F.col("card_index").cast("string")),
        CARD_TEXT_LIMITS,
    )
    return staged.unionByName(users).unionByName(cards)


# ---------------------------------------------------------------------------
# Streams over the load's published changes
# ---------------------------------------------------------------------------

# Feed files per micro-batch; several micro-batches exercise revisions of earlier results.
FEED_FILES_PER_TRIGGER = 8
# A feed of more files is read in this many micro-batches.
MOST_TRIGGERS = 4


# Transactions from this moment on are scored; only earlier labelled ones train the score.
SCORE_CUTOFF = dt.datetime(2018, 10, 1, 0, 0, 0)


def fraud_score_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud score for every transaction from 2018-10-01, learned from earlier resolved disputes."""
    wh = LoadedWarehouse(spark, tables_dir)
    facts = materialize(wh.facts(), "facts")
    feats = materialize(scoring.features(facts, wh.card_register), "score-features")
    disputes = read_feed(spark, tables_dir, "disputes")
    model = scoring.train(feats, disputes, SCORE_CUTOFF)
    scoring.save(model, fresh_folder(spark, "fraud-score"), SCORE_CUTOFF)
    return scoring.score(model, feats.where(F.col("transaction_time") >= F.lit(SCORE_CUTOFF).cast("timestamp_ntz")))


# Reference date of the spending comparison: the end of the loaded year.
ANOMALY_AS_OF = dt.datetime(2019, 1, 1, 0, 0, 0)


def card_spend_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards whose spending in the last four weeks of 2018 departs from their previous half year."""
    return anomalies.spend_anomalies(loaded_facts(spark, tables_dir), ANOMALY_AS_OF)


# Run id and clock of the deletion run after the yearly load.
DELETION_RUN = 100
DELETION_NOW = dt.datetime(2019, 2, 1, 0, 0, 0)


# The batch that its source sends again, and the number it then carries.
RESENT_BATCH, RESENT_AS = 12, 14


# ---------------------------------------------------------------------------
# Corrections of the loaded year, and what builds on them
# ---------------------------------------------------------------------------

# Run ids of corrections made after the yearly load.
ERASURE_RUN, UNDO_RUN, RESOLVE_RUN = 200, 201, 202
ERASURE_REASON = "GDPR erasure request"
FAULTY_BATCH = 6


def match_disputes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dispute matched to the transaction it names, telling wrong claims from corrected and quarantined ones."""
    wh = LoadedWarehouse(spark, tables_dir, shared=True)
    return disputes_mod.match_disputes(wh.facts(), wh.history(), wh.quarantine(), read_feed(spark, tables_dir, "disputes"))
