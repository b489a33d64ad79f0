"""Fraud rules over stored transactions.

*Different cities*: a card used in two different cities within 24 hours. For each distinct
anchor (time, city, user, card) with a later-or-equal use of the same card in another city at
most 24 hours after it (both ends included), the finding is dated at the latest such partner.

*Expired card*: a card used after the first midnight of its printed expiry month. Each client
with such a use is reported once, dated at the latest such use across all of the client's cards.

Both rules see only the report set T: transactions strictly inside the period whose city is
not exactly ``ONLINE`` (rows with no city are left out too). Findings are de-duplicated on
(fraud_dt, client_id, fraud_type), so two anchors with the same latest partner collapse.

Reports may cover several periods at once (monthly backfills, analysts' requests): ``findings_per_period`` finds fraud
once for all of them, however much they overlap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions.dates import epoch_seconds, month_bucket, parse_month_year
from cardledger.schemas import CARD_KEY, DIFFERENT_CITIES, EXPIRED_CARD, KEY, ONLINE_CITY

DAY_SECONDS = 24 * 3600


def _ts(value: dt.datetime | dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")


def report_period_bounds(start: dt.date | str, end: dt.date | str) -> tuple[dt.datetime, dt.datetime]:
    """Validate ``YYYY-MM-DD`` period bounds and return them as midnights.

    Raises ``ValueError`` for any other shape or an impossible date.
    """
    out = []
    for v in (start, end):
        if isinstance(v, str):
            if len(v) != 10 or v[4] != "-" or v[7] != "-" or not (v[:4] + v[5:7] + v[8:]).isdigit():
                raise ValueError(f"period bound {v!r} is not written YYYY-MM-DD")
            v = dt.date.fromisoformat(v)
        out.append(dt.datetime(v.year, v.month, v.day))
    return out[0], out[1]


def report_set(facts: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """T for one period: non-online uses strictly between the two midnights.

    The month-bucket predicate lets a scan of month-partitioned facts skip other months.
    """
    lo, hi = report_period_bounds(start, end)
    cond = (
        (F.col("transaction_time") > _ts(lo))
        & (F.col("transaction_time") < _ts(hi))
        & (F.col("merchant_city") != F.lit(ONLINE_CITY))
    )
    if "txn_month" in facts.columns:
        cond = cond & (F.col("txn_month") >= month_bucket(_ts(lo))) & (F.col("txn_month") <= month_bucket(_ts(hi)))
    return facts.where(cond).select("transaction_time", "user_id", "card_index", "merchant_city")


def _period_days(periods: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per period and day it covers: ``_day``, the period's first midnight, and whether the day is its ``_last``."""
    day = F.sequence("start_date", F.date_sub("end_date", 1), F.expr("INTERVAL 1 DAY"))
    return (
        periods.where(F.col("start_date") < F.col("end_date"))
        .select(*by, "start_date", "end_date", F.explode(day).alias("_day"))
        .select(
            *by,
            "_day",
            F.col("start_date").cast("timestamp_ntz").alias("_start"),
            (F.col("_day") == F.date_sub("end_date", 1)).alias("_last"),
        )
    )


def uses_in_periods(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Non-online uses on any day that ``periods`` cover, each once however many periods overlap there."""
    t = facts.where(F.col("merchant_city") != F.lit(ONLINE_CITY)).select(*KEY, "merchant_city")
    covered = _period_days(periods, []).select("_day").distinct()
    return t.withColumn("_day", F.to_date("transaction_time")).join(covered, "_day", "left_semi").drop("_day")


# Width of the time buckets that spread a card's uses over tasks.
BUCKET_HOURS = 7 * 24


def _with_buckets(t: DataFrame, bucket_hours: int = BUCKET_HOURS, looks_back: bool = False) -> DataFrame:
    """Each row in its own time bucket (``_own``) plus partner-only copies in the earlier buckets it can matter to.

    Buckets are ``bucket_hours`` wide. A row is copied into an earlier bucket only if it lies less than 24 hours after that
    bucket's end, so every bucket holds all partners of its anchors and wide buckets need few copies. Partitioning by
    (card, bucket) bounds a task by one bucket of one card plus its copies: a card carrying a large share of all rows is
    spread over many tasks, and narrower buckets split a busy week further at the cost of more
    copies. With ``looks_back`` rows are also copied into later buckets, for frames reaching 24
    hours into the past.
    """
    width = bucket_hours * 3600
    sec = epoch_seconds(F.col("transaction_time"))
    bucket = F.floor(sec / width)
    offset = sec - bucket * width
    earlier = F.ceil((DAY_SECONDS - offset) / width).cast("int")
    later = F.floor((DAY_SECONDS + offset) / width).cast("int") if looks_back else F.lit(0)
    shifts = F.coalesce(F.sequence(-later, earlier), F.array(F.lit(0)))
    return t.withColumn("_shift", F.explode(shifts)).select(
        *t.columns,
        (bucket - F.col("_shift")).alias("_bucket"),
        (F.col("_shift") == 0).alias("_own"),
    )


def city_change_findings(t: DataFrame, by: Sequence[str] = (), bucket_hours: int = BUCKET_HOURS) -> DataFrame:
    """Different-cities findings of T: one row per anchor with its latest partner's time.

    A range window replaces the self-join of all same-card pairs (buckets as in
    ``_with_buckets``). Within a card, ordered by
    time (unique, as time is part of the key), ``_p`` carries the latest earlier time in a city
    other than the row's own. For an anchor, the last row L of its 24-hour frame decides: if L's
    city differs, L is the latest partner; otherwise ``L._p`` is, provided it is not before the
    anchor. L is found by a running maximum that reaches 24 hours ahead, so a busy day costs no more per row than a
    quiet one. Returns ``by`` columns, user_id, card_index, anchor time and city, and ``fraud_dt``.
    """
    part = [*by, *CARD_KEY, "_bucket"]
    rows = _with_buckets(t, bucket_hours).withColumn("_sec", epoch_seconds(F.col("transaction_time")))
    w = Window.partitionBy(*part).orderBy("_sec")
    prev_city = F.lag("merchant_city").over(w)
    prev_time = F.lag("transaction_time").over(w)
    rows = rows.withColumn("_turn", F.when(prev_city != F.col("merchant_city"), prev_time))
    rows = rows.withColumn(
        "_p", F.last("_turn", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    last_in_frame = F.max(F.struct("_sec", "merchant_city", "transaction_time", "_p")).over(
        Window.partitionBy(*part).orderBy("_sec").rangeBetween(Window.unboundedPreceding, DAY_SECONDS)
    )
    rows = rows.withColumn("_l", last_in_frame)
    partner = F.when(
        F.col("_l.merchant_city") != F.col("merchant_city"), F.col("_l.transaction_time")
    ).when(F.col("_l._p") >= F.col("transaction_time"), F.col("_l._p"))
    return (
        rows.where(F.col("_own"))
        .withColumn("fraud_dt", partner)
        .where(F.col("fraud_dt").isNotNull())
        .select(
            *by,
            "user_id",
            "card_index",
            F.col("transaction_time").alias("anchor_time"),
            F.col("merchant_city").alias("anchor_city"),
            "fraud_dt",
        )
    )


def city_change_members(t: DataFrame, by: Sequence[str] = (), bucket_hours: int = BUCKET_HOURS) -> DataFrame:
    """T with ``in_city_change``: the row is the anchor or the partner of some different-cities pair.

    A row takes part exactly when its card was used in another city within 24 hours before or
    after it, i.e. when the cities in that two-sided frame are not all the same. Then the last change of city up to the
    frame's end starts (``_left``: the last use in the old city) within the frame. That is a running maximum, so a busy
    day costs no more per row than a quiet one.
    """
    part = [*by, *CARD_KEY, "_bucket"]
    rows = _with_buckets(t, bucket_hours, looks_back=True).withColumn("_sec", epoch_seconds(F.col("transaction_time")))
    w = Window.partitionBy(*part).orderBy("_sec", "merchant_city")
    rows = rows.withColumn("_left", F.when(F.lag("merchant_city").over(w) != F.col("merchant_city"), F.lag("_sec").over(w)))
    up_to_end = Window.partitionBy(*part).orderBy("_sec").rangeBetween(Window.unboundedPreceding, DAY_SECONDS)
    involved = F.coalesce(F.max("_left").over(up_to_end) >= F.col("_sec") - DAY_SECONDS, F.lit(False))
    return rows.withColumn("in_city_change", involved).where(F.col("_own")).drop("_bucket", "_own", "_sec", "_left")


def city_change_pairs(t: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Every ordered pair (anchor, partner) of same-card uses in different cities within 24 hours.

    A band join: the equi-join key is the card plus the anchor's time bucket, with each partner
    offered to its own bucket and the buckets its 24 hours reach back into, so every pair meets
    exactly once and no card is compared with itself across the whole period.
    """
    width = bucket_hours * 3600
    reach = -(-DAY_SECONDS // width)
    bucket = F.floor(epoch_seconds(F.col("transaction_time")) / width)
    a = t.select(
        *CARD_KEY,
        F.col("transaction_time").alias("anchor_time"),
        F.col("merchant_city").alias("anchor_city"),
        bucket.alias("_bucket"),
    )
    b = t.select(
        *CARD_KEY,
        F.col("transaction_time").alias("partner_time"),
        F.col("merchant_city").alias("partner_city"),
        F.explode(F.array(*[bucket - k for k in range(0, reach + 1)])).alias("_bucket"),
    )
    gap = epoch_seconds(F.col("partner_time")) - epoch_seconds(F.col("anchor_time"))
    return (
        a.join(b, [*CARD_KEY, "_bucket"], "inner")
        .where((gap >= 0) & (gap <= DAY_SECONDS) & (F.col("anchor_city") != F.col("partner_city")))
        .select("user_id", "card_index", "anchor_time", "anchor_city", "partner_time", "partner_city")
    )


def card_expiries(card_register: DataFrame) -> DataFrame:
    """Distinct expiry dates per card, of the export (``M/YYYY`` text) or of the loaded cards; bad values are ignored."""
    is_text = isinstance(card_register.schema["expires"].dataType, T.StringType)
    expires = parse_month_year(F.col("expires")) if is_text else F.col("expires")
    return (
        card_register.select(*CARD_KEY, expires.alias("expires"))
        .where(F.col("expires").isNotNull())
        .distinct()
    )


def expired_findings(t: DataFrame, card_register: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expired-card findings: per client, the latest use of any card after its expiry midnight.

    A use is expired when its time is after the card's earliest expiry, and a card's latest
    use is its latest expired use whenever it has one. So T is first reduced to one row per
    card (partial aggregation before the shuffle), joined to each card's earliest expiry, and
    reduced again per client.
    """
    per_card = t.groupBy(*by, *CARD_KEY).agg(F.max("transaction_time").alias("_last_use"))
    first_expiry = card_expiries(card_register).groupBy(*CARD_KEY).agg(F.min("expires").alias("_exp"))
    return (
        per_card.join(first_expiry, CARD_KEY, "inner")
        .where(F.col("_last_use") > F.col("_exp").cast("timestamp_ntz"))
        .groupBy(*by, "user_id")
        .agg(F.max("_last_use").alias("fraud_dt"))
    )


def expired_uses(t: DataFrame, card_register: DataFrame) -> DataFrame:
    """Every use in T after its card's expiry, once per distinct expiry it passed."""
    return (
        t.join(card_expiries(card_register), CARD_KEY, "inner")
        .where(F.col("transaction_time") > F.col("expires").cast("timestamp_ntz"))
        .select("user_id", "card_index", "transaction_time", "merchant_city", "expires")
    )


def expiry_month_review(t: DataFrame, card_register: DataFrame) -> DataFrame:
    """Per client with expired-card findings: how many of the uses came after the printed month had ended.

    The expired-card rule lets a card expire as its printed month begins; usually it is valid until that month ends.
    A null ``overdue_dt`` marks a client whose finding rests on the printed month alone.
    """
    first_expiry = card_expiries(card_register).groupBy(*CARD_KEY).agg(F.min("expires").alias("_exp"))
    month_over = F.add_months("_exp", 1).cast("timestamp_ntz")
    overdue = F.when(F.col("transaction_time") >= month_over, F.col("transaction_time"))
    return (
        t.join(first_expiry, CARD_KEY)
        .where(F.col("transaction_time") > F.col("_exp").cast("timestamp_ntz"))
        .groupBy(F.col("user_id").alias("client_id"))
        .agg(
            F.max("transaction_time").alias("fraud_dt"),
            F.count(F.lit(1)).alias("uses"),
            F.max(overdue).alias("overdue_dt"),
            F.count(overdue).alias("overdue_uses"),
        )
    )


def restatements(issued: DataFrame, final: DataFrame) -> DataFrame:
    """Findings in only one of two versions of the same reports: withdrawn from ``issued`` or added in ``final``."""
    finding = ["period", "fraud_dt", "client_id", "fraud_type"]
    sides = issued.select(*finding, F.lit(1).alias("_issued")).unionByName(final.select(*finding, F.lit(0).alias("_issued")))
    seen = sides.groupBy(*finding).agg(F.min("_issued").alias("_least"), F.max("_issued").alias("_most"))
    change = F.when(F.col("_least") == 1, F.lit("withdrawn")).otherwise(F.lit("added"))
    return seen.where("_least = _most").select(*finding, change.alias("change"))


def fraud_findings(t: DataFrame, card_register: DataFrame, now: dt.datetime) -> DataFrame:
    """Both rules over T, labelled, stamped with the report time and de-duplicated."""
    report_dt = F.lit(now).cast("timestamp_ntz")
    cities = city_change_findings(t).select(
        "fraud_dt",
        F.col("user_id").alias("client_id"),
        F.lit(DIFFERENT_CITIES).alias("fraud_type"),
        report_dt.alias("report_dt"),
    )
    expired = expired_findings(t, card_register).select(
        "fraud_dt",
        F.col("user_id").alias("client_id"),
        F.lit(EXPIRED_CARD).alias("fraud_type"),
        report_dt.alias("report_dt"),
    )
    return cities.unionByName(expired).distinct()


def fraud_report(
    facts: DataFrame,
    card_register: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    now: dt.datetime,
) -> DataFrame:
    """The fraud report for one period: (fraud_dt, client_id, fraud_type, report_dt)."""
    return fraud_findings(report_set(facts, start, end), card_register, now)


def findings_per_period(
    uses: DataFrame, card_register: DataFrame, periods: DataFrame, now: dt.datetime, by: Sequence[str]
) -> DataFrame:
    """The fraud report of each period in ``periods``, keyed by ``by``, from the ``uses_in_periods``.

    ``periods`` has the ``by`` columns plus ``start_date`` and ``end_date`` (exclusive midnights). Both rules run once over all
    uses; only their findings meet the periods. A period's end changes a different-cities finding only on its last day, where
    partners after the end must not count. These days are judged a second time, each on its own. ``uses`` is read three times,
    so callers write it first.
    """
    days = _period_days(periods, by)
    uses = uses.withColumn("_day", F.to_date("transaction_time"))
    last_days = days.where("_last").select("_day").distinct()
    cut = city_change_findings(uses.join(last_days, "_day", "left_semi"), ["_day"]).drop("_day").withColumn("_last", F.lit(True))
    cities = (
        city_change_findings(uses)
        .withColumn("_last", F.lit(False))
        .unionByName(cut)
        .groupBy("user_id", "fraud_dt", "_last", F.to_date("anchor_time").alias("_day"))
        .agg(F.max("anchor_time").alias("_anchor"))
        .join(days, ["_day", "_last"])
        .where(F.col("_anchor") > F.col("_start"))
        .select(*by, "fraud_dt", "user_id", F.lit(DIFFERENT_CITIES).alias("fraud_type"))
        .distinct()
    )
    expired = (
        expired_findings(uses, card_register, ["_day"])
        .join(days, "_day")
        .where(F.col("fraud_dt") > F.col("_start"))
        .groupBy(*by, "user_id")
        .agg(F.max("fraud_dt").alias("fraud_dt"))
        .select(*by, "fraud_dt", "user_id", F.lit(EXPIRED_CARD).alias("fraud_type"))
    )
    return cities.unionByName(expired).select(
        *by, "fraud_dt", F.col("user_id").alias("client_id"), "fraud_type", F.lit(now).cast("timestamp_ntz").alias("report_dt")
    )
