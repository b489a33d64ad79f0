"""Cardholder disputes measured against the fraud rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators import fraud
from cardledger.schemas import CARD_KEY, KEY

OUTCOMES = ["fraud", "legit"]


def resolved_disputes(disputes: DataFrame) -> DataFrame:
    """Disputes with an outcome, one row per dispute (re-delivered copies collapse)."""
    return (
        disputes.where(F.col("outcome").isin(OUTCOMES))
        .select("dispute_id", *KEY, "outcome")
        .dropDuplicates(["dispute_id"])
    )


def rule_flags(facts: DataFrame, card_register: DataFrame, start: str, end: str) -> DataFrame:
    """Per fact of the report set: in a different-cities pair, and used after its card expired."""
    t = fraud.report_set(facts, start, end)
    members = fraud.city_change_members(t).select(*KEY, "in_city_change")
    first_expiry = (
        fraud.card_expiries(card_register).groupBy("user_id", "card_index").agg(F.min("expires").alias("_exp"))
    )
    expired = (
        t.join(first_expiry, ["user_id", "card_index"], "inner")
        .where(F.col("transaction_time") > F.col("_exp").cast("timestamp_ntz"))
        .select(*KEY, F.lit(True).alias("is_expired"))
    )
    return members.join(expired, KEY, "left").select(
        *KEY, "in_city_change", F.coalesce("is_expired", F.lit(False)).alias("is_expired")
    )


def rule_hit_rate(
    facts: DataFrame, card_register: DataFrame, disputes: DataFrame, start: str, end: str
) -> DataFrame:
    """Per outcome: disputes, those naming a stored fact, and those each rule flags."""
    d = resolved_disputes(disputes)
    matched = d.join(facts.select(*KEY, F.lit(True).alias("_matched")), KEY, "left")
    flagged = matched.join(rule_flags(facts, card_register, start, end), KEY, "left")
    return flagged.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("disputes"),
        F.count(F.when(F.col("_matched"), F.lit(1))).alias("matched"),
        F.count(F.when(F.col("_matched") & F.col("in_city_change"), F.lit(1))).alias("hit_city"),
        F.count(F.when(F.col("_matched") & F.col("is_expired"), F.lit(1))).alias("hit_expired"),
    )


def common_purchase_points(facts: DataFrame, disputes: DataFrame) -> DataFrame:
    """Merchants that cards used before their first confirmed fraud: (merchant_name, cards, victims, share).

    Card data may have been stolen there. A card counts as a victim if it used the merchant before the earliest of
    its facts that a dispute with outcome fraud names. Uses are reduced to one row per merchant and card first.
    """
    confirmed = disputes.where(F.col("outcome") == "fraud").select(*KEY).distinct()
    first_fraud = facts.join(confirmed, KEY, "left_semi").groupBy(*CARD_KEY).agg(F.min("transaction_time").alias("_fraud"))
    first_use = (
        facts.where(F.col("merchant_name").isNotNull())
        .groupBy("merchant_name", *CARD_KEY)
        .agg(F.min("transaction_time").alias("_use"))
    )
    return (
        first_use.join(first_fraud, CARD_KEY, "left")
        .groupBy("merchant_name")
        .agg(F.count(F.lit(1)).alias("cards"), F.count(F.when(F.col("_use") < F.col("_fraud"), F.lit(1))).alias("victims"))
        .where(F.col("victims") > 0)
        .withColumn("share", F.col("victims") / F.col("cards"))
    )


def match_disputes(facts: DataFrame, history: DataFrame, quarantine: DataFrame, disputes: DataFrame) -> DataFrame:
    """What the warehouse holds for each dispute: (dispute_id, status, claimed, stored).

    ``stored`` is the amount of the fact the dispute names. Status is the first that applies: the amounts ``agrees``; the
    claimed amount was ``corrected`` since (an earlier version has it); it ``differs``; the transaction is ``quarantined``; or it is
    ``unknown``. Missing amounts equal nothing. History and quarantine are reduced to distinct rows of disputed KEYs first, so
    copies of one KEY, however many, meet a dispute once.
    """
    claims = disputes.select("dispute_id", *KEY, F.col("amount").alias("claimed")).dropDuplicates(["dispute_id"])
    named = claims.select(*KEY).distinct()
    stored = facts.select(*KEY, F.col("amount").alias("stored"), F.lit(True).alias("_fact"))
    earlier = history.join(named, KEY, "left_semi").select(*KEY, F.col("amount").alias("claimed")).distinct()
    aside = quarantine.join(named, KEY, "left_semi").select(*KEY).distinct()
    status = (
        F.when(F.col("_fact") & (F.col("stored") == F.col("claimed")), "agrees")
        .when(F.col("_fact") & F.col("_earlier"), "corrected")
        .when(F.col("_fact"), "differs")
        .when(F.col("_aside"), "quarantined")
        .otherwise("unknown")
    )
    return (
        claims.join(stored, KEY, "left")
        .join(earlier.withColumn("_earlier", F.lit(True)), [*KEY, "claimed"], "left")
        .join(aside.withColumn("_aside", F.lit(True)), KEY, "left")
        .select("dispute_id", status.alias("status"), "claimed", "stored")
    )
