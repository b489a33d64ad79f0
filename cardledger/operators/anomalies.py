"""Cards whose recent spending departs from their own past pattern.

Spending is summed per (card, week) first, so the comparison works on one small row per card
and week, whatever the card's volume. For a reference date, the recent window is the last
``recent_weeks`` weeks before it and the baseline the ``past_weeks`` weeks before that; weeks
without spending count as zero. A card is flagged when its recent weekly spend lies more than
``threshold`` baseline standard deviations from its baseline weekly mean (the deviation is
floored at ``min_sd`` so that very regular cards are not flagged for pennies).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.schemas import CARD_KEY


def weekly_spend(facts: DataFrame, as_of: dt.datetime, recent_weeks: int, past_weeks: int) -> DataFrame:
    """Spend (positive amounts) per card and week index, week 0 being the latest before ``as_of``."""
    ref = F.lit(as_of).cast("timestamp_ntz")
    days_before = F.datediff(F.to_date(ref), F.to_date("transaction_time")) - 1
    week = F.floor(days_before / 7).cast("int")
    recent = facts.where(F.col("transaction_time") < ref).withColumn("week", week)
    spend = F.when(F.col("amount") > 0, F.col("amount")).otherwise(F.lit(0.0))
    return (
        recent.where(F.col("week") < recent_weeks + past_weeks)
        .groupBy(*CARD_KEY, "week")
        .agg(F.sum(spend).alias("spend"))
    )


def spend_anomalies(
    facts: DataFrame,
    as_of: dt.datetime,
    recent_weeks: int = 4,
    past_weeks: int = 26,
    threshold: float = 3.0,
    min_sd: float = 10.0,
    min_active_weeks: int = 4,
) -> DataFrame:
    """Flagged cards with their recent and baseline weekly spend, the z-score and its direction.

    A card needs transactions in at least ``min_active_weeks`` of its past weeks; a new card has no pattern to depart from.
    """
    weekly = weekly_spend(facts, as_of, recent_weeks, past_weeks)
    is_recent = F.col("week") < recent_weeks
    stats = weekly.groupBy(*CARD_KEY).agg(
        F.sum(F.when(is_recent, F.col("spend")).otherwise(F.lit(0.0))).alias("_recent_total"),
        F.sum(F.when(~is_recent, F.col("spend")).otherwise(F.lit(0.0))).alias("_past_total"),
        F.sum(F.when(~is_recent, F.col("spend") * F.col("spend")).otherwise(F.lit(0.0))).alias("_past_sq"),
        F.count(F.when(~is_recent, F.lit(1))).alias("_active_weeks"),
    )
    past_mean = F.col("_past_total") / past_weeks
    past_var = F.greatest(F.col("_past_sq") / past_weeks - past_mean * past_mean, F.lit(0.0))
    recent = F.col("_recent_total") / recent_weeks
    sd = F.greatest(F.sqrt(past_var), F.lit(min_sd))
    z = (recent - past_mean) / sd
    return (
        stats.where(F.col("_active_weeks") >= min_active_weeks)
        .select(
            *CARD_KEY,
            F.round(recent, 2).alias("recent_weekly_spend"),
            F.round(past_mean, 2).alias("past_weekly_mean"),
            F.round(F.sqrt(past_var), 2).alias("past_weekly_sd"),
            F.round(z, 3).alias("z_score"),
        )
        .where(F.abs(F.col("z_score")) > threshold)
        .withColumn("direction", F.when(F.col("z_score") > 0, F.lit("spike")).otherwise(F.lit("drop")))
    )
