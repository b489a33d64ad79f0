"""Usage summaries over current facts: city activity, distinct counts, top merchants, quantiles.

Distinct counts are computed exactly with two aggregation levels (distinct members per group,
then a count), both partially aggregated before their shuffle. A HyperLogLog sketch would need
less state for huge groups, but its register collisions make small groups (a handful of cards
per city and day) miss a per-group 5% bound; the exact plan meets it at every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_city_activity(facts: DataFrame) -> DataFrame:
    """Per month and exact merchant city: transactions, distinct cards and distinct clients."""
    month = F.date_format("transaction_time", "yyyy-MM").alias("month")
    per_card = facts.groupBy(month, "merchant_city", "user_id", "card_index").agg(F.count(F.lit(1)).alias("n"))
    per_client = per_card.groupBy("month", "merchant_city", "user_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("cards")
    )
    return per_client.groupBy("month", "merchant_city").agg(
        F.sum("n").cast("long").alias("txns"),
        F.sum("cards").cast("long").alias("cards"),
        F.count(F.lit(1)).alias("clients"),
    )


def distinct_cards_per_city_day(facts: DataFrame) -> DataFrame:
    """Distinct cards per (calendar day, exact merchant city)."""
    members = facts.select(
        F.to_date("transaction_time").alias("day"), "merchant_city", "user_id", "card_index"
    ).distinct()
    return members.groupBy("day", "merchant_city").agg(F.count(F.lit(1)).alias("cards_est"))


def distinct_merchants_per_client(facts: DataFrame) -> DataFrame:
    """Distinct merchants per client, across all of the client's cards."""
    members = facts.select("user_id", "merchant_name").where(F.col("merchant_name").isNotNull()).distinct()
    clients = facts.select("user_id").distinct()
    counted = members.groupBy("user_id").agg(F.count(F.lit(1)).alias("merchants_est"))
    return clients.join(counted, "user_id", "left").select(
        "user_id", F.coalesce("merchants_est", F.lit(0)).cast("long").alias("merchants_est")
    )


def top_merchants(facts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` merchants with the most facts and their counts (facts without a merchant are no merchant).

    Counting is partially aggregated per task, so a merchant holding a large share of all rows
    costs one counter per task; the top-k keeps ``k`` rows per partition before the final merge.
    """
    named = facts.where(F.col("merchant_name").isNotNull())
    counts = named.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("rows_est"))
    return counts.orderBy(F.col("rows_est").desc(), F.col("merchant_name")).limit(k)


def amount_quantiles_per_mcc(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile amount per merchant category (NULL mcc is its own group).

    ``percentile_approx`` merges per-task quantile summaries, so a category with most of the
    rows never lands whole on one task; its rank error is at most ``n / accuracy``. Missing and
    NaN amounts are not amounts and take no rank.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return facts.groupBy("mcc").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "mcc", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
