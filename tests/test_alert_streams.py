"""Alerts computed continuously from the load's change feed end equal to the batch rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from cardledger.plans import queries
from cardledger.streaming import alerts
from tests.frames import feeds_dir


@pytest.fixture(scope="module")
def small(spark):
    d = feeds_dir("sf0.001")
    facts = queries.loaded_facts(spark, d)
    t = facts.where(F.col("merchant_city") != "ONLINE").select("transaction_time", "user_id", "card_index", "merchant_city")
    return d, facts, t, queries.read_feed(spark, d, "card_register")


def _state_groups(spark, tmp_path, alert):
    """Groups whose state is kept after one week of 400 cards (uses made up for the test)."""
    day = F.lit(dt.datetime(2018, 1, 8)).cast("timestamp_ntz")
    feed = spark.range(400).select(
        day.alias("transaction_time"), F.col("id").alias("user_id"), F.lit(0).alias("card_index"), F.lit(1.0).alias("amount"),
        F.lit("Alder").alias("merchant_city"), F.lit(1).alias("run_id"),
    )
    feed.write.parquet(str(tmp_path / "fact_changes"))
    changes = spark.readStream.schema(alerts.FEED).parquet(str(tmp_path / "fact_changes"))
    query = (
        alert(changes)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: batch.write.format("noop").mode("append").save())
        .option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])


def test_cards_share_the_groups_of_city_alerts(spark, tmp_path):
    assert 0 < _state_groups(spark, tmp_path, alerts.city_change_alerts) <= alerts.CARD_GROUPS


def test_expired_alerts_keep_only_uses_after_the_expiry(spark, tmp_path):
    cards = spark.range(400).select(F.col("id").alias("user_id"), F.lit(0).alias("card_index"), F.lit("12/2030").alias("expires"))
    assert _state_groups(spark, tmp_path, lambda changes: alerts.expired_card_alerts(changes, cards)) == 0


def test_cards_share_the_groups_of_hourly_activity(spark, tmp_path):
    assert 0 < _state_groups(spark, tmp_path, alerts.hourly_card_activity) <= alerts.CARD_GROUPS
