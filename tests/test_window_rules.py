"""The windowed fraud rules equal brute-force pair enumeration on random cards, including tied
24-hour gaps, day boundaries, several cities and different shuffle widths."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardledger.operators import fraud

START = dt.datetime(2018, 3, 1)


def random_uses(seed, cards=6, per_card=60):
    rng = random.Random(seed)
    rows = []
    for c in range(cards):
        secs = set()
        while len(secs) < per_card:
            step = rng.choice([0, 3600, 86400, 86399, 86401, 43200, rng.randint(0, 5 * 86400)])
            secs.add(rng.randint(0, 20 * 86400) if rng.random() < 0.5 else step + rng.choice(sorted(secs) or [0]))
        for s in secs:
            rows.append((START + dt.timedelta(seconds=s), c % 3, c, rng.choice(["Alder", "Birch", "Cedar", "alder"])))
    return rows


def brute(rows):
    findings, pairs, members = set(), set(), set()
    by_card = {}
    for t, u, c, city in rows:
        by_card.setdefault((u, c), []).append((t, city))
    for (u, c), uses in by_card.items():
        for ta, ca in uses:
            partners = [tb for tb, cb in uses if cb != ca and dt.timedelta(0) <= tb - ta <= dt.timedelta(days=1)]
            for tb, cb in uses:
                if cb != ca and dt.timedelta(0) <= tb - ta <= dt.timedelta(days=1):
                    pairs.add((u, c, ta, ca, tb, cb))
                    members.add((ta, u, c))
                    members.add((tb, u, c))
            if partners:
                findings.add((u, c, ta, ca, max(partners)))
    return findings, pairs, members


@pytest.mark.parametrize("seed, partitions, hours", [(1, 8, 24), (2, 3, 6), (3, 1, 24), (4, 16, 5), (5, 8, 48), (6, 8, 168)])
def test_window_rules_equal_pair_enumeration(spark, seed, partitions, hours):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        rows = random_uses(seed)
        t = spark.createDataFrame(rows, "transaction_time timestamp_ntz, user_id long, card_index int, merchant_city string")
        findings, pairs, members = brute(rows)
        got = {tuple(r) for r in fraud.city_change_findings(t, bucket_hours=hours).collect()}
        assert got == findings
        got_pairs = {tuple(r) for r in fraud.city_change_pairs(t, bucket_hours=hours).collect()}
        assert got_pairs == pairs
        flagged = {
            (r["transaction_time"], r["user_id"], r["card_index"])
            for r in fraud.city_change_members(t, bucket_hours=hours).where(F.col("in_city_change")).collect()
        }
        assert flagged == members
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_only_uses_near_a_bucket_edge_are_copied(spark):
    hours = [(START + dt.timedelta(hours=h), 1, 0, "Alder") for h in range(28 * 24)]
    t = spark.createDataFrame(hours, "transaction_time timestamp_ntz, user_id long, card_index int, merchant_city string")
    copies = fraud._with_buckets(t).where(~F.col("_own")).count()
    assert copies == 4 * 24
