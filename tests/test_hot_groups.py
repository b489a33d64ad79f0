"""Results stay whole when one group holds a large share of the rows: thousands of copies of
one KEY in a batch, and one card with most of the uses (rows made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from cardledger.operators import fraud, incremental
from cardledger.schemas import STAGED

T = dt.datetime


def test_hot_group_of_copies_is_quarantined_whole(spark):
    hot = [(i, 1, "hot.csv", T(2018, 1, 5, 12), 7, 0, 1.0, "chip", 1, "Alder", "CA", 1, 1, None) for i in range(5000)]
    normal = [(5000 + i, 1, "hot.csv", T(2018, 1, 1) + dt.timedelta(minutes=i), 7, 1, 2.0, "chip", 1, "Birch", "CA", 1, 1, None) for i in range(300)]
    staged = spark.createDataFrame(hot + normal, STAGED)
    cards = spark.createDataFrame([(7, 0), (7, 1)], "user_id long, card_index int")
    ledger = incremental.replay_batches(staged, cards)
    rec = incremental.ledger_reconciliation(ledger).first()
    assert (rec["staged"], rec["quarantined"], rec["appended"]) == (5300, 5000, 300)
    assert incremental.ledger_quarantine(ledger).count() == 5000
    assert incremental.ledger_facts(ledger).count() == 300


def test_busy_card_city_changes(spark):
    rows = []
    for i in range(20000):
        city = "Alder" if (i // 3) % 2 == 0 else "Birch"
        rows.append((T(2018, 1, 1) + dt.timedelta(minutes=7 * i), 7, 0, city))
    rows.append((T(2018, 1, 1, 0, 3), 8, 0, "Alder"))
    t = spark.createDataFrame(rows, "transaction_time timestamp_ntz, user_id long, card_index int, merchant_city string")
    narrow = fraud.city_change_findings(t, bucket_hours=6)
    wide = fraud.city_change_findings(t)
    # Every use has a later use in the other city within 24 hours except the final run of the
    # same city, which holds uses 19998 and 19999.
    assert narrow.count() == wide.count() == 20000 - 2
    assert narrow.exceptAll(wide).count() == 0
    last = T(2018, 1, 1) + dt.timedelta(minutes=7 * 19999)
    assert wide.agg(F.max("fraud_dt")).first()[0] <= last
