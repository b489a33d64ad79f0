"""Small hand-built cases with known results: repair, masking, dates, the load and the report.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cardledger.functions import dates as date_fn
from cardledger.functions import values as value_fn
from cardledger.operators import fraud, incremental
from cardledger.schemas import STAGED

T = dt.datetime


def test_dates_and_missing_values(spark):
    now = T(2024, 3, 15)
    df = spark.createDataFrame([("03/2020", "3/2020", "1966", "11", "", "nan", "13/2020", "2018-02-30")], "a string, b string, y string, m string, e string, n string, bad string, iso string")
    r = df.select(
        date_fn.parse_month_year(F.col("a")).alias("a"),
        date_fn.parse_month_year(F.col("b")).alias("b"),
        date_fn.parse_year(F.col("y"), now).alias("y"),
        date_fn.parse_month(F.col("m"), now).alias("m"),
        value_fn.missing_to_null(F.col("e")).alias("e"),
        value_fn.missing_to_nan_text(F.col("e")).alias("e_text"),
        value_fn.missing_to_null(F.col("n")).alias("n"),
        date_fn.parse_month_year(F.col("bad")).alias("bad"),
        date_fn.parse_iso_date(F.col("iso")).alias("iso"),
        value_fn.parse_int_lenient(F.lit("10001.0")).alias("zip"),
        value_fn.parse_int_lenient(F.lit("10001.5")).alias("zip_bad"),
    ).first()
    assert r["a"] == dt.date(2020, 3, 1) and r["b"] == dt.date(2020, 3, 1)
    assert r["y"] == dt.date(1966, 3, 1) and r["m"] == dt.date(2024, 11, 1)
    assert r["e"] is None and r["e_text"] == "nan" and r["n"] is None
    kept_null = spark.range(1).select(value_fn.missing_to_nan_text(F.lit(None).cast("string"))).first()[0]
    assert kept_null is None
    assert r["bad"] is None and r["iso"] is None
    assert r["zip"] == 10001 and r["zip_bad"] is None


BATCHES = [
    (1, 0, "2017-12-31 23:00:00", 0, 0, 10.0, "Alder", 10001),
    (1, 1, "2018-01-01 10:00:00", 0, 0, 20.0, "ONLINE", None),
    (1, 2, "2018-01-01 11:00:00", 1, 0, 30.0, "Birch", 10002),
    (1, 3, "2018-01-01 11:00:00", 1, 0, 30.0, "Birch", 10002),
    (1, 4, "2018-02-01 09:00:00", 0, 1, 40.0, "Alder", 10001),
    (2, 0, "2018-01-01 10:00:00", 0, 0, 20.0, "ONLINE", None),
    (2, 1, "2018-02-01 09:00:00", 0, 1, 45.0, "Alder", 10001),
    (2, 2, "2018-01-15 08:00:00", 1, 0, 50.0, "Birch", 10002),
    (2, 3, "2018-02-02 12:00:00", 0, 0, 60.0, "Alder", 10001),
    (2, 4, "2018-02-03 12:00:00", 1, 0, 70.0, "Birch", 10002),
    (2, 5, "2018-02-03 12:00:00", 1, 0, 71.0, "Birch", 10002),
    (3, 0, "2018-02-01 09:00:00", 0, 1, 45.0, "Alder", None),
]


def staged_batches(spark, rows=BATCHES):
    data = [
        (i, b, f"batch{b}.csv", T.fromisoformat(t), u, c, amt, "chip", 7, city, None if city == "ONLINE" else "CA", z, 5411, None)
        for (b, i, t, u, c, amt, city, z) in rows
    ]
    return spark.createDataFrame(data, STAGED)


def known_cards(spark):
    return spark.createDataFrame([(0, 0), (0, 1), (1, 0)], "user_id long, card_index int")


def test_incremental_load_cases(spark):
    staged = staged_batches(spark)
    marks = incremental.batch_marks(staged)
    assert [(b, after) for (b, _, _, after) in marks.rows] == [
        (1, T(2018, 2, 1, 9)),
        (2, T(2018, 2, 3, 12)),
        (3, T(2018, 2, 1, 9)),
    ]
    ledger = incremental.replay_batches(staged, known_cards(spark), marks)
    rec = {r["batch_no"]: r.asDict() for r in incremental.ledger_reconciliation(ledger).collect()}
    assert (rec[1]["quarantined"], rec[1]["appended"]) == (2, 3)
    assert (rec[2]["quarantined"], rec[2]["appended"], rec[2]["inserted_late"], rec[2]["updated"], rec[2]["unchanged"]) == (2, 1, 1, 1, 1)
    assert (rec[3]["updated"], rec[3]["appended"]) == (1, 0)
    facts = incremental.ledger_facts(ledger).collect()
    assert len(facts) == 5
    history = sorted(incremental.ledger_history(ledger).collect(), key=lambda r: r["start_time"])
    assert [(h["amount"], h["zip"], h["start_time"], h["finish_time"]) for h in history] == [
        (40.0, 10001, T(2019, 1, 2), T(2019, 1, 3)),
        (45.0, 10001, T(2019, 1, 3), T(2019, 1, 4)),
    ]
    updated = [f for f in facts if f["card_index"] == 1][0]
    assert updated["zip"] is None and updated["ins_time"] == T(2019, 1, 2) and updated["upd_time"] == T(2019, 1, 4)


FRAUD_ROWS = [
    ("2018-01-01 10:00:00", 0, 0, "Alder"),
    ("2018-01-02 10:00:00", 0, 0, "Birch"),
    ("2018-01-01 10:00:00", 1, 0, "Alder"),
    ("2018-01-02 10:00:01", 1, 0, "Birch"),
    ("2018-01-02 08:00:00", 2, 0, "Alder"),
    ("2018-01-02 09:00:00", 2, 0, "Alder"),
    ("2018-01-02 10:00:00", 2, 0, "Birch"),
    ("2018-01-02 11:00:00", 2, 0, "Birch"),
    ("2018-01-02 08:00:00", 3, 0, "Alder"),
    ("2018-01-02 09:00:00", 3, 1, "Birch"),
    ("2018-01-02 10:00:00", 3, 0, "ONLINE"),
    ("2018-01-01 00:00:00", 4, 0, "Alder"),
    ("2018-01-01 01:00:00", 4, 0, "Birch"),
    ("2018-01-04 23:00:00", 4, 0, "Alder"),
    ("2018-01-05 00:00:00", 4, 0, "Birch"),
    ("2018-01-01 00:00:01", 5, 0, "Alder"),
    ("2018-01-03 12:00:00", 5, 1, "Alder"),
    ("2018-01-03 12:00:00", 6, 0, "ONLINE"),
    ("2018-01-02 08:00:00", 7, 0, "Alder"),
    ("2018-01-02 09:00:00", 7, 0, "Birch"),
    ("2018-01-02 10:00:00", 7, 0, "Alder"),
]


def test_fraud_report_cases(spark):
    facts = spark.createDataFrame(
        [(T.fromisoformat(t), u, c, city) for (t, u, c, city) in FRAUD_ROWS],
        "transaction_time timestamp_ntz, user_id long, card_index int, merchant_city string",
    )
    users = sorted({u for (_, u, _, _) in FRAUD_ROWS})
    register = spark.createDataFrame(
        [(u, c, "01/2018" if u in (5, 6) else "01/2030") for u in users for c in (0, 1)],
        "user_id long, card_index int, expires string",
    )
    now = T(2019, 2, 1)
    got = {
        (r["fraud_dt"], r["client_id"], r["fraud_type"])
        for r in fraud.fraud_report(facts, register, "2018-01-01", "2018-01-05", now).collect()
    }
    assert got == {
        (T(2018, 1, 2, 10), 0, "different cities"),
        (T(2018, 1, 2, 11), 2, "different cities"),
        (T(2018, 1, 3, 12), 5, "expired card"),
        (T(2018, 1, 2, 9), 7, "different cities"),
        (T(2018, 1, 2, 10), 7, "different cities"),
    }


def test_report_rejects_bad_period():
    with pytest.raises(ValueError):
        fraud.report_period_bounds("2018-1-5", "2018-02-01")
