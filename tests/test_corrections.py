"""Erasures, a batch taken back and a settled quarantine leave the warehouse consistent; features and dispute matches by hand."""

import datetime as dt
import random

import pytest

from cardledger.operators import disputes
from cardledger.schemas import FACTS, HISTORY, QUARANTINE
from cardledger.sources.tables import read_feed
from tests.frames import feeds_dir

ODD = feeds_dir("odd")
START = dt.datetime(2018, 3, 1)


def tables(wh):
    return {"facts": wh.facts().drop("txn_month"), "history": wh.history(), "quarantine": wh.quarantine()}


def fact(seconds, amount=1.0, city="Rome", merchant=1, user=1):
    moment = START + dt.timedelta(seconds=seconds)
    return (moment, user, 0, amount, None, merchant, city, None, None, None, None, START, None)


def features_by_hand(rows):
    out = {}
    for r in rows:
        earlier = [e for e in rows if e[1] == r[1] and e[0] < r[0]]
        recent = [e for e in earlier if r[0] - e[0] <= dt.timedelta(days=1)]
        paid = [e[3] for e in earlier if e[3] is not None and e[3] > 0]
        out[r[:3]] = (
            int((r[0] - max(e[0] for e in earlier)).total_seconds()) if earlier else None,
            len(recent),
            len({e[6] for e in recent} - {None, "ONLINE"}),
            pytest.approx(sum(e[3] for e in recent if e[3] is not None and e[3] > 0)),
            pytest.approx(sum(paid) / len(paid)) if paid else None,
            None if r[5] is None else r[5] not in {e[5] for e in earlier},
        )
    return out


def test_disputes_are_matched_by_the_first_status_that_applies(spark):
    def key(n):
        return (START + dt.timedelta(hours=n), 1, 0)

    rest = (None,) * 7
    facts = [(*key(n), amount, *rest, START, None) for n, amount in enumerate([10.0, 10.0, 10.0, None])]
    past = [("upd", *key(1), 9.0, *rest, START, START), ("upd", *key(2), None, *rest, START, START)]
    aside = [(1, *key(n), 9.0, *rest) for n in (2, 4, 4)]
    claims = [(0, *key(0), 10.0), (1, *key(1), 9.0), (2, *key(2), 9.0), (3, *key(3), None), (4, *key(4), 9.0), (5, *key(5), 9.0)]
    claims = spark.createDataFrame(
        claims + claims[:2], "dispute_id long, transaction_time timestamp_ntz, user_id long, card_index int, amount double"
    )
    got = disputes.match_disputes(
        spark.createDataFrame(facts, FACTS), spark.createDataFrame(past, HISTORY), spark.createDataFrame(aside, QUARANTINE), claims
    )
    expected = ["agrees", "corrected", "differs", "differs", "quarantined", "unknown"]
    assert {r["dispute_id"]: r["status"] for r in got.collect()} == dict(enumerate(expected))
    assert got.count() == 6
