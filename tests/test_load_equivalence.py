"""The load three ways: a plain-Python run of the rules batch by batch, the set-based replay,
and the per-batch warehouse job (including runs that stop and resume at every step)."""

import datetime as dt
import os
from collections import Counter

import pytest

from cardledger.operators import incremental
from cardledger.plans import jobs
from cardledger.schemas import KEY, PAYLOAD, SEED_MARK
from cardledger.sources.tables import read_feed
from tests.frames import assert_same_rows, feeds_dir

BASE = incremental.CLOCK_BASE
DAY = incremental.CLOCK_STEP


def load_by_hand(staged_rows, cards, mark_moves_back=True):
    """The load rules applied row by row in plain Python."""
    facts, history, quarantine, marks = {}, [], [], []
    mark = SEED_MARK
    for b in sorted({r["batch_no"] for r in staged_rows}):
        now = BASE + DAY * b
        rows = [r for r in staged_rows if r["batch_no"] == b]
        kept = [r for r in rows if all(r[k] is not None for k in KEY) and (r["user_id"], r["card_index"]) in cards]
        counts = Counter(tuple(r[k] for k in KEY) for r in kept)
        for r in kept:
            key = tuple(r[k] for k in KEY)
            payload = tuple(r[c] for c in PAYLOAD)
            if counts[key] > 1:
                quarantine.append((b, *key, *payload))
                continue
            if r["transaction_time"] > mark:
                assert key not in facts, "append onto a stored KEY"
                facts[key] = (payload, now, None)
            elif key not in facts:
                facts[key] = (payload, now, None)
            elif facts[key][0] != payload:
                old, ins, upd = facts[key]
                history.append(("upd", *key, *old, upd or ins, now))
                facts[key] = (payload, ins, now)
        times = [r["transaction_time"] for r in rows if r["transaction_time"] is not None]
        before = mark
        mark = max(times) if times else mark
        if not mark_moves_back:
            mark = max(before, mark)
        marks.append((b, before, mark))
    fact_rows = [(*k, *p, ins, upd) for k, (p, ins, upd) in facts.items()]
    return fact_rows, history, quarantine, marks


def frame(rows, columns):
    import pandas as pd

    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def small_feeds(spark):
    d = feeds_dir("sf0.001")
    return read_feed(spark, d, "staged_txns"), read_feed(spark, d, "card_register")


def test_replay_equals_rules_by_hand(spark, small_feeds):
    staged, register = small_feeds
    rows = [r.asDict() for r in staged.collect()]
    cards = {(r["user_id"], r["card_index"]) for r in register.select("user_id", "card_index").collect()}
    facts, history, quarantine, marks = load_by_hand(rows, cards)

    bm = incremental.batch_marks(staged)
    ledger = incremental.replay_batches(staged, register, bm)
    fact_cols = [*KEY, *PAYLOAD, "ins_time", "upd_time"]
    assert_same_rows(incremental.ledger_facts(ledger).toPandas(), frame(facts, fact_cols))
    assert_same_rows(incremental.ledger_history(ledger).toPandas(), frame(history, list(range(14))))
    assert_same_rows(incremental.ledger_quarantine(ledger).toPandas(), frame(quarantine, list(range(12))))
    assert [(b, before, after) for (b, _, before, after) in bm.rows] == marks


def _state(wh):
    return {
        "facts": jobs.published_facts(wh).toPandas(),
        "history": wh.history().drop("run_id").toPandas(),
        "quarantine": wh.quarantine().drop("run_id").toPandas(),
        "marks": wh.marks().select("run_id", "mark_before", "mark_after").toPandas(),
    }


def _assert_same_state(a, b):
    for name in a:
        assert_same_rows(a[name], b[name])


def _files(wh, table):
    """Every stored file below a table, with its time of change."""
    root = wh.path(table).removeprefix("file:")
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def _stop(*args, **kwargs):
    raise RuntimeError("stopped halfway")
