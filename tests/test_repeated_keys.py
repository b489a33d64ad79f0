"""A load that sets rows with repeated KEYs apart gives the same ledger (rows made up for the test)."""

import datetime as dt

import pytest

from cardledger.operators import incremental
from cardledger.schemas import STAGED
from tests.test_plans import plan


def staged_row(number, batch, day, card=0, amount=1.0, user=7):
    time = None if day is None else dt.datetime(2018, 1, day)
    return (number, batch, "made_up.csv", time, user, card, amount, "chip", 1, "Alder", "CA", 1, 1, None)


@pytest.fixture
def tagged_feeds(spark):
    rows = [
        staged_row(1, 1, 3),  # never seen again
        staged_row(2, 1, 4),  # corrected by batch 2, sent unchanged by batch 3
        staged_row(3, 2, 4, amount=2.0),
        staged_row(4, 3, 4, amount=2.0),
        staged_row(5, 1, 5),  # twice in one batch, once in a later one
        staged_row(6, 1, 5, amount=3.0),
        staged_row(7, 3, 5),
        staged_row(8, 2, 2),  # late
        staged_row(9, 2, None),
        staged_row(10, 2, 6, card=5),  # no such card
        staged_row(11, 3, 9, card=1),
    ]
    return spark.createDataFrame(rows, STAGED), spark.createDataFrame([(7, 0), (7, 1)], "user_id long, card_index int")


def test_ledger_is_the_same_with_repeated_keys_apart(tagged_feeds):
    plain = incremental.replay_batches(*tagged_feeds)
    apart = incremental.replay_batches(*tagged_feeds, apart=True).select(plain.columns)
    assert plain.count() == apart.count() == 11
    assert plain.exceptAll(apart).count() == 0


def test_rows_with_a_key_of_their_own_are_not_shuffled(tagged_feeds):
    tagged = incremental.mark_lost(*tagged_feeds)
    once, rest = incremental.set_repeated_apart(tagged)
    assert sorted(r["id"] for r in once.collect()) == [1, 8, 11]
    assert sorted(r["id"] for r in rest.collect()) == [2, 3, 4, 5, 6, 7, 9, 10]
    assert "hashpartitioning(transaction_time" not in plan(once)


def test_too_many_repeated_keys_are_left_together(tagged_feeds):
    once, rest = incremental.set_repeated_apart(incremental.mark_lost(*tagged_feeds), most=1)
    assert once is None and rest.count() == 11
