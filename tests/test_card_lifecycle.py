"""A card through update, reissue, a refused reissue and a close, with its vault pair.

The card numbers are made up for the test.
"""

import datetime as dt
import random

from cardledger.operators import dimensions

NOW = dt.datetime(2019, 2, 1)
CARD = (0, 0, "Visa", "Debit", "4000001234567899", "01/2030", 123, "YES", 1, "$100", "01/2010", "2015")
REGISTER = "user_id long, card_index int, card_brand string, card_type string, card_number string, expires string, cvv int, has_chip string, cards_issued int, credit_limit string, acct_open_date string, year_pin_last_changed string"
CHANGES = "change_id long, changed_at timestamp_ntz, user_id long, card_index int, action string, card_number string, credit_limit string, expires string"


def loaded(spark):
    users = spark.createDataFrame([(0,)], "user_id long")
    cards, vault, rejects = dimensions.load_cards(spark.createDataFrame([CARD], REGISTER), users, NOW)
    assert rejects.count() == 0
    return cards, vault


def test_update_then_reissues(spark):
    cards, vault = loaded(spark)
    assert [tuple(r) for r in vault.collect()] == [("400000XXXXXX7899", 4000001234567899)]
    changes = spark.createDataFrame(
        [
            (1, dt.datetime(2018, 5, 1), 0, 0, "update", None, "$500", None),
            (2, dt.datetime(2018, 6, 1), 0, 0, "reissue", "5000009876541234", None, "06/2031"),
            (3, dt.datetime(2018, 7, 1), 0, 0, "reissue", "5000 0098 7654 1234", None, "07/2031"),
            (4, dt.datetime(2018, 8, 1), 0, 0, "reissue", "500000XXXXXX1234", None, "08/2032"),
            (5, dt.datetime(2018, 9, 1), 9, 9, "update", None, "$1", None),
        ],
        CHANGES,
    )
    new_cards, new_vault, rejected = dimensions.apply_card_changes(cards, vault, changes, NOW)
    card = new_cards.first()
    assert card["card_number"] == "500000XXXXXX1234"
    assert card["credit_limit"] == "$500"
    assert card["expires"] == dt.date(2032, 8, 1)
    assert card["data_upd"] == NOW
    assert [tuple(r) for r in new_vault.collect()] == [("500000XXXXXX1234", 5000009876541234)]
    assert sorted((r["change_id"], r["reason"]) for r in rejected.collect()) == [(3, "bad number"), (5, "unknown card")]


def test_close_is_blocked_by_transactions(spark):
    cards, vault = loaded(spark)
    changes = spark.createDataFrame([(1, dt.datetime(2018, 5, 1), 0, 0, "close", None, None, None)], CHANGES)
    no_facts = spark.createDataFrame([], "user_id long, card_index int")
    outcome = dimensions.close_requests(cards, no_facts, changes)
    assert [r["outcome"] for r in outcome.collect()] == ["closed"]
    left_cards, left_vault = dimensions.close_cards(cards, vault, outcome)
    assert left_cards.count() == 0 and left_vault.count() == 0
    facts = spark.createDataFrame([(0, 0)], "user_id long, card_index int")
    assert [r["outcome"] for r in dimensions.close_requests(cards, facts, changes).collect()] == ["blocked"]


def replayed(numbers, changes):
    """Final number of each card and the refused changes, one change after the other."""
    held, refused = dict(numbers), []
    for change_id, _, _, card, _, number, _, _ in sorted(changes, key=lambda c: (c[1], c[0])):
        if any(number == n for c, n in held.items() if c != card):
            refused.append(change_id)
        else:
            held[card] = number
    return held, sorted(refused)


def reissues(moves):
    start = dt.datetime(2018, 1, 1)
    return [(i, start + dt.timedelta(days=i), 0, card, "reissue", number, None, None) for i, (card, number) in enumerate(moves)]


def number(i):
    return f"40000{i}1234567{i:03d}"


def test_numbers_are_held_only_while_a_card_has_them(spark):
    numbers = {i: number(i) for i in range(5)}
    register = [(0, i, *CARD[2:4], n, *CARD[5:]) for i, n in numbers.items()]
    cards, vault, _ = dimensions.load_cards(
        spark.createDataFrame(register, REGISTER), spark.createDataFrame([(0,)], "user_id long"), NOW
    )
    pick = random.Random(5)
    cases = [
        [(0, number(7)), (1, number(0))],  # a freed number
        [(0, number(1)), (2, number(0)), (1, number(8)), (0, number(1))],  # refused claims free and claim nothing
        [(0, number(7)), (1, number(0)), (2, number(1)), (3, number(2)), (4, number(4))],  # a chain
        [(pick.randrange(5), number(pick.randrange(8))) for _ in range(15)],
    ]
    for moves in cases:
        changes = reissues(moves)
        held, refused = replayed(numbers, changes)
        new_cards, new_vault, rejected = dimensions.apply_card_changes(cards, vault, spark.createDataFrame(changes, CHANGES), NOW)
        pairs = {r["card_number_dpan"]: str(r["card_number_pan"]) for r in new_vault.collect()}
        assert {r["card_index"]: pairs[r["card_number"]] for r in new_cards.collect()} == held
        assert sorted(r["change_id"] for r in rejected.collect()) == refused
        assert {r["reason"] for r in rejected.collect()} <= {"number taken"}


def test_card_changes_write_no_real_number_to_the_work_folder(spark, monkeypatch):
    cards, vault = loaded(spark)
    written = []
    keep = dimensions.materialize
    monkeypatch.setattr(dimensions, "materialize", lambda df, label: written.append(keep(df, label)) or written[-1])
    changes = reissues([(0, "5000009876541234"), (0, "5000 0098 7654 1235")])
    dimensions.apply_card_changes(cards, vault, spark.createDataFrame(changes, CHANGES), NOW)[0].collect()
    text = "".join(str(r) for df in written for r in df.collect())
    assert written and not any(n in text for n in ("5000009876541234", "4000001234567899", "5000 0098 7654 1235"))


def test_equal_positional_masks_keep_the_old_ones(spark):
    register = spark.createDataFrame(
        [(0, i, *CARD[2:4], n, *CARD[5:]) for i, n in enumerate(["4111111111111111", "4111112222221111"])], REGISTER
    )
    cards, vault, _ = dimensions.load_cards(register, spark.createDataFrame([(0,)], "user_id long"), NOW)
    masks = dimensions.positional_masks(cards, vault, register).collect()
    assert len(masks) == 2 and all(r["outcome"] == "collision" and r["new_mask"] == r["old_mask"] for r in masks)
