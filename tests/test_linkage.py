"""Linked cardholder groups equal connected components found by union-find."""

import re

import pytest

from cardledger.operators import dimensions, linkage
from cardledger.plans.queries import DIMENSION_NOW
from cardledger.sources.tables import read_feed
from tests.frames import feeds_dir


def components(users, cards):
    parent = {u: u for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for u, (address, zipcode) in users.items():
        if address is not None and zipcode is not None:
            key = ("a", re.sub(r"\s+", " ", address.strip()).lower(), zipcode)
            by_link.setdefault(key, []).append(u)
    for u, number in cards:
        if u in users and number is not None and re.fullmatch(r"[0-9]+", number):
            by_link.setdefault(("c", number), []).append(u)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for u in users:
        groups.setdefault(find(u), []).append(u)
    return {(u, min(g), len(g)) for g in groups.values() if len(g) > 1 for u in g}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_groups_equal_union_find(spark, scale):
    d = feeds_dir(scale)
    users, _ = dimensions.load_cardholders(read_feed(spark, d, "cardholders"), DIMENSION_NOW)
    register = read_feed(spark, d, "card_register")
    got = {tuple(r) for r in linkage.linked_groups(users, register).collect()}
    user_rows = {r["user_id"]: (r["address"], r["zipcode"]) for r in users.collect()}
    card_rows = [(r["user_id"], r["card_number"]) for r in register.collect()]
    assert got == components(user_rows, card_rows)
