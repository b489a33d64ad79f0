"""The post-load consistency checks find planted violations (rows made up for the test)."""

import datetime as dt
from decimal import Decimal

from cardledger.operators import dimensions

T = dt.datetime


def test_vault_mismatches(spark):
    cards = spark.createDataFrame(
        [(0, 0, "400000XXXXXX7899"), (0, 1, "500000XXXXXX1234")], "user_id long, card_index int, card_number string"
    )
    vault = spark.createDataFrame(
        [
            ("400000XXXXXX7899", Decimal(4000001234567899)),
            ("600000XXXXXX0000", Decimal(6000001111110000)),
            ("600000XXXXXX0000", Decimal(6000002222220000)),
        ],
        "card_number_dpan string, card_number_pan decimal(38,0)",
    )
    got = sorted((r["check_name"], r["card_number_dpan"]) for r in dimensions.vault_mismatches(cards, vault).collect())
    assert got == [
        ("card without vault pair", "500000XXXXXX1234"),
        ("mask held twice in the vault", "600000XXXXXX0000"),
        ("vault pair without card", "600000XXXXXX0000"),
        ("vault pair without card", "600000XXXXXX0000"),
    ]
