"""Plan shapes that matter at scale: filters reach the scan, months are pruned, no Python UDFs
in the batch rules, no cartesian products, and no window over all rows in one partition."""

import re

import pytest

from cardledger.operators import fraud, incremental
from cardledger.sources.tables import read_feed
from tests.frames import feeds_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replay_shuffles_on_the_key(spark):
    d = feeds_dir("sf0.001")
    ledger = incremental.replay_batches(read_feed(spark, d, "staged_txns"), read_feed(spark, d, "card_register"))
    text = plan(ledger)
    assert "hashpartitioning(transaction_time" in text
    assert "SinglePartition" not in text
    assert "PythonUDF" not in text


def test_city_rule_spreads_a_card_over_days(spark):
    d = feeds_dir("sf0.001")
    facts = incremental.ledger_facts(
        incremental.replay_batches(read_feed(spark, d, "staged_txns"), read_feed(spark, d, "card_register"))
    )
    text = plan(fraud.city_change_findings(fraud.report_set(facts, "2018-01-01", "2019-01-01")))
    assert "hashpartitioning(user_id" in text and "_bucket" in text
    assert "SinglePartition" not in text


def test_facts_are_replayed_from_one_scan(spark):
    d = feeds_dir("sf0.001")
    ledger = incremental.replay_batches(read_feed(spark, d, "staged_txns"), read_feed(spark, d, "card_register"))
    text = incremental.ledger_facts(ledger)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[id#", text)) == 1


@pytest.mark.parametrize("rule", [fraud.city_change_findings, fraud.city_change_members])
def test_city_rules_read_each_use_once_per_window(spark, rule):
    """A frame that slides along with its row would be read anew for every use of a busy card's day."""
    t = fraud.report_set(read_feed(spark, feeds_dir("sf0.001"), "staged_txns"), "2018-01-01", "2019-01-01")
    starts = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+),", plan(rule(t)))
    assert starts and set(starts) == {"unboundedpreceding$()"}


def test_replay_shuffles_each_payload_once(spark):
    d = feeds_dir("sf0.001")
    text = plan(incremental.replay_batches(read_feed(spark, d, "staged_txns"), read_feed(spark, d, "card_register")))
    below_shuffle = text[text.index("Exchange hashpartitioning(transaction_time") :]
    assert "struct(amount" not in below_shuffle.split("Exchange hashpartitioning(batch_no")[0]
