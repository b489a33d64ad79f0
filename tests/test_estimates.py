"""Estimated summaries meet their stated error bounds against exact values."""

import math

import pytest

from cardledger.plans import queries
from tests.frames import feeds_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(spark, request):
    df = queries.loaded_facts(spark, feeds_dir(request.param)).cache()
    return df, df.toPandas()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_top_merchants_within_bounds(spark, scale):
    loaded = queries.loaded_facts(spark, feeds_dir(scale)).cache()
    n = loaded.count()
    est = [tuple(r) for r in queries.activity.top_merchants(loaded, 100).collect()]
    exact = {r[0]: r[1] for r in loaded.where("merchant_name IS NOT NULL").groupBy("merchant_name").count().collect()}
    assert len(est) <= 100 and len({m for m, _ in est}) == len(est)
    kth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    listed = {m for m, _ in est}
    for m, rows_est in est:
        assert abs(rows_est - exact[m]) <= 0.001 * n
        assert exact[m] >= kth - 0.002 * n
    for m, c in exact.items():
        if c > kth + 0.002 * n:
            assert m in listed


def _order(value: float) -> tuple:
    # Spark and SQL engines order NaN above every number.
    return (math.isnan(value), 0.0 if math.isnan(value) else value)


def test_amount_quantiles_within_rank_error(loaded):
    df, facts = loaded
    est = queries.activity.amount_quantiles_per_mcc(df).toPandas()
    for _, row in est.iterrows():
        group = facts[facts.mcc.isna()] if row.mcc is None or row.mcc != row.mcc else facts[facts.mcc == row.mcc]
        amounts = sorted(group.amount.dropna(), key=_order)
        n = len(group)
        assert row.n == n
        assert _order(row.p50) <= _order(row.p90) <= _order(row.p99)
        for p, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = math.ceil(p * len(amounts))
            ranks = [i + 1 for i, a in enumerate(amounts) if _order(a) == _order(value)]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
