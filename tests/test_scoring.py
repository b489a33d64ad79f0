"""The learned fraud score: held-out quality, and no influence of later disputes."""

import pandas as pd
from pyspark.sql import functions as F

from cardledger.operators import scoring
from cardledger.operators.disputes import resolved_disputes
from cardledger.plans import queries
from cardledger.schemas import KEY
from cardledger.sources.tables import read_feed
from tests.frames import feeds_dir


def auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank(method="average")
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_held_out_auc_and_cutoff(spark):
    d = feeds_dir("sf0.01")
    scores = queries.fraud_score_model(spark, d)
    disputes = read_feed(spark, d, "disputes")
    labels = resolved_disputes(disputes).groupBy(*KEY).agg(F.max((F.col("outcome") == "fraud").cast("int")).alias("y"))
    joined = scores.join(labels, KEY).toPandas()
    assert len(joined) > 20
    assert auc(joined.fraud_score, joined.y) >= 0.85
    assert scores.where(F.col("transaction_time") < F.lit("2018-10-01").cast("timestamp_ntz")).count() == 0
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0

    wh = queries.LoadedWarehouse(spark, d)
    feats = scoring.features(wh.facts(), wh.card_register).cache()
    flipped = disputes.withColumn(
        "outcome",
        F.when(F.col("transaction_time") >= F.lit(queries.SCORE_CUTOFF).cast("timestamp_ntz"), F.lit("fraud")).otherwise(
            F.col("outcome")
        ),
    )
    a = scoring.score(scoring.train(feats, disputes, queries.SCORE_CUTOFF), feats).toPandas().sort_values(KEY)
    b = scoring.score(scoring.train(feats, flipped, queries.SCORE_CUTOFF), feats).toPandas().sort_values(KEY)
    assert (a.fraud_score.to_numpy() == b.fraud_score.to_numpy()).all()
