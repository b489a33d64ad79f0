"""A learned fraud score for transactions, trained on resolved cardholder disputes.

Labels come from disputes resolved as ``fraud`` (1) or ``legit`` (0), matched to facts by KEY.
Features come from the facts alone (never from disputes): the amount against the card's own
spending history, the channel, error codes, and the two fraud rules. The card history is
summarised per (card, month) first, so a card with a large share of all rows costs one small
aggregate row per month, and cumulative monthly statistics are joined back to each fact.

Training uses only labelled facts before a cut-off; the saved model records that cut-off.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.operators import fraud
from cardledger.operators.disputes import resolved_disputes
from cardledger.schemas import CARD_KEY, KEY, ONLINE_CITY

FEATURES = [
    "log_amount",
    "is_refund",
    "amount_z",
    "log_ratio",
    "is_online",
    "is_swipe",
    "has_err",
    "in_city_change",
    "is_expired",
]


def card_history(facts: DataFrame) -> DataFrame:
    """Per (card, month): count, mean and standard deviation of amounts up to and including that month."""
    month = F.date_trunc("month", F.col("transaction_time")).cast("date").alias("month")
    monthly = facts.groupBy(*CARD_KEY, month).agg(
        F.count("amount").alias("n"), F.sum("amount").alias("s"), F.sum(F.col("amount") * F.col("amount")).alias("ss")
    )
    upto = Window.partitionBy(*CARD_KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cum = monthly.select(
        *CARD_KEY,
        "month",
        F.sum("n").over(upto).alias("cn"),
        F.sum("s").over(upto).alias("cs"),
        F.sum("ss").over(upto).alias("css"),
    )
    mean = F.col("cs") / F.col("cn")
    var = F.greatest(F.col("css") / F.col("cn") - mean * mean, F.lit(0.0))
    return cum.select(*CARD_KEY, "month", mean.alias("hist_mean"), F.sqrt(var).alias("hist_sd"))


def features(facts: DataFrame, card_register: DataFrame) -> DataFrame:
    """KEY plus the model's feature columns for every fact."""
    t = facts.where(F.col("merchant_city") != F.lit(ONLINE_CITY)).select(
        "transaction_time", "user_id", "card_index", "merchant_city"
    )
    members = fraud.city_change_members(t).select(*KEY, "in_city_change")
    first_expiry = fraud.card_expiries(card_register).groupBy(*CARD_KEY).agg(F.min("expires").alias("_exp"))
    base = (
        facts.withColumn("month", F.date_trunc("month", F.col("transaction_time")).cast("date"))
        .join(card_history(facts), [*CARD_KEY, "month"], "left")
        .join(members, KEY, "left")
        .join(first_expiry, CARD_KEY, "left")
    )
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    sd = F.greatest(F.coalesce(F.col("hist_sd"), F.lit(0.0)), F.lit(1.0))
    mean = F.coalesce(F.col("hist_mean"), amount)
    return base.select(
        *KEY,
        F.log1p(F.abs(amount)).alias("log_amount"),
        (amount < 0).cast("double").alias("is_refund"),
        ((amount - mean) / sd).alias("amount_z"),
        (F.log1p(F.abs(amount)) - F.log1p(F.abs(mean))).alias("log_ratio"),
        (F.col("merchant_city") == F.lit(ONLINE_CITY)).cast("double").alias("is_online"),
        (F.col("use_chip") == F.lit("Swipe Transaction")).cast("double").alias("is_swipe"),
        F.col("err").isNotNull().cast("double").alias("has_err"),
        F.coalesce(F.col("in_city_change").cast("double"), F.lit(0.0)).alias("in_city_change"),
        F.coalesce((F.col("transaction_time") > F.col("_exp").cast("timestamp_ntz")).cast("double"), F.lit(0.0)).alias(
            "is_expired"
        ),
    ).fillna(0.0, subset=FEATURES)


def labelled(feats: DataFrame, disputes: DataFrame) -> DataFrame:
    """Features of facts with a resolved dispute, labelled 1 for fraud and 0 for legit.

    A fact with several disputes takes the fraud label when any of them says fraud.
    """
    labels = (
        resolved_disputes(disputes)
        .groupBy(*KEY)
        .agg(F.max((F.col("outcome") == "fraud").cast("double")).alias("label"))
    )
    return feats.join(labels, KEY, "inner")


def train(feats: DataFrame, disputes: DataFrame, cutoff: dt.datetime) -> PipelineModel:
    """Fit the score on labelled facts strictly before ``cutoff``."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    training = labelled(feats.where(F.col("transaction_time") < cut), disputes.where(F.col("transaction_time") < cut))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    return pipeline.fit(training)


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """KEY and ``fraud_score``, the model's probability of fraud, for each row of ``feats``."""
    scored = model.transform(feats)
    return scored.select(*KEY, vector_to_array(F.col("probability"))[1].alias("fraud_score"))


def save(model: PipelineModel, path: str, cutoff: dt.datetime) -> None:
    """Keep the model with its training cut-off (``path/model`` and ``path/meta``)."""
    model.write().overwrite().save(f"{path}/model")
    meta = json.dumps({"training_cutoff": cutoff.isoformat(), "features": FEATURES})
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(meta,)], "meta string").write.mode("overwrite").text(f"{path}/meta")


def load(path: str) -> tuple[PipelineModel, dt.datetime]:
    """A kept model and its training cut-off."""
    spark = SparkSession.getActiveSession()
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    return PipelineModel.load(f"{path}/model"), dt.datetime.fromisoformat(meta["training_cutoff"])
