"""Continuous fraud alerts and card activity over the facts a load publishes.

The input is the load's change feed: every new fact version (append, late insert or update)
with the run that wrote it. Versions can arrive late and out of order, so every consumer keeps,
per group, the latest version of each KEY (highest run id wins) and recomputes the group's
result when it changes, emitting a new revision.

A group is a bucket of ``bucket_days`` (a week by default) of one of ``CARD_GROUPS`` sets of cards. Thousands of cards
share a group, because every group costs a Python call per micro-batch that touches it, and numpy works on all of
its cards at once. Groups are bounded by time, so no state grows with the whole history, and a card carrying a large share
of all rows is spread over many groups:

* different cities - the bucket's uses, plus the next bucket's first 24 hours as partners;
* expired card     - the bucket's uses after the card's expiry;
* hourly activity  - the bucket's uses, reported per hour.

Results are revised card by card: only cards with new versions emit theirs again. State lives in the stream's checkpoint
(``applyInPandasWithState``) while Spark shuffles and checkpoints the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardledger.functions.dates import epoch_seconds, from_epoch_seconds
from cardledger.operators.fraud import DAY_SECONDS, card_expiries
from cardledger.schemas import CARD_KEY, ONLINE_CITY
from cardledger.session import ship_package
from cardledger.sources.warehouse import Warehouse
from cardledger.streaming.revisions import latest_revisions, revision_sink

FEED = T.StructType(
    [
        T.StructField("transaction_time", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("card_index", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("use_chip", T.StringType()),
        T.StructField("merchant_name", T.LongType()),
        T.StructField("merchant_city", T.StringType()),
        T.StructField("merchant_state", T.StringType()),
        T.StructField("zip", T.IntegerType()),
        T.StructField("mcc", T.IntegerType()),
        T.StructField("err", T.StringType()),
        T.StructField("ins_time", T.TimestampNTZType()),
        T.StructField("upd_time", T.TimestampNTZType()),
        T.StructField("run_id", T.IntegerType()),
    ]
)

# State of a group: the latest version of each KEY in it, as an Arrow stream (numbers one by one would cost far more).
ROWS_STATE = T.StructType([T.StructField("rows", T.BinaryType()), T.StructField("version", T.LongType())])

CARD_GROUPS = 32


def change_stream(
    spark: SparkSession, wh: Warehouse, files_per_trigger: int = 1, most_triggers: int | None = None
) -> DataFrame:
    """The warehouse's change feed as a stream, oldest files first.

    Each micro-batch reads and saves again the state of every group it touches, so many small files would cost many times
    their rows. With ``most_triggers`` a micro-batch takes more than ``files_per_trigger`` files where the feed's present
    files would otherwise need more micro-batches than that.
    """
    ship_package(spark)
    if most_triggers:
        files_per_trigger = max(files_per_trigger, -(-wh.change_files() // most_triggers))
    return (
        spark.readStream.schema(FEED)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(wh.path("fact_changes"))
    )


def _merge_rows(state: GroupState, batches: Iterator[pd.DataFrame]) -> tuple[pd.DataFrame, int]:
    """Save the group's rows after this micro-batch (latest run per KEY); returns those of cards it touched and their version.

    Rows come sorted by card and time, with the card's number within the group as ``card``.
    """
    parts, version = [pdf.drop(columns=["cards", "bucket"]).assign(new=True) for pdf in batches], 1
    if state.exists:
        stored, before = state.get
        version = before + 1
        parts.insert(0, pa.ipc.open_stream(stored).read_pandas().assign(new=False))
    rows = pd.concat(parts, ignore_index=True)
    user, card, sec = (rows[c].to_numpy(dtype=np.int64) for c in (*CARD_KEY, "sec"))
    order = np.lexsort((rows["run"].to_numpy(), sec, card, user))
    user, card, sec = user[order], card[order], sec[order]
    next_card = np.append((user[1:] != user[:-1]) | (card[1:] != card[:-1]), True)
    latest = next_card | np.append(sec[1:] != sec[:-1], True)
    number = np.cumsum(next_card) - next_card
    touched = np.bincount(number, weights=rows["new"].to_numpy(dtype=bool)[order]) > 0
    rows = rows.drop(columns="new").iloc[order[latest]]
    saved = pa.RecordBatch.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, saved.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
        out.write_batch(saved)
    state.update((sink.getvalue().to_pybytes(), version))
    return rows.assign(card=number[latest])[touched[number[latest]]], version


def _revision(key: tuple, version: int, cards: pd.DataFrame, **columns) -> pd.DataFrame:
    """Result rows of the group ``key``, one for each row of ``cards``."""
    ids = {c: cards[c].to_numpy() for c in CARD_KEY}
    return pd.DataFrame({**ids, "bucket": key[1], "version": version, **columns})


def _grouped(rows: DataFrame, function, result: T.StructType) -> DataFrame:
    cards = F.pmod(F.xxhash64(*CARD_KEY), F.lit(CARD_GROUPS)).cast("int")
    return (
        rows.withColumn("cards", cards)
        .groupBy("cards", "bucket")
        .applyInPandasWithState(function, result, ROWS_STATE, "update", GroupStateTimeout.NoTimeout)
    )


def latest_partners(sec: np.ndarray, city: np.ndarray) -> np.ndarray:
    """For each row (sorted by time, distinct times): the latest time within the next 24 hours,
    itself included, in another city, or -1 when there is none."""
    if len(sec) == 0:
        return np.full(0, -1, dtype=np.int64)
    # The latest earlier time in another city changes only where the city does, and times grow.
    before_change = np.full(len(sec), -1, dtype=np.int64)
    before_change[1:] = np.where(city[1:] != city[:-1], sec[:-1], -1)
    prev_other = np.maximum.accumulate(before_change)
    last = np.searchsorted(sec, sec + DAY_SECONDS, side="right") - 1
    return np.where(city[last] != city, sec[last], np.where(prev_other[last] >= sec, prev_other[last], -1))


BUCKET_DAYS = 7


def _bucket(sec, bucket_days: int):
    return F.floor(sec / (bucket_days * DAY_SECONDS))


CITY_OUT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("card_index", T.IntegerType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("fraud_sec", T.LongType()),
    ]
)


def _city_group(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows, version = _merge_rows(state, batches)
    cards = rows.drop_duplicates("card")
    yield _revision(key, version, cards, fraud_sec=pd.array([None] * len(cards), dtype="Int64"))
    t = rows[rows["city"].notna() & (rows["city"] != ONLINE_CITY)]
    if len(t):
        # All cards on one line of time, too far apart to be each other's partners.
        sec = t["sec"].to_numpy(dtype=np.int64)
        shift = t["card"].to_numpy() * (sec.max() - sec.min() + 2 * DAY_SECONDS) - sec.min()
        partners = latest_partners(sec + shift, t["city"].to_numpy(dtype=object))
        found = t.assign(fraud_sec=partners - shift)[(partners >= 0) & t["own"].to_numpy(dtype=bool)]
        found = found.drop_duplicates(["card", "fraud_sec"])
        yield _revision(key, version, found, fraud_sec=pd.array(found["fraud_sec"], dtype="Int64"))


def city_change_alerts(changes: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Stream of revisions of the different-cities findings of each (card, bucket) of anchors.

    A use is also copied into the previous bucket when it lies within 24 hours of its own
    bucket's start, where it can be the partner of that bucket's last anchors.
    """
    sec = epoch_seconds(F.col("transaction_time"))
    width = bucket_days * DAY_SECONDS
    own = _bucket(sec, bucket_days)
    near_start = (sec - own * width) <= DAY_SECONDS
    rows = changes.select(
        "user_id",
        "card_index",
        sec.alias("sec"),
        F.col("run_id").alias("run"),
        F.col("merchant_city").alias("city"),
        own.alias("_own_bucket"),
        F.explode(F.when(near_start, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("_shift"),
    )
    rows = rows.select(
        "user_id",
        "card_index",
        (F.col("_own_bucket") - F.col("_shift")).alias("bucket"),
        "sec",
        "run",
        "city",
        (F.col("_shift") == 0).alias("own"),
    )
    return _grouped(rows, _city_group, CITY_OUT)


EXPIRED_OUT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("card_index", T.IntegerType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("fraud_sec", T.LongType()),
    ]
)


def _expired_group(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows, version = _merge_rows(state, batches)
    latest = rows["sec"].where(rows["in_person"].astype(bool)).groupby(rows["card"]).max()
    yield _revision(key, version, rows.drop_duplicates("card"), fraud_sec=pd.array(latest.to_numpy(), dtype="Int64"))


def expired_card_alerts(changes: DataFrame, card_register: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Stream of revisions of each (card, bucket)'s latest use after the card's expiry (non-online).

    A use's time never changes, so only uses after the expiry are kept; whether they are online may be corrected later.
    """
    expiry = card_expiries(card_register).groupBy(*CARD_KEY).agg(F.min("expires").alias("_exp"))
    sec = epoch_seconds(F.col("transaction_time"))
    rows = (
        changes.join(expiry, CARD_KEY)
        .where(F.col("transaction_time") > F.col("_exp").cast("timestamp_ntz"))
        .select(
            *CARD_KEY,
            _bucket(sec, bucket_days).alias("bucket"),
            sec.alias("sec"),
            F.col("run_id").alias("run"),
            F.coalesce(F.col("merchant_city") != F.lit(ONLINE_CITY), F.lit(False)).alias("in_person"),
        )
    )
    return _grouped(rows, _expired_group, EXPIRED_OUT)


HOURLY_OUT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("card_index", T.IntegerType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("hour_sec", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("amount_total", T.DoubleType()),
    ]
)


def _hourly_group(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows, version = _merge_rows(state, batches)
    rows = rows.assign(hour_sec=rows["sec"] - rows["sec"] % 3600)
    hours = rows.groupby(["card", "hour_sec"], sort=False)["amount"]
    first = rows.drop_duplicates(["card", "hour_sec"])
    yield _revision(
        key,
        version,
        first,
        hour_sec=first["hour_sec"].to_numpy(),
        txn_count=hours.size().to_numpy(),
        amount_total=hours.sum(min_count=1).to_numpy(dtype=np.float64),
    )[HOURLY_OUT.names]


def hourly_card_activity(changes: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Stream of revisions of each (card, bucket): per hour, facts and the sum of their current amounts."""
    sec = epoch_seconds(F.col("transaction_time"))
    rows = changes.select(
        "user_id",
        "card_index",
        _bucket(sec, bucket_days).alias("bucket"),
        sec.alias("sec"),
        F.col("run_id").alias("run"),
        "amount",
    )
    return _grouped(rows, _hourly_group, HOURLY_OUT)


def run_to_end(revisions: DataFrame, sink_path: str, checkpoint: str, state_partitions: int | None = None) -> None:
    """Process everything available, appending revisions; a restart resumes from the checkpoint.

    A stream's state is split into a fixed number of partitions, chosen when its checkpoint is
    created: ``state_partitions``, or else the session's default parallelism. The stream runs on
    its own copy of the session settings, so the caller's shuffle setting is left as it was.
    """
    spark = revisions.sparkSession
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        query = (
            revisions.writeStream.outputMode("update")
            .foreachBatch(revision_sink(sink_path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()


def current_city_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current different-cities findings: (client_id, fraud_dt), de-duplicated."""
    latest = latest_revisions(spark, sink_path, CITY_OUT, ["user_id", "card_index", "bucket"])
    return (
        latest.where(F.col("fraud_sec").isNotNull())
        .select(F.col("user_id").alias("client_id"), from_epoch_seconds(F.col("fraud_sec")).alias("fraud_dt"))
        .distinct()
    )


def current_expired_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current expired-card findings: per client, the latest expired use."""
    latest = latest_revisions(spark, sink_path, EXPIRED_OUT, ["user_id", "card_index", "bucket"])
    return (
        latest.where(F.col("fraud_sec").isNotNull())
        .groupBy(F.col("user_id").alias("client_id"))
        .agg(from_epoch_seconds(F.max("fraud_sec")).alias("fraud_dt"))
    )


def current_hourly_activity(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current activity per (card, hour) with at least one fact."""
    latest = latest_revisions(spark, sink_path, HOURLY_OUT, ["user_id", "card_index", "bucket"])
    return latest.where(F.col("hour_sec").isNotNull()).select(
        "user_id", "card_index", from_epoch_seconds(F.col("hour_sec")).alias("hour"), "txn_count", "amount_total"
    )
