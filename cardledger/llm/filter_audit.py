"""How text filters interact: what each removes, in every order, counted by one pass over the documents as a stream.

Documents arrive in micro-batches. For each distinct text, the stream's state keeps the smallest id seen so far. If a
smaller one arrives later, the document that counted as the original becomes a copy: its earlier set of failed filters
is taken back from the counters and counted again with the copy filter in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardledger.session import fresh_folder

TEXTS_PER_GROUP = 2_000
STATE = "text array<string>, first array<long>, part array<string>, traits array<int>"
COUNTERS = "part string, traits int, documents long"
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def quality_filters(text: Column) -> dict[str, Column]:
    """What makes a text fail: A few words, B few different words, C many capitals, D signs of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _bits(conditions: list[Column]) -> Column:
    """An integer whose bit i says whether condition i holds; null counts as no."""
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join equal texts before they are shuffled, so that one text in a third of all documents stays a small group."""
    for batch in batches:
        if len(batch):
            groups = pa.Table.from_batches([batch]).group_by(["text", "part", "traits"])
            counted = groups.aggregate([("first", "min"), ("first", "count")])
            columns = [counted.column(c) for c in ("text", "first_min", "part", "traits", "first_count")]
            yield from pa.table(columns, ["text", "first", "part", "traits", "documents"]).to_batches()


def _recount(copy: int):
    """The stateful step for a group of texts; ``copy`` is the bit of the copy filter."""

    def recount(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        names = ["text", "first", "part", "traits"]
        known = pd.DataFrame(dict(zip(names, state.get if state.exists else ([],) * len(names))))
        known = known.astype({"first": "int64", "traits": "int64"})
        new = pd.concat(list(frames))
        rows = pd.concat([known.assign(old=True), new[names].assign(old=False)], ignore_index=True)
        rows = rows.sort_values(["text", "first"], kind="stable")
        later = rows.duplicated("text")
        original, demoted = rows[~later], rows[later & rows["old"]]
        promoted = original[~original["old"]]
        changes = [
            new.assign(traits=new["traits"] | copy)[["part", "traits", "documents"]],
            *(
                table.assign(traits=table["traits"] | bit, documents=n)[["part", "traits", "documents"]]
                for table, bit, n in [(promoted, copy, -1), (promoted, 0, 1), (demoted, 0, -1), (demoted, copy, 1)]
            ),
        ]
        state.update(tuple(original[n].tolist() for n in names))
        yield pd.concat(changes).groupby(["part", "traits"], as_index=False)["documents"].sum()

    return recount


def count_failures(
    spark: SparkSession,
    path: str,
    filters: dict[str, Column],
    labels: DataFrame,
    outcomes: dict[str, Column],
    part: str = "lang",
    batches: int = 4,
) -> DataFrame:
    """The documents of each part and set of traits: (part, ``traits``, ``documents``).

    Bit i of ``traits`` tells whether filter i fails, then whether the text is a copy of one with a smaller id, then
    whether outcome i holds; ``outcomes`` are conditions on the row that ``labels`` has for the document's id.
    ``path`` is a Parquet table with doc_id, text and the ``part`` column, read in about ``batches`` micro-batches of
    whole files. A null text counts as empty, a null part as "". Of rows with one text and one id, one is the original;
    a row without an id comes after all others.
    """
    table = spark.read.parquet(path)
    files = len(table.inputFiles())
    groups = 1 + table.count() // TEXTS_PER_GROUP
    text = F.coalesce("text", F.lit(""))
    pattern = f"{path[:-1]}[{path[-1]}]"  # a stream opens a table that is one file, not a folder, only by a pattern
    documents = (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", max(1, -(-files // batches)))
        .parquet(pattern)
        .select(
            "doc_id",
            F.md5(text).alias("text"),
            F.coalesce(F.col("doc_id"), F.lit(2**63 - 1)).alias("first"),
            F.coalesce(part, F.lit("")).alias("part"),
            _bits([F.coalesce(c, F.lit(False)) for c in filters.values()]).alias("failed"),
        )
    )
    copy = 1 << len(filters)
    known = labels.select(F.col("doc_id").alias("labelled_id"), (_bits(list(outcomes.values())) * (2 * copy)).alias("outcome"))
    traits = (F.col("failed") + F.coalesce("outcome", F.lit(0))).cast("int").alias("traits")
    changes = (
        documents.join(known, F.col("doc_id") == F.col("labelled_id"), "left")
        .select("text", "first", "part", traits)
        .mapInArrow(_combine, "text string, first long, part string, traits int, documents long")
        .withColumn("text_group", F.pmod(F.xxhash64("text"), F.lit(groups)))
        .groupBy("text_group")
        .applyInPandasWithState(_recount(copy), COUNTERS, STATE, "update", GroupStateTimeout.NoTimeout)
    )
    folder = fresh_folder(spark, "filter-audit")
    counters = f"{folder}/counters"

    def count(batch: DataFrame, number: int) -> None:
        counted = batch.groupBy("part", "traits").agg(F.sum("documents").alias("documents"))
        counted.write.mode("overwrite").parquet(f"{counters}/batch={number}")

    spark.createDataFrame([], COUNTERS).write.parquet(f"{counters}/batch=-1")
    before = {name: spark.conf.get(name, None) for name in STREAM_CONF}
    for name, value in STREAM_CONF.items():
        spark.conf.set(name, value)
    try:
        query = changes.writeStream.outputMode("update").foreachBatch(count).trigger(availableNow=True)
        running = query.option("checkpointLocation", f"{folder}/checkpoint").start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    running.awaitTermination()
    written = spark.read.schema(f"{COUNTERS}, batch long").parquet(counters)
    return written.groupBy("part", "traits").agg(F.sum("documents").alias("documents")).where("documents <> 0")


def audit_filter_orders(counted: DataFrame, filters: str, outcomes: list[str]) -> DataFrame:
    """What each filter removes at each step of every order in which the ``filters`` (one letter each) can run.

    ``counted`` comes from ``count_failures``. One row per part, ``filter_order`` and ``step``, with the documents that are
    kept after the step, removed by it, redundant (failing it, but removed before), unique_fails (failing this filter
    alone), ``<outcome>_lost`` (removed here and with that outcome) and shapley (removed by this filter, over all orders).

    What a filter removes depends only on which others ran before it, not on their order, so documents are counted once for
    each filter and set of earlier ones.
    """
    bit = {name: 1 << i for i, name in enumerate(filters)}
    orders = ["".join(order) for order in permutations(filters)]
    steps = counted.sparkSession.createDataFrame(
        [(o, i + 1, bit[o[i]], sum(bit[f] for f in o[:i])) for o in orders for i in range(len(o))],
        "filter_order string, step int, own int, earlier int",
    )
    cases = [(own, earlier) for own in bit.values() for earlier in range(1 << len(filters)) if not own & earlier]
    case = F.array(*[F.struct(F.lit(own).alias("own"), F.lit(earlier).alias("earlier")) for own, earlier in cases])
    fails, failed_before = (F.col("traits").bitwiseAND(F.col(c)) != 0 for c in ("own", "earlier"))
    failures = F.col("traits").bitwiseAND((1 << len(filters)) - 1)

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0)).cast("long")

    lost = [
        total(fails & ~failed_before & (F.col("traits").bitwiseAND(1 << len(filters) + i) != 0)).alias(f"{name}_lost")
        for i, name in enumerate(outcomes)
    ]
    summed = counted.select("*", F.inline(case)).groupBy("part", "own", "earlier").agg(
        total(~fails & ~failed_before).alias("kept"),
        total(fails & ~failed_before).alias("removed"),
        total(fails & failed_before).alias("redundant"),
        total(failures == F.col("own")).alias("unique_fails"),
        *lost,
    )
    all_orders = F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley")
    return summed.join(F.broadcast(steps), ["own", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{n}_lost" for n in outcomes], all_orders
    )
