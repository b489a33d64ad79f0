"""Removal of lines that several documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LINE_LENGTH = 10
MIN_DOCUMENTS = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line as it is compared: without white space around it, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), UPPER, LOWER)


def drop_shared_lines(
    docs: DataFrame, min_length: int = MIN_LINE_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Texts without the lines that an earlier document already holds.

    Takes ``doc_id`` and ``text``; returns doc_id, ``text`` (the lines that stay, in order), ``n_lines``
    (before dropping) and ``n_dropped``. A line whose key has at least ``min_length`` characters and
    occurs in at least ``min_documents`` documents stays only in the one with the smallest doc_id,
    there with all its repeats. Shorter lines always stay. A null or empty text is one empty line.

    Only 128-bit hashes of the keys are shuffled. Each task first reduces its lines to one count row
    per (key, document) and key, so a line in a third of all documents costs each task one row.
    """
    texts = docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    key = line_key(F.col("line"))
    keys = (
        texts.select("doc_id", F.posexplode("lines").alias("position", "line"))
        .where(F.length(key) >= min_length)
        .select("doc_id", "position", F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("check"))
    )
    if min_documents == 2:  # two documents share a key exactly when its smallest and largest doc_id differ
        shared = keys.groupBy("hash", "check").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
        shared = shared.where("keeper <> last").drop("last")
    else:
        once = keys.groupBy("hash", "check", "doc_id").agg(F.lit(1).alias("one"))
        shared = once.groupBy("hash", "check").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("n"))
        shared = shared.where(F.col("n") >= min_documents).drop("n")
    dropped = (
        keys.join(shared, ["hash", "check"])
        .where("doc_id <> keeper")
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("dropped"))
    )
    positions = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(positions, F.col("dropped")), lambda i: F.get(F.col("lines"), i))
    return texts.join(dropped, "doc_id", "left").select(
        "doc_id",
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
