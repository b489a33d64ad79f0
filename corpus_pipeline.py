"""From raw documents to token ids for training: five stages, each working on what the one before kept.

``STAGES`` lists them in order. A stage takes (spark, docs, folder of the tables) and returns the documents it keeps, with
the columns of ``documents``; the last returns token ids. ``run`` writes each result to the shared work folder and
reads it back for the next stage, so a failure costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.byte_bpe import encode_texts, read_ranks
from cardledger.llm.language_id import UNKNOWN, identify_language, language_profiles
from cardledger.llm.line_dedup import drop_shared_lines
from cardledger.llm.mixing import domain_labels, mix_documents
from cardledger.llm.near_dedup import near_duplicate_classes
from cardledger.llm.queries import TARGET_SHARES, vocabulary_path
from cardledger.session import materialize, ship_package


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language: those whose text is null or has no letter."""
    ship_package(spark)
    found = identify_language(docs, language_profiles(docs))
    return docs.join(found.where(F.col("lang_pred") != UNKNOWN), "doc_id", "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that an earlier document holds out of the texts. Every document stays, if only with an empty text."""
    kept = drop_shared_lines(docs).select("doc_id", "text")
    lines = docs.drop("text", "n_chars").join(kept, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return lines.select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each class of near duplicates."""
    ship_package(spark)
    classes = near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id = class_id"), "doc_id", "left_semi")


def mix_to_target_shares(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the target shares of good, poor and toxic text ask for."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    copies = mix_documents(docs, domain_labels(labels), TARGET_SHARES).where("copies > 0").select("doc_id", "copies")
    repeated = docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(docs.columns)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document: (doc_id, ids)."""
    ship_package(spark)
    return encode_texts(docs, read_ranks(spark, vocabulary_path()))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_class),
    ("mixing to target shares", mix_to_target_shares),
    ("byte-level BPE", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the whole table of documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
