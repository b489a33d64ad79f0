"""The operators over whole tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.byte_bpe import encode_texts, read_ranks
from cardledger.llm.cover_tree_search import largest_integer_products
from cardledger.llm.filter_audit import audit_filter_orders, count_failures, quality_filters
from cardledger.llm.int8_neighbours import nearest_by_cosine
from cardledger.llm.language_id import identify_language, language_profiles
from cardledger.llm.line_dedup import drop_shared_lines
from cardledger.llm.mixing import domain_labels, mix_documents
from cardledger.llm.near_dedup import near_duplicate_classes
from cardledger.llm.personal_data import KINDS, find_personal_data
from cardledger.llm.sharding import rendezvous_shard, shard_rows, write_shards
from cardledger.llm.suffix_levels import remove_repeated_strings
from cardledger.session import fresh_folder, ship_package

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TARGET_SHARES = {"good": 0.86, "poor": 0.14, "toxic": 0.0}
SHARDS = dict.fromkeys(range(16), 1.0)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One of the tables, with this package sent to the Python workers."""
    ship_package(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.abspath(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id: one in three."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest other vectors by cosine, for every 50th embedding."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_by_cosine(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))


def top_integer_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 other vectors of largest integer inner product, for every 20th embedding in steps of 1/64."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return largest_integer_products(vectors.where("vec_id % 20 = 0"), vectors, k=20, scale=64)


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identifiers in every document: counts and a digest of the plainly written ones, and all spans.

    ``n_<kind>`` counts plain spans; ``spans`` also lists disguised ones, and ``n_all`` counts every span.
    """
    found = find_personal_data(read_table(spark, sf_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["plain"])
    digest = F.sha2(listed(plain), 256).alias("base_sha256")
    n_all = F.size("spans").cast("long").alias("n_all")
    return found.select("doc_id", *map(count, KINDS), digest, listed(F.col("spans")).alias("spans"), n_all)


def shared_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones hold: line counts and a digest of what stays."""
    kept = drop_shared_lines(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to take each document for the target shares of good, poor and toxic text."""
    labelled = domain_labels(read_table(spark, sf_dir, "labels"))
    return mix_documents(read_table(spark, sf_dir, "documents"), labelled, TARGET_SHARES)


def repeated_string_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without 100-byte strings that occur earlier: byte counts and a digest of what stays."""
    kept = remove_repeated_strings(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_id_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as token ids and decoded again: the number of ids and a digest of either."""
    ranks = read_ranks(spark, vocabulary_path())
    encoded = encode_texts(read_table(spark, sf_dir, "documents"), ranks, decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    profiles = language_profiles(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, profiles).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written to 16 equal shards and read back: where each is, and where a 17th shard would put it."""
    folder = fresh_folder(spark, "shards")
    write_shards(shard_rows(read_table(spark, sf_dir, "documents"), ["doc_id"], SHARDS), folder)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return spark.read.parquet(folder).select(
        "doc_id",
        (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard(["doc_id"], SHARDS | {len(SHARDS): 1.0}).alias("grown_shard"),
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove from each language's documents, at every step of every order."""
    filters = quality_filters(F.coalesce("text", F.lit("")))
    outcomes = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    path = f"{sf_dir.rstrip('/')}/documents.parquet"
    counted = count_failures(spark, path, filters, read_table(spark, sf_dir, "labels"), outcomes)
    return audit_filter_orders(counted, "".join(filters) + "E", list(outcomes))
