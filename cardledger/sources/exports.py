"""Readers for the source systems' CSV exports, as they arrive on disk.

Exports have one header line and are bound by position: the header's names are ignored.
Every field is read as text and typed afterwards, so a bad value becomes a reject, never a
failed job.

Raw transaction exports cannot be read as CSV: error messages contain unquoted commas. They are
read as text lines and numbered per file in file order. Each file split is numbered on its own
(by read order within the split); the splits' sizes are then added up per file and become
offsets. Nothing is numbered in a single task, however large a file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER_FIELDS = [
    "person",
    "current_age",
    "retirement_age",
    "birth_year",
    "birth_month",
    "gender",
    "address",
    "apartment",
    "city",
    "state",
    "zipcode",
    "latitude",
    "longitude",
    "per_capita_income_zipcode",
    "yearly_income_person",
    "total_debt",
    "fico_score",
    "num_credit_cards",
]
CARD_FIELDS = [
    "user_id",
    "card_index",
    "card_brand",
    "card_type",
    "card_number",
    "expires",
    "cvv",
    "has_chip",
    "cards_issued",
    "credit_limit",
    "acct_open_date",
    "year_pin_last_changed",
]
USER_INTS = ["current_age", "retirement_age", "fico_score", "num_credit_cards"]
USER_DOUBLES = ["latitude", "longitude"]
CARD_INTS = ["card_index", "cvv", "cards_issued"]


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of raw export files: ``source_file`` (file name), ``line_no`` (0 = header), ``line``."""
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_read"),
    )
    numbered = raw.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_read")) - 1
    )
    sizes = numbered.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_path",
        "_block",
        (F.sum("_n").over(Window.partitionBy("_path").orderBy("_block")) - F.col("_n")).alias("_offset"),
    )
    return numbered.join(offsets, ["_path", "_block"]).select(
        F.element_at(F.split("_path", "/"), -1).alias("source_file"),
        (F.col("_offset") + F.col("_pos")).alias("line_no"),
        "line",
    )


def _positional_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _number_text(c: str, kind: str):
    # Whole numbers may be written with a zero fraction ("10001.0"); other text gives NULL.
    if kind == "double":
        return F.col(c).try_cast("double")
    whole = F.regexp_extract(F.col(c), r"^\s*([+-]?[0-9]+)(\.0*)?\s*\z", 1)
    return F.when(F.col(c).rlike(r"^\s*[+-]?[0-9]+(\.0*)?\s*\z"), whole.try_cast(kind))


def read_users_csv(spark: SparkSession, path: str) -> DataFrame:
    """A users export: the 18 positional fields, with ``source_file`` and 1-based ``line_no``.

    Rows carry no user id; the cardholder load numbers them. Dates and missing values stay text
    for the load to parse.
    """
    rows = _positional_csv(spark, path, USER_FIELDS).select(
        "*",
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_read"),
    )
    numbered = rows.withColumn("_pos", F.row_number().over(Window.partitionBy("source_file", "_block").orderBy("_read")))
    sizes = numbered.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "source_file",
        "_block",
        (F.sum("_n").over(Window.partitionBy("source_file").orderBy("_block")) - F.col("_n")).alias("_offset"),
    )
    typed = numbered.join(offsets, ["source_file", "_block"]).select(
        F.lit(None).cast("bigint").alias("user_id"),
        *[
            _number_text(c, "int").alias(c) if c in USER_INTS else _number_text(c, "double").alias(c) if c in USER_DOUBLES else F.col(c)
            for c in USER_FIELDS
        ],
        "source_file",
        (F.col("_offset") + F.col("_pos")).alias("line_no"),
    )
    return typed


def read_cards_csv(spark: SparkSession, path: str) -> DataFrame:
    """A cards export: the 12 positional fields, numbers typed, everything else text."""
    rows = _positional_csv(spark, path, CARD_FIELDS)
    return rows.select(
        *[
            _number_text(c, "bigint").alias(c) if c == "user_id" else _number_text(c, "int").alias(c) if c in CARD_INTS else F.col(c)
            for c in CARD_FIELDS
        ]
    )
