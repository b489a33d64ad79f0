"""Data-quality checks: each returns the violating rows, so a job can refuse to write or report them.

Parquet tables keep no NOT NULL, UNIQUE or FOREIGN KEY constraints, so these checks are how
the warehouse enforces them. Each check is one scan (plus one aggregation for key checks).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.schemas import CARD_KEY


def null_violations(df: DataFrame, ref: Sequence[str], required: Sequence[str]) -> DataFrame:
    """One row per (row, required column) that is NULL: the ``ref`` columns and ``column_name``."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return df.select(*ref, F.explode(names).alias("column_name"))


def length_violations(df: DataFrame, table: str, row_ref: Column, limits: Mapping[str, int]) -> DataFrame:
    """One row per distinct (table, column, row reference) whose text exceeds its character limit."""
    over = F.array_compact(
        F.array(
            *[
                F.when(F.length(c) > limit, F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")))
                for c, limit in limits.items()
            ]
        )
    )
    return (
        df.select(row_ref.alias("row_ref"), F.explode(over).alias("_v"))
        .select(F.lit(table).alias("table_name"), "_v.column_name", "row_ref", F.col("_v.length").cast("int").alias("length"))
        .distinct()
    )


def repeated_keys(df: DataFrame, check: str, key: Sequence[str], key_text: Column, content: Sequence[str]) -> DataFrame:
    """Key values on two or more rows, with the number of distinct full rows (``content``) among them."""
    per_row = df.groupBy(*key, *content).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*key).agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("rows") > 1).select(
        F.lit(check).alias("check_name"), key_text.alias("key_value"), "rows", "distinct_rows"
    )


def duplicate_keys(cardholders: DataFrame, card_register: DataFrame) -> DataFrame:
    """Repeated user ids, card keys and card numbers in the exports (holds real card numbers)."""
    user_content = [c for c in cardholders.columns if c not in ("source_file", "line_no")]
    users = repeated_keys(
        cardholders.where(F.col("user_id").isNotNull()),
        "user_id",
        ["user_id"],
        F.col("user_id").cast("string"),
        [c for c in user_content if c != "user_id"],
    )
    card_content = [c for c in card_register.columns if c not in CARD_KEY]
    cards = repeated_keys(
        card_register,
        "card_key",
        CARD_KEY,
        F.concat_ws("/", F.col("user_id").cast("string"), F.col("card_index").cast("string")),
        card_content,
    )
    numbers = repeated_keys(
        card_register.where(F.col("card_number").isNotNull()),
        "card_number",
        ["card_number"],
        F.col("card_number"),
        [c for c in card_register.columns if c != "card_number"],
    )
    return users.unionByName(cards).unionByName(numbers)


def orphan_references(cardholders: DataFrame, card_register: DataFrame, staged: DataFrame) -> DataFrame:
    """References to users or cards that the parent export lacks, counted per reference."""
    users = cardholders.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    cards = card_register.select(*CARD_KEY).where(F.col("user_id").isNotNull() & F.col("card_index").isNotNull()).distinct()
    card_user = card_register.join(users, "user_id", "left_anti").groupBy(*CARD_KEY).agg(F.count(F.lit(1)).alias("rows"))
    txn_card = (
        staged.where(F.col("user_id").isNotNull() & F.col("card_index").isNotNull())
        .join(cards, CARD_KEY, "left_anti")
        .groupBy(*CARD_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    txn_user = (
        staged.where(F.col("user_id").isNotNull())
        .join(users, "user_id", "left_anti")
        .groupBy(*CARD_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        card_user.select(F.lit("card_user").alias("check_name"), *CARD_KEY, "rows")
        .unionByName(txn_card.select(F.lit("txn_card").alias("check_name"), *CARD_KEY, "rows"))
        .unionByName(txn_user.select(F.lit("txn_user").alias("check_name"), *CARD_KEY, "rows"))
    )
