"""Readers for the warehouse's input feeds, stored as one Parquet dataset per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = [
    "cardholders",
    "card_register",
    "cardholder_changes",
    "card_changes",
    "txn_export_lines",
    "staged_txns",
    "disputes",
    "txn_deletions",
    "report_requests",
]


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``tables_dir``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Feeds:
    """The input feeds under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            return read_feed(self.spark, self.tables_dir, name)
        raise AttributeError(name)
