"""Revision logs: how streaming results that late data can change are stored and read.

A stateful operator emits, for every group it touches in a micro-batch, the group's complete
current result stamped with a growing ``version`` (a group whose result became empty emits a
marker row). The sink appends these rows; the current result is each group's latest version.
Appending is idempotent per micro-batch because each epoch writes its own folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def revision_sink(path: str):
    """A ``foreachBatch`` function writing each micro-batch's revisions to ``path/epoch=N``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def latest_revisions(spark: SparkSession, path: str, schema: T.StructType, group: Sequence[str]) -> DataFrame:
    """The rows of each group's latest version (marker rows included)."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    revisions = spark.read.schema(full).parquet(path)
    w = Window.partitionBy(*group)
    return (
        revisions.withColumn("_latest", F.max("version").over(w))
        .where(F.col("version") == F.col("_latest"))
        .drop("_latest", "epoch")
    )
