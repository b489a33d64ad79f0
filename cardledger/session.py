"""Session settings and the shared work folder.

Jobs that must cut lineage or publish intermediate tables write under the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach. Only on a local master (a laptop or a
test) may that setting be absent; then a private temporary folder is taken and set as the checkpoint dir.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings this library relies on; applied by ``build_session`` and ``tune``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cardledger", driver_memory: str = "8g"
) -> SparkSession:
    """A session for local runs and tests; clusters configure their own and call ``tune``."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def tune(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs assume (AQE, skew splitting, dynamic overwrite)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables: ``spark.checkpoint.dir`` when set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardledger-"))
        root = spark.sparkContext.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared work folder (created by the first write)."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into the shared work folder and read it back.

    Cuts lineage like a reliable checkpoint, but computes the plan a single time; later
    readers (and retried tasks after a lost executor) read the written files. The shuffle files behind
    the table are removed as soon as it is written, because nothing reads them again.
    """
    spark = df.sparkSession
    path, before = fresh_folder(spark, label), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


# A task keeps this many folders open at once; should its rows belong to more, it sorts the rest by folder.
OPEN_FOLDERS = 64
CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def write_in_place(df: DataFrame, by: list[str], path: str) -> None:
    """Write ``df`` into a folder per value of ``by``, replacing only these, with neither a shuffle nor a sort."""
    spark = df.sparkSession
    before = spark.conf.get(CONCURRENT_WRITERS)
    spark.conf.set(CONCURRENT_WRITERS, str(OPEN_FOLDERS))
    try:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
    finally:
        spark.conf.set(CONCURRENT_WRITERS, before)


_SHIPPED = "cardledger.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers (as ``--py-files`` would).

    Jobs whose pandas functions live in this package call it before running them. The package
    is zipped once per session and handed to Spark, which distributes it to every executor.
    """
    if spark.conf.get(_SHIPPED, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = work_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    folder = local if "://" not in local and os.path.isdir(local) else tempfile.mkdtemp(prefix="cardledger-code-")
    target = os.path.join(folder, f"cardledger-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED, "true")
