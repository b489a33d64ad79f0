"""CSV sinks: repaired export files and the fraud report file.

Spark writes a CSV folder with one part file per task, each starting with the header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.schemas import EXPORT_FIELDS
from cardledger.session import materialize

# Header of the report file: an unnamed index column, then the report's column names.
REPORT_HEADER = ",FRAUD_DT,Client_ID,FRAUD_TYPE,REPORT_DT"
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


KEEP_BLANKS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_repaired_csv(repaired: DataFrame, path: str) -> None:
    """Write repaired rows as CSV, one folder per source file, header first and ``id`` first.

    NULL (a field the line lacked) is written as nothing, the empty string as ``""``. Rows are
    range-partitioned by (file, id), so a very large file is written by many tasks, each a
    contiguous run of its lines (every part file starts with the header).
    """
    (
        repaired.select("source_file", "id", *EXPORT_FIELDS)
        .repartitionByRange("source_file", "id")
        .sortWithinPartitions("source_file", "id")
        .write.mode("overwrite")
        .partitionBy("source_file")
        .options(header=True, **KEEP_BLANKS)
        .csv(path)
    )


def read_repaired_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read repaired CSV back as text (``id`` as bigint), one source file per folder."""
    schema = T.StructType(
        [T.StructField("id", T.LongType())] + [T.StructField(c, T.StringType()) for c in EXPORT_FIELDS]
    ).add("source_file", T.StringType())
    return spark.read.schema(schema).options(header=True, **KEEP_BLANKS).csv(path)


# A quoted value with the comma before it; a quote within it is written twice.
QUOTED_VALUE = r'(^|,)"(?:[^"]|"")*"'


def read_transaction_csv(spark: SparkSession, path: str) -> DataFrame:
    """Transaction CSV files of any maker, read by position: an id, then the export fields as text.

    Header names do not matter. Missing fields at the end of a line are NULL. ``overlong`` marks lines with more
    values than fields, even if the extra ones are empty. ``path`` holds one folder ``source_file=NAME`` per file.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in ["id", *EXPORT_FIELDS, "_line", "source_file"]])
    options = {"header": True, "quote": '"', "escape": '"', "columnNameOfCorruptRecord": "_line", "columnPruning": False}
    rows = spark.read.schema(text).options(**options, **KEEP_BLANKS).csv(path)
    # Spark keeps the whole line where its number of values is not that of the fields.
    values = F.regexp_count(F.regexp_replace("_line", QUOTED_VALUE, "$1"), F.lit(",")) + 1
    return rows.select(
        "source_file",
        F.col("id").try_cast("bigint").alias("id"),
        *EXPORT_FIELDS,
        F.coalesce(values > 1 + len(EXPORT_FIELDS), F.lit(False)).alias("overlong"),
    )


def number_in_order(df: DataFrame, order: list[str], name: str = "index", by: list[str] = ()) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` (restarting for each value of ``by``) without
    moving them all into one task.

    A range-partitioned sort spreads the rows; each row's number is its position within its
    partition plus the sizes of the same group in all earlier partitions, summed by a window over
    one count per group and partition. The sorted rows are written once first, so that
    both passes, and any retried task, see the same partitions.
    """
    keys = [*by, *order]
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_part", F.spark_partition_id())
    sorted_df = materialize(sorted_df, "numbered")
    sizes = sorted_df.groupBy(*by, "_part").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    w = Window.partitionBy(*by, "_part").orderBy(*order)
    return (
        sorted_df.join(offsets, [*by, "_part"])
        .withColumn(name, F.col("_offset") + F.row_number().over(w) - 1)
        .drop("_part", "_offset")
    )


def report_lines(report: DataFrame, by: list[str] = ()) -> DataFrame:
    """The report as numbered CSV lines, sorted by (fraud_dt, client_id, fraud_type) within ``by``."""
    numbered = number_in_order(report, ["fraud_dt", "client_id", "fraud_type"], by=by)
    line = F.concat_ws(
        ",",
        F.col("index").cast("string"),
        F.date_format("fraud_dt", REPORT_TIME_FORMAT),
        F.col("client_id").cast("string"),
        F.col("fraud_type"),
        F.date_format("report_dt", REPORT_TIME_FORMAT),
    )
    return numbered.select(*by, "index", line.alias(REPORT_HEADER))


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the report CSV folder: header ``,FRAUD_DT,Client_ID,FRAUD_TYPE,REPORT_DT``, then one
    numbered line per finding in report order. An empty report writes the header alone."""
    lines = report_lines(report)
    (
        lines.repartitionByRange("index")
        .sortWithinPartitions("index")
        .select(REPORT_HEADER)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", "\u0000")
        .option("sep", "\u0001")
        .csv(path)
    )


def write_report_csvs(reports: DataFrame, wanted: DataFrame, by: str, path: str) -> None:
    """Write one report CSV folder per value of ``by`` in ``wanted`` (``path/<by>=<value>``).

    One write makes all reports with findings, and one more the header-only files of all others.
    """
    lines = report_lines(reports, [by])
    (
        lines.repartitionByRange(by, "index")
        .sortWithinPartitions(by, "index")
        .select(by, REPORT_HEADER)
        .write.mode("overwrite")
        .partitionBy(by)
        .option("header", True)
        .option("quote", "\u0000")
        .option("sep", "\u0001")
        .csv(path)
    )
    (
        wanted.select(by)
        .distinct()
        .join(reports.select(by).distinct(), by, "left_anti")
        .select(by, F.lit(REPORT_HEADER).alias(REPORT_HEADER))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .option("quote", "\u0000")
        .option("sep", "\u0001")
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back: index and Client_ID as bigint, the rest as written."""
    schema = "index string, FRAUD_DT string, Client_ID string, FRAUD_TYPE string, REPORT_DT string"
    raw = spark.read.schema(schema).option("header", True).csv(path)
    return raw.select(
        F.col("index").cast("bigint").alias("index"),
        "FRAUD_DT",
        F.col("Client_ID").cast("bigint").alias("Client_ID"),
        "FRAUD_TYPE",
        "REPORT_DT",
    )
