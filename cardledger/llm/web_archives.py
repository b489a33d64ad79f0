"""Legacy ARC web archives turned into WARC files, with repeated pages stored once."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 32 << 20
MIN_REVISIT_BYTES = 1_000
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
EMPTY_GZIP = gzip.compress(b"", mtime=0)

CAPTURES = """url string, ip string, archived_at string, content_type string, http_header binary, payload binary,
    payload_bytes long, payload_digest string, problem string"""
ENTRIES = """record_id string, record_type string, refers_to_record string, url string, archived_at string,
    http_header binary, payload_bytes long, payload_digest string, payload binary"""


def arc_records(archive: bytes) -> Iterator[dict]:
    """The captures of one ARC file, of any version.

    The file's first record names the fields of the header lines that follow, so header lines of version 1 (five
    fields) and version 2 (ten) are both read by name; a URL may contain blanks. A record is as long as its header
    line declares. A record cut short keeps what is there and has ``problem`` "truncated"; after a header line that
    cannot be read, the rest of the file is one record with ``problem`` "header".
    """
    first, _, rest = archive.partition(b"\n")
    if not first.strip():
        return
    try:
        length = int(first.rsplit(b" ", 1)[-1])
        fields = rest[:length].decode("utf-8", "replace").splitlines()[1].lower().split()
    except (ValueError, IndexError):
        yield {"payload": archive, "http_header": b"", "problem": "header"}
        return
    at = len(first) + 1 + length
    while at < len(archive):
        if archive[at] in b"\r\n":
            at += 1
            continue
        end = archive.find(b"\n", at)
        line = archive[at : end if end >= 0 else len(archive)].decode("utf-8", "replace").rstrip("\r")
        values = dict(zip(fields, line.rsplit(" ", len(fields) - 1)))
        declared = values.get("archive-length", "")
        if len(values) < len(fields) or not declared.isdecimal() or end < 0:
            yield {"payload": archive[at:], "http_header": b"", "problem": "header"}
            return
        content = archive[end + 1 : end + 1 + int(declared)]
        header, blank, payload = content.partition(b"\r\n\r\n")
        if not content.startswith(b"HTTP/") or not blank:
            header, payload = b"", content
        yield {
            "url": values["url"],
            "ip": values.get("ip-address"),
            "archived_at": values.get("archive-date"),
            "content_type": values.get("content-type"),
            "http_header": header,
            "payload": payload,
            "problem": "truncated" if len(content) < int(declared) else None,
        }
        at = end + 1 + int(declared)


def read_arc(archives: DataFrame) -> DataFrame:
    """One row for each capture in the ARC files of ``archives`` (column ``content``, binary).

    Columns: url, ip, ``archived_at`` (yyyyMMddHHmmss), content_type, http_header, payload (the body alone),
    payload_bytes, ``payload_digest`` (SHA-1, hex) and ``problem`` (null for a sound record). A null or empty file has none.
    """
    names = [f.strip().split()[0] for f in CAPTURES.split(",")]
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary(), "http_header": pa.binary()}
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = [
                    r | {"payload_bytes": len(r["payload"]), "payload_digest": hashlib.sha1(r["payload"]).hexdigest()}
                    for r in arc_records(content.as_py() or b"")
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("content").mapInArrow(read, CAPTURES)


def mark_revisits(captures: DataFrame, order: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Adds what a WARC record needs: ``record_id``, ``record_type`` and ``refers_to_record``.

    Of captures with equal payloads of at least ``min_bytes`` bytes, the one with the largest ``order`` (a unique
    column) is the response and the others revisit it. Smaller payloads are responses of their own. Ids are derived
    from the capture, so writing again after a failure gives the same ones.
    """
    name = F.md5(F.concat_ws("\n", F.col(order).cast("string"), "url", "archived_at", "payload_digest"))
    uuid = F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    named = captures.withColumn("record_id", uuid)
    large = named.where(F.col("payload_bytes") >= min_bytes)
    responses = large.groupBy("payload_digest").agg(F.max(F.struct(order, "record_id"))["record_id"].alias("response_id"))
    is_revisit = (F.col("payload_bytes") >= min_bytes) & (F.col("response_id") != F.col("record_id"))
    return (
        named.join(responses, "payload_digest", "left")
        .withColumn("record_type", F.when(is_revisit, "revisit").otherwise("response"))
        .withColumn("refers_to_record", F.when(is_revisit, F.col("response_id")))
        .drop("response_id")
    )


def write_warc(records: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Write ``records`` (from ``mark_revisits``) as WARC 1.1 files, each record a gzip stream of its own.

    Readers can therefore start at any record. A file ends once it holds ``file_bytes`` compressed bytes; only a longer
    record makes a longer file. The target URI, timestamp, type and digest of each WARC record come from the ARC
    capture. A revisit keeps the HTTP header but not the payload. Without records there is no file.
    """
    digits = F.rpad(F.regexp_replace(F.coalesce("archived_at", F.lit("")), "[^0-9]", ""), 14, "0")
    timestamp = F.regexp_replace(digits, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")
    is_response = F.col("record_type") == "response"
    stored = F.when(is_response, F.col("payload")).otherwise(F.lit(b""))
    has_http = F.length("http_header") > 0
    block = F.when(has_http, F.concat("http_header", F.lit(RECORD_END), stored)).otherwise(stored)

    def line(label: str, value: Column) -> Column:
        return F.when(value.isNull(), "").otherwise(F.concat(F.lit(f"{label}: "), value, F.lit("\r\n")))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", timestamp),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Profile", F.when(~is_response, REVISIT_PROFILE)),
        line("WARC-Refers-To", F.col("refers_to_record")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32("payload_digest"))),
        line("Payload-Length", F.col("payload_bytes").cast("string")),
        line("Content-Type", F.when(has_http, "application/http;msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams, size = [], 0
        for batch in batches:
            for record in batch.column("record"):
                packer = zlib.compressobj(wbits=31)
                streams.append(packer.compress(record.as_buffer()) + packer.flush())
                size += len(streams[-1])
                if size >= file_bytes:
                    yield pa.RecordBatch.from_pydict({"value": [b"".join(streams)]})
                    streams, size = [], 0
        if streams:
            yield pa.RecordBatch.from_pydict({"value": [b"".join(streams)]})

    files = records.select(F.concat(header.cast("binary"), block, F.lit(RECORD_END)).alias("record")).mapInArrow(pack, "value binary")
    # The text sink ends each value with a separator: an empty gzip stream, which readers pass over at the end of a file.
    options = {"maxRecordsPerFile": 1, "encoding": "ISO-8859-1", "lineSep": EMPTY_GZIP.decode("ISO-8859-1")}
    files.select(F.col("value").cast("string")).write.options(**options).text(folder)


def base32(hex_digest: str) -> Column:
    """A 40-digit hex column in the base-32 spelling that WARC digests use: 5 bits a character."""
    bits = F.concat(*[F.lpad(F.conv(F.substring(hex_digest, i, 10), 16, 2), 40, "0") for i in (1, 11, 21, 31)])
    letters = [F.conv(F.substring(bits, i, 5), 2, 32) for i in range(1, 161, 5)]
    return F.translate(F.concat(*letters), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def warc_records(archive: bytes) -> Iterator[dict]:
    """The records of one gzip-compressed WARC file, each as long as its header declares."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while (line := stream.readline().rstrip(b"\r\n")) :
                name, _, value = line.decode("utf-8", "replace").partition(": ")
                fields[name] = value
            block = stream.read(int(fields["Content-Length"]))
            header, payload = b"", block
            if fields.get("Content-Type", "").startswith("application/http"):
                header, _, payload = block.partition(b"\r\n\r\n")
            is_response = fields["WARC-Type"] == "response"
            yield {
                "record_id": fields["WARC-Record-ID"],
                "record_type": fields["WARC-Type"],
                "refers_to_record": fields.get("WARC-Refers-To"),
                "url": fields.get("WARC-Target-URI"),
                "archived_at": fields["WARC-Date"],
                "http_header": header,
                "payload_bytes": len(payload) if is_response else int(fields["Payload-Length"]),
                "payload_digest": hashlib.sha1(payload).hexdigest()
                if is_response
                else base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
                "payload": payload if is_response else None,
            }


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row for each record in the folder's WARC files, as ``ENTRIES`` lists; a revisit has no payload.

    Size and digest of a response are taken from the payload read, those of a revisit from its header.
    """
    names = [f.strip().split()[0] for f in ENTRIES.split(",")][: None if with_payload else -1]
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary(), "http_header": pa.binary()}
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for row in warc_records(content.as_py()):
                    rows.append({n: row[n] for n in names})
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(read, ENTRIES if with_payload else ENTRIES.rpartition(",")[0])


def resolve_revisits(records: DataFrame, name: str) -> DataFrame:
    """Adds ``refers_to``: the value that column ``name`` has in the response that a revisit refers to, null for responses."""
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col(name).alias("refers_to")
    )
    return records.join(responses, "refers_to_record", "left")
