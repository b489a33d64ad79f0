"""Vector searches against brute force, and ARC files through WARC and back, on small invented rows."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardledger.llm.cover_tree_search import largest_integer_products
from cardledger.llm.int8_neighbours import nearest_by_cosine
from cardledger.llm.web_archives import arc_records, mark_revisits, read_arc, read_warc, write_warc
from cardledger.operators.components import connected_components
from cardledger.session import fresh_folder, ship_package


@pytest.fixture(scope="module")
def vectors(spark):
    ship_package(spark)
    source = np.random.default_rng(3)
    rows = [[float(x) for x in source.normal(size=8).astype(np.float32)] for _ in range(300)]
    rows += [rows[0]] * 9 + [None, [0.0] * 8, [1.0, None, *[0.0] * 6], [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    return spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")


def expected(table, k, transform, score, usable):
    rows = {r.vec_id: transform(np.array(r.embedding, float)) for r in table.collect() if usable(r.embedding)}
    best = {}
    for q in (i for i in rows if i % 20 == 0):
        others = [(-score(rows[q], v), i) for i, v in rows.items() if i != q and len(v) == len(rows[q])]
        best[q] = [i for _, i in sorted(others)[:k]]
    return best


def finite(v):
    return v is not None and None not in v and bool(np.isfinite(v).all())


def found(result):
    rows = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        rows.setdefault(r.query_id, []).append(r.vec_id)
    return rows


def test_nearest_by_cosine_equals_brute_force(vectors):
    unit = expected(vectors, 5, lambda v: v / np.sqrt(v @ v), lambda a, b: round(float(a @ b), 12), lambda v: finite(v) and any(v))
    assert found(nearest_by_cosine(vectors.where("vec_id % 20 = 0"), vectors, k=5)) == unit
    assert nearest_by_cosine(vectors.limit(0), vectors, k=5).count() == 0


def test_largest_products_equal_brute_force(vectors):
    whole = expected(vectors, 20, lambda v: np.floor(64 * v), lambda a, b: int(a @ b), finite)
    assert found(largest_integer_products(vectors.where("vec_id % 20 = 0"), vectors, k=20, scale=64)) == whole


def arc(version, records):
    fields = {1: "URL IP-address Archive-date Content-type Archive-length"}
    fields[2] = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    body = f"{version} 0 test\n{fields[version]}\n"
    more = "" if version == 1 else " 200 - - 0 x.arc"
    parts = [f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain {len(body)}\n{body}".encode()]
    for url, content in records:
        parts.append(f"\n{url} 192.0.2.7 20010203040506 text/html{more} {len(content)}\n".encode() + content)
    return b"".join(parts)


@pytest.mark.parametrize("version", [1, 2])
def test_arc_records_follow_declared_lengths(version):
    records = [("http://a.example/x y", b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n<p>\n\nhttp://fake 1 2 3 4\n"), ("http://b.example", b"plain")]
    parsed = list(arc_records(arc(version, records)))
    assert [(r["url"], r["payload"]) for r in parsed] == [(records[0][0], b"<p>\n\nhttp://fake 1 2 3 4\n"), ("http://b.example", b"plain")]
    assert [r["problem"] for r in arc_records(arc(version, records)[:-2])] == [None, "truncated"]
    assert [r["problem"] for r in arc_records(b"no archive")] == ["header"] and list(arc_records(b"")) == []


def test_warc_round_trip_stores_repeated_payloads_once(spark):
    ship_package(spark)
    source = random.Random(2)
    large, small = bytes(source.randrange(256) for _ in range(1_500)), b"WARC/1.1\r\n\r\n\r\n"
    payloads = [large, small, large, b"", small, large + b"."]
    http = b"HTTP/1.1 200 OK\r\n\r\n"
    content = arc(1, [(f"http://example/{i}", http + p) for i, p in enumerate(payloads)])
    captures = read_arc(spark.createDataFrame([(content,), (None,), (b"",)], "content binary"))
    captures = captures.withColumn("place", F.regexp_extract("url", r"\d+$", 0).cast("long"))
    folder = fresh_folder(spark, "warc-test")
    write_warc(mark_revisits(captures, "place"), folder)
    rows = {int(r.url[-1]): r for r in read_warc(spark, folder).collect()}
    assert {i: r.record_type for i, r in rows.items()} == dict.fromkeys(range(6), "response") | {0: "revisit"}
    assert rows[0].refers_to_record == rows[2].record_id and rows[0].payload is None
    assert all(bytes(rows[i].payload) == payloads[i] for i in range(1, 6))
    assert all((r.payload_bytes, r.payload_digest) == (len(payloads[i]), hashlib.sha1(payloads[i]).hexdigest()) for i, r in rows.items())
    assert rows[1].archived_at == "2001-02-03T04:05:06Z"


def test_each_warc_record_can_be_read_alone(spark):
    source = random.Random(5)
    page = bytes(source.randrange(256) for _ in range(1_200))
    content = arc(2, [(f"http://example/{i}", b"HTTP/1.1 200 OK\r\n\r\n" + (page if i % 2 else b"%d" % i)) for i in range(12)])
    captures = read_arc(spark.createDataFrame([(content,)], "content binary"))
    folder = fresh_folder(spark, "warc-test")
    write_warc(mark_revisits(captures, "url").coalesce(1), folder, file_bytes=1_500)
    files = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{folder}/part-*").collect()]
    kinds = []
    for rest in files:
        while rest:
            stream = zlib.decompressobj(wbits=31)
            record, rest = stream.decompress(rest), stream.unused_data
            assert stream.eof and (record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") or not record and not rest)
            kinds += re.findall(rb"^WARC-Type: (\w+)", record, re.M)
            assert (b"WARC-Profile: " in record) == (b"WARC-Type: revisit" in record)
    assert len(files) > 1 and sorted(kinds) == [b"response"] * 7 + [b"revisit"] * 5


def test_long_chains_and_stars_are_one_component(spark):
    chain = [(i, i + 1) for i in range(500)]
    star = [(1_000, i) for i in range(1_001, 1_300)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (8, 7), (5_000, 5_000), (None, 3)], "a long, b long")
    components = {r.node: r.component for r in connected_components(edges).collect()}
    assert components == {i: 0 for i in range(501)} | {i: 1_000 for i in range(1_000, 1_300)}
