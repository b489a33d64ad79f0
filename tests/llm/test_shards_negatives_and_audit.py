"""Sharding, hard negatives and the audit of filters against plain Python, on small invented rows with odd ones among them."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardledger.llm import sharding
from cardledger.llm.filter_audit import audit_filter_orders, count_failures, quality_filters
from cardledger.llm.hard_negatives import LengthBuckets, mine_hard_negatives
from cardledger.llm.sharding import rendezvous_shard, shard_rows, write_shards
from cardledger.session import fresh_folder, ship_package


@pytest.fixture(scope="module", autouse=True)
def workers(spark):
    ship_package(spark)


def test_slots_have_no_gaps_and_files_keep_their_order(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_PART", 20)
    rows = [(i, f"text {i}", -1, "x") for i in range(600)] + [(None, None, 0, None)] * 3 + [(7, "again", 0, "")] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, SLOT int, part string")
    folder = fresh_folder(spark, "shard-test")
    write_shards(shard_rows(table, ["doc_id"], {0: 1.0, 1: 1.0, 5: 2.0}), folder)
    found = spark.read.parquet(folder).select("*", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"))
    found = found.collect()
    assert Counter((r.doc_id, r.text, r.part) for r in found) == Counter((i, t, p) for i, t, _, p in rows)
    for shard in (0, 1, 5):
        inside = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in inside) == list(range(len(inside)))
        for file in {r.file for r in inside}:
            slots = [r.slot for r in sorted(inside, key=lambda r: r.at) if r.file == file]
            assert slots == sorted(slots)
    assert 0.4 < sum(r.shard == 5 for r in found) / len(found) < 0.6
    assert len({r.shard for r in found if r.doc_id == 7}) == len({r.shard for r in found if r.doc_id is None}) == 1
    assert shard_rows(table.limit(0), ["doc_id"], {0: 1.0}).count() == 0


def test_a_changed_set_of_shards_moves_only_what_it_must(spark):
    three = {0: 1.0, 1: 1.0, 2: 1.0}
    shard = [rendezvous_shard(["id"], w) for w in (three, three | {3: 1.0}, {0: 1.0, 2: 1.0})]
    moves = spark.range(8_000).select(*[s.alias(n) for s, n in zip(shard, ("now", "grown", "shrunk"))]).collect()
    assert all(r.grown in (r.now, 3) and (r.shrunk == r.now or r.now == 1) for r in moves)
    assert 1_800 < sum(r.grown == 3 for r in moves) < 2_200
    with pytest.raises(ValueError):
        rendezvous_shard(["id"], {0: 0.0})


def expected_negatives(rows, is_anchor, k_positive, k_negative):
    found = []
    for i, label, anchor in rows:
        scored = sorted((-int(v @ anchor), j, other) for j, other, v in rows if len(v) == len(anchor)) if is_anchor(i) else []
        for positive, j, _ in [s for s in scored if s[2] == label and s[1] != i][:k_positive]:
            near = [s for s in scored if s[2] != label and -80 * positive <= -100 * s[0] <= -100 * positive]
            found += [(i, j, rank + 1, s[1], -positive, -s[0]) for rank, s in enumerate(near[:k_negative])]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    source = np.random.default_rng(12)
    vectors = [[float(x) for x in source.normal(size=6).astype(np.float32) * (1 + i % 3)] for i in range(400)]
    vectors += [vectors[10]] * 4 + [[0.0] * 6, [1.0, 2.0], [2.0, 2.0], [1.0, 2.0]]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v, i % 4, "x") for i, v in enumerate(vectors + odd)] + [(900, vectors[0], None, "x"), (901, vectors[0], None, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, pairs string")
    usable = [(i, i % 4, np.floor(256 * np.array(v, float))) for i, v in enumerate(vectors)]
    for blocks in (10_000, 50):
        monkeypatch.setattr("cardledger.llm.hard_negatives.BLOCK_ROWS", blocks)
        monkeypatch.setattr("cardledger.llm.hard_negatives.BLOCK_ANCHORS", blocks)
        found = mine_hard_negatives(table, table.where("vec_id % 10 = 0"), positives=3, negatives=4)
        assert sorted(map(tuple, found.collect())) == expected_negatives(usable, lambda i: i % 10 == 0, 3, 4)
    assert mine_hard_negatives(table, table.limit(0)).count() == mine_hard_negatives(table.limit(0), table).count() == 0


def test_coordinate_ranges_prune_but_lose_nothing():
    source = np.random.default_rng(4)
    centres = np.repeat(np.eye(16) * 5, 80, axis=0)
    vectors = centres + source.normal(size=centres.shape) * 0.2
    anchor = vectors[3]
    search = LengthBuckets(vectors).candidates(anchor)
    rows, seen, least = next(search), [], 22.0
    try:
        while True:
            seen.append(rows)
            rows = search.send(least)
    except StopIteration:
        pass
    later = np.concatenate(seen[1:])
    reach = set(np.flatnonzero(vectors @ anchor >= least)) - set(seen[0])
    assert reach <= set(later.tolist()) and len(later) < (len(vectors) - len(seen[0])) / 4


def test_filter_audit_equals_a_count_of_every_order(spark):
    source = random.Random(13)
    words = ["one", "Two", "three#", "four", "FIVE", "six"]
    texts = [" ".join(source.choice(words[: source.randint(1, 6)]) for _ in range(source.choice([0, 3, 250]))) for _ in range(60)]
    texts += [" ".join(f"w{i}" for i in range(220)), None, "", " a\tb\n"] + texts[:30]
    rows = [(i, source.choice(["en", "de", None]), t, 1) for i, t in enumerate(texts)]
    folder = fresh_folder(spark, "audit-test")
    for some in (rows[60:], rows[40:60], rows[20:40], rows[:20]):  # smaller ids come later and take earlier counts back
        spark.createDataFrame(some, "doc_id long, lang string, text string, traits int").coalesce(1).write.mode("append").parquet(folder)
    labels = spark.createDataFrame([(i, i % 2, i % 3) for i in range(0, 200, 3)] + [(1, None, None)], "doc_id long, quality int, toxic int")
    outcomes = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    counted = count_failures(spark, folder, quality_filters(F.coalesce("text", F.lit(""))), labels, outcomes)
    known = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in labels.collect()}
    documents = []
    for i, lang, text, _ in rows:
        text = text or ""
        parts = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [
            len(parts) < 200,
            100 * len(set(parts)) < 50 * len(parts),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search("[#$%&*|]", text)),
            any((t or "") == text for t in texts[:i]),
        ]
        documents.append((lang or "", {name for name, failed in zip("ABCDE", fails) if failed}, *known.get(i, (False, False))))
    expected, removed_by = {}, Counter()
    for part in {d[0] for d in documents}:
        for order in map("".join, permutations("ABCDE")):
            for step, own in enumerate(order):
                left = [d for d in documents if d[0] == part and not d[1] & set(order[:step])]
                gone = [d for d in left if own in d[1]]
                failing = [d for d in documents if d[0] == part and own in d[1]]
                alone = sum(d[1] == {own} for d in failing)
                lost = [sum(d[i] for d in gone) for i in (2, 3)]
                expected[part, order, step + 1] = (len(left) - len(gone), len(gone), len(failing) - len(gone), alone, *lost)
                removed_by[part, own] += len(gone)
    found = audit_filter_orders(counted, "ABCDE", list(outcomes)).collect()
    assert {tuple(r[:3]): tuple(r[3:9]) for r in found} == expected and len(found) == len(expected)
    assert all(r.shapley == removed_by[r.part, r.filter_order[r.step - 1]] for r in found)


def test_filter_audit_of_an_empty_table(spark):
    folder = fresh_folder(spark, "audit-test")
    spark.createDataFrame([], "doc_id long, lang string, text string").write.parquet(folder)
    counted = count_failures(spark, folder, quality_filters(F.col("text")), spark.createDataFrame([], "doc_id long"), {})
    assert audit_filter_orders(counted, "ABCDE", []).count() == 0
