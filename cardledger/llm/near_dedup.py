"""Near-duplicate documents: weighted sampling of word shingles finds candidates, weighted Jaccard similarity decides."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.texts import mix, utf8_blocks
from cardledger.operators.components import connected_components
from cardledger.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 10, 4
FREQUENCY_BUCKETS = 1 << 18
RARITY_WEIGHT = 0.5
STEPS_PER_DOUBLING = 16
DRAWS = 1 << 10
TILE_DOCUMENTS = 1_000

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
_POSITION_FACTORS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


def text_shingles(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts as (first row, number of rows, row in the block, shingle, its count in the text).

    A shingle is a hash of five words in a row, in lower case; a text of one to four words has one. Rows come in
    order, and each distinct shingle of a text once. A text without any word has none.
    """
    for first, data, offsets in utf8_blocks(pc.utf8_lower(pc.fill_null(column, ""))):
        n = len(offsets) - 1
        inside = _IN_WORD[data]
        edge = np.diff(inside, prepend=False)
        inner = offsets[1:-1][offsets[1:-1] < len(data)]
        edge[inner] |= inside[inner]
        starts = np.flatnonzero(edge & inside)
        if not len(starts):
            yield first, n, *(np.zeros(0, np.uint64),) * 3
            continue
        at = np.flatnonzero(inside)
        begins = np.searchsorted(at, starts)
        place = np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))
        words = mix(np.add.reduceat((data[at] + np.uint64(1)) * _POSITION_FACTORS[place & 255], begins))
        bounds = np.searchsorted(starts, offsets)
        sizes = np.diff(bounds)
        row, last = np.repeat(np.arange(n), sizes), np.repeat(bounds[1:], sizes)
        index = np.arange(len(words))
        shingles = np.zeros(len(words), np.uint64)
        padded = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))
        for i in range(SHINGLE_WORDS):
            following = np.where(index + i < last, padded[i : i + len(words)], np.uint64(0))
            shingles = shingles * np.uint64(0xD6E8FEB86659FD93) + following
        whole = (index + SHINGLE_WORDS <= last) | (index == last - np.repeat(sizes, sizes))
        keys = np.sort(row[whole].astype(np.uint64) << np.uint64(44) | mix(shingles[whole]) >> np.uint64(20))
        new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, counts = keys[new], np.diff(new, append=len(keys))
        yield first, n, (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), counts


def rarity(docs: DataFrame) -> np.ndarray:
    """A factor from 1 to 1.5 for each bucket of shingles: the fewer documents hold one, the larger.

    Document frequencies are counted over all documents in a fixed number of hashed buckets. An average bucket holds a
    fixed share of all documents at any corpus size, so only shingles more frequent than that stand out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n_docs = np.zeros(FREQUENCY_BUCKETS + 1, np.int64), 0
        for batch in batches:
            n_docs += len(batch)
            for _, _, _, shingles, _ in text_shingles(batch.column("text")):
                total += np.bincount((shingles % FREQUENCY_BUCKETS).astype(np.int64), minlength=FREQUENCY_BUCKETS + 1)
        total[-1] = n_docs
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequency = np.ones(FREQUENCY_BUCKETS + 1)
    table = counted.toArrow()
    frequency[table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    n_docs = frequency[-1]
    return 1 + RARITY_WEIGHT * np.clip(np.log(n_docs / np.minimum(frequency[:-1], n_docs)) / np.log(512), 0, 1)


def weight_levels(shingles: np.ndarray, counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """TF-IDF weights (count times rarity) on a logarithmic scale of 16 steps a doubling, from 0 to 255."""
    weights = counts * factors[(shingles % FREQUENCY_BUCKETS).astype(np.int64)]
    return np.minimum(np.rint(STEPS_PER_DOUBLING * np.log2(weights)), 255).astype(np.uint8)


@cache
def _sample_keys() -> list[np.ndarray]:
    """For each sample: the sort key that a weight level gets from each of ``DRAWS`` random draws.

    Improved consistent weighted sampling: draws r, c ~ Gamma(2, 1) and b ~ U(0, 1) give a weight S the step
    t = floor(ln S / r + b) and the key ln c - r (t - b) - r. The shingle with the smallest key is the sample, and two
    texts have the same one with a probability equal to their weighted Jaccard similarity.
    """
    random = np.random.default_rng(20)
    log_weights = np.arange(256)[:, None] * np.log(2) / STEPS_PER_DOUBLING
    keys = []
    for _ in range(BANDS * BAND_SAMPLES):
        r, c, b = random.gamma(2, 1, DRAWS), random.gamma(2, 1, DRAWS), random.random(DRAWS)
        step = np.floor(log_weights / r + b)
        key = np.log(c) - r * (step - b) - r
        keys.append(np.clip((key + 64) * 2**25, 0, 2**32 - 1).astype(np.uint32).ravel())
    return keys


def band_hashes(row: np.ndarray, shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """One row for each text that has shingles, with a hash of each band's samples."""
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    base, low = levels.astype(np.int64) * DRAWS, shingles & np.uint64(0xFFFFFFFF)
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for i, keys in enumerate(_sample_keys()):
        draw = (shingles * np.uint64(0x9E3779B97F4A7C15 + 2 * i * i) >> np.uint64(54)).astype(np.int64)
        sample = np.minimum.reduceat(keys[base + draw].astype(np.uint64) << np.uint64(32) | low, starts)
        band = i // BAND_SAMPLES
        bands[:, band] = mix(bands[:, band] * np.uint64(3) + sample + np.uint64(band + 1))
    return bands.view(np.int64)


def _sketches(docs: DataFrame, factors: np.ndarray) -> DataFrame:
    """(doc_id, copy_key, bands): bands is empty for texts without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, row, shingles, counts in text_shingles(batch.column("text")):
                present = np.bincount(row.astype(np.int64), minlength=n) > 0
                bands = np.zeros(0, np.int64)
                if len(row):
                    bands = band_hashes(row, shingles, weight_levels(shingles, counts, factors)).ravel()
                offsets = np.concatenate(([0], np.cumsum(present * BANDS))).astype(np.int32)
                some = batch.slice(first, n)
                columns = [some.column("doc_id"), some.column("copy_key"), pa.ListArray.from_arrays(offsets, bands)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy_key", "bands"])

    text = F.coalesce("text", F.lit(""))
    copy_key = F.concat(F.hex(F.xxhash64(text)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), text)))
    return docs.select(F.col("doc_id").cast("long"), "text", copy_key.alias("copy_key")).mapInArrow(
        sketch, "doc_id long, copy_key string, bands array<long>"
    )


def link_similar(ids: np.ndarray, shingles: list[np.ndarray], levels: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all of these texts whose similarity, directly or through others here, is high enough.

    Each text reached is compared with all texts not yet reached, so no more links than texts come out, yet
    no similar pair ends up apart.
    """
    sizes = np.array([len(s) for s in shingles])
    _, items = np.unique(np.concatenate(shingles), return_inverse=True)
    weights = np.exp2(np.concatenate(levels) / STEPS_PER_DOUBLING)
    ends = np.cumsum(sizes)
    totals = np.add.reduceat(weights, ends - sizes)
    own = np.zeros(items.max() + 1)
    texts, links, reached = np.arange(len(ids)), [], []
    left_items, left_weights, left_sizes = items, weights, sizes
    while len(texts):
        if reached:
            text = reached.pop()
        else:
            text, similar = texts[0], np.arange(len(texts)) == 0
        span = slice(ends[text] - sizes[text], ends[text])
        if len(texts) and text != texts[0]:
            own[items[span]] = weights[span]
            common = np.add.reduceat(np.minimum(own[left_items], left_weights), np.cumsum(left_sizes) - left_sizes)
            own[items[span]] = 0
            similar = common >= (MIN_SIMILARITY - 1e-9) * (totals[text] + totals[texts] - common)
            links += [(int(ids[text]), int(ids[t])) for t in texts[similar]]
        if similar.any():
            reached += texts[similar].tolist()
            stay = np.repeat(~similar, left_sizes)
            left_items, left_weights, left_sizes = left_items[stay], left_weights[stay], left_sizes[~similar]
            texts = texts[~similar]
    return links


def _links(docs: DataFrame, members: DataFrame, factors: np.ndarray) -> DataFrame:
    """Links between similar texts that share a group; ``members`` has (doc_id, groups)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, row, shingles, counts in text_shingles(batch.column("text")):
                levels = weight_levels(shingles, counts, factors)
                bounds = np.searchsorted(row, np.arange(n + 1))
                short = shingles.astype(np.uint32)
                some = batch.slice(first, n)
                columns = [
                    some.column("doc_id"),
                    some.column("groups"),
                    pa.array([short[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    pa.array([levels[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "groups", "shingles", "levels"])

    def link(table: pa.Table) -> pa.Table:
        shingles = [np.frombuffer(x.as_py(), np.uint32) for x in table.column("shingles")]
        levels = [np.frombuffer(x.as_py(), np.uint8) for x in table.column("levels")]
        found = link_similar(table.column("doc_id").to_numpy(), shingles, levels) if len(table) > 1 else []
        return pa.table({"a": [x[0] for x in found], "b": [x[1] for x in found]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    group = "array<struct<leader: long, tile: int, other: int>>"
    weighed = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(members.hint("merge"), "doc_id")
        .select("doc_id", "text", "groups")
        .mapInArrow(weigh, f"doc_id long, groups {group}, shingles binary, levels binary")
    )
    in_groups = weighed.select("doc_id", "shingles", "levels", F.explode("groups").alias("g"))
    return in_groups.select("doc_id", "shingles", "levels", "g.*").groupBy("leader", "tile", "other").applyInArrow(
        link, "a long, b long"
    )


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of near duplicates that each document belongs to: (doc_id, class_id).

    Two texts are linked if the weighted Jaccard similarity of their five-word shingles (TF-IDF weights) is at least
    0.8, and a class holds all documents linked directly or through others; class_id is its smallest doc_id. Null and
    empty texts are copies of each other. Texts without words are linked only if they are equal.

    Equal texts are gathered first, and one of each goes on. Texts that agree in one of ten bands of four weighted
    samples are candidates: 99.5 % of pairs at a similarity of 0.8 are, and more above. All bands led by
    the same smallest doc_id form one group, in which every pair is compared but only a spanning set of links comes out. A
    group of over 1,000 different texts is split into tiles, and each pair of tiles is a task of its own.
    """
    factors = rarity(docs)
    sketches = materialize(_sketches(docs, factors), "text-sketches")
    distinct = sketches.groupBy("copy_key").agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"))
    distinct = materialize(distinct, "distinct-texts")
    banded = distinct.select(F.col("first_id").alias("doc_id"), F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = materialize(banded.join(leaders, "band").select("leader", "doc_id").distinct(), "candidate-groups")
    tiles = members.groupBy("leader").agg(F.ceil(F.count("*") / TILE_DOCUMENTS).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")
    groups = (
        members.join(tiles, "leader")
        .select("leader", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("with"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("leader", F.least("own", "with").alias("tile"), F.greatest("own", "with").alias("other"))).alias("groups"))
    )
    components = connected_components(_links(docs, groups, factors))
    classes = distinct.join(components, distinct["first_id"] == components["node"], "left").select(
        "copy_key", F.coalesce("component", "first_id").alias("class_id")
    )
    return sketches.join(classes, "copy_key").select("doc_id", "class_id")
