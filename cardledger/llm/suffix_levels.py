"""Removal of long byte strings that occur earlier, with a family of suffix arrays that grows by batches.

The arrays are sparse: they hold one suffix for each run of neighbouring strings, the one that starts at the
run's anchor. They are sorted by hashes of the suffixes' beginnings, which, like sorting by their letters, puts equal
beginnings next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.texts import mix, utf8_blocks
from cardledger.session import materialize

LENGTH = 100
GRAM = 32
BATCHES = 4
STRING_SHARES = 4
SUFFIX = "gram long, run long, doc_id long, start int, width int"
SUFFIX_SCHEMA = pa.schema(
    [("gram", pa.int64()), ("run", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("width", pa.int32())]
)
_BYTE_VALUES = np.random.default_rng(8).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, as far as there are so many."""
    hashes, factor, size = _BYTE_VALUES[data], 0x9E3779B97F4A7C15, 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % 2**64, 2 * size
    return mix(hashes)


def string_hashes(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the ``LENGTH`` bytes from each of ``starts`` on, put together from the grams that cover them."""
    covering = [*range(0, LENGTH - GRAM, GRAM), LENGTH - GRAM]
    return mix(sum(mix(grams[starts + at] * factor) * factor for at, factor in zip(covering, _FACTORS)))


def anchor_runs(grams: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings of ``LENGTH`` bytes with one anchor: (first start, last start, anchor).

    A string's anchor is where, within it, the hash of the next ``GRAM`` bytes is smallest, so equal strings have it in
    the same place. Strings do not cross the ``offsets`` between texts.
    """
    width = LENGTH - GRAM + 1
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    least, size = grams & ~low | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(least) - width + size], least[width - size :])
    anchor = (least & low).astype(np.int64)
    for end in offsets[1:-1]:
        anchor[max(0, end - LENGTH + 1) : end] = -1
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    last = np.append(first[1:], len(anchor)) - 1
    some = anchor[first] >= 0
    return first[some], last[some], anchor[first[some]]


def _suffixes(
    key: np.ndarray, run: np.ndarray, row: np.ndarray, doc_ids: np.ndarray, start: np.ndarray, width: np.ndarray
) -> pa.RecordBatch:
    """Rows of a suffix array. Of equal ones here, all but the first are known copies: they get no ``run``.

    Known copies take their place in a shuffle by a key of their own, so a string that fills a third of all texts
    does not crowd one task.
    """
    order = np.lexsort((start, doc_ids[row], run, key))
    same = np.zeros(len(order), bool)
    same[1:] = (key[order][1:] == key[order][:-1]) & (run[order][1:] == run[order][:-1])
    copy = np.zeros(len(order), bool)
    copy[order] = same
    key = np.where(copy, mix(doc_ids[row].astype(np.uint64)), key).view(np.int64)
    columns = [
        pa.array(key),
        pa.array(run.view(np.int64), mask=copy),
        pa.array(doc_ids[row]),
        pa.array(start.astype(np.int32)),
        pa.array(width.astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays(columns, schema=SUFFIX_SCHEMA)


def suffix_array(docs: DataFrame) -> DataFrame:
    """The suffixes at the anchors of every whole text: hash at the anchor, hash of its run, and where the run is."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for row, data, offsets in utf8_blocks(batch.column("text")):
                if len(data) < LENGTH:
                    continue
                grams = gram_hashes(data)
                first, last, anchor = anchor_runs(grams, offsets)
                run = mix(string_hashes(grams, first) + string_hashes(grams, last) * _FACTORS[1] + (last - first).astype(np.uint64))
                text = np.searchsorted(offsets, first, side="right") - 1
                yield _suffixes(grams[anchor], run, text, doc_ids[row:], first - offsets[text], last - first)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, SUFFIX)


def merge_scan(suffixes: DataFrame, keep_single: bool) -> DataFrame:
    """Sort suffixes together and mark each: ``copy`` of an earlier run, or ``shared`` with a run that differs around it.

    Runs that are neither are left out unless ``keep_single``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        gram, run, shared_before = None, None, False
        for batch in batches:
            known = batch.filter(batch.column("run").is_null())
            yield marked(known, np.ones(len(known), bool), np.zeros(len(known), bool))
            batch = batch.filter(batch.column("run").is_valid())
            if not len(batch):
                continue
            grams, runs = batch.column("gram").to_numpy(), batch.column("run").to_numpy()
            new_gram = np.append(grams[0] != gram, grams[1:] != grams[:-1])
            copy = ~new_gram & np.append(runs[0] == run, runs[1:] == runs[:-1])
            group = np.cumsum(new_gram)
            heads = np.bincount(group[~copy], minlength=group[-1] + 1)
            carried = not new_gram[0]
            shared = heads > 1
            if carried:
                shared[0] = shared_before or heads[0] > 0
            if held is not None:
                if keep_single or (carried and shared[0]):
                    yield marked(held, np.zeros(1, bool), np.array([carried and bool(shared[0])]))
                    held = None
                elif not carried:
                    held = None
            is_shared = shared[group] & ~copy
            undecided = len(batch)
            if not shared[group[-1]] and heads[group[-1]]:
                undecided = int(np.flatnonzero(~copy)[-1])
                held = batch.slice(undecided, 1)
            some = copy | is_shared | keep_single
            some[undecided : undecided + 1] = False
            yield marked(batch.filter(pa.array(some)), copy[some], is_shared[some])
            gram, run, shared_before = grams[-1], runs[-1], bool(shared[group[-1]])
        if held is not None and keep_single:
            yield marked(held, np.zeros(1, bool), np.zeros(1, bool))

    def marked(rows: pa.RecordBatch, copy: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
        return rows.append_column("copy", pa.array(copy)).append_column("shared", pa.array(shared))

    ordered = suffixes.repartition("gram").sortWithinPartitions("gram", "run", "doc_id", "start")
    return ordered.mapInArrow(scan, f"{SUFFIX}, copy boolean, shared boolean")


class SuffixLevels:
    """Suffix arrays of the batches so far. Levels of equal size are merged, so there are few of them.

    Batches must come in ascending order of doc_id.
    """

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, docs: DataFrame, after: int | None = None, last: bool = False) -> DataFrame:
        """Scan a batch of documents against all levels, then make it a level of its own.

        All ids of the batch lie ``after`` those of earlier batches. What the levels hold already is not written again.
        Returns the runs found (``SUFFIX`` columns with ``copy`` and ``shared``). Runs of earlier batches come up as
        ``shared`` too when a new one differs around the same anchor. Nothing is added after the ``last`` batch.
        """
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            merged = older.unionByName(newer).repartition("gram").sortWithinPartitions("gram", "run", "doc_id", "start")
            self.levels.append((2 * size, materialize(merged, "suffix-level")))
        suffixes = suffix_array(docs)
        for _, level in self.levels:
            suffixes = suffixes.unionByName(level)
        is_new = F.lit(True) if after is None else F.col("doc_id") > after
        found = merge_scan(suffixes, keep_single=not last)
        found = materialize(found.where(F.col("copy") | F.col("shared") | is_new), "suffix-scan")
        if not last:
            # A run that a level holds is a copy here, as earlier documents come first.
            self.levels.append((1, found.where(~F.col("copy") & is_new).select("gram", "run", "doc_id", "start", "width")))
        return found.where(F.col("copy") | F.col("shared"))


def _repeated_strings(texts: DataFrame, shared: DataFrame, share: int) -> DataFrame:
    """Of the strings in ``shared`` runs, those that occur earlier: (doc_id, start, width), string by string.

    Takes the strings whose hash leaves ``share`` when divided by ``STRING_SHARES``.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, runs = batch.column("doc_id").to_numpy(), batch.column("runs")
            for row, data, offsets in utf8_blocks(batch.column("text")):
                own = runs.slice(row, len(offsets) - 1)
                text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
                first, width = (own.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                sizes = width.astype(np.int64) + 1
                begin = np.repeat(first + offsets[text] - (np.cumsum(sizes) - sizes), sizes)
                start, text = begin + np.arange(sizes.sum()), np.repeat(text, sizes)
                grams = gram_hashes(data)
                whole = string_hashes(grams, start)
                some = whole % np.uint64(STRING_SHARES) == share
                whole, start, text = whole[some], start[some], text[some]
                check = mix(whole * _FACTORS[3] ^ grams[start])
                yield _suffixes(whole, check, text, doc_ids[row:], start - offsets[text], np.zeros(len(start), np.int64))

    runs = shared.groupBy("doc_id").agg(F.collect_set(F.struct("start", "width")).alias("runs"))
    exploded = texts.join(runs, "doc_id").select("doc_id", "text", "runs").mapInArrow(strings, SUFFIX)
    return merge_scan(exploded, keep_single=False).where("copy").select("doc_id", "start", "width")


def remove_repeated_strings(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Texts as UTF-8 bytes without what a 100-byte string covers that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the same text. Strings are judged on the
    input, may overlap, and do not cross documents. Returns doc_id, ``kept`` (the other bytes, in order; a
    character may be cut), ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (unbroken stretches removed). A null text is empty.
    Ids must be unique, as they tell which text came first: rows that share one lose what they have in common from both. Rows
    without an id are left out.

    Documents are indexed in ``batches`` by doc_id. A run of strings with an exact earlier copy goes as a whole. Where two
    runs agree at the anchor but not all around, their strings are compared one by one, a share of them at a time to need less
    disk for the shuffle.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    edges = texts.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.001) if batches > 1 else []
    index, found = SuffixLevels(), []
    bounds = [None, *sorted({int(e) for e in edges}), None]
    for low, high in zip(bounds, bounds[1:]):
        batch = texts if low is None else texts.where(F.col("doc_id") > low)
        batch = batch if high is None else batch.where(F.col("doc_id") <= high)
        found.append(index.add(batch, after=low, last=high is None))
    runs = found[0]
    for more in found[1:]:
        runs = runs.unionByName(more)
    shared = runs.where("shared").select("doc_id", "start", "width")
    repeated = runs.where("copy").select("doc_id", "start", "width")
    for share in range(1, STRING_SHARES):
        repeated = repeated.unionByName(materialize(_repeated_strings(texts, shared, share), "repeated-strings"))
    repeated = repeated.unionByName(_repeated_strings(texts, shared, 0))
    spans = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "width")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    start, width = (spans.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + width + LENGTH, -1)
                gone = np.cumsum(depth[:-1]) > 0
                n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((doc_id.as_py(), data[~gone].tobytes(), len(data), int(gone.sum()), n_spans))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return texts.join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
