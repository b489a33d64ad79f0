"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.texts import mix, utf8_blocks

PROFILE_SIZE = 400
GRAM_BUCKETS = 1 << 14
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _gram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, how often each bucket of 1- to 3-letter n-grams occurs; all zero where it has no letter.

    Letters are lower-cased; whatever stands between words counts as one kind of edge.
    """
    lowered = pc.utf8_lower(pc.fill_null(column, ""))
    for row, data, offsets in utf8_blocks(lowered):
        n_rows = len(offsets) - 1
        lengths = pc.utf8_length(lowered.slice(row, n_rows)).to_numpy(zero_copy_only=False)
        starts = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        points = np.where(_letters()[points], points, 0).astype(np.uint64)
        for i in range(n_rows):
            letters = np.concatenate(([0], points[starts[i] : starts[i + 1]], [0])).astype(np.uint64)
            if not letters.any():
                yield np.zeros(GRAM_BUCKETS, np.int64)
                continue
            letters = letters[(letters != 0) | (np.concatenate(([1], letters[:-1])) != 0)]
            pairs = letters[:-1] << np.uint64(21) | letters[1:]
            triples = pairs[:-1] << np.uint64(21) | letters[2:]
            grams = np.concatenate((letters[letters != 0], pairs, triples))
            yield np.bincount((mix(grams) >> np.uint64(50)).astype(np.int64), minlength=GRAM_BUCKETS)


def language_profiles(labelled: DataFrame, profile_size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Each language's n-gram buckets from most to least frequent, counted over all of ``labelled`` (text, lang).

    Rows without text or lang count for nothing. What returns to the caller is ``profile_size`` numbers a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, counts in zip(batch.column("lang").to_pylist(), _gram_counts(batch.column("text"))):
                if lang in totals:
                    totals[lang] += counts
                else:
                    totals[lang] = counts
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "gram": used, "n": counts[used]})

    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    totals = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("place", F.row_number().over(order)).where(F.col("place") <= profile_size)
    profiles: dict[str, list[int]] = {}
    for r in top.orderBy("lang", "place").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return {lang: np.array(grams) for lang, grams in profiles.items()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], profile_size: int = PROFILE_SIZE) -> DataFrame:
    """The language of every whole text: doc_id, ``lang_pred`` and ``score``.

    A text's n-grams are ranked by frequency (equally frequent ones share their middle rank) and compared
    with each language's ranks; an n-gram that a profile lacks counts as ``profile_size`` places off. The
    language with the least total distance wins, the alphabetically first on a tie. ``score`` is how far the
    distance lies below the largest possible one, from 0 to 1. A text that is null or has no letter
    gets ``und`` and 0, as does every text when there are no profiles.
    """
    languages = sorted(profiles)
    places = np.full((len(languages), GRAM_BUCKETS), np.nan, np.float32)
    for i, lang in enumerate(languages):
        places[i, profiles[lang]] = np.arange(len(profiles[lang]))

    def closest(counts: np.ndarray) -> tuple[str, float]:
        used = np.flatnonzero(counts)
        if not len(used) or not languages:
            return UNKNOWN, 0.0
        order = used[np.argsort(-counts[used], kind="stable")]
        values, first, sizes = np.unique(-counts[order], return_index=True, return_counts=True)
        ranks = np.repeat(first + (sizes - 1) / 2, sizes)[:profile_size]
        off = np.abs(places[:, order[:profile_size]] - ranks)
        distance = np.where(np.isnan(off), profile_size, np.minimum(off, profile_size)).mean(axis=1)
        best = int(np.argmin(distance))
        return languages[best], float(1 - distance[best] / profile_size)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [closest(counts) for counts in _gram_counts(batch.column("text"))]
            names, scores = [x[0] for x in found], [x[1] for x in found]
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
