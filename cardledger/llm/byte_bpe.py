"""Byte-level BPE: texts to token ids by a vocabulary's merge ranks, and back."""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from cardledger.llm.texts import utf8_blocks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 150_000
NO_PAIR = np.iinfo(np.int32).max
PAIR_SLOTS = 1 << 20
LONG_PIECE = 256


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: each token's bytes with its rank, which is also its id."""
    lines = (r["value"].split() for r in spark.read.text(path).where("value <> ''").collect())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class TokenBytes:
    """The bytes of every token, end to end, so that many ids are decoded at once."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The bytes behind ``ids``, cut at ``offsets``: one binary value for each text."""
        sizes = self.size[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self.start[ids] - (ends - sizes), sizes) + np.arange(sizes.sum())
        edges = np.append(0, ends)[offsets].astype(np.int64)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data[places])]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary())


class PieceEncoder:
    """Encodes pieces of text (what the split pattern matches) by merging neighbours, lowest rank first.

    Each piece's byte positions are the leaves of a segment tree; leaf i holds the rank of merging the token
    that starts at i with the next one. Every inner node holds the smaller rank of its two children, so the
    leftmost smallest pair is found by walking down from the root. A merge changes the pairs of the merged token and
    of the one before it: single leaves, each updated towards the root. Short pieces of similar length are
    encoded side by side as the rows of one array of trees, long ones each in a tree of their own.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.full(256, -1, np.int64)
        for token, rank in ranks.items():
            if len(token) == 1:
                self.single[token[0]] = rank
        self.pairs = pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pair_tables = []
        keys, values = np.array([*pairs, -1], np.int64), np.array([*pairs.values(), NO_PAIR], np.int32)
        while len(keys):  # pairs that find their slot taken go to the next table
            slots, first = np.unique(self._slots(keys, len(self.pair_tables)), return_index=True)
            table = np.full(PAIR_SLOTS, -1, np.int64), np.full(PAIR_SLOTS, NO_PAIR, np.int32)
            table[0][slots], table[1][slots] = keys[first], values[first]
            self.pair_tables.append(table)
            keys, values = np.delete(keys, first), np.delete(values, first)

    @staticmethod
    def _slots(keys: np.ndarray, number: int) -> np.ndarray:
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * number)
        return ((keys.astype(np.uint64) * factor) >> np.uint64(44)).astype(np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each two neighbours form together, ``NO_PAIR`` if none or if one is missing (-1)."""
        keys = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        ranks = np.full(keys.shape, NO_PAIR, np.int32)
        for number, (known, values) in enumerate(self.pair_tables):
            at = self._slots(keys, number)
            ranks = np.where(known[at] == keys, values[at], ranks)
        return ranks

    def encode(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece (at least one byte long)."""
        found: list[np.ndarray | None] = [None] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                found[i] = np.array([self.ranks[piece]], np.int32)
            elif len(piece) > LONG_PIECE:
                found[i] = self._merge_long(piece)
            else:
                by_width.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(i)
        for width, chosen in by_width.items():
            step = max(1, (1 << 20) // width)
            for k in range(0, len(chosen), step):
                some = chosen[k : k + step]
                for i, ids in zip(some, self._merge([pieces[i] for i in some], width)):
                    found[i] = ids
        return found

    def _merge_long(self, piece: bytes) -> np.ndarray:
        tokens, size = self.single[np.frombuffer(piece, np.uint8)], len(piece)
        width = 1 << (size - 1).bit_length()
        level = np.full(width, NO_PAIR, np.int32)
        level[: size - 1] = self.pair_rank(tokens[:-1], tokens[1:])
        levels = [level]
        while len(level) > 1:
            level = np.minimum(level[::2], level[1::2])
            levels.append(level)
        tree, tokens, pair = [NO_PAIR, *np.concatenate(levels[::-1]).tolist()], tokens.tolist(), self.pairs.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))

        def update(node: int, rank: int) -> None:
            tree[node] = rank
            while node > 1:
                rank = min(rank, tree[node ^ 1])
                node >>= 1
                if tree[node] == rank:
                    break
                tree[node] = rank

        while (rank := tree[1]) != NO_PAIR:
            node = 1
            while node < width:
                node = 2 * node + (tree[2 * node] != rank)
            left = node - width
            gone = after[left]
            right, previous = after[gone], before[left]
            tokens[left], tokens[gone], after[left] = rank, -1, right
            update(gone + width, NO_PAIR)
            if right < size:
                before[right] = left
            update(node, pair(rank << 32 | tokens[right], NO_PAIR) if right < size else NO_PAIR)
            if previous >= 0:
                update(previous + width, pair(tokens[previous] << 32 | rank, NO_PAIR))
        ids = np.array(tokens)
        return ids[ids >= 0].astype(np.int32)

    def _merge(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        lengths = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        inside = np.arange(width) < lengths[:, None]
        tokens = np.where(inside, self.single[raw], -1)
        after = np.broadcast_to(np.arange(1, width + 1), tokens.shape).copy()
        before = np.broadcast_to(np.arange(-1, width - 1), tokens.shape).copy()
        tree = np.full((len(pieces), 2 * width), NO_PAIR, np.int32)
        tree[:, width : 2 * width - 1] = self.pair_rank(tokens[:, :-1], tokens[:, 1:])
        for level in (1 << np.arange(width.bit_length() - 1))[::-1]:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])

        def update(rows: np.ndarray, leaves: np.ndarray, ranks: np.ndarray) -> None:
            node = leaves + width
            tree[rows, node] = ranks
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(rows):
            node = np.ones(len(rows), np.int64)
            while node[0] < width:
                node = 2 * node + (tree[rows, 2 * node] > tree[rows, 2 * node + 1])
            left = node - width
            gone = after[rows, left]
            tokens[rows, left] = tree[rows, node]
            tokens[rows, gone] = -1
            right = after[rows, gone]
            after[rows, left] = right
            more = right < width
            before[rows[more], right[more]] = left[more]
            following = np.where(more, tokens[rows, np.minimum(right, width - 1)], -1)
            update(rows, gone, np.full(len(rows), NO_PAIR, np.int32))
            update(rows, left, self.pair_rank(tokens[rows, left], following))
            previous = before[rows, left]
            some = previous >= 0
            if some.any():
                r, p = rows[some], previous[some]
                update(r, p, self.pair_rank(tokens[r, p], tokens[r, left[some]]))
            rows = rows[tree[rows, 1] != NO_PAIR]
        alive = tokens >= 0
        ids, ends = tokens[alive].astype(np.int32), np.cumsum(alive.sum(axis=1)).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]


class TextEncoder:
    """Encodes whole texts, and remembers the ids of recent pieces, because most words of a text have come before."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.pieces, self.tokens, self.split = PieceEncoder(ranks), TokenBytes(ranks), regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the offsets between texts."""
        split = [self.split(text) for text in texts]
        new = set().union(*split).difference(self.known)
        self.known.update((p, self.older[p]) for p in new & self.older.keys())
        new = [p for p in new if p not in self.older]
        self.known.update(zip(new, (ids.tobytes() for ids in self.pieces.encode([p.encode() for p in new]))))
        packed = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        if len(self.known) > CACHED_PIECES:
            self.known, self.older = {}, self.known
        offsets = np.cumsum([0, *(len(x) // 4 for x in packed)]).astype(np.int32)
        return np.frombuffer(b"".join(packed), np.int32), offsets


_encoders: dict[str, TextEncoder] = {}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: doc_id and ``ids`` (array of int), empty for a null or empty text.

    ``ranks`` must hold every single byte. The split pattern cuts a text into pieces, each encoded by itself without
    special tokens. With ``decoded``, the ids are turned back into bytes in a column of that name. Each Python worker keeps
    one encoder for all its tasks, with the ids of ``CACHED_PIECES`` recent pieces at least and twice as many at most.
    """
    spark = docs.sparkSession
    vocabulary, name = spark.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:
            _encoders.clear()
            _encoders[name] = TextEncoder(vocabulary.value, pattern)
        encoder = _encoders[name]
        for batch in batches:
            for start, _, rows in utf8_blocks(batch.column("text")):
                some = batch.slice(start, len(rows) - 1)
                ids, offsets = encoder.encode([text or "" for text in some.column("text").to_pylist()])
                columns = {"doc_id": some.column("doc_id"), "ids": pa.ListArray.from_arrays(offsets, pa.array(ids))}
                if decoded:
                    columns["decoded"] = encoder.tokens.decode(ids, offsets)
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids array<int>" + ", decoded binary" * decoded
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes that the tokens in ``ids`` stand for, to the columns of ``encoded``."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = StructType([*encoded.schema, StructField("decoded", BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenBytes(vocabulary.value)
        for batch in batches:
            for start in range(0, len(batch), 64):
                some = batch.slice(start, 64)
                ids = some.column("ids")
                sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                decoded = tokens.decode(ids.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(sizes)))
                yield some.append_column("decoded", decoded)

    return encoded.mapInArrow(decode, schema)
