"""Byte-level BPE encoding and decoding on padded matrices.

Texts are cut by the vocabulary's split pattern.  The distinct pieces of an
Arrow batch go into matrices of equal byte length, one row per piece, one
token id per byte.  In each round every row merges its leftmost pair of lowest
rank; the pair's rank comes from a hashed table, and rows that have no pair
left are taken out.  Finished pieces stay in a bounded cache per task, since
most words of a corpus recur.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 300_000
NO_RANK = np.int64(1 << 40)
LONG_PIECE = 4096
PAD = -1  # not a token: pairs with it have no rank


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Token bytes by id from a rank file (one base64 token and its id a line); read by Spark."""
    lines = (bytes(r.value).split(b"\n") for r in spark.read.format("text").option("wholetext", "true").load(path)
             .select(F.col("value").cast("binary")).collect())
    pairs = [line.split() for part in lines for line in part if line.strip()]
    tokens = [b""] * (1 + max(int(i) for _, i in pairs))
    for token, i in pairs:
        tokens[int(i)] = base64.b64decode(token)
    return tokens


class PairTable:
    """Ids of merged tokens by (left id, right id), in an open-addressing hash table."""

    def __init__(self, tokens: list[bytes]):
        ids = {t: i for i, t in enumerate(tokens)}
        keys, merged = [], []
        for i, token in enumerate(tokens):
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    merged.append(i)
        self.bits = max(4, int(len(keys) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_RANK, np.int64)
        todo, values = np.array(keys, np.int64), np.array(merged, np.int64)
        slot = self._slot(todo)
        while len(todo):
            free = np.flatnonzero(self.keys[slot] == -1)
            first = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[first]], self.merged[slot[first]] = todo[first], values[first]
            left = np.ones(len(todo), bool)
            left[first] = False
            todo, values, slot = todo[left], values[left], (slot[left] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair, which is also its rank; NO_RANK where the pair never merges."""
        keys = (left << 32 | right).ravel()
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.merged[slot], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.merged[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out.reshape(left.shape)


class Encoder:
    """Encodes pieces and texts with one vocabulary; a piece is what the split pattern matches."""

    def __init__(self, tokens: list[bytes]):
        self.pairs = PairTable(tokens)
        self.byte_ids = np.zeros(256, np.int64)
        for i, token in enumerate(tokens):
            if len(token) == 1:
                self.byte_ids[token[0]] = i
        self.whole = {t: i for i, t in enumerate(tokens)}
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.cache: dict[str, bytes] = {}

    def _merge(self, ids: np.ndarray, length: np.ndarray) -> list[bytes]:
        """Token ids of each row of a padded matrix of byte tokens."""
        out = [b""] * len(ids)
        at = np.arange(len(ids))
        ranks = self.pairs.look_up(ids[:, :-1], ids[:, 1:])
        while len(at):
            row = np.arange(len(at))
            best = ranks.argmin(1)
            rank = ranks[row, best]
            ended = rank == NO_RANK
            if ended.any():
                rest = ids[ended].astype("<u4")
                for i, tokens, n in zip(at[ended].tolist(), rest, length[ended].tolist(), strict=True):
                    out[i] = tokens[:n].tobytes()
                going = ~ended
                at, ids, ranks, length, best, rank = at[going], ids[going], ranks[going], length[going], best[going], rank[going]
                row = row[: len(at)]
            # close the gap that the merge leaves: all later columns move one to the left
            width = ids.shape[1]
            later = np.arange(width - 1)[None] > best[:, None]
            ids = np.where(later, ids[:, 1:], ids[:, :-1])
            ids[row, best] = rank
            length = length - 1
            ranks = np.concatenate([np.where(later[:, :-1] | (np.arange(width - 2)[None] == best[:, None]), ranks[:, 1:], ranks[:, :-1]), np.full((len(at), 1), NO_RANK)], 1)[:, : max(1, width - 2)]
            for side in (best - 1, best):  # only the two pairs that hold the new token have new ranks
                ok = np.flatnonzero((side >= 0) & (side < length - 1))
                ranks[ok, side[ok]] = self.pairs.look_up(ids[ok, side[ok]], ids[ok, side[ok] + 1])
        return out

    def encode_pieces(self, pieces: list[str]) -> None:
        """Put the ids of new pieces into the cache, as little-endian 32-bit integers."""
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8")
            if raw in self.whole:
                self.cache[piece] = self.whole[raw].to_bytes(4, "little")
            elif len(raw) > LONG_PIECE:
                self.cache[piece] = self._long(self.byte_ids[np.frombuffer(raw, np.uint8)]).astype("<u4").tobytes()
            else:
                width = -(-len(raw) // 4) * 4 if len(raw) <= 24 else 1 << (len(raw) - 1).bit_length()
                buckets.setdefault(width, []).append((piece, raw))
        for width, group in buckets.items():
            step = max(1, 400_000 // width)  # bounds the matrix; rows are taken in slices
            for k in range(0, len(group), step):
                part = group[k : k + step]
                length = np.array([len(raw) for _, raw in part])
                matrix = self.byte_ids[np.frombuffer(b"".join(raw.ljust(width, b"\0") for _, raw in part), np.uint8)].reshape(len(part), width)
                matrix[np.arange(width)[None] >= length[:, None]] = PAD
                for (piece, _), ids in zip(part, self._merge(matrix, length), strict=True):
                    self.cache[piece] = ids

    def _long(self, ids: np.ndarray) -> np.ndarray:
        """One very long piece: all non-overlapping occurrences of the lowest rank merge in one round.

        That equals merging them from the left one by one: a merge makes no
        pair of a rank below its own, and its own pair only further right.
        """
        while len(ids) > 1:
            ranks = self.pairs.look_up(ids[:-1], ids[1:])
            low = ranks.min()
            if low == NO_RANK:
                break
            at = np.flatnonzero(ranks == low)
            # in a run of overlapping occurrences (aaaa) every second one merges, from the left
            start = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))) % 2 == 0]
            ids = ids.copy()
            ids[at] = low
            ids = np.delete(ids, at + 1)
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        pieces = [self.pattern.findall(text) for text in texts]
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        new = set().union(*pieces).difference(self.cache)
        if new:
            self.encode_pieces(list(new))
        return [b"".join(map(self.cache.__getitem__, own)) for own in pieces]


def text_groups(texts: list[str | None], most: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive texts, null as empty, in groups of about ``most`` characters; a longer text stands alone."""
    group: list[str] = []
    held = 0
    for text in texts:
        if group and held + len(text or "") > most:
            yield group
            group, held = [], 0
        group.append(text or "")
        held += len(text or "")
    if group:
        yield group


@lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...]) -> Encoder:
    return Encoder(list(tokens))


def _id_lists(buffers: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(b) // 4 for b in buffers])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(buffers), "<i4")))


def encode_texts(df: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``ids`` (array of int).

    A null text counts as empty and has no ids; equal texts have equal ids;
    other columns are not carried.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(tokens))  # bounded by the vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            begin = 0
            for texts in text_groups(batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), _id_lists(encoder.encode(texts))], ["key", "ids"])
                begin += len(texts)

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col).alias("key"), F.col(text_col).alias("value")).mapInArrow(encode, f"key {kind}, ids array<int>").withColumnRenamed("key", id_col)


def decode_ids(df: DataFrame, tokens: list[bytes], ids_col: str = "ids") -> DataFrame:
    """Add ``decoded`` (binary): the bytes that a row's token ids stand for; null ids give null."""
    shared = df.sparkSession.sparkContext.broadcast(tuple(tokens))
    df = df.drop("decoded")
    at = df.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                found = [None if ids.as_py() is None else b"".join([table[i] for i in ids.values.to_numpy(zero_copy_only=False).tolist()]) for ids in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], [*part.schema.names, "decoded"])

    return df.mapInArrow(decode, T.StructType([*df.schema.fields, T.StructField("decoded", T.BinaryType())]))


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; per document its token count and digests of ids and decoded bytes."""
    tokens = read_ranks(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    coded = decode_ids(encode_texts(spark.read.parquet(table_path(root, "documents")), tokens), tokens)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
