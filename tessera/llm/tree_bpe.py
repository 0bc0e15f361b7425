"""BPE encoding and decoding with a segment tree over pair ranks.

Each piece that the split pattern finds starts as one token a byte.  The
leaves of a segment tree hold the merge rank of every adjacent pair, each
inner node the smaller of its two children, ties to the left; so the root
names the next merge.  A merge changes three leaves and their ancestors, and
when no pair that merges is left, the piece is done.  A piece of n bytes takes
n log n steps at most.

Most words of a corpus recur, so finished pieces stay in a bounded cache per task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.byte_bpe import SPLIT_PATTERN, text_groups
from tessera.session import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_PIECES = 300_000
SHORT = 64  # bytes up to which pieces are merged many at a time
NO_RANK = np.int64(1 << 32)
NO_TOKEN = np.int64((1 << 31) - 1)


class Vocabulary(NamedTuple):
    """What a tokenizer file says: bytes by token id, merges by rank, and strings that are one token wherever they stand."""

    tokens: tuple[bytes, ...]
    merges: tuple[tuple[int, int, int], ...]  # left id, right id, merged id
    added: tuple[tuple[str, int], ...]


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Vocabulary of a byte-level BPE file of the ``tokenizers`` library; read by Spark.

    The file spells bytes as printable characters: a printable Latin-1 byte
    stands for itself, the others take the code points from 256 on.
    """
    file = json.loads(spark.read.format("text").option("wholetext", "true").load(path).first().value)
    vocab, added = file["model"]["vocab"], {t["content"]: t["id"] for t in file["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    tokens = [b""] * (1 + max([*vocab.values(), *added.values()]))
    for token, i in vocab.items():
        tokens[i] = bytes(byte[c] for c in token)
    for token, i in added.items():
        tokens[i] = token.encode("utf-8")
    pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
    return Vocabulary(tuple(tokens), tuple((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs), tuple(added.items()))


class TreeEncoder:
    """Encodes texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, merged = np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        pairs = left << 32 | right
        self.order = np.argsort(pairs)  # rank of each pair, by pair
        self.pairs = np.append(pairs[self.order], np.iinfo(np.int64).max)
        self.order = np.append(self.order, NO_RANK)
        self.merged = merged
        self.ranks = dict(zip(pairs.tolist(), range(len(pairs)), strict=True))
        self.byte_ids = np.full(256, NO_TOKEN)
        for i, token in enumerate(vocabulary.tokens):
            if len(token) == 1:
                self.byte_ids[token[0]] = i
        self.added = {text: i.to_bytes(4, "little") for text, i in vocabulary.added}
        self.borders = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.cache: dict[str, bytes] = {}

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Rank and place of pairs as one number, so that the smallest is the leftmost of lowest rank."""
        pair = left << 32 | right
        found = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[found] == pair, self.order[found], NO_RANK) * size + at

    def merge_short(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Ids of many pieces, each under ``size`` - 1 bytes long; every row of ``tree`` is one piece's tree.

        Tokens take the columns from 1 on, with a mark on either side that no
        pair contains; column c and the token after it make leaf c.
        """
        n = np.array([len(p) for p in pieces])
        column = np.arange(size + 1)
        ids = np.full((len(pieces), size + 1), NO_TOKEN)
        ids[(column > 0) & (column <= n[:, None])] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.tile(column + 1, (len(pieces), 1)), np.tile(column - 1, (len(pieces), 1))
        tree = np.empty((len(pieces), 2 * size), np.int64)
        tree[:, size:] = self._leaves(ids[:, :-1], ids[:, 1:], column[:-1], size)
        level = size
        while level > 1:
            np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
            level //= 2
        row = np.arange(len(pieces))
        while True:
            root = tree[row, 1]
            going = root < NO_RANK * size
            row, root = row[going], root[going]
            if not len(row):
                break
            rank, at = root // size, root % size
            gone, left = after[row, at], before[row, at]
            right = after[row, gone]
            token = self.merged[rank]
            ids[row, at], ids[row, gone] = token, NO_TOKEN
            after[row, at], before[row, right] = right, at
            node = np.stack([gone, left, at])
            tree[row, size + gone] = NO_RANK * size
            tree[row, size + node[1:]] = self._leaves(np.stack([ids[row, left], token]), np.stack([token, ids[row, right]]), node[1:], size)
            node += size
            for _ in range(size.bit_length() - 1):
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        kept = ids != NO_TOKEN
        flat = ids[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.sum(1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def merge_long(self, piece: bytes) -> bytes:
        """Ids of one piece of any length: the same tree in plain lists, which are faster for a single one."""
        ids, ranks, n = [int(NO_TOKEN), *self.byte_ids[np.frombuffer(piece, np.uint8)].tolist(), int(NO_TOKEN)], self.ranks, len(piece)
        size = 1 << n.bit_length()
        none = int(NO_RANK) * size

        def leaf(at: int, right: int) -> int:
            rank = ranks.get(ids[at] << 32 | ids[right])
            return none if rank is None else rank * size + at

        tree = [none] * (2 * size)
        tree[size : size + n + 1] = [leaf(i, i + 1) for i in range(n + 1)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, n + 3)), list(range(-1, n + 1))
        while tree[1] != none:
            rank, at = divmod(tree[1], size)
            gone, left = after[at], before[at]
            right = after[gone]
            ids[at], ids[gone] = int(self.merged[rank]), int(NO_TOKEN)
            after[at], before[right] = right, at
            for place, value in ((gone, none), (at, leaf(at, right)), (left, leaf(left, at))):
                node = size + place
                while node and tree[node] != value:
                    tree[node] = value
                    value = min(value, tree[node ^ 1])
                    node >>= 1
        return np.array([i for i in ids if i != NO_TOKEN], "<u4").tobytes()

    def encode_pieces(self, pieces: list[str]) -> None:
        """Put the ids of new pieces into the cache, as little-endian 32-bit integers."""
        sizes: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8")
            sizes.setdefault(1 << len(raw).bit_length(), []).append((piece, raw))
        for size, group in sizes.items():
            if size > SHORT:
                self.cache.update((piece, self.merge_long(raw)) for piece, raw in group)
                continue
            step = (1 << 18) // size  # bounds the trees held at once
            for k in range(0, len(group), step):
                names, raws = zip(*group[k : k + step], strict=True)
                self.cache.update(zip(names, self.merge_short(list(raws), size), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        split = self.pattern.findall
        # parts at odd places are added tokens
        parts = [self.borders.split(text) if self.borders and self.borders.search(text) else [text] for text in texts]
        pieces = [[split(part) if k % 2 == 0 else part for k, part in enumerate(own)] for own in parts]
        new = set().union(*(part for own in pieces for part in own[::2])).difference(self.cache)
        if new:
            self.encode_pieces(list(new))
        ids = self.cache.__getitem__
        return [b"".join([b"".join(map(ids, part)) if k % 2 == 0 else self.added[part] for k, part in enumerate(own)]) for own in pieces]


@lru_cache(maxsize=1)
def _encoder(vocabulary: Vocabulary) -> TreeEncoder:
    return TreeEncoder(vocabulary)


def encode_texts(df: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``ids`` (array of int).

    The string of an added token, such as an end mark, becomes that one token
    wherever it stands.  A null or empty text has no ids; equal texts have
    equal ids; an empty table gives no rows; other columns are not carried.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)  # bounded by the vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            begin = 0
            for texts in text_groups(batch.column(1).to_pylist()):
                found = encoder.encode(texts)
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), ids], ["key", "ids"])
                begin += len(texts)

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col).alias("key"), F.col(text_col).alias("value")).mapInArrow(encode, f"key {kind}, ids array<int>").withColumnRenamed("key", id_col)


def decode_ids(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the text that a row's token ids stand for; null ids give null.

    Bytes that are no valid UTF-8, as when ids were cut within a character,
    read U+FFFD.  A column that is already called ``decoded`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    df = df.drop("decoded")
    at = df.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                ids = part.column(at)
                found = tokens.take(ids.flatten())  # its bytes stand one after the other
                ends = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(found), 0).to_numpy()))
                data = memoryview(found.buffers()[2] or b"")
                places = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))
                borders = ends[places].tolist()
                texts = [str(data[a:b], "utf-8", "replace") if valid else None for a, b, valid in zip(borders, borders[1:], ids.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return df.mapInArrow(decode, T.StructType([*df.schema.fields, T.StructField("decoded", T.StringType())]))


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; per document its token count and digests of ids and decoded text."""
    vocabulary = read_vocabulary(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    coded = decode_ids(encode_texts(spark.read.parquet(table_path(root, "documents")), vocabulary), vocabulary)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
