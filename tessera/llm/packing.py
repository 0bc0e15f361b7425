"""Concatenate and cut: pack token streams into sequences of one length.

The corpus is one long token stream that is cut every ``length`` tokens, so
only the last sequence is short.  Two passes give each document its place in
the stream without ordering it: the first encodes the texts and writes each
task's tokens with running starts; the second adds up the tasks' totals (one
row a task) and cuts each document where a sequence ends.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import SPLIT_PATTERN, text_groups
from tessera.session import stored, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 0


def read_tokenizer(spark: SparkSession, path: str) -> list[bytes]:
    """Token bytes by id from a ``tokenizers`` file of a byte-level BPE; read by Spark.

    The file spells bytes as printable characters: a printable Latin-1 byte
    stands for itself, the others take the code points from 256 on.
    """
    model = json.loads(spark.read.format("text").option("wholetext", "true").load(path).first().value)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    tokens = [b""] * len(model["vocab"])
    for token, i in model["vocab"].items():
        tokens[i] = bytes(byte[c] for c in token)
    return tokens


@lru_cache(maxsize=1)
def _encoding(tokens: tuple[bytes, ...]) -> tiktoken.Encoding:
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def tokenize(df: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token stream of each task: ``part``, ``part_start``, the id, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit ids and ends with
    :data:`END_OF_DOCUMENT`; a null text is an empty document and has that id
    alone.  ``part_start`` counts the ids that come before in the same task.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(tokens))  # bounded by the vocabulary file
    end = np.array([END_OF_DOCUMENT], "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            begin = 0
            for texts in text_groups(batch.column(1).to_pylist()):
                ids = [np.concatenate([np.array(encoding.encode_ordinary(t), "<u4"), end]) for t in texts]
                n = np.array([len(x) for x in ids], np.int64)
                starts = start + np.cumsum(n) - n
                start += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), part, np.int32)), pa.array(starts), batch.column(0).slice(begin, len(n)), pa.array(n), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["part", "part_start", "key", "n_tokens", "ids"],
                )
                begin += len(n)

    kind = df.schema[id_col].dataType.simpleString()
    out = df.select(F.col(id_col).alias("key"), F.col(text_col).alias("value")).mapInArrow(encode, f"part int, part_start long, key {kind}, n_tokens long, ids binary")
    return out.withColumnRenamed("key", id_col)


def cut(streams: DataFrame, length: int = SEQUENCE_LENGTH, id_col: str = "doc_id") -> DataFrame:
    """Cut stored token streams (see :func:`tokenize`) into pieces of sequences.

    One row per piece: the id, ``start`` (ids of its document before it),
    ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` (its
    place in the sequence).  Every sequence but the last is full.  ``streams``
    must be a written table: both passes have to see the same tasks.
    """
    totals = streams.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # one row for each task of the first pass, however many documents it had
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("part_base"))
    placed = streams.join(F.broadcast(before), "part").withColumn("first", F.col("part_base") + F.col("part_start"))
    last = F.col("first") + F.col("n_tokens")

    def piece(k):
        begin = F.greatest(k * length, F.col("first"))
        end = F.least((k + 1) * length, last)
        ids = F.substring("ids", (4 * (begin - F.col("first")) + 1).cast("int"), (4 * (end - begin)).cast("int"))
        return F.struct((begin - F.col("first")).alias("start"), (end - begin).alias("length"), ids.alias("ids"), k.alias("sequence_id"), (begin - k * length).alias("offset"))

    numbers = F.sequence(F.floor(F.col("first") / length), F.floor((last - 1) / length))
    pieces = placed.select(id_col, F.col("n_tokens").alias("doc_tokens"), F.explode(F.transform(numbers, piece)).alias("p"))
    return pieces.select(id_col, "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset")


def pack(df: DataFrame, tokens: list[bytes], length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize and pack all documents; see :func:`cut` for the columns.  An empty table gives no pieces."""
    return cut(stored(tokenize(df, tokens), "packing", "zstd"), length)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of 1024 tokens; per piece its place and a checksum of its ids."""
    tokens = read_tokenizer(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    pieces = pack(spark.read.parquet(table_path(root, "documents")), tokens)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
