"""Remove passages that an earlier document already has, by fixed-block anchors.

A repeat of ``window`` words holds, wherever it stands, one whole block of
``(window + 1) // 2`` words of the fixed, non-overlapping blocks of the other
document.  So each document's blocks are the index, and every rolling block of
words is a probe:

1. Blocks and probes meet by hash.  Only positions around a hit go on.
2. The full windows around hits meet by one 64-bit hash and are equal if a
   second one agrees, which tells whether a document before has the same one.
   Runs of such windows are the maximal repeats.

Documents are handled in groups along doc_id.  Hashes travel packed, one row
for each pair of document group and hash range; answers are single bits or
bytes in the order of the question, so hot passages cost no more than others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import Words, sequence_hashes
from tessera.session import table_path

WINDOW = 13
ROW_BYTES = 4096  # of packed hashes between one document group and one hash range
MASK, BLOCKS, PROBES, WINDOWS = range(4)
NO_ID = 2**63 - 1  # a missing doc_id comes after all others
MESSAGE = "range int, docs int, kind int, data binary"


class Group:
    """Words of the documents of one group in order of doc_id, and their rolling hashes."""

    def __init__(self, table: pa.Table, window: int):
        self.window, self.block = window, (window + 1) // 2
        ids = table.column("doc_id").combine_chunks().fill_null(NO_ID).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.texts = table.column("text").take(pa.array(self.order)).to_pylist()
        self.words = Words(self.texts)
        n = np.diff(self.words.first)
        number = np.unique(ids[self.order], return_inverse=True)[1]
        self.doc = np.repeat(number, n)
        self.place = np.arange(len(self.doc)) - np.repeat(self.words.first[:-1], n)
        self.left = np.repeat(n, n) - self.place

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start of every rolling block, its hash, and whether it is one of the fixed blocks."""
        at = np.flatnonzero(self.left >= self.block)
        return at, sequence_hashes(self.words.hashes, self.block)[at], self.place[at] % self.block == 0

    def candidates(self, hit: np.ndarray) -> np.ndarray:
        """Which windows hold a block that was hit, for all words."""
        sums = np.concatenate([[0], np.cumsum(hit)])
        stop = np.minimum(np.arange(len(hit)) + self.window - self.block + 1, len(hit))
        return (self.left >= self.window) & (sums[stop] > sums[:-1])

    def windows(self, candidate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the candidate windows that stand for their hash; their distinct hashes, a second hash and the first document of each, and the number of each start's hash.

        Windows whose second hash isn't that of the first with their hash are other ones, and left.
        """
        at = np.flatnonzero(candidate)
        kinds, first, number = np.unique(sequence_hashes(self.words.hashes, self.window)[at], return_index=True, return_inverse=True)
        second = sequence_hashes(self.words.hashes, self.window, 1)[at]
        same = second == second[first][number]
        return at[same], kinds, second[first], self.doc[at][first], number[same]


def ranges_of(hashes: np.ndarray, count: int) -> np.ndarray:
    """Number of the hash range, of ``count`` equal ones, that each hash falls in; rises with the hash."""
    return (((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)).astype(np.int64)


def _messages(rows: list[tuple[int, int, int, bytes]]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
    return pa.table({n: pa.array(c, t) for n, c, t in zip(("range", "docs", "kind", "data"), columns, (pa.int32(), pa.int32(), pa.int32(), pa.binary()), strict=True)})


def _packed(hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that puts hashes into their ranges, and where each range begins."""
    own = ranges_of(hashes, count)
    return np.argsort(own.astype(np.int32), kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(own, minlength=count))])


def _ask_blocks(window: int, count: int):
    def run(table: pa.Table) -> pa.Table:
        group, number = Group(table, window), table.column("_docs")[0].as_py()
        _, hashes, fixed = group.blocks()
        rows = []
        for kind, own in ((BLOCKS, hashes[fixed]), (PROBES, hashes[~fixed])):
            order, ends = _packed(own, count)
            short = own[order].astype("<u4")
            rows += [(r, number, kind, short[ends[r] : ends[r + 1]].tobytes()) for r in np.flatnonzero(np.diff(ends)).tolist()]
        return _messages(rows)

    return run


def _answer_blocks(table: pa.Table) -> pa.Table:
    """A bit for each block and probe: whether a block and anything else share its hash."""
    kinds, data = table.column("kind").to_numpy(), table.column("data").to_pylist()
    read = lambda kind: [np.frombuffer(data[i], "<u4") for i in np.flatnonzero(kinds == kind)]
    blocks, probes = read(BLOCKS), read(PROBES)
    known, number, seen = np.unique(np.concatenate([np.empty(0, "<u4"), *blocks]), return_inverse=True, return_counts=True)
    hit = seen > 1
    found = []
    for own in probes:
        at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
        same = known[at] == own if len(known) else np.zeros(len(own), bool)
        hit[at[same]] = True
        found.append(same)
    ends = np.cumsum([0, *map(len, blocks)])
    answers = iter([hit[number[a:b]] for a, b in zip(ends[:-1], ends[1:], strict=True)])
    others = iter(found)
    bits = [np.packbits(next(answers if kind == BLOCKS else others)).tobytes() for kind in kinds]
    return table.set_column(3, "data", pa.array(bits, pa.binary()))


def _answers(table: pa.Table, kind: int) -> dict[int, np.ndarray]:
    chosen = np.flatnonzero(table.column("kind").to_numpy() == kind)
    ranges, data = table.column("range").to_numpy(), table.column("data")
    return {int(ranges[i]): np.unpackbits(np.frombuffer(data[int(i)].as_py(), np.uint8)).astype(bool) for i in chosen}


def _unpacked(hashes: np.ndarray, count: int, answers: dict[int, np.ndarray]) -> np.ndarray:
    """Answers in the order of ``hashes``."""
    order, ends = _packed(hashes, count)
    out = np.zeros(len(hashes), bool)
    for r, bits in answers.items():
        out[order[ends[r] : ends[r + 1]]] = bits[: ends[r + 1] - ends[r]]
    return out


def _ask_windows(window: int, count: int):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _messages([])
        group, number = Group(table, window), table.column("_docs")[0].as_py()
        at, hashes, fixed = group.blocks()
        hit = np.zeros(len(group.doc), bool)
        hit[at[fixed]] = _unpacked(hashes[fixed], count, _answers(answers, BLOCKS))
        hit[at[~fixed]] = _unpacked(hashes[~fixed], count, _answers(answers, PROBES))
        candidate = group.candidates(hit)
        _, kinds, second, _, _ = group.windows(candidate)
        ends = np.searchsorted(ranges_of(kinds, count), np.arange(count + 1))
        both = np.stack([kinds, second], 1).astype("<u8")
        rows = [(r, number, WINDOWS, both[ends[r] : ends[r + 1]].tobytes()) for r in np.flatnonzero(np.diff(ends)).tolist()]
        # the choice of windows travels along, for the last step
        return _messages([*rows, (number % count, number, MASK, np.packbits(candidate).tobytes())])

    return run


def _answer_windows(table: pa.Table) -> pa.Table:
    """A bit for each window: whether a group before has it too."""
    kinds, docs, data = table.column("kind").to_numpy(), table.column("docs").to_numpy(), table.column("data").to_pylist()
    asked = np.flatnonzero(kinds == WINDOWS)
    asked = asked[np.argsort(docs[asked], kind="stable")]
    own = [np.frombuffer(data[i], "<u8").reshape(-1, 2) for i in asked]
    if own:
        group = np.repeat(docs[asked], [len(x) for x in own])
        hashes, second = np.concatenate(own).T
        _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        before = (group[first][number] < group) & (second[first][number] == second)
        ends = np.cumsum([0, *map(len, own)])
        for i, a, b in zip(asked, ends[:-1], ends[1:], strict=True):
            data[i] = np.packbits(before[a:b]).tobytes()
    return table.set_column(3, "data", pa.array(data, pa.binary()))


def _cut(window: int, count: int, names: list[str]):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = Group(table, window)
        table = table.take(pa.array(group.order))
        mask = next((np.frombuffer(d.as_py(), np.uint8) for k, d in zip(answers.column("kind"), answers.column("data"), strict=True) if k.as_py() == MASK), np.empty(0, np.uint8))
        at, kinds, _, first, number = group.windows(np.unpackbits(mask)[: len(group.doc)].astype(bool))
        earlier = _unpacked(kinds, count, _answers(answers, WINDOWS))
        repeated = at[earlier[number] | (first[number] < group.doc[at])]
        cover = np.zeros(len(group.doc) + 1, np.int64)
        cover[repeated] += 1
        np.add.at(cover, repeated + window, -1)
        gone = np.cumsum(cover[:-1]) > 0
        words = group.words
        removed = np.add.reduceat(np.append(gone, False).astype(np.int64), words.first[:-1]) * (np.diff(words.first) > 0)
        texts = group.texts
        for i in np.flatnonzero(removed):
            low, high = words.first[i], words.first[i + 1]
            keep = ~gone[low:high]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]).astype(np.int8))) + low
            starts = np.append(words.starts, len(words.data))
            stop = words.ends[high - 1]
            texts[i] = b"".join(words.data[starts[a] : min(int(starts[b]), int(stop))] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode("utf-8")
        columns = [pa.array(texts, pa.string()) if n == "text" else table.column(n) for n in names]
        return pa.table([*columns, pa.array(np.diff(words.first).astype(np.int64)), pa.array(removed)], names=[*names, "n_words", "n_removed"])

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut from every text the words of windows that also start in a document with a smaller doc_id.

    ``docs`` has doc_id (unique, long) and text; other columns stay.  A window
    is ``window`` consecutive words of one document; windows are judged on the
    texts as given.  The words and white space that stay are unchanged.  Adds
    n_words and n_removed, in place of columns of these names.  A null text has no words and stays null; a repeat
    within one document alone stays.
    """
    docs = docs.drop("n_words", "n_removed", "_docs")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # as many document groups as hash ranges, so that the rows between them keep their size
    count = max(1, math.ceil(math.sqrt(size / 6 * 4 / ROW_BYTES)))
    bounds = np.array(docs.approxQuantile("doc_id", [i / count for i in range(1, count)], 1 / (4 * count))) if count > 1 else np.empty(0)

    @F.pandas_udf("int")
    def group_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, doc_id.to_numpy(), "right").astype(np.int32))

    names = docs.columns
    out = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    grouped = docs.withColumn("_docs", group_of(F.coalesce("doc_id", F.lit(NO_ID))))
    hits = grouped.groupBy("_docs").applyInArrow(_ask_blocks(window, count), MESSAGE).groupBy("range").applyInArrow(_answer_blocks, MESSAGE)
    asked = grouped.groupBy("_docs").cogroup(hits.groupBy("docs")).applyInArrow(_ask_windows(window, count), MESSAGE)
    repeats = asked.groupBy("range").applyInArrow(_answer_windows, MESSAGE)
    return grouped.groupBy("_docs").cogroup(repeats.groupBy("docs")).applyInArrow(_cut(window, count, names), out)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated passages of 13 words and more; per document counts and a digest of the words that stay."""
    cut = remove_repeats(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
