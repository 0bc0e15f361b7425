"""Near-duplicate documents by MinHash samples folded into odd sketches.

1. Each document gives MinHash samples of its shingle set.  Bands of samples
   find candidates; all samples together fold into a bitmap of parities, whose
   distance to another one tells high similarities apart (an odd sketch).
2. Within a band's bucket, sketches are compared and near ones joined to
   clusters.  Only links that hold a cluster together are written.
3. Within a cluster, full shingle sets confirm each link exactly.

Documents with equal shingle sets count as one until the end.  Buckets and
clusters of any size are dealt to tasks in slices, each pair of slices once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import text_groups
from tessera.llm.components import connected_components, local_components
from tessera.llm.words import Words, mix, sequence_hashes
from tessera.session import stored, table_path

ROWS = 5  # samples in a band
MISSED = 1e-6  # chance that no band finds a pair just at the threshold
SKETCH_BITS = 512
BUCKET_SLICE, CLUSTER_SLICE = 512, 128
SET_SEED = np.uint64(0x6A09E667F3BCC909)
MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands(percent: int) -> int:
    """Number of bands that leaves a pair at the threshold unfound with a chance of MISSED at most."""
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** ROWS)))) if percent < 100 else 1


def sketch_limit(percent: int, samples: int) -> int:
    """Largest sketch distance that a pair at the threshold has, but for a chance below MISSED."""
    s = percent / 100
    unlike = samples * (1 - s) + 5 * math.sqrt(samples * s * (1 - s))
    return math.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * unlike)) + 14)


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and how many each has.

    A shingle is ``words`` consecutive words with A-Z in lower case; a text
    with fewer words has its whole sequence as the only one, and a text
    without words none.
    """
    own = Words(texts, lower=True)
    n = np.diff(own.first)
    owner = np.repeat(np.arange(len(n)), n)
    found = sequence_hashes(own.hashes, words)
    inside = owner[: len(found)] == owner[words - 1 :] if len(found) else np.empty(0, bool)
    hashes, rows = [found[inside]], [owner[: len(found)][inside]]
    for i in np.flatnonzero((n > 0) & (n < words)):
        hashes.append(sequence_hashes(own.hashes[own.first[i] : own.first[i + 1]], int(n[i])))
        rows.append(np.array([i]))
    h, o = np.concatenate(hashes), np.concatenate(rows)
    order = np.lexsort((h, o))
    h, o = h[order], o[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    return h[new], np.bincount(o[new], minlength=len(n))


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, ``bands`` and the odd ``sketch`` of every document."""
    count = bands(percent)
    samples = count * ROWS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for texts in text_groups(batch.column(1).to_pylist()):
                sets, n = shingle_sets(texts, words)
                some = np.flatnonzero(n)
                first = (np.cumsum(n) - n)[some]
                lowest = np.zeros((len(texts), samples), np.uint64)
                whole = np.zeros((len(texts), 2), np.uint64)
                if len(some):
                    for j in range(samples):
                        lowest[some, j] = np.minimum.reduceat(sets * MULTIPLIERS[j], first)
                    whole[some, 0] = np.add.reduceat(sets, first)
                    whole[some, 1] = np.add.reduceat(mix(sets ^ SET_SEED), first)
                place = np.arange(samples, dtype=np.uint64)
                band = mix((lowest.reshape(-1, ROWS) * MULTIPLIERS[samples : samples + ROWS]).sum(1, dtype=np.uint64).reshape(-1, count) + np.arange(count, dtype=np.uint64))
                bit = mix(lowest + place) % np.uint64(SKETCH_BITS)
                parity = np.bincount((bit.astype(np.int64) + SKETCH_BITS * np.arange(len(texts))[:, None]).ravel(), minlength=SKETCH_BITS * len(texts)) & 1
                packed = np.packbits(parity.astype(np.uint8).reshape(len(texts), SKETCH_BITS), axis=1)
                ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * count)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(begin, len(texts)), pa.array(n.astype(np.int64)), *(pa.array(whole[:, k].view(np.int64)) for k in (0, 1)),
                        pa.ListArray.from_arrays(ends, pa.array(band.ravel().view(np.int64))), pa.array([x.tobytes() for x in packed], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
                )
                begin += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary")


def in_slices(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Deal the rows of each key to groups of about ``size`` or, for larger keys, to each pair of slices.

    Adds ``group`` (long); rows of one key meet in at least one group, and no
    group has many more than two slices.  Keys with a single row are left out.
    ``rows`` has doc_id.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1").select(key, F.ceil(F.col("_n") / size).cast("int").alias("_slices"))
    dealt = rows.join(counts, key).withColumn("_own", F.pmod(F.xxhash64("doc_id"), F.col("_slices")).cast("int"))
    other = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)))
    return other.withColumn("group", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_own", "_other", "_slices")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold whole groups, from batches sorted by the column ``group``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        group = batch.column("group").to_numpy()
        changes = np.flatnonzero(group[1:] != group[:-1]) + 1
        if held and len(group) and held[-1].column("group")[-1].as_py() != group[0]:
            changes = np.concatenate([[0], changes])
        if len(changes):
            cut = int(changes[-1])
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _toward(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """One link from each linked row to the first row of its group, in place of all links."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    root = local_components(len(ids), rank[a], rank[b])
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[order][moved]), pa.array(ids[order][root[moved]])], ["a", "b"])


def _near_sketches(percent: int, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            group, ids, n = (table.column(c).to_numpy() for c in ("group", "doc_id", "n_shingles"))
            bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
            a, b, held = [], [], 0
            at = np.arange(len(ids))
            step = 1
            while True:  # compare each row with the next one of its group, then the one after, and so on
                at = at[at + step < len(ids)]
                at = at[group[at] == group[at + step]]
                if not len(at):
                    break
                low, high = np.minimum(n[at], n[at + step]), np.maximum(n[at], n[at + step])
                near = (100 * low >= percent * high) & (np.bitwise_count(bits[at] ^ bits[at + step]).sum(1) <= limit)
                a.append(at[near])
                b.append(at[near] + step)
                held += int(near.sum())
                if held > 1_000_000:  # keep one link a row
                    root = local_components(len(ids), np.concatenate(a), np.concatenate(b))
                    moved = np.flatnonzero(root != np.arange(len(ids)))
                    a, b, held = [moved], [root[moved]], len(moved)
                step += 1
            if held:
                yield _toward(ids, np.concatenate(a), np.concatenate(b))

    return run


def _confirmed(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            group, ids = table.column("group").to_numpy(), table.column("doc_id").to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]])
            a, b = [], []
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if high - low < 2:
                    continue
                sets, n = shingle_sets(table.column("text").slice(low, high - low).to_pylist(), words)
                kinds, number = np.unique(sets, return_inverse=True)
                first = np.cumsum(n) - n
                mark = np.zeros(len(kinds), np.int32)
                for i in range(high - low - 1):
                    own = number[first[i] : first[i] + n[i]]
                    mark[own] = 1
                    shared = np.add.reduceat(mark[number[first[i + 1] :]], first[i + 1 :] - first[i + 1])
                    mark[own] = 0
                    linked = np.flatnonzero(100 * shared >= percent * (n[i] + n[i + 1 :] - shared))
                    a.append(np.full(len(linked), low + i))
                    b.append(low + i + 1 + linked)
            if a:
                yield _toward(ids, np.concatenate(a), np.concatenate(b))

    return run


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has doc_id (unique, long) and text.  Returns per document
    doc_id, n_shingles, component_id (smallest doc_id reachable over links)
    and ``kept`` (it is the smallest itself).  A null, empty or blank text has
    no shingles and links with nothing.  Neither does a document without
    doc_id; it has no component_id and is kept.

    A link is found with a chance of at least 1 - 1e-6 and always exact.
    """
    known = stored(sketches(docs, words, percent), "near-duplicates")
    some = known.where("n_shingles > 0 and doc_id is not null")
    copies = some.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    distinct = some.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    dealt = in_slices(distinct.select("doc_id", F.explode("bands").alias("band")), "band", BUCKET_SLICE)
    compared = dealt.select("doc_id", "group").join(distinct.select("doc_id", "n_shingles", "sketch"), "doc_id")
    near = compared.repartition("group").sortWithinPartitions("group").mapInArrow(_near_sketches(percent, sketch_limit(percent, bands(percent) * ROWS)), "a long, b long")
    clusters = connected_components(near)

    pieces = in_slices(clusters.withColumnRenamed("node", "doc_id"), "component", CLUSTER_SLICE).select("doc_id", "group")
    # clustered ids grow with the corpus, so they are never broadcast
    texts = pieces.hint("merge").join(docs.select("doc_id", "text"), "doc_id")
    links = texts.repartition("group").sortWithinPartitions("group").mapInArrow(_confirmed(words, percent), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "first")

    named = copies.join(groups, "first", "left").select("set_a", "set_b", F.coalesce("component", "first").alias("component"))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    out = known.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group near-duplicate documents on shingles of three words at a similarity of 0.85."""
    return near_duplicate_groups(spark.read.parquet(table_path(root, "documents")), words=3, percent=85)
