"""Cover trees over vectors, one for each block of a large table.

A node covers its vectors by a centre, one of them, and a radius; its children
cover them by half that radius.  Two nodes are compared as wholes first: their
centres and radii bound every distance and product between their vectors.

A table is dealt into blocks of bounded size that hold near vectors, where the
data have such groups; :func:`tree_blocks` builds one tree for each.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.samples import hash_sample
from tessera.session import stored

SAMPLE = 2048
PIVOTS = 256
LEAF = 48


@dataclass
class Node:
    """Vectors ``start`` to ``stop`` of the tree lie within ``radius`` of ``center``."""

    start: int
    stop: int
    center: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def __len__(self) -> int:
        return self.stop - self.start


@dataclass
class CoverTree:
    """Vectors in tree order with their ids, and the root node."""

    points: np.ndarray
    ids: np.ndarray
    root: Node


def distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    apart = points - center
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


def build(points: np.ndarray, ids: np.ndarray) -> CoverTree:
    """Build a tree over float vectors.

    A node stays a leaf when it is small, when its vectors are equal, or when
    half the radius would hardly group them, as with vectors that point in
    random directions.
    """
    order = np.arange(len(points))
    start = int(distances(points, points.mean(0)).argmin())

    def grow(low: int, high: int, center: np.ndarray, radius: float) -> Node:
        node = Node(low, high, center, radius)
        if high - low <= LEAF or radius == 0:
            return node
        left = order[low:high]
        groups: list[tuple[np.ndarray, np.ndarray, float]] = []
        while len(left):
            if len(groups) > (high - low) // 8:
                return node
            away = distances(points[left], points[left[0]])
            near = away <= radius / 2
            groups.append((left[near], points[left[0]], float(away[near].max())))
            left = left[~near]
        order[low:high] = np.concatenate([g[0] for g in groups])
        for members, own, reach in groups:
            node.children.append(grow(low, low + len(members), own, reach))
            low += len(members)
        return node

    root = grow(0, len(points), points[start], float(distances(points, points[start]).max()))
    return CoverTree(points[order], ids[order], root)


def to_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` doubles; shorter ones are filled with zeros."""
    values, ends = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64), column.offsets.to_numpy()
    n = np.diff(ends)
    if (n == width).all():
        return values.reshape(len(n), width)
    out = np.zeros((len(n), width))
    out[np.repeat(np.arange(len(n)), n), np.arange(len(values)) - np.repeat(ends[:-1] - ends[0], n)] = values
    return out


def usable(embedding: str | Column) -> Column:
    """True for vectors that are not null or empty and have finite components only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(embedding, finite) & (F.size(embedding) > 0), F.lit(False))


def _pivots(vectors: DataFrame, width: int, prepare: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A sample of at most SAMPLE prepared vectors, and up to PIVOTS of them, each the farthest from those before.

    The first k pivots therefore cover the sample by a radius that falls with
    k: they are the upper levels above all blocks' trees.
    """
    sample = hash_sample(vectors.select("vec_id", "embedding"), "vec_id", SAMPLE).toArrow().combine_chunks().sort_by("vec_id")
    if not sample.num_rows:
        return np.empty((0, 0)), np.empty(0, np.int64)
    points = prepare(to_matrix(sample.column("embedding").combine_chunks(), width))
    chosen, away = [0], distances(points, points[0])
    while len(chosen) < min(PIVOTS, len(points)) and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(points, points[chosen[-1]]))
    return points, np.array(chosen)


def tree_blocks(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], size: int, job: str) -> DataFrame:
    """Store one cover tree for each block of about ``size`` vectors.

    ``vectors`` has vec_id, embedding and ``part``; a block holds rows of one
    part.  A part of up to ``size`` rows is one block; a larger one is dealt
    to its nearest pivots, as many as it needs blocks, and what is still too
    large (a group of copies, say) is split by a hash of vec_id.

    Returns part, block, n, center, radius and the pickled ``tree``.
    """
    spark = vectors.sparkSession
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    sample, chosen = _pivots(vectors, width, prepare)
    shared = spark.sparkContext.broadcast(sample[chosen])  # PIVOTS vectors at most

    def deal(batches):
        pivots = shared.value
        for batch in batches:
            points = prepare(to_matrix(batch.column(2), width))
            away = np.square(pivots).sum(1)[None] - 2 * points @ pivots.T
            away[np.arange(len(pivots))[None] >= np.maximum(1, batch.column(3).to_numpy())[:, None]] = np.inf
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), pa.array(away.argmin(1).astype(np.int32))], ["part", "vec_id", "embedding", "cell"])

    def plant(table: pa.Table) -> pa.Table:
        tree = build(prepare(to_matrix(table.column("embedding").combine_chunks(), width)), table.column("vec_id").to_numpy())
        root = tree.root
        name = "-".join(str(table.column(c)[0]) for c in ("cell", "slice"))
        return pa.table(
            {"part": table.column("part")[:1], "block": [name], "n": pa.array([len(root)], pa.int64()), "center": [root.center.astype(float).tolist()], "radius": [root.radius], "tree": pa.array([pickle.dumps(tree)], pa.binary())}
        )

    kind = vectors.schema["part"].dataType.simpleString()
    numbers = vectors.schema["embedding"].dataType.simpleString()
    ids = vectors.schema["vec_id"].dataType.simpleString()
    wanted = vectors.groupBy("part").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    dealt = vectors.join(wanted, "part").select("part", "vec_id", "embedding", "blocks").mapInArrow(deal, f"part {kind}, vec_id {ids}, embedding {numbers}, cell int")
    slices = dealt.groupBy("part", "cell").agg(F.ceil(F.count("*") / size).cast("int").alias("slices"))
    placed = dealt.join(slices, ["part", "cell"]).withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int")).drop("slices")
    blocks = placed.groupBy("part", "cell", "slice").applyInArrow(plant, f"part {kind}, block string, n long, center array<double>, radius double, tree binary")
    return stored(blocks, job)


def product(a: str, b: str) -> Column:
    """Inner product of two array columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
