"""Exact top-k search by inner product over two cover trees.

Queries and data are both indexed.  A pair of nodes bounds all its products:
centre by centre, plus what either radius can add.  It is left when that bound
is below the worst k-th score of the query node.  Each query starts with its
k-th score in a bounded sample of the data, so pruning works from the first
node on.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.cover_tree import CoverTree, Node, product, tree_blocks, usable
from tessera.session import table_path

QUERY_BLOCK, DATA_BLOCK = 1024, 8192
SAMPLE_SCORED = 2048
SCALE = 64
ROUNDING = 1e-12  # more than sums of doubles lose, in parts of their terms
NONE = -np.iinfo(np.int64).max  # below every score, and still a number when negated


def scaled(points: np.ndarray) -> np.ndarray:
    """Whole numbers floor(SCALE * x), as doubles; beyond the square root of 2^62 / width, where products don't fit into a long, that limit."""
    limit = np.floor(np.sqrt(2.0**62 / max(1, points.shape[1])))
    return np.clip(np.floor(SCALE * points), -limit, limit)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; doubles do where none passes 2^53."""
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2.0**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def search(queries: CoverTree, data: CoverTree, k: int, floors: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` best (query index, data id, score) of each query in one data tree, ties to smaller ids.

    A query never finds its own id.  Scores below a query's floor are left out.
    """
    n = len(queries.ids)
    floor = np.full(n, NONE) if floors is None else floors
    scores, ids = np.full((n, k), NONE), np.full((n, k), np.iinfo(np.int64).max)
    size = lambda node: float(np.sqrt(np.square(node.center).sum()))

    def bound(p: Node, q: Node) -> float:
        one, other = size(p), size(q)
        most = float(p.center @ q.center) + p.radius * other + q.radius * one + p.radius * q.radius
        return most + ROUNDING * (one + p.radius) * (other + q.radius) + 1e-6

    todo = [(bound(queries.root, data.root), queries.root, data.root)]
    while todo:
        best, p, q = todo.pop()
        own = slice(p.start, p.stop)
        if best < np.maximum(floor[own], scores[own, -1]).min():
            continue
        if p.children or q.children:
            split = p.children and (p.radius >= q.radius or not q.children)
            pairs = [(child, q) for child in p.children] if split else [(p, child) for child in q.children]
            todo += sorted(((bound(*x), *x) for x in pairs), key=lambda x: x[0])  # the most promising comes first
            continue
        for low in range(q.start, q.stop, 2048):
            there = slice(low, min(low + 2048, q.stop))
            found = products(queries.points[own], data.points[there])
            found[queries.ids[own, None] == data.ids[None, there]] = NONE
            worst = np.maximum(floor[own], scores[own, -1])
            hit = np.flatnonzero((found >= worst[:, None]).any(1))
            if not len(hit):
                continue
            all_scores = np.concatenate([scores[own][hit], found[hit]], 1)
            all_ids = np.concatenate([ids[own][hit], np.broadcast_to(data.ids[there], (len(hit), there.stop - there.start))], 1)
            if all_scores.shape[1] > 4 * k:  # all that can reach the k-th score, ties included
                kth = np.partition(all_scores, -k, 1)[:, -k]
                width = int((all_scores >= kth[:, None]).sum(1).max())
                if width < all_scores.shape[1] // 2:
                    top = np.argpartition(-all_scores, width - 1, 1)[:, :width]
                    all_scores, all_ids = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)
            order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[p.start + hit], ids[p.start + hit] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
    row, column = np.nonzero((scores > NONE) & (scores >= floor[:, None]))
    return row, ids[row, column], scores[row, column]


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    ``vectors`` has vec_id (unique) and embedding; ``is_query`` marks queries.
    Components are scaled to whole numbers first (see :func:`scaled`); ties go
    to the smaller vec_id.  Vectors that are null or empty or hold null or
    non-finite components, or have no vec_id, take no part; a shorter vector counts as filled with
    zeros.  Returns query_id, rank (from 1), vec_id and score; fewer than
    ``k`` rows where there are fewer other vectors.
    """
    valid = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    data = tree_blocks(valid.select(F.lit(0).alias("part"), "vec_id", "embedding"), scaled, DATA_BLOCK, "vector-search")
    queries = tree_blocks(valid.where(is_query).select(F.lit(0).alias("part"), "vec_id", "embedding"), scaled, QUERY_BLOCK, "vector-search")
    start = data.orderBy(F.desc("n"), "block").select("tree").limit(1).collect()
    if not start:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    tree = pickle.loads(start[0].tree)
    shown = CoverTree(tree.points[:SAMPLE_SCORED], tree.ids[:SAMPLE_SCORED], Node(0, min(SAMPLE_SCORED, len(tree.ids)), tree.root.center, tree.root.radius))
    shared = vectors.sparkSession.sparkContext.broadcast(shown)  # SAMPLE_SCORED vectors at most

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, tree in zip(batch.column(0), batch.column(1), strict=True):
                own = pickle.loads(tree.as_py())
                row, _, score = search(own, shared.value, k)
                full = np.bincount(row, minlength=len(own.ids)) == k
                lowest = np.full(len(own.ids), np.iinfo(np.int64).max)
                np.minimum.at(lowest, row, score)
                lowest[~full] = NONE
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), pa.array([lowest.tobytes()], pa.binary()), pa.array([float(lowest.min())])], ["q", "floors", "floor"])

    known = queries.select("block", "tree").mapInArrow(floors, "q string, floors binary, floor double")
    q = queries.select(F.col("block").alias("q"), F.col("center").alias("cq"), F.col("radius").alias("rq"), F.col("tree").alias("tree_q")).join(known, "q")
    d = data.select(F.col("block").alias("d"), F.col("center").alias("cd"), F.col("radius").alias("rd"), F.col("tree").alias("tree_d"))
    size = lambda c: F.sqrt(product(c, c))
    bound = product("cq", "cd") + F.col("rq") * size("cd") + F.col("rd") * size("cq") + F.col("rq") * F.col("rd")
    bound += ROUNDING * (size("cq") + F.col("rq")) * (size("cd") + F.col("rd"))
    # every block of the stated queries meets every block of data that its bound can't rule out
    pairs = q.select("q", "cq", "rq", "floor").crossJoin(d.select("d", "cd", "rd")).where(bound + 1e-3 >= F.col("floor")).select("q", "d")
    work = pairs.join(d.select("d", "tree_d"), "d").join(q.select("q", "tree_q", "floors"), "q").select("tree_q", "floors", "tree_d")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, floor, other in zip(*batch.columns, strict=True):
                own = pickle.loads(one.as_py())
                row, ids, score = search(own, pickle.loads(other.as_py()), k, np.frombuffer(floor.as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(own.ids[row]), pa.array(ids), pa.array(score)], ["query_id", "vec_id", "score"])

    found = work.mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others."""
    return top_k(spark.read.parquet(table_path(root, "embeddings")), F.col("vec_id") % 20 == 0, 20)
