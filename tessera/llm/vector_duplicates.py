"""Near-duplicate vectors: all pairs above a cosine, by dual traversal of cover trees.

Vectors are brought to length one, where a cosine is a distance.  Two nodes
farther apart than the threshold distance and both radii hold no pair and are
left; nodes so close that every pair must match are counted as a whole.  Only
what lies between is compared vector by vector.  No pair is written out: a
vector gets its number of links and one link toward its group.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, local_components
from tessera.llm.cover_tree import CoverTree, product, tree_blocks, usable
from tessera.session import stored, table_path

BLOCK = 2048
COSINE = 0.93
SLACK = 1e-9


def unit(points: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that squares of tiny or huge components keep their digits."""
    points = points / np.abs(points).max(1, keepdims=True)
    return points / np.sqrt(np.einsum("ij,ij->i", points, points))[:, None]


def matches(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between the vectors of two trees.

    Returns how many of ``b`` each vector of ``a`` matches and the reverse,
    and links (index in a, index in b) that join the same groups as all
    matches do.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * cosine))
    count_a, count_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    left: list[np.ndarray] = []
    right: list[np.ndarray] = []
    todo = [(a.root, b.root)]
    while todo:
        p, q = todo.pop()
        apart = float(np.sqrt(np.square(p.center - q.center).sum()))
        if apart > p.radius + q.radius + reach + SLACK:
            continue
        if apart + p.radius + q.radius < reach - SLACK:
            count_a[p.start : p.stop] += len(q)
            count_b[q.start : q.stop] += len(p)
            left += [np.arange(p.start, p.stop), np.full(len(q), p.start)]
            right += [np.full(len(p), q.start), np.arange(q.start, q.stop)]
        elif p.children and (p.radius >= q.radius or not q.children):
            todo += [(child, q) for child in p.children]
        elif q.children:
            todo += [(p, child) for child in q.children]
        else:
            found = a.points[p.start : p.stop] @ b.points[q.start : q.stop].T >= cosine
            if found.any():
                count_a[p.start : p.stop] += found.sum(1)
                count_b[q.start : q.stop] += found.sum(0)
                i, j = np.nonzero(found)
                left.append(i + p.start)
                right.append(j + q.start)
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
    return count_a, count_b, join(left), join(right)


def _compare(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch.column(0), batch.column(1), strict=True):
                a = pickle.loads(one.as_py())
                alone = not other.is_valid
                b = a if alone else pickle.loads(other.as_py())
                count_a, count_b, left, right = matches(a, b, cosine)
                if alone:
                    ids, count = a.ids, count_a - 1  # each vector matches itself
                    group = local_components(len(ids), left, right)
                else:
                    ids, count = np.concatenate([a.ids, b.ids]), np.concatenate([count_a, count_b])
                    group = local_components(len(ids), left, right + len(a.ids))
                used = count > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[used]), pa.array(count[used]), pa.array(ids[group][used])], ["vec_id", "links", "toward"])

    return run


def link_groups(vectors: DataFrame, cosine: float = COSINE, size: int = BLOCK) -> DataFrame:
    """Per vector its number of links and its group.

    ``vectors`` has vec_id (unique), embedding and label.  Vectors link when
    their labels are equal and their cosine is at least ``cosine``.  A vector
    that is null, empty or zero or holds null or non-finite components, and
    one without label or vec_id, links with nothing.  Returns vec_id, n_links,
    component_id (smallest vec_id reachable) and ``kept`` (it is the smallest).
    """
    valid = vectors.where(usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    blocks = tree_blocks(valid.select(F.col("label").alias("part"), "vec_id", "embedding"), unit, size, "vector-duplicates")
    a = blocks.select("part", F.col("block").alias("a"), F.col("center").alias("ca"), F.col("radius").alias("ra"))
    b = blocks.select("part", F.col("block").alias("b"), F.col("center").alias("cb"), F.col("radius").alias("rb"))
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    near = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * product("ca", "cb"))) <= F.col("ra") + F.col("rb") + reach + 1e-6
    pairs = a.join(b, "part").where((F.col("a") < F.col("b")) & near).select("part", "a", "b")
    tree = lambda name: blocks.select("part", F.col("block").alias(name), F.col("tree").alias(f"tree_{name}"))
    across = pairs.join(tree("a"), ["part", "a"]).join(tree("b"), ["part", "b"]).select("tree_a", "tree_b")
    within = blocks.select(F.col("tree").alias("tree_a"), F.lit(None).cast("binary").alias("tree_b"))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = stored(across.unionByName(within).mapInArrow(_compare(cosine), f"vec_id {kind}, links long, toward {kind}"), "vector-duplicates")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("toward").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    out = vectors.select("vec_id").join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    group = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"), F.coalesce(group == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the near-duplicate embeddings of each label."""
    return link_groups(spark.read.parquet(table_path(root, "embeddings")))
