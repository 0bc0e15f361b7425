"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable node for each of the nodes 0 to n - 1, given links between ``a`` and ``b``."""
    label = np.arange(n)
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while True:  # follow each label to its end
            further = label[label]
            if (further == label).all():
                break
            label = further
    return label


SLICES = 64


def with_least(pairs: DataFrame) -> DataFrame:
    """Rows (u, v) with ``m``, the least ``v`` of their ``u``.

    The rows of a ``u`` are dealt over SLICES keys by their ``v``, and each
    key takes the least value back, so a node with a large share of all links
    is spread over as many tasks.
    """
    dealt = pairs.withColumn("slice", F.pmod(F.xxhash64("v"), F.lit(SLICES)))
    slices = dealt.groupBy("u", "slice").agg(F.min("v").alias("m"))
    least = slices.groupBy("u").agg(F.min("m").alias("m"))
    return dealt.join(slices.select("u", "slice").join(least, "u"), ["u", "slice"]).select("u", "v", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (a, b).

    Each round hangs the larger neighbours of a node, then its smaller ones,
    on the smallest of them, until only stars are left.  No node's neighbours
    are ever gathered in one row or task, and each round is written to the
    shared folder.  Null ends and links of a node with itself have no effect.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a is not null and b is not null and a <> b").distinct()
    edges = stored(edges, "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        # a node's least neighbour takes the node itself and its other neighbours
        moved = with_least(large).select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = stored(moved.distinct(), "components")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
