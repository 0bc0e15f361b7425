"""Repeatable sampling and splitting by key hash.

Each key gets a uniform number from a 64-bit hash of (seed, key).  Unlike
``df.sample`` or ``randomSplit``, the outcome depends only on the key and the
seed, never on partitioning or task retries, and all copies of a key land
on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def key_uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) determined by (seed, key)."""
    h = F.xxhash64(F.lit(int(seed)), key)
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / float(1 << 53)


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample of keys without replacement; every copy of a kept key stays."""
    return df.where(key_uniform(F.col(key), seed) < F.lit(float(fraction)))


def split_by_key(df: DataFrame, key: str, weights: dict[str, float], seed: int) -> DataFrame:
    """Label each row with a split name; keys are assigned independently by weight."""
    total = float(sum(weights.values()))
    u = key_uniform(F.col(key), seed)
    expr = None
    acc = 0.0
    names = list(weights)
    for i, name in enumerate(names):
        acc += weights[name] / total
        cond = u < F.lit(acc) if i < len(names) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn("split", expr)


def digest_split(key: str) -> Column:
    """'test' for about 30 % of the keys, else 'train', by their MD5 alone, so other tools can repeat it."""
    return F.when(F.md5(F.col(key).cast("binary")) < "4cd", "test").otherwise("train")


def downsample_majority(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Keep every positive key; keep each negative key with probability n1 / n0, weighted 1 / f.

    Without positives f is 0 and nothing is kept.
    """
    ids = df.select(key, label).dropDuplicates([key])
    counts = ids.agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("n1"),
        F.count(F.when(F.col(label) == 0, 1)).alias("n0"),
    )
    row = counts.first()  # one row of two counts
    f = min(1.0, row["n1"] / row["n0"]) if row["n0"] else 1.0
    keep = (F.col(label) == 1) | ((F.col(label) == 0) & (key_uniform(F.col(key), seed) < F.lit(f)))
    return ids.where(keep).select(
        key, label, F.when(F.col(label) == 1, 1.0).otherwise(1.0 / f if f else None).cast("double").alias("weight")
    )
