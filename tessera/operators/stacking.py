"""Stacking: one score per label learned from the scores of several models."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLIP = 1e-6


def log_odds(p: Column) -> Column:
    """Log odds of a score, with scores of 0 and 1 (or beyond) taken as almost sure; null without a score."""
    sure = F.greatest(F.lit(CLIP), F.least(F.lit(1 - CLIP), p))
    return F.when(p.isNotNull(), F.log(sure / (1 - sure)))


def model_scales(scored: DataFrame) -> DataFrame:
    """Mean and deviation of each model's log odds per target, and their correlation with the label (0 if either is constant)."""
    x = log_odds(F.col("p"))
    agreement = F.try_divide(F.covar_pop(x, "y"), F.stddev_pop(x) * F.stddev_pop("y"))
    return scored.where("p is not null").groupBy("model", "target").agg(
        F.avg(x).alias("center"), F.stddev_pop(x).alias("spread"), F.coalesce(agreement, F.lit(0.0)).alias("agreement")
    )


def stack_features(scored: DataFrame, scales: DataFrame, models: list[str], key: str) -> DataFrame:
    """One row per key and target with ``y`` and ``features``: what each model's score says for the label, in order.

    That is its standardized log odds times their correlation with the label,
    so models that are weak or rank the wrong way round compare with the rest.
    A model without a score takes the mean of the others; without any, all are 0.
    """
    z = F.try_divide(log_odds(F.col("p")) - F.col("center"), F.col("spread")) * F.col("agreement")
    rows = scored.join(F.broadcast(scales), ["model", "target"], "left")  # models times targets
    wide = rows.groupBy(key, "target").agg(
        F.first("y").alias("y"), F.avg(z).alias("_mean"), *[F.max(F.when(F.col("model") == m, z)).alias(f"_{i}") for i, m in enumerate(models)]
    )
    filled = [F.coalesce(f"_{i}", "_mean", F.lit(0.0)) for i in range(len(models))]
    return wide.select(key, "target", "y", array_to_vector(F.array(*filled)).alias("features"))


def fit_stack(train: DataFrame, targets: list[str], out_dir: str, penalty: float = 1e-3) -> dict:
    """Fit and save one logistic model per target that has training rows."""
    fitted = {}
    present = {r.target for r in train.select("target").distinct().collect()}
    for target in targets:
        if target in present:
            model = LogisticRegression(labelCol="y", regParam=penalty).fit(train.where(F.col("target") == target))
            model.write().save(f"{out_dir}/{target}")
            fitted[target] = model
    return fitted


def apply_stack(rows: DataFrame, fitted: dict, key: str) -> DataFrame:
    """``key``, target, y and the learned ``score`` for the targets that have a model."""
    out = rows.select(key, "target", "y", F.lit(None).cast("double").alias("score")).where(F.lit(False))
    for target, model in fitted.items():
        scored = model.transform(rows.where(F.col("target") == target))
        out = out.unionByName(scored.select(key, "target", "y", vector_to_array("probability")[1].alias("score")))
    return out
