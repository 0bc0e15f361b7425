"""Model evaluation over long scored tables ``(keys..., y, p)``.

All labels and models share one job: every metric is grouped by ``keys``
(for example model and target).  Curve-based metrics are computed from
counts per distinct score with running sums over ranges, so a group with
billions of distinct scores is never sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import running_totals

EPS = 1e-16


def score_counts(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Positives and negatives per distinct score within each key, with running totals.

    Adds ``cum_pos``/``cum_neg`` (rows with p >= this score), ``point``
    (1-based rank of the score, descending) and the group totals P and N.
    """
    counts = scored.groupBy(*keys, "p").agg(
        F.count(F.when(F.col("y") == 1, 1)).cast("long").alias("pos"),
        F.count(F.when(F.col("y") == 0, 1)).cast("long").alias("neg"),
    ).withColumn("one", F.lit(1).cast("long"))
    ranked = running_totals(counts, keys, ["p"], ["pos", "neg", "one"], descending=True)
    totals = ranked.groupBy(*keys).agg(F.sum("pos").alias("tot_pos"), F.sum("neg").alias("tot_neg"))
    return ranked.join(totals, keys).withColumnRenamed("cum_one", "point")


def roc_curve(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Point 0 at (0, 0) and one point per distinct score, descending."""
    c = score_counts(scored, keys)
    pts = c.select(
        *keys,
        F.col("point").cast("int").alias("point"),
        F.col("p").alias("threshold"),
        F.when(F.col("tot_neg") > 0, F.col("cum_neg") / F.col("tot_neg")).alias("fpr"),
        F.when(F.col("tot_pos") > 0, F.col("cum_pos") / F.col("tot_pos")).alias("tpr"),
    )
    origin = c.select(*keys, "tot_pos", "tot_neg").distinct().select(
        *keys,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("tot_neg") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("tot_pos") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(pts)


def curve_metrics(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Exact ROC AUC (ties half), average precision and mean curve TPR per key."""
    c = score_counts(scored, keys)
    before = F.col("cum_pos") - F.col("pos")
    return c.groupBy(*keys).agg(
        F.first("tot_pos").alias("n_pos"),
        F.first("tot_neg").alias("n_neg"),
        F.sum(F.col("neg") * (before + F.col("pos") / 2.0)).alias("_auc"),
        F.sum(F.col("pos") * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))).alias("_ap"),
        F.avg(F.col("cum_pos")).alias("_tpr"),
    ).select(
        *keys,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_auc") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("roc_auc"),
        F.when(F.col("n_pos") > 0, F.col("_ap") / F.col("n_pos")).alias("average_precision"),
        F.when(F.col("n_pos") > 0, F.col("_tpr") / F.col("n_pos")).alias("mean_tpr"),
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
    )


def log_loss(scored: DataFrame, keys: list[str], eps: float = EPS) -> DataFrame:
    """Mean of -ln(p + eps) for positives and -ln(1 - p + eps) for negatives."""
    loss = F.when(F.col("y") == 1, -F.log(F.col("p") + eps)).otherwise(-F.log(F.lit(1.0) - F.col("p") + eps))
    return scored.groupBy(*keys).agg(F.avg(loss).alias("log_loss"), F.count(F.lit(1)).cast("long").alias("n"))


def classification_report(scored: DataFrame, keys: list[str], threshold: float = 0.5, beta: float = 1.0) -> DataFrame:
    """Accuracy, precision, recall, F-beta and support at p > threshold; 0 when undefined."""
    pred = F.col("p") > threshold
    y = F.col("y") == 1
    c = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(pred & y, 1)).alias("tp"),
        F.count(F.when(pred & ~y, 1)).alias("fp"),
        F.count(F.when(~pred & y, 1)).alias("fn"),
        F.count(F.when(~pred & ~y, 1)).alias("tn"),
    )
    ratio = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))
    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    b2 = beta * beta
    f = ratio((1 + b2) * prec * rec, b2 * prec + rec)
    return c.select(
        *keys,
        ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
        prec.alias("precision"),
        rec.alias("recall"),
        f.alias("f_score"),
        (F.col("tp") + F.col("fn")).cast("long").alias("support"),
    )


def best_threshold(scored: DataFrame, keys: list[str]) -> DataFrame:
    """The cut p >= t maximising TPR - FPR, compared exactly; ties take the higher cut."""
    c = score_counts(scored, keys).where((F.col("tot_pos") > 0) & (F.col("tot_neg") > 0))
    whole = lambda name: F.col(name).cast("decimal(19,0)")  # products of two counts outgrow a long
    jnum = whole("cum_pos") * whole("tot_neg") - whole("cum_neg") * whole("tot_pos")
    best = c.groupBy(*keys).agg(F.max(F.struct(jnum.alias("j"), F.col("p"), "cum_pos", "cum_neg", "tot_pos", "tot_neg")).alias("b"))
    return best.select(
        *keys,
        F.col("b.p").alias("threshold"),
        (F.col("b.cum_pos") / F.col("b.tot_pos")).alias("tpr"),
        (F.col("b.cum_neg") / F.col("b.tot_neg")).alias("fpr"),
        (F.col("b.j").cast("double") / (F.col("b.tot_pos").cast("double") * F.col("b.tot_neg"))).alias("j"),
    )


def multilabel_metrics(scored: DataFrame, model_key: str = "model", target_key: str = "target",
                       threshold: float = 0.5) -> DataFrame:
    """Per model and target: AUC, recall, mean TPR and AP, plus a 'macro' row of plain means."""
    keys = [model_key, target_key]
    cm = curve_metrics(scored, keys)
    rep = classification_report(scored, keys, threshold).select(*keys, "recall")
    per = cm.join(rep, keys).select(*keys, "roc_auc", "recall", "mean_tpr", "average_precision")
    macro = per.groupBy(model_key).agg(
        F.lit("macro").alias(target_key),
        *[F.avg(c).alias(c) for c in ["roc_auc", "recall", "mean_tpr", "average_precision"]],
    )
    return per.unionByName(macro)


def compare_models(per_target: DataFrame, model_key: str = "model", target_key: str = "target") -> DataFrame:
    """Rank models by metrics averaged over the targets every model has with a non-null AUC."""
    ok = per_target.where(F.col("roc_auc").isNotNull())
    n_models = per_target.select(model_key).distinct().count()
    shared = ok.groupBy(target_key).agg(F.count_distinct(model_key).alias("m")).where(F.col("m") == n_models)
    kept = ok.join(shared.select(target_key), target_key)
    agg = kept.groupBy(model_key).agg(
        F.avg("roc_auc").alias("mean_roc_auc"),
        F.avg("recall").alias("mean_recall"),
        F.avg("average_precision").alias("mean_average_precision"),
        F.count(F.lit(1)).cast("int").alias("n_targets"),
    )
    # one row per model: a small window
    w = Window.orderBy(F.col("mean_roc_auc").desc_nulls_last(), F.col(model_key).asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))
