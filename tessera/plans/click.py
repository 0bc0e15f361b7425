"""Click-log jobs: profiling, preparation, encoding, sampling and models.

Every job reads ``click_log`` with its declared schema.  Statistics that
drive a transform (means, deviations, dictionaries) are computed by one
distributed aggregation and written beside the job's output so new data can
be transformed the same way.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import evaluation as ev
from tessera.operators import features as fe
from tessera.operators import l1_logistic as l1
from tessera.operators import profile as pr
from tessera.operators import regression as rg
from tessera.operators import sampling as sa
from tessera.session import job_dir, stored
from tessera.sources.delimited import write_escaped_lines
from tessera.sources.sinks import path_exists
from tessera.sources.tables import CATEGORICAL_CLICK as CAT
from tessera.sources.tables import NUMERIC_CLICK as NUM
from tessera.sources.tables import read_table

KEY = "impression_id"


def clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_log")


# --- profiling -------------------------------------------------------------

def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    return pr.numeric_profile(clicks(spark, root), NUM)


def categorical_profile(spark: SparkSession, root: str) -> DataFrame:
    return pr.categorical_profile(clicks(spark, root), CAT)


def summary(spark: SparkSession, root: str) -> DataFrame:
    return pr.summary(clicks(spark, root), NUM, exact=True)


def approx_summary(spark: SparkSession, root: str) -> DataFrame:
    return pr.summary(clicks(spark, root), NUM, exact=False)


def approx_distinct(spark: SparkSession, root: str) -> DataFrame:
    return pr.approx_distinct(clicks(spark, root), CAT)


def label_association(spark: SparkSession, root: str) -> DataFrame:
    return pr.label_association(clicks(spark, root), "label", NUM)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return pr.correlation_matrix(clicks(spark, root), NUM)


def histograms(spark: SparkSession, root: str, bins: int = 25) -> DataFrame:
    return pr.histograms(clicks(spark, root), NUM, bins)


def response_rate(spark: SparkSession, root: str, by: str = "categ_6") -> DataFrame:
    return pr.response_rate(clicks(spark, root), "label", by).select(by, "impressions", "clicks", "ctr", "label_var")


def feature_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return pr.feature_cardinality(clicks(spark, root), NUM, CAT)


# --- preparation and encoding ---------------------------------------------

def data_preparation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mean-fill numerics, UNSPECIFIED for missing categories; write TSV rows and the means."""
    out_dir = out_dir or f"{job_dir(spark, 'click', fresh=True)}/prepared"
    df = clicks(spark, root)
    means = fe.column_means(df, NUM)
    spark.createDataFrame([(c, means[c]) for c in NUM], "column_name string, mean double").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/means")
    filled = fe.impute(df, means, CAT)
    write_escaped_lines(filled, f"{out_dir}/rows")
    return filled


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    df = clicks(spark, root)
    return fe.impute(df, fe.column_means(df, NUM), CAT)


def feature_pairs(spark: SparkSession, root: str) -> DataFrame:
    return fe.feature_pairs(clicks(spark, root), NUM, CAT, [KEY, "label"])


def category_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return fe.category_dictionary(clicks(spark, root), CAT, len(NUM)).select(
        F.col("feature_id").cast("int").alias("feature_id"), "column_name", "value", "idx"
    )


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    dictionary = fe.category_dictionary(clicks(spark, root), CAT, len(NUM))
    return fe.one_hot_entries(_prepared(spark, root), dictionary, NUM, CAT)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of the mean-filled numerics by sample deviation, one row per distinct id."""
    prepared = _prepared(spark, root)
    row = prepared.agg(
        *[F.avg(c).alias(f"m_{c}") for c in NUM], *[F.stddev_samp(c).alias(f"s_{c}") for c in NUM]
    ).first()
    cols = []
    for c in NUM:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        z = (F.col(c) - F.lit(m)) / F.lit(s) if s else F.lit(None).cast("double")
        cols.append(z.cast("double").alias(c))
    return prepared.dropDuplicates([KEY]).select(KEY, "label", *cols)


def minmax_scale(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mean-filled numerics from 0 (a column's least value) to 1 (its largest), one row per distinct id.

    A constant or empty column is null.  The limits are written to
    ``out_dir``, for scaling new data the same way.
    """
    out_dir = out_dir or f"{job_dir(spark, 'click', fresh=True)}/minmax"
    prepared = _prepared(spark, root)
    ends = prepared.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in NUM for f in (F.min, F.max)]).first()
    limits = [(c, ends[f"min_{c}"], ends[f"max_{c}"]) for c in NUM]
    spark.createDataFrame(limits, "column_name string, least double, largest double").coalesce(1).write.parquet(f"{out_dir}/limits")
    scaled = [((F.col(c) - low) / (high - low)).alias(c) if low != high else F.lit(None).cast("double").alias(c) for c, low, high in limits]
    return prepared.dropDuplicates([KEY]).select(KEY, "label", *scaled)


def feature_vectors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Scale one-hot entries by each component's deviation (no centring) and store them."""
    out_dir = out_dir or f"{job_dir(spark, 'click', fresh=True)}/vectors"
    df = clicks(spark, root)
    return _write_vectors(df, df, fe.column_means(df, NUM), out_dir)


def _write_vectors(df: DataFrame, categories: DataFrame, means: dict, out_dir: str, with_missing: bool = False) -> DataFrame:
    """Dictionary of the given categories, the deviations of all components, and the scaled vectors of ``df``.

    The dictionary counts each category's rows, which is all that its deviation depends on.
    """
    spark = df.sparkSession
    fe.category_dictionary(categories, CAT, len(NUM)).write.mode("overwrite").parquet(f"{out_dir}/dictionary")
    dictionary = spark.read.parquet(f"{out_dir}/dictionary")
    if not with_missing:  # that name stands for a missing value
        dictionary = dictionary.where(F.col("value") != fe.UNSPECIFIED)
    n_rows = df.count()
    filled = fe.impute(df, means, CAT)
    numbers = fe.number_entries(filled.withColumn("copies", F.lit(1).cast("long")), NUM, ["copies"])
    fe.category_scales(dictionary, n_rows).where(F.col("scale") > 0).write.mode("overwrite").parquet(f"{out_dir}/known")
    known = spark.read.parquet(f"{out_dir}/known")
    scales = fe.entry_scales(numbers, None, n_rows).where(F.col("scale") > 0).unionByName(known.select("idx", "n", "scale"))
    scales.write.mode("overwrite").parquet(f"{out_dir}/scales")
    scales, known = spark.read.parquet(f"{out_dir}/scales"), known.drop("column_name")
    rows, keep = fe.distinct_rows(filled, KEY), [KEY, "label"]
    hits = fe.join_common(fe.category_cells(rows, NUM, CAT, keep, with_missing), known, ["feature_id", "value"], n_rows)
    entries = fe.number_entries(rows, NUM, keep).join(F.broadcast(scales.where(F.col("idx") < len(NUM))), "idx")
    scaled = entries.select(*keep, "idx", (F.col("value") / F.col("scale")).alias("value")).where(F.col("value") != 0.0)
    vectors = scaled.unionByName(hits.select(*keep, "idx", (1.0 / F.col("scale")).alias("value")))
    vectors.write.mode("overwrite").option("compression", "zstd").parquet(f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features")


def _fit_features(df: DataFrame, means: dict, out_dir: str, penalty: float) -> tuple[float | None, DataFrame]:
    """Bias (None if all labels are equal) and the features with a weight: idx, column_name, value, scale, weight.

    A slope is at most the mean of its component, so a category whose mean
    doesn't exceed the penalty has no weight.  The others, fewer than
    1 / penalty squared + 1 a column, are looked up in every row without a shuffle.
    """
    spark = df.sparkSession
    rows = fe.distinct_rows(fe.impute(df, means, CAT), KEY)
    scales, n = spark.read.parquet(f"{out_dir}/scales"), rows.count()
    known = spark.read.parquet(f"{out_dir}/known").where(F.col("n") > penalty * n * F.col("scale"))
    numbers = {NUM[r.idx]: r.scale for r in scales.where(F.col("idx") < len(NUM)).collect()}
    fitted = l1.fit(stored(fe.packed_features(rows, "label", NUM, numbers, CAT, known), "l1-logistic", "zstd"), penalty)
    pairs = list(zip(fitted.idx.tolist(), fitted.weights.tolist(), strict=True)) if fitted else []
    weights = spark.createDataFrame(pairs, "idx long, weight double")
    numeric = spark.createDataFrame([(i, c, None) for i, c in enumerate(NUM)], "idx long, column_name string, value string")
    names = numeric.unionByName(spark.read.parquet(f"{out_dir}/dictionary").select("idx", "column_name", "value"))
    found = names.join(F.broadcast(weights), "idx").join(scales, "idx")
    return fitted and fitted.bias, found.select("idx", "column_name", "value", "scale", "weight")


def selected_features(spark: SparkSession, root: str, penalty: float = 0.05, least: float = 0.01, out_dir: str | None = None) -> DataFrame:
    """Features that keep a weight under an L1 penalty, for narrower models; written to ``out_dir``."""
    out_dir = out_dir or f"{job_dir(spark, 'click', fresh=True)}/selected"
    df = clicks(spark, root)
    means = fe.column_means(df, NUM)
    _write_vectors(df, df, means, out_dir)
    _, features = _fit_features(df, means, out_dir, penalty)
    features.where(F.abs("weight") > least).select("idx", "column_name", "value", "weight").write.parquet(f"{out_dir}/selected")
    return spark.read.parquet(f"{out_dir}/selected")


def collapse_rare(spark: SparkSession, root: str, freq: float = 10) -> DataFrame:
    return fe.collapse_rare(clicks(spark, root), CAT, freq, [KEY, "label"])


def hashed_features(spark: SparkSession, root: str, n_features: int = 1 << 18) -> DataFrame:
    return fe.hashed_entries(clicks(spark, root), NUM, CAT, n_features)


def log_compress(spark: SparkSession, root: str) -> DataFrame:
    df = clicks(spark, root).dropDuplicates([KEY])
    return df.select(KEY, "label", *[fe.log_compress(F.col(c)).alias(c) for c in NUM])


def sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return sa.sample_by_key(clicks(spark, root), KEY, fraction, seed)


def split(spark: SparkSession, root: str, weights: dict | None = None, seed: int = 42) -> DataFrame:
    weights = weights or {"train": 0.75, "test": 0.25}
    ids = clicks(spark, root).select(KEY).distinct()
    return sa.split_by_key(ids, KEY, weights, seed).select(KEY, "split")


def downsample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return sa.downsample_majority(clicks(spark, root), KEY, "label", seed)


PCA_SCHEMA = T.StructType(
    [
        T.StructField("component", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("loading", T.DoubleType()),
        T.StructField("explained_ratio", T.DoubleType()),
    ]
)


def pca(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Principal components of the standardized numerics over every delivered row."""
    prepared = _prepared(spark, root)
    row = prepared.agg(
        *[F.avg(c).alias(f"m_{c}") for c in NUM], *[F.stddev_samp(c).alias(f"s_{c}") for c in NUM]
    ).first()
    z = prepared.select(
        *[
            (((F.col(c) - F.lit(row[f"m_{c}"])) / F.lit(row[f"s_{c}"])) if row[f"s_{c}"] else F.lit(0.0)).alias(c)
            for c in NUM
        ]
    ).na.fill(0.0)
    comps = fe.principal_components(fe.covariance_matrix(z, NUM), k)
    rows = [(c, NUM[i], float(v[i]), ratio) for c, v, ratio in comps for i in range(len(NUM))]
    return spark.createDataFrame(rows, PCA_SCHEMA)


# --- models ---------------------------------------------------------------

CURVE_SCHEMA = "step int, train_log_loss double, test_log_loss double"


def gradient_descent_curve(spark: SparkSession, root: str, steps: int = 20, lr: float = 0.1,
                           eps: float = 1e-16) -> DataFrame:
    """Train and test log loss of full-batch logistic gradient descent, one row per step.

    Each step is one aggregation over all rows computing both losses at the
    current weights and the training gradient; only 14 numbers return.
    """
    df = clicks(spark, root)
    is_test = F.pmod(F.col(KEY), F.lit(4)) == 0
    train = df.where(~is_test)
    stats = train.agg(
        F.avg("label").alias("ybar"),
        *[F.avg(F.when(~F.isnan(c), F.col(c))).alias(f"m_{c}") for c in NUM],
        *[F.stddev_samp(F.when(~F.isnan(c), F.col(c))).alias(f"s_{c}") for c in NUM],
    ).first()
    zs = []
    for c in NUM:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        z = F.when(F.col(c).isNull() | F.isnan(c), 0.0)
        z = z.otherwise((F.col(c) - F.lit(m)) / F.lit(s)) if s else F.lit(0.0)
        zs.append(z.alias(c))
    data = df.select(F.col("label").cast("double").alias("y"), is_test.cast("double").alias("test"), *zs).persist()

    def at(w: np.ndarray):
        def step(y: np.ndarray, x: np.ndarray) -> np.ndarray:
            test, z = x[:, 1], np.delete(x, 1, axis=1)
            p = 1 / (1 + np.exp(-np.clip(z @ w, -700, 700)))
            loss = np.where(y == 1, -np.log(p + eps), -np.log(1 - p + eps))
            rest = 1 - test
            return np.concatenate([[rest.sum(), test.sum(), rest @ loss, test @ loss], z.T @ (rest * (p - y))])

        return step

    try:
        w = np.append(stats["ybar"] or 0.0, np.zeros(len(NUM)))
        rows = []
        for step in range(steps + 1):
            total = rg.row_totals(data, at(w))
            n_train, n_test, train_loss, test_loss = total[:4].tolist() if len(total) else [0.0] * 4
            rows.append((step, train_loss / n_train if n_train else None, test_loss / n_test if n_test else None))
            if n_train:
                w = w - lr * total[4:] / n_train
        return spark.createDataFrame(rows, CURVE_SCHEMA)
    finally:
        data.unpersist()


def logit_curve(spark: SparkSession, root: str, column: str = "int_1", bins: int = 25) -> DataFrame:
    """Observed click rate against a one-variable logistic fit, per equal-width bin of log-compressed x."""
    df = clicks(spark, root).select(fe.log_compress(F.col(column)).alias("x"), F.col("label"))
    df = df.where(F.col("x").isNotNull() & ~F.isnan("x"))
    fit = rg.logit(df, "label", [("x", F.col("x"))], robust=False)
    a, b = fit.estimate[0], fit.estimate[1]
    hist = pr.histograms(df.select("x"), ["x"], bins)
    r = df.agg(F.min("x").alias("m"), F.max("x").alias("M")).first()  # one row
    m, M = r["m"], r["M"]
    if m is None:
        bin_expr = F.lit(0)
    elif M == m:
        bin_expr = F.lit(0)
    else:
        w = (M - m) / bins
        bin_expr = F.least(F.floor((F.col("x") - F.lit(m)) / F.lit(w)), F.lit(bins - 1)).cast("int")
    binned = df
    fitted = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) + F.lit(b) * F.col("x"))))
    rates = binned.groupBy(bin_expr.alias("bin")).agg(
        F.avg("label").alias("observed_rate"), F.avg(fitted).alias("fitted_rate")
    )
    return hist.join(rates, "bin", "left").select(
        "bin", "lower", "upper", "n", "observed_rate", "fitted_rate",
        F.lit(a).cast("double").alias("intercept"), F.lit(b).cast("double").alias("slope"),
    )


def model_address(spark: SparkSession, root: str) -> str:
    """Where the click model of a folder of tables is kept; the same in every application."""
    return f"{job_dir(spark, 'click')}/model-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


TRAIN_SCHEMA = T.StructType(
    [
        T.StructField("split", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("log_loss", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("base_log_loss", T.DoubleType()),
    ]
)


def model_training(spark: SparkSession, root: str, reg: float = 0.05, threshold: float = 0.6,
                   seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Split, fit the whole click pipeline on training rows only, report both splits."""
    out_dir = out_dir or model_address(spark, root)
    df = clicks(spark, root)
    labelled = sa.split_by_key(df, KEY, {"train": 0.75, "test": 0.25}, seed)
    train = labelled.where(F.col("split") == "train")
    means = fe.column_means(train, NUM)
    base_rate = train.agg(F.avg("label")).first()[0]
    _write_vectors(train, fe.impute(train, means, CAT), means, f"{out_dir}/vectors", with_missing=True)
    bias, features = _fit_features(train, means, f"{out_dir}/vectors", reg)
    if bias is None:  # one class only: its share for every row
        bias = 40.0 if base_rate else -40.0
    numbers = [("bias", float(bias)), *((c, means[c]) for c in NUM)]
    spark.createDataFrame(numbers, "name string, value double").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/numbers")
    features.write.mode("overwrite").parquet(f"{out_dir}/weights")
    scored = _score(spark, out_dir, labelled, threshold)
    scored = stored(scored.select(KEY, "split", "label", "probability", "prediction"), "click-scores")
    scored.where(F.col("split") == "test").select(KEY, "label", "probability", "prediction").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/test_scores")
    long = scored.select("split", F.col("label").cast("int").alias("y"), F.col("probability").alias("p"), "prediction")
    ll = ev.log_loss(long, ["split"])
    cm = ev.curve_metrics(long, ["split"]).select("split", "roc_auc")
    base = F.when(F.col("y") == 1, -F.log(F.lit(base_rate) + ev.EPS)).otherwise(-F.log(F.lit(1.0 - base_rate) + ev.EPS))
    acc = long.groupBy("split").agg(
        F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("accuracy"),
        F.avg(base).alias("base_log_loss"),
    )
    return ll.join(cm, "split").join(acc, "split").select(
        "split", F.col("n").alias("n_rows"), "log_loss", "roc_auc", "accuracy", "base_log_loss"
    )


def _score(spark: SparkSession, model_dir: str, df: DataFrame, threshold: float) -> DataFrame:
    """Add probability and prediction by a saved model; categories without a weight count nothing."""
    numbers = {r["name"]: r["value"] for r in spark.read.parquet(f"{model_dir}/numbers").collect()}  # 14 rows
    weights = spark.read.parquet(f"{model_dir}/weights").collect()  # what the L1 penalty kept
    filled = fe.impute(df, numbers, CAT)
    logit = F.lit(numbers["bias"])
    for c in NUM:
        logit += sum((F.coalesce(c, F.lit(0.0)) * F.lit(r["weight"] / r["scale"]) for r in weights if r["column_name"] == c), F.lit(0.0))
    for c in CAT:
        known = [F.lit(x) for r in weights if r["column_name"] == c for x in (r["value"], r["weight"] / r["scale"])]
        if known:
            logit += F.coalesce(F.try_element_at(F.create_map(*known), F.col(c)), F.lit(0.0))
    probability = 1 / (1 + F.exp(-logit))
    return filled.withColumn("probability", probability).withColumn("prediction", F.when(F.col("probability") > threshold, 1).otherwise(0))


def batch_scoring(spark: SparkSession, root: str, threshold: float = 0.6, model_dir: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Score every click row with the model that :func:`model_training` saved; never trains one.

    ``model_dir`` is the folder the model was saved to, by default the one for ``root``.
    """
    model_dir = model_dir or model_address(spark, root)
    out_dir = out_dir or f"{job_dir(spark, 'click', fresh=True)}/scored"
    path = f"{model_dir}/weights"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no click model at {path}; run model_training first")
    scored = _score(spark, model_dir, clicks(spark, root), threshold)
    out = scored.select(KEY, "probability", F.col("prediction").cast("int").alias("prediction"))
    out.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# Reference SQL (DuckDB dialect) for click-through per categ_6 value, used in tests.
RESPONSE_RATE_SQL = """
SELECT categ_6,
       count(*) AS impressions,
       count(*) FILTER (WHERE label = 1) AS clicks,
       count(*) FILTER (WHERE label = 1) / count(*) AS ctr,
       (count(*) FILTER (WHERE label = 1) / count(*)) * (1 - count(*) FILTER (WHERE label = 1) / count(*)) AS label_var
FROM click_log
GROUP BY categ_6
"""
