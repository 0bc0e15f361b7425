"""Evaluation jobs over delivered scoring runs (``comment_scores``).

Scores are unpivoted to one row per model, target and comment, exact repeats
counted once, and labelled from ``comments``; every metric then runs over
that one long table grouped by (model, target).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import evaluation as ev
from tessera.operators import stacking as st
from tessera.operators.sampling import digest_split
from tessera.session import job_dir
from tessera.sources.tables import LABELS, read_table

KEYS = ["model", "target"]


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """(model, target, comment_id, y, p) from the scoring runs and the comment labels."""
    scores = read_table(spark, root, "comment_scores").dropDuplicates(["comment_id", "model"])
    labels = read_table(spark, root, "comments").select("comment_id", *[F.col(c).alias(f"y_{c}") for c in LABELS])
    joined = scores.join(labels, "comment_id")
    cells = F.array(
        *[F.struct(F.lit(c).alias("target"), F.col(f"y_{c}").alias("y"), F.col(c).alias("p")) for c in LABELS]
    )
    return joined.select("model", "comment_id", F.inline(cells)).select("model", "target", "comment_id", "y", "p")


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return ev.roc_curve(scored_rows(spark, root), KEYS)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return ev.curve_metrics(scored_rows(spark, root), KEYS).select(*KEYS, "roc_auc", "n_pos", "n_neg")


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return ev.curve_metrics(scored_rows(spark, root), KEYS).select(*KEYS, "average_precision")


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    return ev.log_loss(scored_rows(spark, root), KEYS)


def classification_report(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    return ev.classification_report(scored_rows(spark, root), KEYS, threshold)


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    return ev.best_threshold(scored_rows(spark, root), KEYS)


def multilabel_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.multilabel_metrics(scored_rows(spark, root))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    per = ev.multilabel_metrics(scored_rows(spark, root)).where(F.col("target") != "macro")
    return ev.compare_models(per).select(
        "model", "mean_roc_auc", "mean_recall", "mean_average_precision", "n_targets", "rank"
    )


def stacked_scores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Scores of test comments learned per label from all delivered runs.

    A NaN score counts as missing; a comment scored by any model gets a row
    for every label.  Without a single training comment there are no rows.
    ``out_dir`` keeps the models, their ``scales`` and, over test comments
    that every model scored, ``auc``: each run's ROC AUC per label beside that
    of the combination, named 'combined'.
    """
    out_dir = out_dir or job_dir(spark, "stacked-scores", fresh=True)
    rows = scored_rows(spark, root).withColumn("p", F.when(~F.isnan("p"), F.col("p"))).withColumn("split", digest_split("comment_id"))
    rows.write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    models = sorted(r.model for r in rows.where("p is not null").select("model").distinct().collect())  # one per run
    st.model_scales(rows.where("split = 'train'")).write.parquet(f"{out_dir}/scales")
    scales = spark.read.parquet(f"{out_dir}/scales")
    known = rows.where("p is not null").select("comment_id").distinct()
    features = st.stack_features(rows.join(known, "comment_id", "left_semi"), scales, models, "comment_id").withColumn("split", digest_split("comment_id"))
    features.write.partitionBy("split").parquet(f"{out_dir}/features")
    features = spark.read.schema(features.schema).parquet(f"{out_dir}/features")
    fitted = st.fit_stack(features.where("split = 'train'"), LABELS, f"{out_dir}/models")
    st.apply_stack(features.where("split = 'test'"), fitted, "comment_id").write.parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")

    test = rows.where("split = 'test' and p is not null")
    complete = test.groupBy("comment_id", "target").agg(F.count_distinct("model").alias("n")).where(F.col("n") == len(models)).drop("n")
    combined = scores.select(F.lit("combined").alias("model"), "target", "comment_id", "y", F.col("score").alias("p"))
    judged = test.select(combined.columns).unionByName(combined).join(complete, ["comment_id", "target"], "left_semi")
    ev.curve_metrics(judged, KEYS).select(*KEYS, "roc_auc", "n_pos", "n_neg").write.parquet(f"{out_dir}/auc")
    return scores.select("comment_id", "target", "score", (F.col("score") > 0.5).cast("int").alias("prediction"))


# Reference SQL (DuckDB dialect) for mean log loss per model and label, used in tests.
LOG_LOSS_SQL = """
WITH s AS (SELECT DISTINCT * FROM comment_scores),
long AS (
  UNPIVOT s ON toxic, severe_toxic, obscene, threat, insult, identity_hate INTO NAME target VALUE p
),
lab AS (
  UNPIVOT (SELECT comment_id, toxic, severe_toxic, obscene, threat, insult, identity_hate FROM comments)
  ON toxic, severe_toxic, obscene, threat, insult, identity_hate INTO NAME target VALUE y
)
SELECT long.model, long.target,
       avg(CASE WHEN y = 1 THEN -ln(p + 1e-16) ELSE -ln(1 - p + 1e-16) END) AS log_loss,
       count(*) AS n
FROM long JOIN lab USING (comment_id, target)
GROUP BY ALL
"""
