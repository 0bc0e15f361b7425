"""Comment moderation jobs: label statistics, text features and per-label models.

All text models share one split (70/30 by a hash of the comment id and a
seed) and fit their vocabulary and idf on training comments only.  Each
model family is fitted once per label, most with Spark ML on JVM-side vectors;
predictions are written in long form (comment, model, target, score).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import evaluation as ev
from tessera.operators import joint_network as jn
from tessera.operators import label_networks as ln
from tessera.operators import profile as pr
from tessera.operators import sampling as sa
from tessera.operators import sparse_models as sp
from tessera.operators import text as tx
from tessera.session import job_dir, stored
from tessera.sources.tables import LABELS, read_table

KEY = "comment_id"


def comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comments")


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    df = comments(spark, root)
    agg = df.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in LABELS]).first()  # one row
    rows = [(c, int(agg[c] or 0), (agg[c] or 0) / agg["n"] if agg["n"] else None) for c in LABELS]
    return spark.createDataFrame(rows, "target string, positives long, share double")


def label_overlap(spark: SparkSession, root: str) -> DataFrame:
    return comments(spark, root).groupBy(*LABELS).agg(F.count(F.lit(1)).cast("long").alias("n"))


def label_correlation(spark: SparkSession, root: str) -> DataFrame:
    return pr.correlation_matrix(comments(spark, root), LABELS, zero_missing=False)


def tokens(spark: SparkSession, root: str) -> DataFrame:
    return tx.tokenize(comments(spark, root))


def vocabulary(spark: SparkSession, root: str, min_df: int = 5, max_features: int = 30000) -> DataFrame:
    return tx.vocabulary(tokens(spark, root), min_df, max_features).select("term", "df", "count", "idx")


def tfidf(spark: SparkSession, root: str, min_df: int = 5, max_features: int = 30000) -> DataFrame:
    toks = tokens(spark, root)
    vocab = tx.vocabulary(toks, min_df, max_features)
    return tx.tfidf_long(toks, vocab, comments(spark, root).count())


def top_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    df = comments(spark, root)
    toks = tx.tokenize(df).join(df.select(KEY, *LABELS), KEY)
    return tx.top_terms(toks, LABELS, k)


def lexicon_hits(spark: SparkSession, root: str) -> DataFrame:
    return tx.lexicon_hits(tokens(spark, root), read_table(spark, root, "word_lists"))


def split(spark: SparkSession, root: str, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    return sa.split_by_key(comments(spark, root).select(KEY), KEY, {"train": 1 - test_share, "test": test_share}, seed)


def text_preparation(spark: SparkSession, root: str, strip_accents: str | None = None, min_df: int = 5,
                     max_features: int = 30000, out_dir: str | None = None) -> DataFrame:
    """TF-IDF features of base forms without stop words, for train and test comments.

    The split depends on the MD5 of a comment's id alone, so other tools can
    repeat it.  Vocabulary and document frequencies come from training
    comments and are saved beside the features, in ``out_dir``.
    """
    out_dir = out_dir or f"{job_dir(spark, 'comments', fresh=True)}/prepared"
    split_of = sa.digest_split(KEY)
    df = comments(spark, root)
    counts = tx.base_forms(tx.term_counts(tx.tokenize(df, strip_accents=strip_accents)), read_table(spark, root, "word_forms"))
    counts.withColumn("split", split_of).write.parquet(f"{out_dir}/counts")
    counts = spark.read.parquet(f"{out_dir}/counts")
    tx.frequent_terms(counts.where("split = 'train'"), min_df, max_features).write.parquet(f"{out_dir}/vocabulary")
    n_train = df.where(split_of == "train").count()
    features = tx.weigh_terms(counts, spark.read.parquet(f"{out_dir}/vocabulary"), n_train)
    features.select(KEY, "term", "weight", "split").write.partitionBy("split").parquet(f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features").select(KEY, "split", "term", "weight")


LSA_SCHEMA = T.StructType(
    [
        T.StructField("component", T.IntegerType()),
        T.StructField("singular_value", T.DoubleType()),
        T.StructField("top_terms", T.ArrayType(T.StringType())),
    ]
)


def lsa(spark: SparkSession, root: str, k: int = 20, n_terms: int = 10) -> DataFrame:
    """Top singular values and term loadings of the uncentred TF-IDF matrix.

    The matrix stays distributed (a ``RowMatrix`` of sparse rows); only the
    k right singular vectors (vocabulary x k) come back to the driver.
    """
    df = comments(spark, root)
    toks = tx.tokenize(df)
    vocab = tx.vocabulary(toks)
    vocab_rows = vocab.orderBy("idx").collect()  # at most max_features rows
    vecs = tx.tfidf_vectors(toks, vocab_rows, df.count())
    width = len(vocab_rows)
    rows = MLUtils.convertVectorColumnsFromML(vecs.select("features"), "features").persist()
    mat = RowMatrix(rows, numCols=width) if width else None
    if not width:
        return spark.createDataFrame([], LSA_SCHEMA)
    svd = mat.computeSVD(min(k, width), computeU=False)
    rows.unpersist()
    s = svd.s.toArray()
    V = svd.V.toArray()
    terms = [r["term"] for r in vocab_rows]
    out = []
    for c in range(len(s)):
        load = V[:, c]
        order = sorted(range(width), key=lambda i: (-abs(load[i]), terms[i]))[:n_terms]
        out.append((c + 1, float(s[c]), [terms[i] for i in order]))
    return spark.createDataFrame(out, LSA_SCHEMA)


# --- models ---------------------------------------------------------------

PARTITION_ROWS = 200_000  # training comments in one cached partition


def _partitions(spark: SparkSession, n_train: int) -> int:
    """Every pass of a fit sends one sum a partition, so their number follows the rows, not the shuffles before."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_train / PARTITION_ROWS))


class TextData:
    """Split comments with train-fitted vocabulary and vectors, cached for several fits."""

    def __init__(self, spark: SparkSession, root: str, seed: int = 42, min_df: int = 5, max_features: int = 30000):
        df = comments(spark, root)
        labelled = sa.split_by_key(df, KEY, {"train": 0.7, "test": 0.3}, seed)
        toks = tx.tokenize(labelled).join(labelled.select(KEY, "split", *LABELS), KEY)
        train_toks = toks.where(F.col("split") == "train")
        self.n_train = train_toks.count()
        self.vocab = tx.vocabulary(train_toks, min_df, max_features)
        self.vocab_rows = self.vocab.orderBy("idx").collect()  # at most max_features rows
        self.width = len(self.vocab_rows)
        cols = [KEY, "split", *[F.col(l).cast("double").alias(l) for l in LABELS]]
        weights = tx.tfidf_vectors(toks, self.vocab_rows, self.n_train).select(*cols, "features")
        binary = tx.tfidf_vectors(toks, self.vocab_rows, self.n_train, binary=True, out="features")
        parts = _partitions(spark, self.n_train)
        self.weights = weights.repartition(parts, KEY).persist()
        self.binary = binary.select(*cols, "features").repartition(parts, KEY).persist()

    def release(self):
        self.weights.unpersist()
        self.binary.unpersist()


def _fit_score(data: DataFrame, label: str, estimator, splits=("test",), save_to: str | None = None) -> DataFrame:
    """Scores of one label's model; ``save_to`` keeps the model, unless training has one class only."""
    train = data.where(F.col("split") == "train")
    n_pos = train.where(F.col(label) == 1).limit(1).count()
    n_neg = train.where(F.col(label) == 0).limit(1).count()
    scored = data.where(F.col("split").isin(*splits))
    if not (n_pos and n_neg):
        rate = 1.0 if n_pos else 0.0
        return scored.select(KEY, "split", F.lit(label).alias("target"), F.col(label).alias("y"), F.lit(rate).alias("score"))
    model = estimator.copy().setLabelCol(label).fit(train)
    if save_to:
        model.save(save_to)
    out = model.transform(scored)
    return out.select(KEY, "split", F.lit(label).alias("target"), F.col(label).alias("y"),
                      vector_to_array("probability")[1].alias("score"))


def _predictions(parts: list[DataFrame], threshold: float = 0.5) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("prediction", F.when(F.col("score") > threshold, 1).otherwise(0))


def _estimator(family: str, width: int, n_train: int, seed: int = 42, kind: str = "multinomial",
               alpha: float = 1.0, c: float = 1.0):
    if family == "logistic":
        # sklearn's C scales the summed loss; Spark penalises the mean loss by regParam / 2 * ||w||^2
        return LogisticRegression(featuresCol="features", regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0,
                                  standardization=False, maxIter=200, aggregationDepth=3)
    if family == "naive_bayes":
        return NaiveBayes(featuresCol="features", modelType=kind, smoothing=alpha)
    if family == "gbt":
        return GBTClassifier(featuresCol="features", maxIter=20, maxDepth=3, stepSize=0.3, seed=seed)
    raise ValueError(family)


def _model_job(spark: SparkSession, root: str, family: str, kind: str = "multinomial", alpha: float = 1.0,
               splits=("test",)) -> DataFrame:
    data = TextData(spark, root)
    try:
        src = data.binary if (family == "naive_bayes" and kind == "bernoulli") else data.weights
        est = _estimator(family, data.width, data.n_train, kind=kind, alpha=alpha)
        preds = _predictions([_fit_score(src, label, est, splits) for label in LABELS])
        out = f"{job_dir(spark, 'comments', fresh=True)}/{family}_{kind}_predictions"
        preds.write.mode("overwrite").parquet(out)
        return spark.read.parquet(out)
    finally:
        data.release()


def logistic_models(spark: SparkSession, root: str) -> DataFrame:
    return _model_job(spark, root, "logistic").where(F.col("split") == "test").select(KEY, "target", "score", "prediction")


def naive_bayes(spark: SparkSession, root: str, kind: str = "multinomial", alpha: float | None = None) -> DataFrame:
    """One naive Bayes model per label.

    Unless ``alpha`` is given, each label's smoothing is the one with the best
    ROC AUC in a cross-validation within the training comments.
    """
    chosen = dict.fromkeys(LABELS, alpha) if alpha else best_smoothing(spark, root, kind)
    data = TextData(spark, root)
    try:
        source = data.binary if kind == "bernoulli" else data.weights
        parts = [_fit_score(source, label, _estimator("naive_bayes", data.width, data.n_train, kind=kind, alpha=chosen[label])) for label in LABELS]
        return stored(_predictions(parts).select(KEY, "target", "score", "prediction"), "comments")
    finally:
        data.release()


def best_smoothing(spark: SparkSession, root: str, kind: str, alphas: tuple[float, ...] = (0.01, 0.1, 0.5, 1.0, 2.0, 10.0),
                   folds: int = 3, seed: int = 42) -> dict[str, float]:
    """The smoothing with the best cross-validated ROC AUC per label, the smaller of equal ones; 1.0 for labels of one class."""
    train, _, vocab = sparse_comments(spark, root, seed)
    fold = F.floor(sa.key_uniform(F.col(KEY), seed + 1) * folds).cast("int")
    scored = sp.cross_validated_bayes(train.withColumn("fold", fold), KEY, LABELS, vocab.count(), folds, [(kind, a) for a in alphas])
    auc = ev.curve_metrics(scored, ["target", "alpha"]).where("roc_auc is not null")
    best = auc.groupBy("target").agg(F.min_by("alpha", F.struct(-F.col("roc_auc"), "alpha")).alias("alpha")).collect()  # one row a label
    return dict.fromkeys(LABELS, 1.0) | {r.target: r.alpha for r in best}


def mlp(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """One network per label, fitted on sparse rows of training comments, scores every test comment."""
    labelled = sa.split_by_key(comments(spark, root), KEY, {"train": 0.7, "test": 0.3}, seed)
    tokens = tx.tokenize(labelled).join(labelled.select(KEY, "split", *LABELS), KEY)
    tokens = stored(tokens.withColumn("row", F.monotonically_increasing_id()), "comments")  # ids may repeat
    train = tokens.where("split = 'train'")
    vocab = stored(tx.vocabulary(train), "comments")
    n_train = train.count()
    weighted = tx.weigh_terms(tx.term_counts(tokens, "row"), vocab, n_train, "row")
    rows = sp.all_sparse_rows(tokens.select("row", KEY, "split", *LABELS), weighted, "row")
    rows = stored(rows.repartition(_partitions(spark, n_train), "row"), "comments")
    networks = ln.fit(rows.where("split = 'train'"), KEY, LABELS, vocab.count(), seed=seed)
    scores = jn.score(rows.where("split = 'test'"), networks, KEY, LABELS)
    return stored(scores.withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0)), "comments")


def joint_network(spark: SparkSession, root: str, steps: int = 60, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """One network with six outputs, fitted on training comments, scores every test comment.

    ``out_dir`` keeps the vocabulary, the network and a report per label.
    """
    out_dir = out_dir or f"{job_dir(spark, 'comments', fresh=True)}/joint_network"
    train, test, vocab = sparse_comments(spark, root, seed)
    vocab.write.parquet(f"{out_dir}/vocabulary")
    network = jn.fit(train, LABELS, vocab.count(), steps, seed=seed)
    jn.save(spark, network, f"{out_dir}/network")
    scores = stored(jn.score(test, network, KEY, LABELS), "comments")
    truth = test.select(KEY, *LABELS).unpivot(KEY, LABELS, "target", "y")
    scored = scores.withColumnRenamed("score", "p").join(truth, [KEY, "target"])
    report = ev.classification_report(scored, ["target"]).join(ev.curve_metrics(scored, ["target"]).select("target", "roc_auc"), "target")
    report.write.parquet(f"{out_dir}/report")
    return scores.withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))


def sparse_comments(spark: SparkSession, root: str, seed: int = 42) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Training and test comments as sparse TF-IDF rows with labels, and the vocabulary; terms come from training comments only."""
    df = sa.split_by_key(comments(spark, root), KEY, {"train": 0.7, "test": 0.3}, seed)
    train = stored(df.where("split = 'train'"), "comments")
    vocab = stored(tx.frequent_terms(tx.term_counts(tx.tokenize(train))), "comments")
    n_train = train.count()

    def rows(part: DataFrame) -> DataFrame:
        weighted = tx.weigh_terms(tx.term_counts(tx.tokenize(part)), vocab, n_train)
        return stored(sp.all_sparse_rows(part.select(KEY, *LABELS), weighted, KEY), "comments")

    return rows(train), rows(df.where("split = 'test'")), vocab


def nearest_neighbours(spark: SparkSession, root: str, k: int = 100, seed: int = 42) -> DataFrame:
    """Vote of the k most similar training comments per label, for every test comment.

    The search is exact over all training comments, so its work grows with
    test comments times training comments.
    """
    train, test, _ = sparse_comments(spark, root, seed)
    scores = sp.neighbour_scores(test, train, KEY, LABELS, k)
    return stored(scores.withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0)), "comments")


BAYES_SETTINGS = [(kind, alpha) for kind in ("multinomial", "bernoulli") for alpha in (0.1, 0.5, 1.0, 2.0, 10.0)]


def bayes_grid_search(spark: SparkSession, root: str, max_features: tuple[int, ...] = (1000, 3000, 4000, 6000, 10_000),
                      folds: int = 3, seed: int = 42) -> DataFrame:
    """Best vectorizer and naive Bayes settings per label, by precision, recall and ROC AUC.

    Tries vocabularies of several sizes, with and without stop words, two
    kinds of naive Bayes and several smoothings, by cross-validation on
    training comments.  One row per label and metric: the winning settings
    and their score.  Equal scores go to the smaller vocabulary, then to the
    one without stop words, the kind first by name and the smaller smoothing.
    """
    df = sa.split_by_key(comments(spark, root), KEY, {"train": 0.7, "test": 0.3}, seed).where("split = 'train'")
    fold = F.floor(sa.key_uniform(F.col(KEY), seed + 1) * folds).cast("int")
    train = stored(df.withColumn("fold", fold), "comments")
    n_train = train.count()
    every = stored(tx.term_counts(tx.tokenize(train)), "comments")
    stops = read_table(spark, root, "word_forms").where("stop_word").select(F.col("form").alias("term"))
    results = []
    for stop_words, counts in ((True, every), (False, every.join(stops, "term", "left_anti"))):
        for size in sorted(max_features):
            vocab = stored(tx.frequent_terms(counts, max_features=size), "comments")
            width = vocab.count()
            rows = sp.all_sparse_rows(train.select(KEY, "fold", *LABELS), tx.weigh_terms(counts, vocab, n_train), KEY)
            scored = sp.cross_validated_bayes(stored(rows, "comments"), KEY, LABELS, width, folds, BAYES_SETTINGS)
            results.append(scored.withColumns({"max_features": F.lit(size), "stop_words": F.lit(stop_words)}))
            if width < size:  # larger vocabularies hold the same terms, and equal scores go to the smaller
                break
    scored = stored(reduce(DataFrame.unionByName, results), "comments")
    setting = ["max_features", "stop_words", "kind", "alpha"]
    auc = ev.curve_metrics(scored, ["target", *setting]).select("target", *setting, "roc_auc")
    report = ev.classification_report(scored, ["target", *setting]).join(auc, ["target", *setting])
    metrics = report.unpivot(["target", *setting], ["precision", "recall", "roc_auc"], "metric", "score").where("score is not null")
    best = F.min_by(F.struct(*setting, "score"), F.struct(-F.col("score"), *setting))
    return metrics.groupBy("target", "metric").agg(best.alias("best")).select("target", "metric", "best.*")


def boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees per label; train and test AUC per label are written to show overfitting."""
    preds = _model_job(spark, root, "gbt", splits=("train", "test"))
    auc = ev.curve_metrics(preds.select("split", "target", "y", F.col("score").alias("p")), ["split", "target"])
    auc.select("split", "target", "roc_auc").write.parquet(f"{job_dir(spark, 'comments', fresh=True)}/gbt_auc")
    return preds.where(F.col("split") == "test").select(KEY, "target", "score", "prediction")


def model_comparison(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Logistic, Bernoulli and multinomial naive Bayes per label, compared on held-out comments.

    ``out_dir`` keeps the vocabulary, the models as models/<model>/<label>,
    and the predictions.
    """
    data = TextData(spark, root)
    base = out_dir or f"{job_dir(spark, 'comments', fresh=True)}/comparison"
    try:
        specs = [
            ("logistic_l2", data.weights, _estimator("logistic", data.width, data.n_train)),
            ("naive_bayes_bernoulli", data.binary, _estimator("naive_bayes", data.width, data.n_train, kind="bernoulli")),
            ("naive_bayes_multinomial", data.weights, _estimator("naive_bayes", data.width, data.n_train)),
        ]
        parts = []
        for name, src, est in specs:
            parts += [
                _fit_score(src, label, est, save_to=f"{base}/models/{name}/{label}").withColumn("model", F.lit(name))
                for label in LABELS
            ]
        preds = _predictions(parts)
        preds.select(KEY, "model", "target", "score", "y").write.parquet(f"{base}/predictions")
        data.vocab.write.parquet(f"{base}/vocabulary")
        long = spark.read.parquet(f"{base}/predictions").withColumnRenamed("score", "p")
        cm = ev.curve_metrics(long, ["model", "target"])
        rep = ev.classification_report(long, ["model", "target"], 0.5).select("model", "target", "recall")
        return cm.join(rep, ["model", "target"]).select(
            "model", "target", "roc_auc", "average_precision", "recall", F.col("n_pos").alias("n_test_pos")
        )
    finally:
        data.release()


# Reference SQL (DuckDB dialect) for label combinations, used in tests.
LABEL_OVERLAP_SQL = """
SELECT toxic, severe_toxic, obscene, threat, insult, identity_hate, count(*) AS n
FROM comments
GROUP BY ALL
"""
