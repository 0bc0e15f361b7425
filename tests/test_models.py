import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tessera.plans import click, comments


def test_click_model_beats_base_rate_on_held_out_rows(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError):
        click.batch_scoring(spark, sf001, model_dir=str(tmp_path))
    rows = {r["split"]: r for r in click.model_training(spark, sf001, out_dir=str(tmp_path)).collect()}
    scored = click.batch_scoring(spark, sf001, model_dir=str(tmp_path))
    assert scored.count() == click.clicks(spark, sf001).count()
    assert scored.where("probability between 0 and 1 and prediction = int(probability > 0.6)").count() == scored.count()
    assert set(rows) == {"train", "test"}
    assert rows["test"]["log_loss"] < rows["test"]["base_log_loss"]
    assert rows["test"]["roc_auc"] >= 0.60


def test_logistic_text_model_auc_on_labels_with_positives(spark, sf001, tmp_path):
    report = comments.model_comparison(spark, sf001, str(tmp_path))
    saved = LogisticRegressionModel.load(f"{tmp_path}/models/logistic_l2/toxic")
    assert saved.numFeatures == spark.read.parquet(f"{tmp_path}/vocabulary").count()
    assert report.count() == 18
    split = comments.split(spark, sf001)
    labelled = comments.comments(spark, sf001).join(split, "comment_id")
    for r in report.where(F.col("model") == "logistic_l2").collect():
        pos = labelled.where(F.col(r["target"]) == 1).groupBy("split").count().collect()
        counts = {p["split"]: p["count"] for p in pos}
        if counts.get("train", 0) >= 5 and counts.get("test", 0) >= 5:
            assert r["roc_auc"] >= 0.75, r


def test_cached_comments_have_as_many_partitions_as_their_rows_need(spark, sf0001, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    for rows in (1, 200_000):
        monkeypatch.setattr(comments, "PARTITION_ROWS", rows)
        data = comments.TextData(spark, sf0001)
        expected = max(cores, -(-data.n_train // rows))
        assert data.weights.rdd.getNumPartitions() == data.binary.rdd.getNumPartitions() == expected
        data.release()
