"""Text preparation on comments made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import comments
from tessera.sources.tables import COMMENTS, WORD_FORMS


def test_preparation_drops_stop_words_and_takes_one_lemma(spark, tmp_path):
    texts = ["The votes VOTE running", "votes", "the", "", None] * 20
    rows = [(f"{i:04}", t) + (0,) * 6 for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COMMENTS).write.parquet(f"{tmp_path}/comments.parquet")
    forms = [("the", None, True), ("votes", "vote", False), ("vote", "ballot", False), ("running", "", False)]
    spark.createDataFrame(forms, WORD_FORMS).write.parquet(f"{tmp_path}/word_forms.parquet")
    found = comments.text_preparation(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    assert {r.term for r in found.select("term").distinct().collect()} == {"vote", "ballot", "running"}
    assert found.select("comment_id").distinct().count() == 40
    assert all(abs(r.s - 1) < 1e-9 for r in found.groupBy("comment_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect())
    assert {r.split for r in found.select("split").distinct().collect()} == {"train", "test"}


def test_singular_values_equal_a_dense_decomposition(spark, sf001):
    found = {r.component: r for r in comments.lsa(spark, sf001, k=6, n_terms=5).collect()}
    weights = comments.tfidf(spark, sf001).toPandas().pivot(index="comment_id", columns="term", values="weight").fillna(0.0)
    _, values, loadings = np.linalg.svd(weights.to_numpy(), full_matrices=False)
    assert [found[c + 1].singular_value for c in range(6)] == pytest.approx(values[:6].tolist(), rel=1e-6)
    assert found[1].top_terms[0] == weights.columns[abs(loadings[0]).argmax()]
