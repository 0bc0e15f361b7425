"""The L1 fit against its own conditions for a minimum, on made-up rows and on the click log."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import l1_logistic
from tessera.plans import click


@pytest.mark.parametrize("new", [1, 200])
def test_slopes_meet_the_penalty(spark, monkeypatch, new):
    monkeypatch.setattr(l1_logistic, "NEW_FEATURES", new)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 9)) * (rng.random((600, 9)) < 0.5)
    y = (x[:, 0] * 2 - x[:, 4] + rng.normal(size=600) > 0.5).astype(int)
    labels = spark.createDataFrame([(i, int(v)) for i, v in enumerate(y)], "id long, label int")
    entries = spark.createDataFrame([(int(i), int(j) * 1000, float(x[i, j])) for i, j in zip(*np.nonzero(x))], "id long, idx long, value double")
    found = l1_logistic.fit(l1_logistic.packed_rows(labels, entries, "id"), 0.05)
    weights = np.zeros(9)
    weights[found.idx // 1000] = found.weights
    slope = x.T @ (1 / (1 + np.exp(-(found.bias + x @ weights))) - y) / 600
    assert {0, 4} <= set(found.idx // 1000) and len(found.idx) < 9
    assert np.allclose(slope[weights != 0], -0.05 * np.sign(weights[weights != 0]), atol=2e-4) and abs(slope).max() < 0.0502


def test_equal_labels_have_no_fit(spark):
    labels = spark.createDataFrame([(1, 1), (2, 1)], "id long, label int")
    entries = spark.createDataFrame([(1, 0, 1.0)], "id long, idx long, value double")
    assert l1_logistic.fit(l1_logistic.packed_rows(labels, entries, "id"), 0.05) is None
    assert l1_logistic.fit(l1_logistic.packed_rows(labels.limit(0), entries, "id"), 0.05) is None


def test_selected_click_features_are_named(spark, sf001):
    rows = click.selected_features(spark, sf001).collect()
    assert rows and all(abs(r.weight) > 0.01 and (r.value is None) == (r.idx < 13) == r.column_name.startswith("int_") for r in rows)
    dictionary = click.category_dictionary(spark, sf001).where(F.col("idx").isin([r.idx for r in rows])).collect()
    assert {(r.idx, r.column_name, r.value) for r in rows if r.idx >= 13} == {(r.idx, r.column_name, r.value) for r in dictionary}
