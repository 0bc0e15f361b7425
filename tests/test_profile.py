import numpy as np
import pytest

from tessera.operators import profile as pr
from tessera.plans import click


def test_exact_quartiles_match_numpy(spark, sf001):
    got = {r["column_name"]: r for r in click.summary(spark, sf001).collect()}
    pdf = click.clicks(spark, sf001).select("int_1", "int_5").toPandas()
    for c in ["int_1", "int_5"]:
        v = pdf[c].dropna().to_numpy()
        for q, key in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert got[c][key] == pytest.approx(np.quantile(v, q), rel=1e-12)


def test_histogram_counts_sum_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, None), (float("nan"), 5.0)], "a double, b double")
    rows = pr.histograms(df, ["a", "b"], 4).collect()
    a = [r for r in rows if r["column_name"] == "a"]
    b = {r["bin"]: r["n"] for r in rows if r["column_name"] == "b"}
    assert sum(r["n"] for r in a) == 3 and len(a) == 4
    assert b[0] == 3 and sum(b.values()) == 3
