"""Click profiles, encodings and curves against plain NumPy versions over a small made-up log."""

from collections import Counter

import numpy as np
import pytest

from tessera.operators import features as fe
from tessera.plans import click
from tessera.sources.tables import CATEGORICAL_CLICK as CAT
from tessera.sources.tables import CLICK_LOG
from tessera.sources.tables import NUMERIC_CLICK as NUM

missing = lambda v: v is None or v != v


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """Folder of the log and its rows: nulls, nan, a constant and an empty column, and repeated rows."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(90):
        numbers = [None if u < 0.1 else float("nan") if u < 0.15 else float(x) for u, x in zip(rng.random(13), rng.integers(-1, 9, 13), strict=True)]
        numbers[11], numbers[12] = 3.0, None
        numbers[0] = float(rng.integers(0, 40)) if i % 9 else None
        label = int(rng.random() < 0.2 + 0.015 * (numbers[0] or 0))
        rows.append((i, label, *numbers, *[[None, "", "a", "b", "é"][k] for k in rng.integers(0, 5, 26)]))
    rows += rows[:7]
    root = tmp_path_factory.mktemp("clicks")
    spark.createDataFrame(rows, CLICK_LOG).write.parquet(f"{root}/click_log.parquet")
    return str(root), rows


def filled(rows):
    """Numeric columns with means in place of missing values; the empty column stays nan."""
    x = np.array([[np.nan if missing(v) else v for v in r[2:15]] for r in rows])
    means = np.array([c[~np.isnan(c)].mean() if (~np.isnan(c)).any() else np.nan for c in x.T])
    return np.where(np.isnan(x), means, x)


def test_column_profiles(spark, log):
    root, rows = log
    numeric = {r.column_name: r for r in click.numeric_profile(spark, root).collect()}
    ids = {r.column_name: r for r in click.feature_cardinality(spark, root).collect()}
    for i, c in enumerate(NUM):
        values = np.array([r[2 + i] for r in rows if not missing(r[2 + i])])
        got, gaps = numeric[c], len(rows) - len(values)
        assert (got.n_missing, got.n_distinct) == (gaps, len(set(values)) + (gaps > 0))
        assert got.pct_missing == pytest.approx(100 * gaps / len(rows))
        assert (ids[c].feature_id, ids[c].n_distinct) == (i, len(set(values)))
        if len(values):
            away = values - values.mean()
            assert (got.mean, got.min, got.max, got.stddev, got.variance) == pytest.approx((values.mean(), values.min(), values.max(), values.std(), values.var()))
            assert got.skewness == (pytest.approx((away**3).mean() / values.std() ** 3) if values.std() else None)
    for i, c in enumerate(CAT):
        assert (ids[c].feature_id, ids[c].n_distinct) == (13 + i, len({r[15 + i] for r in rows} - {None, ""}))
    for r in click.categorical_profile(spark, root).collect():
        seen = Counter(row[15 + CAT.index(r.column_name)] for row in rows)
        assert (r.n_distinct, r.n_empty, r.n_null) == (len(seen), seen[""], seen[None])
        assert r.pct_empty == pytest.approx(100 * (seen[""] + seen[None]) / len(rows))


def test_correlations(spark, log):
    root, rows = log
    x = np.array([[0.0 if missing(v) else v for v in r[2:15]] for r in rows])
    y = np.array([r[1] for r in rows], float)
    varies = x.std(0) > 0
    for r in click.label_association(spark, root).collect():
        i = NUM.index(r.column_name)
        assert r.n == len(rows) and r.covariance == pytest.approx(np.cov(x[:, i], y)[0, 1], abs=1e-12)
        assert r.correlation == (pytest.approx(np.corrcoef(x[:, i], y)[0, 1]) if varies[i] else None)
    pairs = click.correlation_matrix(spark, root).collect()
    assert len(pairs) == 169
    for r in pairs:
        i, j = NUM.index(r.a), NUM.index(r.b)
        assert r.r == (pytest.approx(np.corrcoef(x[:, i], x[:, j])[0, 1]) if varies[i] and varies[j] else None)


def test_pairs_and_filled_rows(spark, log):
    root, rows = log
    means = filled(rows)
    pairs = {r.impression_id: [tuple(p) for p in r.features] for r in click.feature_pairs(spark, root).collect()}
    prepared = {r.impression_id: r for r in click.data_preparation(spark, root).collect()}
    for row, full in zip(rows, means, strict=True):
        numbers = ["nan" if missing(v) else str(int(v)) for v in row[2:15]]
        words = [v or "UNSPECIFIED" for v in row[15:]]
        assert pairs[row[0]] == list(enumerate(numbers + words))
        got = prepared[row[0]]
        assert [got[c] for c in CAT] == words and got[NUM[12]] is None
        assert [got[c] for c in NUM[:12]] == pytest.approx(full[:12].tolist())


def test_scores_entries_and_components(spark, log):
    root, rows = log
    x = filled(rows)[:, :12]
    spread = x.std(0, ddof=1)
    z = np.divide(x - x.mean(0), spread, out=np.zeros_like(x), where=spread > 1e-12)
    standard = {r.impression_id: r for r in click.standardize(spark, root).collect()}
    assert len(standard) == 90
    for i in range(90):
        assert [standard[i][c] for c in NUM[:11]] == pytest.approx(z[i, :11].tolist())
        assert standard[i][NUM[11]] is None and standard[i][NUM[12]] is None

    names = sorted({(13 + i, v) for r in rows for i, v in enumerate(r[15:]) if v})
    index = {name: 13 + k for k, name in enumerate(names)}
    want = {(r[0], i): v for r, full in zip(rows, x, strict=True) for i, v in enumerate(full) if v}
    want |= {(r[0], index[13 + i, v]): 1.0 for r in rows for i, v in enumerate(r[15:]) if v}
    entries = click.one_hot(spark, root).collect()
    assert {(r.impression_id, r.idx): r.value for r in entries} == pytest.approx(want) and len(entries) == len(want)

    cov = np.cov(z.T)
    values = np.sort(np.linalg.eigvalsh(cov))[::-1]
    found = click.pca(spark, root, k=3).toPandas()
    for c, part in found.groupby("component"):
        v = part.set_index("column_name").loading[NUM].to_numpy()
        assert v[12] == pytest.approx(0) and v[np.abs(v).argmax()] > 0 and v @ v == pytest.approx(1)
        assert cov @ v[:12] == pytest.approx(values[c - 1] * v[:12], abs=1e-9)
        assert part.explained_ratio.iloc[0] == pytest.approx(values[c - 1] / values.sum())


def test_log_rule(spark):
    df = spark.createDataFrame([(v,) for v in (None, -3.0, 2.0, 2.5, 100.0)], "x double")
    assert [r[0] for r in df.select(fe.log_compress(df.x)).collect()] == [None, -3.0, 2.0, pytest.approx(2 * np.log(2.5)), pytest.approx(2 * np.log(100))]


def test_descent_follows_the_gradient(spark, log):
    root, rows = log
    x = np.array([[np.nan if missing(v) else v for v in r[2:14]] for r in rows])
    y, test = np.array([r[1] for r in rows]), np.array([r[0] % 4 == 0 for r in rows])
    x = x[:, :11]  # the constant and the empty column add nothing
    z = np.nan_to_num((x - np.nanmean(x[~test], 0)) / np.nanstd(x[~test], 0, ddof=1))
    z = np.column_stack([np.ones(len(z)), z])
    w = np.append(y[~test].mean(), np.zeros(11))
    for r in click.gradient_descent_curve(spark, root, steps=3).orderBy("step").collect():
        p = 1 / (1 + np.exp(-z @ w))
        loss = -np.where(y == 1, np.log(p), np.log(1 - p))
        assert (r.train_log_loss, r.test_log_loss) == pytest.approx((loss[~test].mean(), loss[test].mean()))
        w = w - 0.1 * z[~test].T @ (p - y)[~test] / (~test).sum()


def test_fitted_rates_balance_observed_ones(spark, log):
    root, rows = log
    bins = click.logit_curve(spark, root).toPandas()
    known = [(r[2], r[1]) for r in rows if not missing(r[2])]
    x, y = np.array(known).T
    x = np.where(x > 2, 2 * np.log(np.maximum(x, 1)), x)
    p = 1 / (1 + np.exp(-(bins.intercept[0] + bins.slope[0] * x)))
    assert len(bins) == 25 and bins.n.sum() == len(known)
    assert (y - p).sum() == pytest.approx(0, abs=1e-5) and (x * (y - p)).sum() == pytest.approx(0, abs=1e-4)
    assert (bins.n * bins.observed_rate).sum() == pytest.approx(y.sum()) and (bins.n * bins.fitted_rate).sum() == pytest.approx(p.sum())


def test_only_uncommon_values_are_shuffled_to_their_dictionary(spark, monkeypatch):
    monkeypatch.setattr(fe, "COMMON", 4)
    rows = spark.createDataFrame([(k, "x" if k < 7 else f"z{k}") for k in range(10)], "id long, value string")
    known = spark.createDataFrame([("x", 0, 7), ("z7", 1, 1), ("z8", 2, 1)], "value string, idx int, n long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = fe.join_common(rows, known, ["value"], 10)
        assert sorted((r.id, r.idx) for r in found.collect()) == [*((k, 0) for k in range(7)), (7, 1), (8, 2)]
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") >= 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_are_packed_without_a_shuffle_and_copies_count_once(spark, tmp_path):
    rows = [(1, 1, 4.0, "a"), (2, 0, None, "b"), (2, 0, None, "b"), (3, 1, 0.0, None), (None, 0, 2.0, "c"), (None, 0, 2.0, "c")]  # made up
    spark.createDataFrame(rows, "id long, label int, x double, c string").write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    known = spark.createDataFrame([(1, "a", 7, 0.5), (1, "c", 9, 0.25)], "feature_id int, value string, idx long, scale double")
    packed = fe.packed_features(df, "label", ["x"], {"x": 2.0}, ["c"], known)
    assert "Exchange" not in packed._jdf.queryExecution().toString()
    once = fe.packed_features(fe.distinct_rows(df, "id"), "label", ["x"], {"x": 2.0}, ["c"], known)
    assert sorted((r.label, r.idx, r.value) for r in once.collect()) == [(0.0, [], []), (0.0, [0, 9], [1.0, 4.0]), (1.0, [], []), (1.0, [0, 7], [2.0, 2.0])]


def test_category_deviations_need_no_shuffle(spark):
    counts = [1, 3, 7, 8]  # of 8 rows
    dictionary = spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "idx long, n long")
    scales = fe.category_scales(dictionary, 8)
    assert "Exchange" not in scales._jdf.queryExecution().toString()
    want = [np.std([1.0] * n + [0.0] * (8 - n), ddof=1) for n in counts]
    assert [r.scale for r in scales.orderBy("idx").collect()] == pytest.approx(want)
    assert scales.where("idx = 3").first().scale == 0


def test_each_use_of_distinct_rows_scans_the_table_once(spark, tmp_path):
    rows = [(1, "a"), (2, None), (2, None), (None, "b"), (None, "b"), (3, "")]  # made up
    spark.createDataFrame(rows, "id long, c string").write.parquet(f"{tmp_path}/log")
    once = fe.distinct_rows(spark.read.parquet(f"{tmp_path}/log"), "id")
    scans = once._jdf.queryExecution().executedPlan().toString().split("FileScan")  # before it runs, as a plan that ran is shown twice
    assert sum(f"{tmp_path}/log" in scan for scan in scans) == 1
    assert sorted(map(tuple, once.collect()), key=str) == sorted(set(rows), key=str)
    assert fe.distinct_rows(spark.createDataFrame([], "id long, c string"), "id").count() == 0
