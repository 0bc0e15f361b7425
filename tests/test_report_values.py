"""Reports of the experiment, the comments, the scoring runs and the feed against plain versions; hand-made rows are made up."""

import datetime as dt
import json
from collections import Counter

import numpy as np
import pytest

from tessera.operators import evaluation as ev
from tessera.plans import catalog, comments, posts
from tessera.sources.tables import LABELS, read_table


def regress(x, y, robust):
    """Least squares with classical or HC3 errors."""
    inverse = np.linalg.pinv(x.T @ x)
    b = inverse @ x.T @ y
    e = y - x @ b
    if robust:
        e = e / (1 - np.einsum("ij,jk,ik->i", x, inverse, x))
        cov = inverse @ (x.T * e**2) @ x @ inverse
    else:
        cov = inverse * (e @ e) / (len(y) - x.shape[1])
    return b, np.sqrt(np.diag(cov))


def test_means_over_labels_and_ranks(spark):
    rows = []
    for target in ("x", "y"):
        rows += [("good", target, y, p) for y, p in [(1, 0.9), (1, 0.6), (0, 0.4), (0, 0.1)]]
        rows += [("poor", target, y, p) for y, p in [(1, 0.9), (1, 0.3), (0, 0.4), (0, 0.1)]]
    rows += [("good", "one class", 0, 0.2), ("poor", "one class", 0, 0.3)]
    per = ev.multilabel_metrics(spark.createDataFrame(rows, "model string, target string, y int, p double"))
    found = {(r.model, r.target): tuple(r)[2:] for r in per.collect()}
    assert found["good", "x"] == pytest.approx((1, 1, 0.875, 1))  # curve at 0.9, 0.6, 0.4, 0.1: 1/2, 1, 1, 1
    assert found["poor", "x"] == pytest.approx((0.75, 0.5, 0.75, (1 + 2 / 3) / 2))
    assert found["good", "macro"][0] == 1 and found["poor", "macro"][0] == 0.75
    ranks = ev.compare_models(per.where("target <> 'macro'")).orderBy("rank").collect()
    assert [(r.model, r.mean_roc_auc, r.mean_recall, r.n_targets, r["rank"]) for r in ranks] == [("good", 1, 1, 2, 1), ("poor", 0.75, 0.5, 2, 2)]


def test_label_shares_and_frequent_terms(spark, sf0001):
    df = read_table(spark, sf0001, "comments").toPandas()
    counts = {r.target: (r.positives, r.share) for r in comments.label_counts(spark, sf0001).collect()}
    assert counts == {c: (df[c].sum(), pytest.approx(df[c].mean())) for c in LABELS}
    tokens = {r.comment_id: r.tokens for r in comments.tokens(spark, sf0001).collect()}
    found = comments.top_terms(spark, sf0001).collect()
    for c in LABELS:
        seen = Counter(t for i in df.comment_id[df[c] == 1] for t in tokens.get(i) or [])
        best = sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:20]
        assert sorted((r["rank"], r.term, r["count"]) for r in found if r.target == c) == [(k + 1, *x) for k, x in enumerate(best)]


def test_newest_posts_and_their_hashtags(spark, sf0001):
    kept = posts.kept_posts(spark, sf0001).collect()
    order = sorted(kept, key=lambda r: (r.created_at or dt.datetime.min, r.id), reverse=True)
    assert [(r["rank"], r.id) for r in posts.preview_latest(spark, sf0001).orderBy("rank").collect()] == [(k + 1, r.id) for k, r in enumerate(order[:20])]
    assert sorted(map(tuple, posts.post_hashtags(spark, sf0001).collect())) == sorted({(str(r.id), t) for r in kept for t in r.hashtags})


def test_inventory_lists_every_column(spark, sf0001):
    rows = catalog.table_inventory(spark, sf0001).collect()
    assert {r.table_name for r in rows} == set(catalog.SOURCE_TABLES)
    for name in ("comments", "concept_tags"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        found = sorted((r.position, r.column_name, r.data_type, r.n_rows) for r in rows if r.table_name == name)
        assert found == [(i + 1, c, kind, table.count()) for i, (c, kind) in enumerate(table.dtypes)]
    catalog.drop_tables(spark, catalog.SOURCE_TABLES)
