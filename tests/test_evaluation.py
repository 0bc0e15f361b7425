import itertools

import numpy as np
import pytest

from tessera.operators import evaluation as ev


def _rows():
    # tied scores, a one-class group and a group with both classes
    a = [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.5), (1, 0.5), (0, 0.1), (0, 0.7), (1, 0.2)]
    b = [(0, 0.3), (0, 0.4)]
    return [("a", y, p) for y, p in a] + [("b", y, p) for y, p in b]


def test_curve_metrics_against_brute_force(spark):
    df = spark.createDataFrame(_rows(), "k string, y int, p double")
    out = {r["k"]: r for r in ev.curve_metrics(df, ["k"]).collect()}
    a = [(y, p) for k, y, p in _rows() if k == "a"]
    pos = [p for y, p in a if y == 1]
    neg = [p for y, p in a if y == 0]
    auc = sum(1.0 if x > z else 0.5 if x == z else 0.0 for x, z in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert out["a"]["roc_auc"] == pytest.approx(auc)
    ap, prev_r = 0.0, 0.0
    for t in sorted({p for _, p in a}, reverse=True):
        tp = sum(1 for y, p in a if p >= t and y == 1)
        fp = sum(1 for y, p in a if p >= t and y == 0)
        r = tp / len(pos)
        ap += (r - prev_r) * tp / (tp + fp)
        prev_r = r
    assert out["a"]["average_precision"] == pytest.approx(ap)
    assert out["b"]["roc_auc"] is None and out["b"]["average_precision"] is None


def test_roc_curve_laws_and_best_threshold(spark):
    df = spark.createDataFrame(_rows(), "k string, y int, p double")
    pts = sorted((r["point"], r["fpr"], r["tpr"]) for r in ev.roc_curve(df, ["k"]).collect() if r["k"] == "a")
    assert pts[0] == (0, 0.0, 0.0) and pts[-1][1:] == (1.0, 1.0)
    assert all(b[1] >= a[1] and b[2] >= a[2] for a, b in zip(pts, pts[1:]))
    best = {r["k"]: r for r in ev.best_threshold(df, ["k"]).collect()}
    assert set(best) == {"a"}
    a = [(y, p) for k, y, p in _rows() if k == "a"]
    js = {}
    for t in {p for _, p in a}:
        tpr = sum(1 for y, p in a if p >= t and y == 1) / 4
        fpr = sum(1 for y, p in a if p >= t and y == 0) / 4
        js[t] = tpr - fpr
    top = max(js.values())
    assert best["a"]["threshold"] == max(t for t, j in js.items() if np.isclose(j, top))


def test_classification_report_zero_when_undefined(spark):
    df = spark.createDataFrame([("m", 1, 0.2), ("m", 0, 0.1)], "k string, y int, p double")
    r = ev.classification_report(df, ["k"]).first()
    assert (r["precision"], r["recall"], r["f_score"], r["support"]) == (0.0, 0.0, 0.0, 1)
