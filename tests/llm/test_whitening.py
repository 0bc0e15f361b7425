"""Whitening against NumPy on whole tables; all vectors are made up."""

import numpy as np
import pytest

from tessera.llm import whitening


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) + 3).astype(np.float32)
    return np.concatenate([x, np.repeat(x[:1], 300, 0)])  # copies carry no weight


def expected(vectors, offset):
    x = [[int(v) + offset for v in row] for row in np.floor(64 * vectors.astype(float))]
    distinct = sorted(set(map(tuple, x)))
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    centre = lambda rows: np.array([[(n * v - s) / n for v, s in zip(row, sums)] for row in rows])
    fit = centre(distinct)
    e, u = np.linalg.eigh(fit.T @ fit / n)
    order = np.argsort(-e)
    return n, [sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in x], centre(x) @ u[:, order] / np.sqrt(e[order]), e[order] / e.sum()


@pytest.mark.parametrize(("block", "components"), [(1024, 16), (16, 5)])
def test_components_equal_a_plain_version(spark, vectors, monkeypatch, block, components):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 4)
    odd = [(5000, None, "x"), (5001, [None] + [1.0] * 11, "x"), (5002, [float("nan")] * 12, "x"), (5003, [float("inf")] * 12, "x")]
    table = spark.createDataFrame([*((i, v.tolist(), "clash") for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<float>, component string").repartition(5)
    n, deviation, white, explained = expected(vectors, 1_000_000)
    rows = whitening.whiten(table, components=components, offset=1_000_000).collect()
    kept = min(components, 12)
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c + 1) for i in range(len(vectors)) for c in range(kept)]
    found = np.empty((len(vectors), kept))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and int(r.deviation) == deviation[r.vec_id] and r.identity_error < 1e-9
        assert abs(r.explained - explained[r.component - 1]) < 1e-10
    signs = np.sign((found * white[:, :kept]).sum(0))
    assert np.allclose(found * signs, white[:, :kept], atol=1e-8)


def test_large_entries_stay_exact(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(50, 3)) * 2.0**40
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    _, deviation, _, _ = expected(vectors, 0)
    assert all(int(r.deviation) == deviation[r.vec_id] for r in whitening.whiten(table).collect())


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)], [(1, [])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_short_vectors_are_filled_and_constant_entries_left_out(spark):
    rows = [(1, [1.0, 1.0, 0.0]), (2, [2.0]), (2, [3.0, 1.0, 0.0]), (None, [4.0, 5.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(found) == 4 * 2 and {r.component for r in found} == {1, 2}
