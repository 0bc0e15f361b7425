"""Networks that share their passes, on made-up rows."""

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators import joint_network, label_networks
from tessera.plans import comments

ROW = "id long, terms array<int>, weights array<double>, a int, b int, c int"


def made_up_rows(n):
    # term 0 marks label a, term 1 label b; label c has one class, and some labels are missing
    rows = [(i, [t for t in (0, 1) if i >> t & 1] + [2 + i % 5], i & 1, i >> 1 & 1) for i in range(n)]
    return [(i, terms, [1.0] * len(terms), a if i % 7 else None, b, 0) for i, terms, a, b in rows] + [(n, [], [], 0, 0, 0)]


@pytest.mark.parametrize("n", [1, 400])
def test_each_label_is_learned_by_its_own_network(spark, n):
    rows = spark.createDataFrame(made_up_rows(n), ROW)
    network = label_networks.fit(rows, "id", ["a", "b", "c"], 7, passes=12 if n > 1 else 2, rate=0.1)
    inner, outer = label_networks.blocks(3)
    assert not network.hidden[inner == 0].any() and not network.outputs[outer == 0].any()
    scores = {(r.id, r.target): r.score for r in joint_network.score(rows, network, "id", ["a", "b", "c"]).collect()}
    assert len(scores) == 3 * (n + 1) and all(0 <= s <= 1 for s in scores.values())
    assert {scores[i, "c"] for i in range(n + 1)} == {0.0}
    if n > 1:
        assert all((scores[i, "a"] > 0.5) == (i & 1) and (scores[i, "b"] > 0.5) == (i >> 1 & 1) for i in range(n))


def test_gradients_follow_the_loss():
    rng = np.random.default_rng(3)
    network = label_networks.initial(7, np.array([0.3, 0.5]), 1)
    columns = [list(c) for c in zip(*((r[1], r[2], 1.0, 1.0, float(r[3] or 0), float(r[4])) for r in made_up_rows(30)))]
    batch = pa.RecordBatch.from_arrays([pa.array(columns[0], pa.list_(pa.int32())), *map(pa.array, columns[1:])], list("twfjab"))
    found, blocks = label_networks.sums(network, batch), label_networks.blocks(2)
    for k, allowed in enumerate([1, 1, blocks[0], 1, blocks[1], 1]):
        move = rng.normal(size=network[k].shape) * allowed * 1e-5
        moved = [network._replace(**{network._fields[k]: network[k] + side * move}) for side in (1, -1)]
        change = np.subtract(*(label_networks.sums(m, batch)[-1].sum() for m in moved)) / 2
        assert change == pytest.approx((found[k] * move).sum(), rel=1e-4, abs=1e-11)


def test_network_job_never_holds_comments_as_dense_rows(spark, sf0001, monkeypatch):
    fitted, fit = [], label_networks.fit
    monkeypatch.setattr(label_networks, "fit", lambda rows, *rest, **more: fitted.append(rows) or fit(rows, *rest, passes=2, **more))
    found = comments.mlp(spark, sf0001)
    assert {"terms", "weights"} <= set(fitted[0].columns) and len(fitted) == 1
    test = comments.split(spark, sf0001).where("split = 'test'")
    assert found.count() == 6 * test.count() and found.where("score between 0 and 1 and prediction = int(score > 0.5)").count() == found.count()
