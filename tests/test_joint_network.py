"""The network for all labels on made-up rows, and the floors of the text models on real tables."""

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators import evaluation, joint_network
from tessera.plans import comments
from tessera.sources.tables import LABELS

ROW = "id string, terms array<int>, weights array<double>, a int, b int"


def test_gradients_equal_differences():
    rng = np.random.default_rng(2)
    network = joint_network.initial(5, np.array([0.3, 0.6]), 1)
    batch = pa.RecordBatch.from_arrays(
        [pa.array([[0, 3], [], [4, 1, 0]], pa.list_(pa.int32())), pa.array([[0.6, 0.8], [], [0.5, 0.5, 0.7]], pa.list_(pa.float64())), pa.array([1, 0, 1]), pa.array([0, 0, 1])], ["terms", "weights", "a", "b"]
    )

    def loss(net):
        y = np.array([[1, 0], [0, 0], [1, 1]])
        p = net.apply(joint_network._first_layer(net, 3, joint_network._entries(batch)))[2]
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).sum()

    for k, found in enumerate(joint_network.gradients(network, batch)):
        for place in rng.integers(0, network[k].size, 5):
            step = np.zeros(network[k].size)
            step[place] = 1e-6
            move = lambda sign: network._replace(**{network._fields[k]: network[k] + sign * step.reshape(network[k].shape)})
            assert found.ravel()[place] == pytest.approx((loss(move(1)) - loss(move(-1))) / 2e-6, abs=1e-6)


def test_one_fit_learns_every_label_and_can_be_saved(spark, tmp_path):
    # term 0 marks label a, term 1 label b, term 2 nothing
    rows = [(f"{i:03}", [t for t in (0, 1, 2) if i >> t & 1], [1.0] * bin(i & 7).count("1"), i & 1, i >> 1 & 1) for i in range(80)]
    table = spark.createDataFrame(rows, ROW).repartition(3).cache()
    network = joint_network.fit(table, ["a", "b"], 3)
    joint_network.save(spark, network, f"{tmp_path}/network")
    scores = {(r.id, r.target): r.score for r in joint_network.score(table, joint_network.load(spark, f"{tmp_path}/network"), "id", ["a", "b"]).collect()}
    assert len(scores) == 160
    assert all((scores[i, "a"] > 0.5) == (a == 1) and (scores[i, "b"] > 0.5) == (b == 1) for i, _, _, a, b in rows)


def test_tables_without_rows_or_terms(spark):
    none = spark.createDataFrame([], ROW)
    network = joint_network.fit(none, ["a", "b"], 0)
    assert joint_network.score(none, network, "id", ["a", "b"]).count() == 0
    bare = spark.createDataFrame([("x", [], [], 1, 0)], ROW)
    assert joint_network.score(bare, joint_network.fit(bare, ["a", "b"], 0, steps=3), "id", ["a", "b"]).count() == 2


@pytest.mark.parametrize(("model", "floor", "least"), [(comments.nearest_neighbours, 0.65, 5), (comments.naive_bayes, 0.7, 5), (comments.joint_network, 0.75, 200)])
def test_text_models_reach_their_floors(spark, data_root, model, floor, least):
    root = f"{data_root}/sf0.1"
    truth = comments.comments(spark, root).join(comments.split(spark, root), comments.KEY).unpivot([comments.KEY, "split"], LABELS, "target", "y")
    known = {(r.target, r.split): r["count"] for r in truth.where("y = 1").groupBy("target", "split").count().collect()}
    scored = model(spark, root).withColumnRenamed("score", "p").join(truth, [comments.KEY, "target"])
    auc = {r.target: r.roc_auc for r in evaluation.curve_metrics(scored, ["target"]).collect()}
    for label in LABELS:
        needed = max(least, 200) if label == "severe_toxic" else least  # a rare label within a rare label
        if known[label, "train"] >= needed and known[label, "test"] >= 5:
            assert auc[label] >= floor, (label, auc)


def test_sums_by_place_keep_empty_places():
    values = np.arange(6.0).reshape(3, 2)
    assert joint_network._sums(np.array([2, 0, 2]), values, 4).tolist() == [[2, 3], [0, 0], [4, 6], [0, 0]]
    assert joint_network._sums(np.empty(0, int), values[:0], 2).tolist() == [[0, 0], [0, 0]]
