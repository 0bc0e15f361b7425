"""One feed-forward network that scores several 0/1 labels of sparse rows at once.

Rows hold ``terms`` and ``weights``, as in :mod:`tessera.operators.sparse_models`.
The labels share two hidden layers and have one output each.  The table stays
distributed: every step sends the parameters out, adds up gradients over
Arrow batches, and gets one sum back, whose size depends on the vocabulary alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HIDDEN = (12, 6)
BATCH_ROWS = 1000  # a row's terms take a few numbers for each hidden unit


class Network(NamedTuple):
    """Weights and biases of three layers; ``terms`` has one row a term."""

    terms: np.ndarray
    bias_1: np.ndarray
    hidden: np.ndarray
    bias_2: np.ndarray
    outputs: np.ndarray
    bias_3: np.ndarray

    def apply(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Values of both hidden layers and the labels' probabilities, from the summed weights of each row's terms."""
        one = np.tanh(first + self.bias_1)
        two = np.tanh(one @ self.hidden + self.bias_2)
        return one, two, 1 / (1 + np.exp(-(two @ self.outputs + self.bias_3)))


def initial(width: int, shares: np.ndarray, seed: int) -> Network:
    """Small random weights; the outputs start at each label's share."""
    rng = np.random.default_rng(seed)
    draw = lambda a, b: rng.normal(size=(a, b)) / np.sqrt(a)
    share = np.clip(shares, 1e-6, 1 - 1e-6)
    return Network(rng.normal(size=(width, HIDDEN[0])) * 0.1, np.zeros(HIDDEN[0]), draw(*HIDDEN), np.zeros(HIDDEN[1]), draw(HIDDEN[1], len(shares)), np.log(share / (1 - share)))


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every entry of a batch whose first columns are terms and weights."""
    lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lengths)), lengths), batch.column(0).flatten().to_numpy(), batch.column(1).flatten().to_numpy()


def _sums(place: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of ``values`` at each of ``size`` places."""
    return np.stack([np.bincount(place, column, size) for column in values.T], 1)


def _first_layer(network: Network, rows: int, entries: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    row, term, weight = entries
    return _sums(row, network.terms[term] * weight[:, None], rows)


def gradients(network: Network, batch: pa.RecordBatch) -> list[np.ndarray]:
    """Gradient of the summed log loss over a batch of terms, weights and labels, in the order of the network's parts."""
    entries = _entries(batch)
    labels = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]], 1).astype(float)
    one, two, p = network.apply(_first_layer(network, batch.num_rows, entries))
    out = p - labels
    back_2 = (out @ network.outputs.T) * (1 - two**2)
    back_1 = (back_2 @ network.hidden.T) * (1 - one**2)
    by_term = _sums(entries[1], back_1[entries[0]] * entries[2][:, None], len(network.terms))
    return [by_term, back_1.sum(0), one.T @ back_2, back_2.sum(0), two.T @ out, out.sum(0)]


def fit(rows: DataFrame, labels: list[str], width: int, steps: int = 60, rate: float = 0.05, decay: float = 1e-4, seed: int = 42) -> Network:
    """Fit by ``steps`` full passes with adaptive step lengths.

    ``rows`` should be stored, as each pass reads it.  ``decay`` draws
    weights to zero.  Without rows the network keeps its first weights.
    """
    context = rows.sparkSession.sparkContext
    n, *shares = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in labels]).first()  # one row
    network = initial(width, np.array([s or 0.0 for s in shares]), seed)
    data = rows.select("terms", "weights", *labels)
    mean, square = [0.0] * 6, [0.0] * 6
    for step in range(1, steps + 1 if n else 1):
        shared = context.broadcast(tuple(network))  # bounded by the vocabulary

        def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, total = Network(*shared.value), None
            for batch in batches:
                found = gradients(own, batch)
                total = found if total is None else [a + b for a, b in zip(total, found)]
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([g.ravel() for g in total]).tobytes()], pa.binary())], ["total"])

        total = data.mapInArrow(add, "total binary").rdd.map(lambda r: np.frombuffer(r.total)).treeReduce(np.add)
        shared.destroy()
        parts = np.split(total / n, np.cumsum([part.size for part in network])[:-1])
        changed = []
        for k, (part, gradient) in enumerate(zip(network, parts)):
            g = gradient.reshape(part.shape) + (decay * part if k % 2 == 0 else 0)
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g**2
            changed.append(part - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8))
        network = Network(*changed)
    return network


def score(rows: DataFrame, network: Network, key: str, labels: list[str]) -> DataFrame:
    """(key, target, score): every label's probability for every row; rows without terms are scored too."""
    shared = rows.sparkSession.sparkContext.broadcast(tuple(network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(*shared.value)
        for whole in batches:
            for begin in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(begin, BATCH_ROWS)
                p = own.apply(_first_layer(own, batch.num_rows, _entries(batch)))[2]
                yield pa.RecordBatch.from_arrays([batch.column(2), *(pa.array(column) for column in p.T.copy())], [key, *labels])

    kind = rows.schema[key].dataType.simpleString()
    wide = rows.select("terms", "weights", key).mapInArrow(run, f"{key} {kind}, " + ", ".join(f"{c} double" for c in labels))
    return wide.unpivot(key, labels, "target", "score")


def save(spark: SparkSession, network: Network, path: str) -> None:
    """One row for each part of the network: its name, shape and values."""
    rows = [(name, list(part.shape), part.ravel().tolist()) for name, part in zip(Network._fields, network)]
    spark.createDataFrame(rows, "part string, shape array<int>, weights array<double>").write.parquet(path)


def load(spark: SparkSession, path: str) -> Network:
    parts = {r.part: np.array(r.weights).reshape(r.shape) for r in spark.read.parquet(path).collect()}
    return Network(**parts)
