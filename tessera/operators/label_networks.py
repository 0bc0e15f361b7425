"""One small feed-forward network for each of several 0/1 labels of sparse rows, all fitted in the same passes.

The networks share nothing but the reading of the rows: side by side they are
one :class:`~tessera.operators.joint_network.Network` whose later layers are
zero between labels, so it scores rows in the same way.  Each pass returns one
sum of gradients to Spark's driver, whose size depends on the vocabulary alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joint_network import HIDDEN, Network
from tessera.operators.sampling import key_uniform

BATCH_ROWS = 250
PIECES = 8  # of a sum, each added up by one task
HELD_OUT = 0.2


def blocks(labels: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the second and the third layer may have weights: only within a label."""
    own = np.eye(labels)
    return np.kron(own, np.ones(HIDDEN)), np.kron(own, np.ones((HIDDEN[1], 1)))


def initial(width: int, shares: np.ndarray, seed: int) -> Network:
    """Small random weights; the outputs start at each label's share."""
    rng = np.random.default_rng(seed)
    inner, outer = (rng.normal(size=b.shape) * b / np.sqrt(size) for b, size in zip(blocks(len(shares)), HIDDEN))
    share = np.clip(shares, 1e-6, 1 - 1e-6)
    return Network(rng.normal(size=(width, len(inner))) * 0.01, np.zeros(len(inner)), inner, np.zeros(len(outer)), outer, np.log(share / (1 - share)))


def sums(network: Network, batch: pa.RecordBatch, total: list[np.ndarray] | None = None) -> list[np.ndarray]:
    """Gradient of the summed log loss in the order of the network's parts, and each label's loss on the judging rows.

    Columns: terms, weights, whether a row is fitted, whether it judges, and the labels.  A missing label counts nothing.
    Adds to ``total``, the sums of earlier batches.
    """
    lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
    row, term, weight = np.repeat(np.arange(len(lengths)), lengths), batch.column(0).flatten().to_numpy(), batch.column(1).flatten().to_numpy()
    fitted, judging, *labels = (c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[2:])
    y = np.stack(labels, 1)
    found, place = np.unique(term, return_inverse=True)
    dense = np.zeros((len(lengths), len(found)))  # of few rows, and their own terms only
    dense[row, place] = weight
    one, two, p = network.apply(dense @ network.terms[found])
    loss = -np.log(np.maximum(np.where(y == 1, p, 1 - p), 1e-300))
    out = np.where(np.isnan(y), 0, p - y) * fitted[:, None]
    back_2 = (out @ network.outputs.T) * (1 - two**2)
    back_1 = (back_2 @ network.hidden.T) * (1 - one**2)
    by_term = np.zeros(network.terms.shape) if total is None else total[0]
    by_term[found] += dense.T @ back_1
    rest = [back_1.sum(0), one.T @ back_2, back_2.sum(0), two.T @ out, out.sum(0), judging @ np.where(np.isnan(y), 0, loss)]
    return [by_term, *(rest if total is None else [a + b for a, b in zip(total[1:], rest)])]


def _keep(best: Network, network: Network, label: int) -> None:
    """Copy one label's network."""
    one, two = (slice(label * size, (label + 1) * size) for size in HIDDEN)
    for part, where in zip(Network._fields, [np.s_[:, one], one, (one, two), two, (two, label), label]):
        getattr(best, part)[where] = getattr(network, part)[where]


def fit(rows: DataFrame, key: str, labels: list[str], width: int, passes: int = 60, patience: int = 15, rate: float = 0.02, decay: float = 1e-3, seed: int = 42) -> Network:
    """Fit on four fifths of the rows and keep, for each label, the weights with the least log loss on the others.

    Rare labels are soon learned by heart, common ones take longer.  Ends
    after ``passes``, or when no label got better in ``patience`` of them.
    ``rows`` should be stored, as each pass reads it.  A label with one class
    scores 0 or 1 for every row.
    """
    context = rows.sparkSession.sparkContext
    judges = key_uniform(F.col(key), seed + 2) < HELD_OUT
    n, n_judges, *shares = rows.agg(F.count(F.lit(1)), F.count_if(judges), *[F.avg(c) for c in labels]).first()  # one row
    apart = n and 0 < n_judges < n  # a few rows may all fall on one side; then all do both
    data = rows.select("terms", "weights", ~judges if apart else F.lit(True), judges if apart else F.lit(True), *[F.col(c).cast("double") for c in labels]).toDF("terms", "weights", "fitted", "judging", *labels)
    shares = np.array([s or 0.0 for s in shares])
    network = initial(width, shares, seed)
    best, least, last = Network(*(part.copy() for part in network)), np.full(len(labels), np.inf), 0
    inner, outer = blocks(len(labels))
    allowed = [1.0, 1.0, inner, 1.0, outer, 1.0]
    mean, square = [0.0] * 6, [0.0] * 6
    for step in range(1, passes + 1 if n else 1):
        shared = context.broadcast(tuple(network))  # bounded by the vocabulary

        def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, total = Network(*shared.value), None
            for whole in batches:
                for begin in range(0, whole.num_rows, BATCH_ROWS):
                    total = sums(own, whole.slice(begin, BATCH_ROWS), total)
            if total is not None:
                pieces = np.array_split(np.concatenate([part.ravel() for part in total]).astype(np.float32), PIECES)
                yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([p.tobytes() for p in pieces], pa.binary())], ["piece", "total"])

        pieces = data.mapInArrow(add, "piece int, total binary").rdd.map(lambda r: (r.piece, np.frombuffer(r.total, np.float32)))
        total = np.concatenate([part for _, part in sorted(pieces.reduceByKey(np.add, PIECES).collect(), key=lambda p: p[0])]).astype(float)
        shared.destroy()
        *parts, loss = np.split(total, np.cumsum([part.size for part in network]))
        for label in np.flatnonzero(loss < least):
            _keep(best, network, label)
            least[label], last = loss[label], step
        if step - last >= patience:
            break
        changed = []
        for k, (part, gradient) in enumerate(zip(network, parts)):
            g = gradient.reshape(part.shape) * allowed[k] / (n - n_judges if apart else n) + (decay * part if k % 2 == 0 else 0)
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g**2
            changed.append(part - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8))
        network = Network(*changed)
    for label in np.flatnonzero((shares == 0) | (shares == 1)):
        best.outputs[:, label], best.bias_3[label] = 0, np.inf if shares[label] else -np.inf
    return best
