"""L1-penalised logistic regression over any number of sparse features.

The penalty sets most weights to exactly zero, so only features that can have
a weight are fitted.  One pass over all entries finds the features whose slope
exceeds the penalty; proximal Newton steps, each one pass over those features'
entries, fit them; and so on, until no other feature's slope exceeds it.
Categories and their slopes stay distributed.  What Spark's driver holds grows
with the features that the penalty keeps, and with the square of their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

NEW_FEATURES = 200  # taken up at most in one pass; further ones follow in the next
BATCH_ROWS = 2000


class Fitted(NamedTuple):
    """Bias and the weights of the features ``idx``, in rising order."""

    bias: float
    idx: np.ndarray
    weights: np.ndarray


def packed_rows(labels: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Written table of one row for each of ``labels`` (key, label): its label and the arrays ``idx`` and ``value`` of its ``entries``."""
    own = entries.groupBy(key).agg(F.collect_list(F.struct("idx", "value")).alias("e"))  # one row's features
    empty = lambda kind: F.array().cast(f"array<{kind}>")
    packed = labels.select(key, "label").join(own, key, "left")
    return stored(packed.select(F.col("label").cast("double").alias("label"), F.coalesce("e.idx", empty("long")).alias("idx"), F.coalesce("e.value", empty("double")).alias("value")), "l1-logistic")


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labels, and row, feature and value of every entry."""
    lengths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
    return batch.column(0).to_numpy(), np.repeat(np.arange(len(lengths)), lengths), batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy()


def _logits(model: Fitted, rows: int, row: np.ndarray, idx: np.ndarray, value: np.ndarray) -> np.ndarray:
    if not len(model.idx):
        return np.full(rows, model.bias)
    at = np.minimum(np.searchsorted(model.idx, idx), len(model.idx) - 1)
    weight = np.where(model.idx[at] == idx, model.weights[at], 0.0)
    return model.bias + np.bincount(row, weight * value, rows)


def slopes(packed: DataFrame, model: Fitted, n: int) -> DataFrame:
    """(idx, slope): the mean log loss's derivative by each feature's weight."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y, row, idx, value = _entries(batch)
            apart = 1 / (1 + np.exp(-_logits(model, len(y), row, idx, value))) - y
            found, place = np.unique(idx, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(np.bincount(place, apart[row] * value, len(found)))], ["idx", "part"])

    return packed.mapInArrow(add, "idx long, part double").groupBy("idx").agg((F.sum("part") / n).alias("slope"))


def _only(packed: DataFrame, idx: np.ndarray) -> DataFrame:
    """Written table of the entries of a few features, numbered by their place in ``idx``."""
    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y, row, own, value = _entries(batch)
            at = np.minimum(np.searchsorted(idx, own), len(idx) - 1)
            kept = idx[at] == own
            ends = np.append(0, np.cumsum(np.bincount(row[kept], minlength=len(y))))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)) for values in (at[kept].astype(np.int64), value[kept])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["label", "idx", "value"])

    return stored(packed.mapInArrow(narrow, "label double, idx array<long>, value array<double>"), "l1-logistic")


def _moments(narrow: DataFrame, theta: np.ndarray, n: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean log loss at (bias, weights), its gradient and its second derivatives."""
    size = len(theta)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for whole in batches:
            for begin in range(0, whole.num_rows, BATCH_ROWS):
                y, row, at, value = _entries(whole.slice(begin, BATCH_ROWS))
                x = np.zeros((len(y), size))
                x[:, 0] = 1
                x[row, at + 1] = value
                z = x @ theta
                p = 1 / (1 + np.exp(-z))
                total += np.concatenate([[(np.logaddexp(0, z) - y * z).sum()], x.T @ (p - y), ((x.T * (p * (1 - p))) @ x).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    total = narrow.mapInArrow(add, "total binary").rdd.map(lambda r: np.frombuffer(r.total)).treeReduce(np.add) / n
    return total[0], total[1 : size + 1], total[size + 1 :].reshape(size, size)


def _newton_target(theta: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, penalty: float) -> np.ndarray:
    """Minimum of the penalised parabola through ``theta``, one coordinate after the other; the bias has no penalty."""
    new = theta.copy()
    slope = gradient.copy()  # of the parabola at new
    for _ in range(1000):
        largest = 0.0
        for j in range(len(theta)):
            bend = curvature[j, j] + 1e-12
            free = new[j] - slope[j] / bend
            value = free if j == 0 else np.sign(free) * max(abs(free) - penalty / bend, 0.0)
            move = value - new[j]
            if move:
                slope += curvature[:, j] * move
                new[j] = value
                largest = max(largest, abs(move) * np.sqrt(bend))
        if largest < 1e-9:
            break
    return new


def _fit_few(narrow: DataFrame, theta: np.ndarray, n: int, penalty: float, tolerance: float) -> np.ndarray:
    cost = lambda loss, t: loss + penalty * abs(t[1:]).sum()
    loss, gradient, curvature = _moments(narrow, theta, n)
    while True:
        new = _newton_target(theta, gradient, curvature, penalty)
        found = _moments(narrow, new, n)
        while cost(found[0], new) > cost(loss, theta) + 1e-12:  # the parabola reached too far
            new = (new + theta) / 2
            found = _moments(narrow, new, n)
        still = np.allclose(new, theta, rtol=1e-12, atol=1e-12)  # as near as doubles get
        theta, (loss, gradient, curvature) = new, found
        beyond = np.where(theta[1:] != 0, abs(gradient[1:] + penalty * np.sign(theta[1:])), abs(gradient[1:]) - penalty)
        if still or max(abs(gradient[0]), beyond.max(initial=0)) < tolerance:
            return theta


def fit(packed: DataFrame, penalty: float, tolerance: float = 1e-4) -> Fitted | None:
    """Bias and weights with the least mean log loss plus ``penalty`` times the weights' absolute sum.

    ``packed`` comes from :func:`packed_rows`.  None if all labels are equal
    or there are no rows.  Slopes are right to about ``tolerance``.
    """
    n, clicks = packed.agg(F.count(F.lit(1)), F.sum("label")).first()  # one row
    if not n or clicks in (0, n):
        return None
    model = Fitted(float(np.log(clicks / (n - clicks))), np.empty(0, np.int64), np.empty(0))
    while True:
        steep = slopes(packed, model, n).where(F.abs("slope") > penalty + tolerance).where(~F.col("idx").isin(model.idx.tolist()))
        new = [r.idx for r in steep.orderBy(F.desc(F.abs("slope"))).limit(NEW_FEATURES).collect()]
        if not new:
            return model
        idx = np.unique(np.append(model.idx, np.array(new, np.int64)))
        start = np.zeros(1 + len(idx))
        start[0], start[1 + np.searchsorted(idx, model.idx)] = model.bias, model.weights
        theta = _fit_few(_only(packed, idx), start, n, penalty, tolerance)
        kept = theta[1:] != 0
        model = Fitted(float(theta[0]), idx[kept], theta[1:][kept])
