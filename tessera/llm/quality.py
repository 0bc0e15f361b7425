"""Quality classifier: ordinal regression on graded documents.

One weight per hashed text feature serves all grades, and ordered thresholds
cut the score into grades: P(grade >= j) = sigmoid(score - threshold j).  The
model gives each document an expected grade and the probability of the top
grade.  It is fitted on a bounded sample of rated documents; every document is
scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.byte_bpe import text_groups
from tessera.llm.samples import hash_sample
from tessera.llm.words import Words, mix
from tessera.session import table_path

BUCKETS = 1 << 22
GRADES = 3
FIT_ROWS = 12_000
STYLE_STEPS = 20
LEAST_ROWS = 4


@dataclass
class OrdinalModel:
    """Non-zero weights by feature and the thresholds between neighbouring grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade >= j) for j from 1 up, one column each."""
        return 1 / (1 + np.exp(-np.clip(score[:, None] - self.thresholds[None], -40, 40)))


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text and how many each has.

    Features are the text's lower-case words and its style: the shares of
    capitals, of repeated words, of words without letters and of words ending
    in marks, in steps of 1/20.
    """
    words = Words(texts, lower=True)
    a = np.frombuffer(words.data, np.uint8)
    n = np.diff(words.first)
    total = np.maximum(n, 1)

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[words.first[1:]] - sums[words.first[:-1]]) / total

    initial, last = a[words.starts], a[words.ends - 1]
    second = a[np.minimum(words.starts + 1, words.ends - 1)]
    capital = lambda c: (c >= 65) & (c <= 90)
    letter = lambda c: capital(c) | ((c >= 97) & (c <= 122)) | (c >= 128)
    marks = ~letter(last) & ~letter(a[np.maximum(words.ends - 2, 0)])
    owner = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((words.hashes, owner))
    h, o = words.hashes[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    style = np.stack([share(capital(initial) & capital(second)), 1 - np.bincount(o[new], minlength=len(n)) / total, share(~letter(initial)), share(marks)], 1)
    step = np.ceil(style * STYLE_STEPS).astype(np.uint64) + np.arange(style.shape[1], dtype=np.uint64) * np.uint64(100)
    step[n == 0] = 99  # texts without words share one feature
    found = np.concatenate([h[new], mix(step + np.uint64(1)).ravel()]) % np.uint64(BUCKETS)
    row = np.concatenate([o[new], np.repeat(np.arange(len(n)), style.shape[1])])
    keys = np.unique(row.astype(np.int64) * BUCKETS + found.astype(np.int64))
    return (keys % BUCKETS).astype(np.int32), np.bincount(keys // BUCKETS, minlength=len(n))


def fit(features: np.ndarray, counts: np.ndarray, grades: np.ndarray, grades_n: int = GRADES, steps: int = 250, l1: float = 2e-4) -> OrdinalModel:
    """Fit weights and thresholds by proximal gradient steps with momentum.

    The L1 penalty leaves weights only on telling words, so that a long text
    doesn't gather a score from thousands of neutral ones.  A grade that no
    row has gets no share; with no rows at all every document passes.
    """
    if not len(grades):
        return OrdinalModel(np.empty(0, np.int64), np.empty(0), np.full(grades_n - 1, -5.0))
    use = np.bincount(features, minlength=BUCKETS) >= LEAST_ROWS
    kinds, told = np.flatnonzero(use), use[features]
    owner = np.repeat(np.arange(len(grades)), counts)[told]
    column = np.searchsorted(kinds, features[told])
    del told
    reached = grades[:, None] >= np.arange(1, grades_n)[None]
    share = np.clip(reached.mean(0), 0.5 / len(grades), 1 - 0.5 / len(grades))
    thresholds = -np.log(share / (1 - share))
    scale = 1 / np.sqrt(np.maximum(np.bincount(column, minlength=len(kinds)) / len(grades), 1e-4))  # rare words move as fast as common ones
    weights = np.zeros(len(kinds))
    ahead, t = weights.copy(), 1.0
    rate = 4.0 / max(4.0, len(column) / len(grades))
    for _ in range(steps):
        score = np.bincount(owner, (ahead * scale)[column], minlength=len(grades))
        tail = 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds[None], -40, 40)))
        # of a grade's probability tail[j] - tail[j + 1], the slope is 1 - tail[j] - tail[j + 1]
        edges = np.concatenate([np.ones((len(grades), 1)), tail, np.zeros((len(grades), 1))], 1)
        low, high = edges[np.arange(len(grades)), grades], edges[np.arange(len(grades)), grades + 1]
        slope = 1 - low - high
        gradient = -np.bincount(column, slope[owner], minlength=len(weights)) * scale / len(grades)
        moved = ahead - rate * gradient
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * l1 * scale, 0)
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, weights, t = new + (t - 1) / t_next * (new - weights), new, t_next
        width = np.maximum(low - high, 1e-9)
        for j in range(grades_n - 1):
            d = tail[:, j] * (1 - tail[:, j])
            pull = np.where(grades == j + 1, -d / width, np.where(grades == j, d / width, 0)).mean()
            thresholds[j] += pull
        thresholds = np.maximum.accumulate(thresholds)
    kept = weights != 0
    return OrdinalModel(kinds[kept], (weights * scale)[kept], thresholds)


def fit_on_labels(docs: DataFrame, rated: DataFrame, rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on at most ``rows`` rated documents, drawn by a hash of their ids.

    ``rated`` has doc_id and ``grade`` (0 to 2; null rows are left out).  The
    bound keeps the fit on one machine; 12,000 documents show each telling
    word hundreds of times.
    """
    sample = rated.where("doc_id is not null and grade is not null").select("doc_id", "grade")
    sample = hash_sample(sample, "doc_id", rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for texts in text_groups(batch.column(1).to_pylist()):
                features, counts = text_features(texts)
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), pa.ListArray.from_arrays(ends, pa.array(features))], ["grade", "features"])
                begin += len(texts)

    joined = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("grade").cast("int").alias("grade"), "text")
    table = joined.mapInArrow(extract, "grade int, features array<int>").toArrow().combine_chunks()
    found = table.column("features").combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int32()))
    counts = np.diff(found.offsets.to_numpy()) if table.num_rows else np.empty(0, np.int64)
    return fit(found.flatten().to_numpy(zero_copy_only=False), counts, table.column("grade").to_numpy().astype(np.int64))


def grade(quality: Column, toxic: Column) -> Column:
    """Graded rating of a labelled document: 0 toxic, 1 clean but poor, 2 clean and good; null if unknown."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when((quality == 1) & (toxic == 0), 2)


def score(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add ``expected_grade`` and ``top_probability``, the chance of the top grade, to every document.

    A null text counts as empty.  All rows and other columns stay;
    earlier columns of the two names are replaced.
    """
    docs = docs.drop("expected_grade", "top_probability")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample's telling words
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        weights = np.zeros(BUCKETS, np.float32)
        weights[own.features] = own.weights
        for batch in batches:
            begin = 0
            for texts in text_groups(batch.column(at).to_pylist()):
                features, counts = text_features(texts)
                sums = np.concatenate([[0.0], np.cumsum(weights[features], dtype=np.float64)])
                ends = np.cumsum(counts)
                tails = own.tails(sums[ends] - sums[ends - counts])
                part = batch.slice(begin, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(tails.sum(1)), pa.array(tails[:, -1])], [*part.schema.names, "expected_grade", "top_probability"])
                begin += len(texts)

    added = [T.StructField(n, T.DoubleType()) for n in ("expected_grade", "top_probability")]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def graded(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents, then score all; ``kept`` is true where the top grade is likelier than not."""
    rated = labels.select("doc_id", grade(F.col("quality"), F.col("toxic")).alias("grade"))
    return score(docs, fit_on_labels(docs, rated)).withColumn("kept", F.col("top_probability") >= 0.5)


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Grade every document by its text."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return graded(docs, spark.read.parquet(table_path(root, "labels"))).drop("text")
