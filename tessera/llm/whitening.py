"""Whitening: project vectors on their principal directions and scale each to variance one.

Rows are centred by exact integer sums and dealt into blocks of a
``BlockMatrix``.  Blocks of the distinct vectors, multiplied by their own
transposes, add up to the covariance; its eigenvectors, scaled, are the
matrix that the blocks of all rows are multiplied by.

Spark deals a product over the cells of its result.  So that no cell takes in
all rows, blocks are spread over a square of cells in both products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import stored, table_path

BLOCK_ROWS = 1024
TASK_BLOCKS = 16
LARGEST = 2.0**62


def fixed_point(df: DataFrame, id_col: str, vector_col: str, steps: int, offset: int) -> DataFrame:
    """``key`` and ``x``: each entry c as the long floor(steps * c) + offset; rows without a usable vector are left out."""
    scaled = F.transform(vector_col, lambda c: c.cast("double") * steps)
    rows = df.select(F.col(id_col).alias("key"), scaled.alias("v")).where(F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < LARGEST)))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    filled = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    return rows.select("key", F.transform(filled, lambda c: F.floor(c) + offset).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def dimension_sums(rows: DataFrame) -> list[int]:
    """Exact sum of each entry of ``x`` over all rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0))
            # two halves, since sums of large entries may pass 64 bits
            sums = [(int(high) << 32) + int(low) for high, low in zip((x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums, pa.decimal128(38, 0))], ["at", "total"])

    totals = rows.select("x").mapInArrow(add, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").cast("decimal(38,0)").alias("total"))
    return [int(r.total) for r in totals.orderBy("at").collect()]


def centred_blocks(rows: DataFrame, n: int, sums: list[int]) -> DataFrame:
    """Written table of one row a block: its number, up to :data:`BLOCK_ROWS` keys, their deviations, and the centred rows as doubles."""
    total = np.array(sums, object)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, k = TaskContext.get().partitionId(), 0
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK_ROWS):
                piece = batch.slice(begin, BLOCK_ROWS)
                x = _matrix(piece.column(1))
                large = max(abs(int(x.min())), abs(int(x.max())), 1) * n
                apart = n * x - total.astype(np.int64) if large < 1 << 61 else n * x.astype(object) - total
                exact = apart if int(abs(apart).max()) ** 2 * len(sums) < 1 << 63 else apart.astype(object)
                deviations = pa.array([[int(d) if d < 10**38 else None for d in (exact * exact).sum(1)]], pa.list_(pa.decimal128(38, 0)))
                centred = np.zeros((BLOCK_ROWS, len(sums)))
                centred[: len(x)] = (apart / n).astype(float)
                keys = pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), piece.column(0))
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([k], pa.int64()), keys, deviations, pa.array([centred.tobytes()], pa.binary())], ["part", "k", "keys", "deviations", "centred"])
                k += 1

    kind = rows.schema["key"].dataType.simpleString()
    blocks = stored(rows.select("key", "x").mapInArrow(cut, f"part int, k long, keys array<{kind}>, deviations array<decimal(38,0)>, centred binary"), "whitening")
    counts = blocks.groupBy("part").agg(F.count("*").alias("blocks"))
    # one row for each task that cut blocks
    before = counts.select("part", (F.sum("blocks").over(Window.orderBy("part")) - F.col("blocks")).alias("base"))
    return blocks.join(F.broadcast(before), "part").select((F.col("base") + F.col("k")).alias("block"), "keys", "deviations", "centred")


def _placed(blocks: DataFrame, width: int, rows: int, columns: int, place) -> BlockMatrix:
    """Block matrix of so many blocks down and across, with each block where ``place`` puts its number."""
    def cell(row):
        return place(row.block), DenseMatrix(BLOCK_ROWS, width, np.frombuffer(row.centred), True)

    return BlockMatrix(blocks.select("block", "centred").rdd.map(cell), BLOCK_ROWS, width, rows * BLOCK_ROWS, columns * width)


def scatter(blocks: DataFrame, count: int, width: int) -> np.ndarray:
    """Sum of the outer products of all rows with themselves."""
    side = math.ceil(math.sqrt(count / TASK_BLOCKS))
    # block b meets only itself, in cell (b mod side, b div side mod side) of the product
    left = _placed(blocks, width, count, side, lambda b: (b, b % side))
    right = _placed(blocks, width, count, side, lambda b: (b, b // side % side))
    return left.transpose().multiply(right).blocks.map(lambda cell: cell[1].toArray()).treeReduce(np.add)


def project(blocks: DataFrame, count: int, weights: np.ndarray) -> DataFrame:
    """``block`` and ``projected``: the block's rows times ``weights``, as doubles row by row."""
    width, columns = weights.shape
    side = math.ceil(math.sqrt(count))
    cells = blocks.sparkSession.sparkContext.parallelize(range(side), 1).map(lambda c: ((c, c), DenseMatrix(width, columns, weights.ravel("F"))))
    product = _placed(blocks, width, side, side, lambda b: (b // side, b % side)).multiply(BlockMatrix(cells, width, columns, side * width, side * columns))
    rows = product.blocks.map(lambda cell: (cell[0][0] * side + cell[0][1], bytearray(cell[1].toArray().tobytes())))
    return blocks.sparkSession.createDataFrame(rows, "block long, projected binary")


def _unpack(batches: Iterator[pa.RecordBatch], components: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            keys, deviations = (batch.column(c).slice(k, 1).flatten() for c in (0, 1))
            values = np.frombuffer(batch.column(2)[k].as_py())[: len(keys) * components]
            row = pa.array(np.repeat(np.arange(len(keys)), components))
            component = pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), len(keys)))
            yield pa.RecordBatch.from_arrays([keys.take(row), component, deviations.take(row), pa.array(values)], ["key", "component", "deviation", "whitened"])


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16, steps: int = 64, offset: int = 0) -> DataFrame:
    """Whitened vectors, one row for each vector and component.

    Entries count in whole ``steps`` of 1, plus ``offset``, so that equal
    vectors and sums are exact.  Means and covariance are those of the
    distinct vectors: copies carry no weight.  Columns: the id, ``component``
    (from 1, by falling variance), ``n`` (distinct vectors), ``deviation``
    (squared distance of n times the vector from the sum), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened distinct
    vectors is from the identity).

    * A vector that is null or holds a null, a NaN, an infinite entry or one
      beyond 2^62 steps has no rows; a shorter one is filled up with zeros.
    * A deviation of over 38 digits is null.
    * Rows with equal or null ids each have their own result.
    * Components without variance are left out, so an empty table and one of
      equal vectors give no rows.
    * Other columns are not carried.
    """
    spark = df.sparkSession
    none = spark.createDataFrame([], f"{id_col} {df.schema[id_col].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    rows = fixed_point(df, id_col, vector_col, steps, offset)
    distinct = stored(rows.select("x").distinct(), "whitening")
    n, sums = distinct.count(), dimension_sums(distinct)
    if n < 2 or not sums:
        return none
    tasks = math.ceil(n / (BLOCK_ROWS * TASK_BLOCKS))
    fit = centred_blocks(distinct.select(F.lit(None).cast("long").alias("key"), "x").coalesce(tasks), n, sums)
    count = fit.count()
    values, vectors = np.linalg.eigh(scatter(fit, count, len(sums)) / n)
    order = np.argsort(-values)[:components]
    order = order[values[order] > values.max() * len(sums) * 1e-14]
    weights = vectors[:, order] / np.sqrt(values[order])

    def products(row):
        y = np.frombuffer(row.projected).reshape(BLOCK_ROWS, -1)
        return np.vstack([y.T @ y, y.sum(0)])

    moments = project(fit, count, weights).rdd.map(products).treeReduce(np.add) / n
    error = float(abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(order))).max())

    every = centred_blocks(rows, n, sums)
    packed = every.select("block", "keys", "deviations").join(project(every, every.count(), weights), "block")
    kind = df.schema[id_col].dataType.simpleString()
    out = packed.select("keys", "deviations", "projected").mapInArrow(partial(_unpack, components=len(order)), f"key {kind}, component int, deviation decimal(38,0), whitened double")
    shares = F.array(*[F.lit(float(v)) for v in values[order] / values.sum()])
    return out.select(
        F.col("key").alias(id_col), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 16 leading whitened components of every embedding; a deviation beyond 64 bits is null."""
    found = whiten(spark.read.parquet(table_path(root, "embeddings")), offset=1_000_000)
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
