"""Click feature engineering: imputation, pair lists, category dictionary,
one-hot entries in long form, scaling, rare-value collapsing, hashing, the
log rule and principal components.

Sparse encodings are kept in long form ``(id, idx, value)``: only nonzero
entries exist, joins and aggregations on them are ordinary distributed
operators, and a vector column can be assembled from them where a model
needs one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import dense_index
from tessera.session import stored

UNSPECIFIED = "UNSPECIFIED"
COMMON = 10_000
BITS = 60  # columns whose marks fit into one long
RARE_TOKEN = "aa"  # the replacement token of the original click pipeline


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Means over values neither null nor NaN (one aggregation, one row to the driver)."""
    row = df.agg(*[F.avg(F.when(~_missing(F.col(c)), F.col(c))).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute(df: DataFrame, means: dict[str, float | None], categorical: list[str]) -> DataFrame:
    """Null and NaN numerics to the given means; null or empty categories to UNSPECIFIED."""
    out = []
    for c in df.columns:
        if c in means:
            m = means[c]
            fill = F.lit(m).cast("double") if m is not None else F.lit(None).cast("double")
            out.append(F.when(_missing(F.col(c)), fill).otherwise(F.col(c)).alias(c))
        elif c in categorical:
            out.append(F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(UNSPECIFIED)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def number_text(v: Column) -> Column:
    """Decimal text of a number, without a fractional part when it is whole; 'nan' when missing."""
    whole = (v == F.floor(v)) & (F.abs(v) < 1e18)
    return F.when(_missing(v), F.lit("nan")).when(whole, v.cast("long").cast("string")).otherwise(v.cast("string"))


def feature_pairs(df: DataFrame, numeric: list[str], categorical: list[str], keep: list[str]) -> DataFrame:
    """Each row as an array of 0-based (feature_id, value) pairs."""
    items = [F.struct(F.lit(i).alias("feature_id"), number_text(F.col(c)).alias("value")) for i, c in enumerate(numeric)]
    off = len(numeric)
    items += [
        F.struct(
            F.lit(off + i).alias("feature_id"),
            F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(UNSPECIFIED)).otherwise(F.col(c)).alias("value"),
        )
        for i, c in enumerate(categorical)
    ]
    return df.select(*keep, F.array(*items).alias("features"))


def category_long(df: DataFrame, categorical: list[str], offset: int, keep: list[str]) -> DataFrame:
    """Unpivot categoricals to (keep..., feature_id, column_name, value)."""
    items = [
        F.struct(F.lit(offset + i).alias("feature_id"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for i, c in enumerate(categorical)
    ]
    return df.select(*keep, F.inline(F.array(*items)))


def join_common(rows: DataFrame, known: DataFrame, on: list[str], n_rows: int) -> DataFrame:
    """Inner join with a table of different values, whose ``n`` counts the rows of each.

    Values in over one of ``COMMON`` rows, few however large the data, are
    broadcast.  They make up most entries, and only the others are shuffled.
    """
    common, rest = (known.where((F.col("n") * COMMON > n_rows) == side).drop("n") for side in (True, False))
    others = rows.join(F.broadcast(common.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(common), on).unionByName(others.join(rest, on))


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """One row for each ``key``, of which all rows are copies.

    Only keys are shuffled, and the rows of repeated ones; usually these are few.
    They are written, so that each use of the result reads ``df`` once.
    """
    repeated = stored(df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(F.col(key).alias("_repeated")), "distinct-rows")
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    copied = stored(df.join(repeated, same, "left_semi").dropDuplicates([key]), "distinct-rows")
    return df.join(repeated, same, "left_anti").unionByName(copied)


def packed_features(rows: DataFrame, label: str, numeric: list[str], scales: dict[str, float], categorical: list[str], known: DataFrame) -> DataFrame:
    """(label, idx, value): the scaled vector of every row in two arrays, of the numerics in ``scales`` and ``known`` categories.

    ``known`` (feature_id, value, idx, scale) is held by every task, so it must be bounded.
    """
    found = known.select("feature_id", "value", "idx", "scale").toPandas()
    lists = {i: (pa.array(own["value"], pa.string()), own["idx"].to_numpy(), 1 / own["scale"].to_numpy()) for i, own in found.groupby("feature_id")}
    shared = rows.sparkSession.sparkContext.broadcast(lists)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            idx = np.zeros((batch.num_rows, len(numeric) + len(categorical)), np.int64)
            value = np.zeros(idx.shape)
            for i, c in enumerate(numeric):
                if c in scales:
                    idx[:, i], value[:, i] = i, np.nan_to_num(batch[c].to_numpy(zero_copy_only=False).astype(float)) / scales[c]
            for i, (names, places, values) in shared.value.items():
                at = pc.fill_null(pc.index_in(batch[categorical[i - len(numeric)]], names), -1).to_numpy()
                idx[:, i], value[:, i] = places[at], np.where(at < 0, 0.0, values[at])
            ends = pa.array(np.append(0, np.cumsum((value != 0).sum(1))), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["label"], *(pa.ListArray.from_arrays(ends, pa.array(x[value != 0])) for x in (idx, value))], ["label", "idx", "value"])

    wide = rows.select(F.col(label).cast("double").alias("label"), *numeric, *categorical)
    return wide.mapInArrow(pack, "label double, idx array<long>, value array<double>")


def category_dictionary(df: DataFrame, categorical: list[str], offset: int) -> DataFrame:
    """Number distinct non-missing (feature, value) pairs in (feature_id, value) order from ``offset``.

    ``n`` counts the rows of each pair.  Indices are running counts over ranges, so no single task sorts all pairs.
    """
    pairs = category_long(df, categorical, offset, []).where(
        F.col("value").isNotNull() & (F.col("value") != "")
    ).groupBy("feature_id", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return dense_index(pairs, ["feature_id", "value"], start=offset).select(
        "feature_id", "column_name", "value", "idx", "n"
    )


def one_hot_entries(prepared: DataFrame, dictionary: DataFrame, numeric: list[str], categorical: list[str],
                    key: str = "impression_id", with_missing: bool = False) -> DataFrame:
    """Long-form sparse vectors: nonzero numerics at 0..k-1, 1.0 at each known category's idx.

    Missing categories, often most of a column, only enter the join if they count as a category.
    """
    rows = prepared.dropDuplicates([key])
    cats = category_cells(rows, numeric, categorical, [key], with_missing)
    hits = cats.join(dictionary.select("feature_id", "value", "idx"), ["feature_id", "value"])
    return number_entries(rows, numeric, [key]).unionByName(hits.select(key, "idx", F.lit(1.0).alias("value")))


def number_entries(rows: DataFrame, numeric: list[str], keep: list[str]) -> DataFrame:
    """(keep..., idx, value) of the numerics that aren't zero."""
    return rows.select(
        *keep, F.inline(F.array(*[F.struct(F.lit(i).cast("long").alias("idx"), F.col(c).alias("value")) for i, c in enumerate(numeric)]))
    ).where(F.col("value").isNotNull() & (F.col("value") != 0.0))


def category_cells(rows: DataFrame, numeric: list[str], categorical: list[str], keep: list[str], with_missing: bool) -> DataFrame:
    """(keep..., feature_id, value) of the categories to look up in a dictionary."""
    cells = category_long(rows, categorical, len(numeric), keep).drop("column_name")
    return cells if with_missing else cells.where(F.col("value") != UNSPECIFIED)


def _deviation(s1: Column, s2: Column, constant: Column, n_rows: int) -> Column:
    """Sample standard deviation from the sums of values and squares over ``n_rows``."""
    n = float(n_rows)
    var = (s2 - s1 * s1 / n) / (n - 1.0)
    return F.when(constant, 0.0).otherwise(F.sqrt(F.greatest(var, F.lit(0.0))))


def entry_scales(entries: DataFrame, copies: DataFrame | None, n_rows: int, key: str = "impression_id") -> DataFrame:
    """Sample standard deviation of each component over all delivered rows (absent = 0), and the rows ``n`` that have it.

    ``copies`` may be None if the entries have that column themselves.
    A component with one value in all rows has exactly 0, whatever rounding does to its sums.
    """
    w = entries if copies is None else entries.join(copies, key)
    s = w.groupBy("idx").agg(
        F.sum(F.col("value") * F.col("copies")).alias("s1"),
        F.sum(F.col("value") * F.col("value") * F.col("copies")).alias("s2"),
        F.sum("copies").alias("n"),
        ((F.min("value") == F.max("value")) & (F.sum("copies") == n_rows)).alias("constant"),
    )
    return s.select("idx", "n", _deviation(F.col("s1"), F.col("s2"), F.col("constant"), n_rows).alias("scale"))


def category_scales(dictionary: DataFrame, n_rows: int) -> DataFrame:
    """Add ``scale``, the deviation that :func:`entry_scales` finds for each category's indicator.

    It only depends on the category's rows ``n``, so nothing is shuffled.
    """
    n = F.col("n").cast("double")
    return dictionary.withColumn("scale", _deviation(n, n, F.col("n") == n_rows, n_rows))


def collapse_rare(df: DataFrame, categorical: list[str], freq: float, keep: list[str]) -> DataFrame:
    """Values seen at most ``threshold`` times become the rare token; null stays null.

    The threshold is ``freq`` when at least 1, else ``freq`` times the row
    count.  All columns are looked up by one join over (row, column, value),
    whatever their number.  Rows may repeat, so each is written with a number first.
    """
    rows = stored(df.select(*keep, *categorical, F.monotonically_increasing_id().alias("_row")), "collapse-rare")
    n_rows = rows.count()
    threshold = float(freq) if freq >= 1 else float(freq) * n_rows
    values = category_long(rows, categorical, 0, ["_row"]).where(F.col("value").isNotNull()).drop("column_name")
    frequent = values.groupBy("feature_id", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > threshold)
    # a row's kept columns are bits of a few numbers, so that adding them up takes little memory
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("feature_id") % BITS)
    words = range(0, len(categorical), BITS)
    found = join_common(values, stored(frequent, "collapse-rare"), ["feature_id", "value"], n_rows).groupBy("_row").agg(
        *[F.bit_or(F.when(F.floor(F.col("feature_id") / BITS) * BITS == w, bit)).alias(f"_kept_{w}") for w in words]
    )
    kept = lambda i: F.coalesce(F.col(f"_kept_{i - i % BITS}").bitwiseAND(1 << i % BITS) != 0, F.lit(False))
    # hashing the few numbers of each row spares a sort of the wide rows
    return rows.join(found.hint("shuffle_hash"), "_row", "left").select(
        *keep,
        *[F.when(kept(i) | F.col(c).isNull(), F.col(c)).otherwise(F.lit(RARE_TOKEN)).alias(c) for i, c in enumerate(categorical)],
    )


def hashed_entries(df: DataFrame, numeric: list[str], categorical: list[str], n_features: int,
                   key: str = "impression_id") -> DataFrame:
    """Fixed-width hashed encoding in long form: numerics by name, categories by name=value.

    Colliding entries are summed.  Missing numerics and categories add nothing.
    """
    rows = df.dropDuplicates([key])
    items = [F.struct(F.lit(c).alias("h"), F.col(c).alias("value")) for c in numeric]
    items += [
        F.struct(F.when(F.col(c) != "", F.concat(F.lit(c + "="), F.col(c))).alias("h"), F.lit(1.0).alias("value"))
        for c in categorical
    ]
    long = rows.select(key, "label", F.inline(F.array(*items))).where(
        F.col("h").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value") & (F.col("value") != 0.0)
    )
    idx = F.pmod(F.xxhash64("h"), F.lit(n_features)).cast("long")
    return long.groupBy(key, "label", idx.alias("idx")).agg(F.sum("value").alias("value"))


def log_compress(c: Column, above: float = 2.0) -> Column:
    """``2 * ln(x)`` when x > above, else x; null and NaN pass through."""
    return F.when(F.isnan(c), c).when(c > above, 2.0 * F.log(c)).otherwise(c)


def covariance_matrix(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Sample covariance matrix of ``cols`` from one aggregation."""
    aggs = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    k = len(cols)
    m = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            m[i, j] = m[j, i] = row[f"c{i}_{j}"] or 0.0
    return m


def principal_components(cov: np.ndarray, k: int):
    """Top-k eigenvectors (largest entry positive) and explained ratios of a covariance matrix."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = vals.sum()
    out = []
    for c in range(min(k, len(vals))):
        v = vecs[:, c]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        out.append((c + 1, v, float(vals[c] / total) if total > 0 else None))
    return out
