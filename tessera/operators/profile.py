"""Column profiling: moments, missing shares, distinct counts, quartiles,
histograms and correlations.

Wide tables are unpivoted to (column_name, value) so one aggregation covers
every column: the scan happens once however many columns are profiled, and
partial aggregation keeps the shuffle at one row per column per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import running_totals


def long_values(df: DataFrame, cols: list[str], value_type: str = "double", keep: list[str] | None = None) -> DataFrame:
    """Unpivot ``cols`` to rows of (column_name, value)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols])
    return df.select(*(keep or []), F.inline(pairs))


def _missing(v: Column) -> Column:
    return v.isNull() | F.isnan(v)


def numeric_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean, min, max, population stddev and variance, skewness, missing share and distinct count.

    Moments are over values neither null nor NaN; the distinct count adds one
    when any value is missing.
    """
    long = long_values(df, cols)
    v = F.when(~_missing(F.col("value")), F.col("value"))
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(v).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.stddev_pop(v).alias("stddev"),
        F.var_pop(v).alias("variance"),
        F.count(v).alias("n"),
        F.count_distinct(v).alias("n_values"),
    )
    # skewness from central moments in a second pass keeps it exact for constant columns
    cm = long.join(F.broadcast(agg.select("column_name", F.col("mean").alias("_m"))), "column_name").groupBy(
        "column_name"
    ).agg(
        F.avg(F.when(~_missing(F.col("value")), F.pow(F.col("value") - F.col("_m"), 2))).alias("m2"),
        F.avg(F.when(~_missing(F.col("value")), F.pow(F.col("value") - F.col("_m"), 3))).alias("m3"),
    )
    n_missing = F.col("rows") - F.col("n")
    return agg.join(cm, "column_name").select(
        "column_name",
        "mean",
        "min",
        "max",
        "stddev",
        "variance",
        F.when(F.col("m2") > 0, F.col("m3") / F.pow(F.col("m2"), 1.5)).alias("skewness"),
        n_missing.cast("long").alias("n_missing"),
        (F.lit(100.0) * n_missing / F.col("rows")).alias("pct_missing"),
        (F.col("n_values") + F.when(n_missing > 0, 1).otherwise(0)).cast("long").alias("n_distinct"),
    )


def categorical_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values (empty string counts; null adds one), empty and null counts."""
    long = long_values(df, cols, "string")
    v = F.col("value")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(v).alias("nv"),
        F.count(F.when(v == "", 1)).alias("n_empty"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
    ).select(
        "column_name",
        (F.col("nv") + F.when(F.col("n_null") > 0, 1).otherwise(0)).cast("long").alias("n_distinct"),
        F.col("n_empty").cast("long").alias("n_empty"),
        F.col("n_null").cast("long").alias("n_null"),
        (F.lit(100.0) * (F.col("n_empty") + F.col("n_null")) / F.col("rows")).alias("pct_empty"),
    )


def approx_distinct(df: DataFrame, cols: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of non-missing (non-null, non-empty) values."""
    long = long_values(df, cols, "string")
    v = F.when(F.col("value") != "", F.col("value"))
    return long.groupBy("column_name").agg(F.approx_count_distinct(v, rsd).cast("long").alias("approx_distinct"))


def exact_quartiles(long: DataFrame, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Linearly interpolated quantiles per column_name from (column_name, value) rows.

    Values are counted per distinct value and ranked by running sums over
    ranges, so no column's values are gathered into one task.
    """
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_totals(counts, ["column_name"], ["value"], ["c"])
    ranked = ranked.withColumn("lo", F.col("cum_c") - F.col("c"))  # 0-based rank of first copy
    n = ranked.groupBy("column_name").agg(F.sum("c").alias("n"))
    targets = n.select(
        "column_name",
        F.explode(F.array(*[F.struct(F.lit(p).alias("p"), ((F.col("n") - 1) * p).alias("h")) for p in probs])).alias("t"),
    ).select("column_name", "t.p", "t.h")
    targets = targets.select(
        "column_name", "p", "h", F.floor("h").cast("long").alias("k0"),
    ).withColumn("k1", F.col("k0") + 1)
    # targets is columns x len(probs) rows: small and bounded by the column count
    pick = lambda k: ranked.join(F.broadcast(targets), "column_name").where(
        (F.col("lo") <= F.col(k)) & (F.col(k) < F.col("cum_c"))
    ).select("column_name", "p", F.col("value").alias(f"x_{k}"))
    x0 = pick("k0")
    x1 = pick("k1")
    q = targets.join(x0, ["column_name", "p"], "left").join(x1, ["column_name", "p"], "left")
    val = F.col("x_k0") + (F.col("h") - F.col("k0")) * (F.coalesce(F.col("x_k1"), F.col("x_k0")) - F.col("x_k0"))
    return q.select("column_name", "p", val.alias("q"))


def summary(df: DataFrame, cols: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max of each column.

    ``exact=False`` uses ``percentile_approx`` (rank error about 1/accuracy).
    """
    long = long_values(df, cols).where(~_missing(F.col("value")))
    base = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *(
            []
            if exact
            else [F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("qs")]
        ),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    if exact:
        q = exact_quartiles(long).groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q"))
        q = q.toDF("column_name", "q25", "q50", "q75")
        out = names.join(base, "column_name", "left").join(q, "column_name", "left")
    else:
        out = names.join(base, "column_name", "left").select(
            "*", F.col("qs")[0].alias("q25"), F.col("qs")[1].alias("q50"), F.col("qs")[2].alias("q75")
        )
    return out.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"),
        "min", "q25", "q50", "q75", "max",
    )


def label_association(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """Pearson correlation and sample covariance of each column with the label; missing read as 0."""
    y = F.col(label).cast("double")
    fill = lambda c: F.when(_missing(F.col(c)), 0.0).otherwise(F.col(c))
    long = df.select(y.alias("y"), F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), fill(c).alias("x")) for c in cols])))
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.covar_samp("x", "y").alias("covariance"),
        F.var_samp("x").alias("vx"),
        F.var_samp("y").alias("vy"),
    )
    r = F.col("covariance") / F.sqrt(F.col("vx") * F.col("vy"))
    # the limits only apply where there is a value: greatest and least pass over nulls
    corr = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    return agg.select("column_name", corr.alias("correlation"), "covariance", "n")


def correlation_matrix(df: DataFrame, cols: list[str], zero_missing: bool = True) -> DataFrame:
    """All ordered pairs (a, b), diagonal included, with Pearson r; null for constant columns.

    One aggregation computes every second moment; the pairs are laid out from
    that single row.
    """
    fill = (lambda c: F.when(_missing(F.col(c)), 0.0).otherwise(F.col(c))) if zero_missing else (lambda c: F.col(c))
    x = df.select(*[fill(c).cast("double").alias(c) for c in cols])
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.var_samp(a).alias(f"v_{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(a, cols[j]).alias(f"c_{i}_{j}"))
    row = x.agg(*aggs).first()  # k(k+1)/2 numbers for k columns
    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            vi, vj = row[f"v_{i}"], row[f"v_{j}"]
            if i == j:
                r = 1.0 if vi and vi > 0 else None
            else:
                cov = row[f"c_{min(i, j)}_{max(i, j)}"]
                r = max(-1.0, min(1.0, cov / (vi * vj) ** 0.5)) if vi and vj and vi > 0 and vj > 0 else None
            out.append((a, b, r))
    return df.sparkSession.createDataFrame(out, "a string, b string, r double")


def histograms(df: DataFrame, cols: list[str], bins: int = 25) -> DataFrame:
    """Equal-width counts per column, all bins listed, the maximum in the last bin."""
    long = long_values(df, cols).where(~_missing(F.col("value")))
    rng = long.groupBy("column_name").agg(F.min("value").alias("lo_v"), F.max("value").alias("hi_v"))
    # one row per column: a bounded broadcast
    w = (F.col("hi_v") - F.col("lo_v")) / bins
    b = F.when(F.col("hi_v") == F.col("lo_v"), 0).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo_v")) / w), F.lit(bins - 1))
    ).cast("int")
    counts = long.join(F.broadcast(rng), "column_name").groupBy("column_name", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = rng.select("column_name", "lo_v", "hi_v", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (F.col("lo_v") + F.col("bin") * w).alias("lower"),
        (F.col("lo_v") + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def response_rate(df: DataFrame, label: str, by: str) -> DataFrame:
    """Impressions, clicks, rate and population label variance per value of ``by``."""
    y = F.col(label)
    return df.groupBy(by).agg(
        F.count(F.lit(1)).cast("long").alias("impressions"),
        F.count(F.when(y == 1, 1)).cast("long").alias("clicks"),
    ).withColumn("ctr", F.col("clicks") / F.col("impressions")).withColumn(
        "label_var", F.col("ctr") * (F.lit(1.0) - F.col("ctr"))
    )


def feature_cardinality(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Distinct non-missing values per 0-based feature id (numerics first)."""
    cols = numeric + categorical
    ids = {c: i for i, c in enumerate(cols)}
    num = long_values(df, numeric).where(~_missing(F.col("value")))
    cat = long_values(df, categorical, "string").where(F.col("value").isNotNull() & (F.col("value") != ""))
    count = lambda d: d.groupBy("column_name").agg(F.count_distinct("value").cast("long").alias("n_distinct"))
    counts = count(num).unionByName(count(cat))
    names = df.sparkSession.createDataFrame([(ids[c], c) for c in cols], "feature_id int, column_name string")
    return names.join(counts, "column_name", "left").select(
        "feature_id", "column_name", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct")
    ).orderBy("feature_id")
