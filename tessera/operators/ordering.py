"""Global order statistics without a single-partition window.

A window ordered over a whole table (or over one huge group) runs in one
task.  :func:`running_totals` instead lets Spark cut the order into ranges of
about equal row counts, totals each range (a small table of at most keys +
ranges rows), turns those totals into offsets with a window over the small
table, and finishes the running sum with a window inside each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored


def running_totals(df: DataFrame, keys: list[str], order: list[str], sums: list[str],
                   descending: bool = False, inclusive: bool = True) -> DataFrame:
    """Add ``cum_<c>`` = running sum of each column in ``sums`` within ``keys``.

    ``df`` must hold one row per (keys, order values).  With ``inclusive=False``
    the running sum excludes the current row.  Range borders come from a
    sample, so rows are written with their range before anything is added up:
    a task that runs again then sees the same ranges.
    """
    spark = df.sparkSession
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_ranges, *keys, *order).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "ordering")
    sort = lambda c: F.col(c).desc() if descending else F.col(c).asc()
    before = Window.partitionBy(*keys).orderBy(sort("_range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*keys, "_range").agg(*[F.sum(c).alias(c) for c in sums]).select(
        *keys, "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in sums]
    )
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, "_range").orderBy(*[sort(c) for c in order]).rowsBetween(Window.unboundedPreceding, end)
    return ranged.join(offsets, [*keys, "_range"]).select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"cum_{c}") for c in sums],
    )


def dense_index(df: DataFrame, order: list[str], start: int = 0) -> DataFrame:
    """Number distinct rows ``start``, ``start`` + 1, ... in the global order of ``order``."""
    out = running_totals(df.withColumn("_one", F.lit(1)), [], order, ["_one"], inclusive=False)
    return out.withColumn("idx", (F.col("cum__one") + F.lit(start)).cast("long")).drop("_one", "cum__one")
