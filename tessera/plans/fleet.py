"""Fleet jobs: read the monitoring file table, merge with retention, roll up usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_timestamp
from tessera.operators import telemetry as te
from tessera.session import job_dir
from tessera.sources import sinks
from tessera.sources.tables import read_table, stream_table

AS_OF = "2018-10-01 12:00:00"


def _as_of(as_of: str):
    return utc_timestamp(as_of)


def metric_samples(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Typed samples of every usable file; the counts of usable and skipped files are written."""
    report_path = report_path or f"{job_dir(spark, 'fleet')}/read_report"
    parsed = te.parse_files(read_table(spark, root, "metric_files"))
    parsed.groupBy("usable").agg(F.count(F.lit(1)).alias("files")).write.mode("overwrite").parquet(report_path)
    return parsed.where("usable").select(*te.SAMPLE_COLUMNS)


def _retained(spark: SparkSession, root: str, as_of: str, keep: str) -> DataFrame:
    """Samples of the last ``keep`` before ``as_of``, and later ones."""
    files, now = read_table(spark, root, "metric_files"), _as_of(as_of)
    return te.retain(te.samples(files, te.retained_since(now, keep)), now, keep)


def metric_merge(spark: SparkSession, root: str, as_of: str = AS_OF, keep: str = "30 minutes",
                 out_path: str | None = None) -> DataFrame:
    """Samples of the last ``keep`` before ``as_of``, written as one CSV with a header.

    The output is bounded by the retention window, not by the log history,
    so it is written as a single file; each run replaces the previous one.
    """
    out_path = out_path or f"{job_dir(spark, 'fleet', fresh=True)}/merged"
    merged = _retained(spark, root, as_of, keep)
    sinks.write_delimited(merged, out_path, single_file=True)
    return merged


def dashboard(spark: SparkSession, root: str, as_of: str = AS_OF, keep: str = "30 minutes") -> DataFrame:
    merged = _retained(spark, root, as_of, keep)
    return te.rollup(merged, _as_of(as_of))


def rolling_utilization_batch(spark: SparkSession, root: str) -> DataFrame:
    return te.window_usage(te.window_sums(te.samples(read_table(spark, root, "metric_files"))))


WINDOW_SUMS = ["window_start", "window_end", "group", "node"], ["n", "sum_id", "sum_free", "sum_tot"]


def stream_rolling_utilization(spark: SparkSession, root: str, width: str = "30 minutes",
                               slide: str = "1 minute", out_dir: str | None = None) -> DataFrame:
    """Stream the monitoring files; each micro-batch writes its own window sums, which readers add up.

    The stream keeps no state, so it can run for years, and a sample counts
    however late it arrives.  Group rows are derived on read.
    """
    out = out_dir or job_dir(spark, "stream_rolling_utilization", fresh=True)
    table = sinks.SliceTable(f"{out}/node_sums", merge=sinks.sum_by(*WINDOW_SUMS))
    write = lambda batch, batch_id: table.write(te.window_sums(te.samples(batch), width, slide), batch_id)
    files = stream_table(spark, root, "metric_files")
    query = files.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return te.window_usage(sinks.read_sums(spark, f"{out}/node_sums", *WINDOW_SUMS))
