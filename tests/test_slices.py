"""Tables that streams fill batch by batch; all rows are made up."""

import os

from pyspark.sql import functions as F

from tessera.plans import fleet
from tessera.sources.tables import METRIC_FILES


def test_late_samples_count_in_their_windows(spark, sf0001, tmp_path):
    files = spark.read.schema(METRIC_FILES).parquet(f"{sf0001}/metric_files.parquet")
    late = F.pmod(F.xxhash64("file_path"), F.lit(2)) == 0
    files.where(~late).write.parquet(f"{tmp_path}/feed/metric_files.parquet")
    fleet.stream_rolling_utilization(spark, f"{tmp_path}/feed", out_dir=f"{tmp_path}/out")
    files.where(late).write.mode("append").parquet(f"{tmp_path}/feed/metric_files.parquet")
    found = fleet.stream_rolling_utilization(spark, f"{tmp_path}/feed", out_dir=f"{tmp_path}/out")
    rounded = lambda df: {(r.window_start, r.group, r.node): (round(r.cpu_pct, 6), round(r.mem_pct, 6), r.n_samples) for r in df.collect()}
    assert rounded(found) == rounded(fleet.rolling_utilization_batch(spark, sf0001))
