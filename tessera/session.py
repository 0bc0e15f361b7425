"""Session helpers: where jobs keep their outputs and how tables are found."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, models and streaming checkpoints below it, so
    every executor can read what another one wrote and lineage can be cut
    by writing a table rather than holding it in executor memory.  The
    address is the same in every application that names the same folder.

    A session without that setting may have called ``setCheckpointDir``;
    Spark then adds a random folder, and its parent is used.  A local session
    with neither uses its warehouse.  On a cluster a missing setting is an
    error: a machine's own disk is not seen by the others.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        own = spark.sparkContext.getCheckpointDir()
        found = own.rstrip("/").rpartition("/")[0] if own else None
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        found = spark.conf.get("spark.sql.warehouse.dir")
    return found.rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for one job's outputs below :func:`shared_dir`.

    With ``fresh=True`` a new, run-specific folder is returned so two runs
    never share state (used for streaming checkpoints of one-off runs).
    """
    base = f"{shared_dir(spark)}/tessera/{job}"
    if fresh:
        base = f"{base}/run-{uuid.uuid4().hex[:12]}"
    return base


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts the lineage: what follows survives the loss of any executor without
    computing ``df`` again.
    """
    spark = df.sparkSession
    path = job_dir(spark, job, fresh=True)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"
