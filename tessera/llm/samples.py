"""Bounded samples that are the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, and never more: those whose ``key`` has the lowest hashes.

    Only hashes are compared across the table, so that no task sends whole
    rows that another task's rows then replace.
    """
    hashed = F.xxhash64(key)
    bound = df.select(hashed.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(hashed <= bound).limit(rows) if bound is not None else df.limit(0)
