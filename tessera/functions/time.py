"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_timestamp(text: str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as a UTC instant."""
    return F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
