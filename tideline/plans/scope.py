"""Scope filters shared by the reports.

``dt`` is a STRING partition column in ``yyyy-MM-dd`` form, so a date window is
a string comparison that prunes partitions at the scan.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_scope(df: DataFrame, dt: str, cluster: str | None) -> DataFrame:
    cond = F.col("dt") == dt
    if cluster is not None:
        cond = cond & (F.col("cluster_name") == cluster)
    return df.filter(cond)


def window_start(as_of: str, days: int) -> str:
    """First date of a trailing window: ``as_of - days`` (so 7 days covers 8 dates)."""
    return (date.fromisoformat(as_of) - timedelta(days=days)).isoformat()


def since(df: DataFrame, as_of: str, days: int) -> DataFrame:
    """Rows with ``dt >= as_of - days``; later dates are kept too."""
    return df.filter(F.col("dt") >= window_start(as_of, days))
