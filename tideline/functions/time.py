"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(epoch_ms: Column, tz: str) -> Column:
    """Local wall-clock time (TIMESTAMP_NTZ) of an epoch-millisecond value in ``tz``."""
    utc_wall = F.timestamp_add("MILLISECOND", epoch_ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_date(epoch_ms: Column, tz: str) -> Column:
    return F.to_date(wall_clock(epoch_ms, tz))


def local_hour(epoch_ms: Column, tz: str) -> Column:
    return F.hour(wall_clock(epoch_ms, tz))


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)
