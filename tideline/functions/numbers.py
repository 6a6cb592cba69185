"""Numeric helpers: durations, half-up ratios and exact percentiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp_duration(end: Column, start: Column) -> Column:
    """``max(0, end - start)``, and 0 rather than NULL when either side is missing."""
    return F.coalesce(F.greatest(F.lit(0).cast("bigint"), end - start), F.lit(0).cast("bigint"))


def ratio_half_up_2(num: Column, den: Column) -> Column:
    """``num / den`` rounded half up to 2 decimals with integer arithmetic; 0 when den <= 0.

    floor(100 * a / b + 1/2) = (200 * a + b) div (2 * b) for positive integers.
    """
    a = num.cast("bigint")
    b = den.cast("bigint")
    q = ((a * 200 + b) / (b * 2)).cast("double")
    return F.when((b > 0) & a.isNotNull(), F.floor(q).cast("double") / 100.0).otherwise(F.lit(0.0))


def round2(c: Column) -> Column:
    return F.round(c.cast("double"), 2)


def disc_percentile_desc(col: str, p: float) -> Column:
    """Stage-statistics percentile: ``v[min(floor(n * p), n - 1)]`` of ascending values.

    This equals the discrete percentile at ``1 - p`` of the values sorted
    descending.  The aggregate keeps one count per distinct value, so partial
    aggregation happens before the shuffle.  NULLs are ignored.
    """
    q = round(1.0 - p, 10)
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col} DESC)")
