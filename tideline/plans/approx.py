"""Approximate dashboards over long histories: sketch-based quantiles and distinct counts.

``percentile_approx`` keeps a bounded quantile summary per group and
``approx_count_distinct`` a HyperLogLog++ register set, so memory per group
does not grow with the number of rows and partial aggregates merge before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of percentile_approx is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_daily_duration_quantiles(apps: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        apps.filter(F.col("duration_ms").isNotNull())
        .groupBy("dt", "cluster_name")
        .agg(F.count(F.lit(1)).alias("n_apps"), q.alias("q"), F.max("duration_ms").alias("max_ms"))
        .select(
            "dt", "cluster_name", "n_apps",
            F.col("q")[0].cast("bigint").alias("p50_ms"),
            F.col("q")[1].cast("bigint").alias("p95_ms"),
            F.col("q")[2].cast("bigint").alias("p99_ms"),
            "max_ms",
        )
    )


def approx_distinct_apps(apps: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return apps.groupBy("dt", "cluster_name", "app_user").agg(
        F.approx_count_distinct("app_id", rsd).cast("bigint").alias("approx_apps"),
        F.count(F.lit(1)).alias("row_count"),
    )
