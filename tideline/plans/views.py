"""The warehouse views: daily application statistics, skewed stages, long-running applications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_app_stats(apps: DataFrame) -> DataFrame:
    """Per date and cluster: counts by status and duration mean, interpolated p50 / p95, maximum."""
    d = F.col("duration_ms")
    return apps.groupBy("dt", "cluster_name").agg(
        F.count(F.lit(1)).alias("total_apps"),
        F.count_if(F.col("status") == "FINISHED").alias("finished_apps"),
        F.count_if(F.col("status") == "FAILED").alias("failed_apps"),
        F.count_if(F.col("status") == "KILLED").alias("killed_apps"),
        F.avg(d).cast("double").alias("avg_duration_ms"),
        F.percentile(d, 0.5).cast("double").alias("p50_duration_ms"),
        F.percentile(d, 0.95).cast("double").alias("p95_duration_ms"),
        F.max(d).alias("max_duration_ms"),
    )


def skewed_stages(stages: DataFrame, min_skew: float = 5.0) -> DataFrame:
    """Every stored stage with ``skew_factor > min_skew``, newest date and worst skew first."""
    return (
        stages.filter(F.col("skew_factor") > min_skew)
        .select(
            "dt", "cluster_name", "app_id", "stage_id", "stage_name", "skew_factor", "input_skew_factor",
            "task_duration_max", "task_duration_p50", "num_tasks",
        )
        .orderBy(F.col("dt").desc(), F.col("skew_factor").desc(), "cluster_name", "app_id", "stage_id")
    )


def long_running_apps(apps: DataFrame, min_ms: int = 3_600_000) -> DataFrame:
    """Every stored application running longer than ``min_ms``, with its duration in minutes."""
    return (
        apps.filter(F.col("duration_ms") > min_ms)
        .select(
            "dt", "cluster_name", "app_id", "app_name", "app_user", "duration_ms",
            (F.col("duration_ms") / F.lit(60000.0)).alias("duration_minutes"),
            "status", "executor_count", "total_cores",
        )
        .orderBy(F.col("dt").desc(), F.col("duration_ms").desc(), "cluster_name", "app_id")
    )
