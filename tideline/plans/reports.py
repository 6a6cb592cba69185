"""Application, stage, executor, SQL and configuration reports over stored tables.

Every report takes the stored tables as DataFrames plus its parameters and
returns a DataFrame.  Scope filters sit directly on the scans, so partition
pruning and Parquet pushdown apply.  Where a report pairs the rows of two
tables (application x job, application x SQL), each side is aggregated per
application first and the counts are combined arithmetically, so no query
materialises all pairs of a large application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.time import local_hour
from tideline.plans.scope import in_scope, since

GIB = float(1 << 30)


def _secs(c: str) -> F.Column:
    return F.col(c) / F.lit(1000.0)


def daily_app_counts(apps: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    return (
        since(apps, as_of, days)
        .groupBy("dt", "cluster_name")
        .agg(F.count(F.lit(1)).alias("app_count"))
        .orderBy(F.col("dt").desc(), "cluster_name")
    )


def day_status_summary(apps: DataFrame, dt: str, cluster: str) -> DataFrame:
    return in_scope(apps, dt, cluster).agg(
        F.count_distinct("app_id").alias("unique_apps"),
        F.count(F.lit(1)).alias("total_apps"),
        F.count_if(F.col("status") == "FINISHED").alias("finished"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "KILLED").alias("killed"),
    )


def latest_apps(apps: DataFrame, dt: str, cluster: str, k: int = 10) -> DataFrame:
    return (
        in_scope(apps, dt, cluster)
        .orderBy(F.col("start_time").desc(), "app_id", F.col("create_time").desc())
        .limit(k)
        .select(
            "app_id", "app_name", "app_user", "status",
            F.round(_secs("duration_ms"), 2).alias("duration_sec"), "executor_count", "total_cores",
        )
    )


def longest_apps(apps: DataFrame, dt: str, cluster: str, k: int = 20) -> DataFrame:
    return (
        in_scope(apps, dt, cluster)
        .orderBy(F.col("duration_ms").desc(), "app_id", F.col("create_time").desc())
        .limit(k)
        .select(
            "app_id", "app_name", "app_user",
            F.round(F.col("duration_ms") / F.lit(60000.0), 2).alias("duration_min"), "status",
        )
    )


def failed_apps(apps: DataFrame, dt: str, cluster: str, by_duration: bool = False, k: int | None = None) -> DataFrame:
    """Failed applications, newest start first; the runbook form orders by duration and keeps 100."""
    order = [F.col("duration_ms").desc()] if by_duration else [F.col("start_time").desc()]
    out = in_scope(apps, dt, cluster).filter(F.col("status") == "FAILED").orderBy(*order, "app_id")
    if k is not None:
        out = out.limit(k)
    return out.select(
        "app_id", "app_name", "app_user", F.round(_secs("duration_ms"), 2).alias("duration_sec"), "spark_version"
    )


SKEW_COLUMNS = [
    "app_id", "app_name", "stage_id", "stage_name", "skew_factor", "task_duration_p50", "task_duration_p95",
    "task_duration_max", "stage_duration_sec",
]


def top_skewed(stages: DataFrame, apps: DataFrame, min_skew: float, k: int, keys: list[str]) -> DataFrame:
    """Skewed stages paired with their application rows, the ``k`` worst first.

    ``app_id`` comes from the stage rows when they have it, else from the
    application side.
    """
    cand = stages.filter(F.col("skew_factor") > min_skew)
    extra = [] if "app_id" in cand.columns or "app_id" in keys else ["app_id"]
    return (
        cand.join(apps.select(*keys, *extra, "app_name"), keys)
        .orderBy(F.col("skew_factor").desc(), "app_id", "stage_id")
        .limit(k)
        .select(
            "app_id", "app_name", "stage_id", "stage_name", "skew_factor", "task_duration_p50",
            "task_duration_p95", "task_duration_max",
            F.round(_secs("duration_ms"), 2).alias("stage_duration_sec"),
        )
    )


def skewed_stages_with_app(stages: DataFrame, apps: DataFrame, dt: str, cluster: str, min_skew: float = 5.0, k: int = 50) -> DataFrame:
    """Which stages were skewed, and in which applications, worst first."""
    return top_skewed(
        in_scope(stages, dt, cluster), in_scope(apps, dt, cluster), min_skew, k, ["app_id", "dt", "cluster_name"]
    )


def top_shuffle_stages(stages: DataFrame, dt: str, cluster: str, k: int = 20) -> DataFrame:
    r, w = F.col("shuffle_read_bytes"), F.col("shuffle_write_bytes")
    return (
        in_scope(stages, dt, cluster)
        .filter((r > 0) | (w > 0))
        .orderBy((r + w).desc(), "app_id", "stage_id")
        .limit(k)
        .select(
            "app_id", "stage_id", "stage_name",
            F.round(r / F.lit(GIB), 2).alias("shuffle_read_gb"),
            F.round(w / F.lit(GIB), 2).alias("shuffle_write_gb"),
            F.round((r + w) / F.lit(GIB), 2).alias("total_shuffle_gb"),
        )
    )


def user_resource_usage(apps: DataFrame, dt: str, cluster: str) -> DataFrame:
    return (
        in_scope(apps, dt, cluster)
        .groupBy("app_user")
        .agg(
            F.count_distinct("app_id").alias("app_count"),
            F.avg("executor_count").cast("double").alias("avg_executors"),
            F.avg("total_cores").cast("double").alias("avg_cores"),
            F.sum(F.col("duration_ms") / F.lit(3600000.0)).alias("total_runtime_hours"),
        )
        .orderBy(F.col("total_runtime_hours").desc_nulls_last(), "app_user")
    )


def executor_usage(executors: DataFrame, dt: str, cluster: str, k: int = 20) -> DataFrame:
    return (
        in_scope(executors, dt, cluster)
        .groupBy("app_id")
        .agg(
            F.count_distinct("executor_id").alias("executor_count"),
            F.avg("total_cores").cast("double").alias("avg_cores_per_executor"),
            F.avg("max_memory_mb").cast("double").alias("avg_memory_mb_per_executor"),
        )
        .orderBy(F.col("executor_count").desc(), "app_id")
        .limit(k)
    )


def failure_rate_trend(apps: DataFrame, cluster: str, as_of: str, days: int = 30) -> DataFrame:
    scoped = since(apps.filter(F.col("cluster_name") == cluster), as_of, days)
    agg = scoped.groupBy("dt").agg(
        F.count(F.lit(1)).alias("total_apps"),
        F.count_if(F.col("status") == "FINISHED").alias("finished"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
    )
    return agg.withColumn(
        "failure_rate", F.round(F.col("failed") * F.lit(100.0) / F.col("total_apps"), 2)
    ).orderBy(F.col("dt").desc())


def resource_trend(apps: DataFrame, cluster: str, as_of: str, days: int = 7) -> DataFrame:
    scoped = since(apps.filter(F.col("cluster_name") == cluster), as_of, days)
    return (
        scoped.groupBy("dt")
        .agg(
            F.sum(F.col("duration_ms") / F.lit(3600000.0)).alias("total_runtime_hours"),
            F.avg("executor_count").cast("double").alias("avg_executors"),
            F.avg("total_cores").cast("double").alias("avg_cores"),
        )
        .orderBy(F.col("dt").desc())
    )


def duplicate_apps(apps: DataFrame, dt: str) -> DataFrame:
    return (
        apps.filter(F.col("dt") == dt)
        .groupBy("cluster_name", "app_id", "dt")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > 1)
    )


def completeness_check(apps: DataFrame, dt: str, cluster: str) -> DataFrame:
    return in_scope(apps, dt, cluster).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("app_id").isNull()).alias("null_app_id"),
        F.count_if(F.col("app_name").isNull()).alias("null_app_name"),
        F.count_if(F.col("start_time").isNull()).alias("null_start_time"),
        F.count_if(F.col("end_time").isNull()).alias("null_end_time"),
        F.count_if(F.col("duration_ms") < 0).alias("negative_duration"),
        F.count_if(F.col("app_id").isNull() | F.col("cluster_name").isNull()).alias("missing_id_or_cluster"),
    )


def invalid_time_apps(apps: DataFrame, dt: str, cluster: str, k: int = 10) -> DataFrame:
    """A sample of at most ``k`` rows with start after end or a negative duration, with the total count."""
    bad = in_scope(apps, dt, cluster).filter(
        (F.col("start_time") > F.col("end_time")) | (F.col("duration_ms") < 0)
    )
    total = bad.agg(F.count(F.lit(1)).alias("invalid_count")).withColumn("_one", F.lit(1))
    sample = bad.select("app_id", "start_time", "end_time", "duration_ms").limit(k).withColumn("_one", F.lit(1))
    return sample.join(F.broadcast(total), "_one").drop("_one")


def apps_by_start_hour(apps: DataFrame, dt: str, cluster: str, tz: str = "UTC") -> DataFrame:
    return (
        in_scope(apps, dt, cluster)
        .groupBy(local_hour(F.col("start_time"), tz).alias("hour"))
        .agg(F.count(F.lit(1)).alias("app_count"))
        .orderBy("hour")
    )


def apps_with_failed_jobs(apps: DataFrame, jobs: DataFrame, dt: str, cluster: str, k: int = 20) -> DataFrame:
    """Applications with failed jobs.

    Every application row pairs with every job row of the same application,
    so a group of ``a`` application rows and ``j`` job rows has ``a * j``
    pairs; counts are computed from per-side aggregates instead of the pairs.
    """
    per_job_app = in_scope(jobs, dt, cluster).groupBy("app_id").agg(
        F.count_distinct("job_id").alias("job_count"),
        F.avg("duration_ms").alias("_avg_ms"),
        F.count_if(F.col("status") == "FAILED").alias("_failed_rows"),
    )
    app_rows = in_scope(apps, dt, cluster).groupBy("app_id", "app_name").agg(F.count(F.lit(1)).alias("_a"))
    return (
        app_rows.join(per_job_app, "app_id")
        .select(
            "app_id", "app_name", "job_count",
            (F.col("_avg_ms") / F.lit(1000.0)).alias("avg_job_duration_sec"),
            (F.col("_a") * F.col("_failed_rows")).alias("failed_jobs"),
        )
        .filter(F.col("failed_jobs") > 0)
        .orderBy(F.col("failed_jobs").desc(), "app_id", "app_name")
        .limit(k)
    )


def app_stage_summary(stages: DataFrame, dt: str, cluster: str, min_max_skew: float = 10.0, k: int = 20) -> DataFrame:
    return (
        in_scope(stages, dt, cluster)
        .groupBy("app_id")
        .agg(
            F.count_distinct("stage_id").alias("stage_count"),
            F.sum("num_tasks").cast("bigint").alias("total_tasks"),
            F.sum("num_failed_tasks").cast("bigint").alias("total_failed_tasks"),
            F.round(F.avg("skew_factor"), 2).alias("avg_skew_factor"),
            F.max("skew_factor").alias("max_skew_factor"),
        )
        .filter(F.col("max_skew_factor") > min_max_skew)
        .orderBy(F.col("max_skew_factor").desc(), "app_id")
        .limit(k)
    )


def daily_report(apps: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    agg = since(apps, as_of, days).groupBy("dt", "cluster_name").agg(
        F.count_distinct("app_id").alias("app_count"),
        F.round(F.sum("duration_ms") / F.lit(3600000.0), 2).alias("runtime_hours"),
        F.round(F.avg("executor_count"), 2).cast("double").alias("avg_executors"),
        F.count_if(F.col("status") == "FINISHED").alias("finished"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return (
        agg.withColumn("failure_rate", F.round(F.col("failed") * F.lit(100.0) / F.col("_rows"), 2))
        .drop("_rows")
        .orderBy(F.col("dt").desc(), "cluster_name")
    )


# SQL-execution reports


def recent_sql(sql: DataFrame, dt: str, cluster: str, k: int = 20) -> DataFrame:
    return (
        in_scope(sql, dt, cluster)
        .orderBy(F.col("start_time").desc(), "app_id", "execution_id")
        .limit(k)
        .select("app_id", "execution_id", "sql_text", "status", _secs("duration_ms").alias("duration_sec"), "start_time", "end_time")
    )


def failed_sql(sql: DataFrame, dt: str, cluster: str) -> DataFrame:
    return (
        in_scope(sql, dt, cluster)
        .filter(F.col("status") == "FAILED")
        .orderBy(F.col("start_time").desc(), "app_id", "execution_id")
        .select("app_id", "execution_id", "sql_text", "error_message", _secs("duration_ms").alias("duration_sec"))
    )


def slowest_sql(sql: DataFrame, dt: str, cluster: str, k: int = 20) -> DataFrame:
    return (
        in_scope(sql, dt, cluster)
        .orderBy(F.col("duration_ms").desc(), "app_id", "execution_id")
        .limit(k)
        .select(
            "app_id", "execution_id", F.substring("sql_text", 1, 100).alias("sql_preview"),
            (F.col("duration_ms") / F.lit(60000.0)).alias("duration_minutes"), "status",
        )
    )


def sql_stats_by_app(sql: DataFrame, dt: str, cluster: str) -> DataFrame:
    return (
        in_scope(sql, dt, cluster)
        .groupBy("app_id")
        .agg(
            F.count(F.lit(1)).alias("total_sql_executions"),
            F.count_if(F.col("status") == "SUCCEEDED").alias("succeeded"),
            F.count_if(F.col("status") == "FAILED").alias("failed"),
            F.avg(_secs("duration_ms")).alias("avg_duration_sec"),
            F.max(_secs("duration_ms")).alias("max_duration_sec"),
        )
        .orderBy(F.col("total_sql_executions").desc(), "app_id")
    )


def search_sql(sql: DataFrame, dt: str, cluster: str, pattern: str = "%INSERT%") -> DataFrame:
    return (
        in_scope(sql, dt, cluster)
        .filter(F.col("sql_text").like(pattern))
        .orderBy(F.col("start_time").desc(), "app_id", "execution_id")
        .select("app_id", "execution_id", "sql_text", _secs("duration_ms").alias("duration_sec"))
    )


def sql_with_jobs(sql: DataFrame, jobs: DataFrame, dt: str, cluster: str, k: int = 50, linked_only: bool = False) -> DataFrame:
    """Latest SQL executions, each beside the jobs of its application.

    Pairs are ordered by the SQL row first, so only SQL rows whose ordering
    key is among the first ``k`` keys can contribute; those are found with a
    top-k and a semi join (which keeps tied repeats) before pairing.
    """
    keys = ["app_id", "dt", "cluster_name"]
    order_key = ["start_time", "app_id", "execution_id"]
    scoped = in_scope(sql, dt, cluster)
    head = scoped.orderBy(F.col("start_time").desc(), "app_id", "execution_id").limit(k).select(*order_key).distinct()
    lead = scoped.join(head, order_key, "left_semi")
    j = in_scope(jobs, dt, cluster).select(
        *keys, "job_id", F.col("duration_ms").alias("_job_ms"), F.col("status").alias("job_status")
    )
    cond = [lead[c] == j[c] for c in keys]
    if linked_only:
        cond.append(F.array_contains(F.from_json(lead["job_ids"], "array<int>"), j["job_id"]))
    paired = lead.join(j, cond, "left")
    return (
        paired.orderBy(
            lead["start_time"].desc(), lead["app_id"], lead["execution_id"], j["job_id"].asc_nulls_first()
        )
        .limit(k)
        .select(
            lead["app_id"], lead["execution_id"], F.substring(lead["sql_text"], 1, 80).alias("sql_preview"),
            lead["job_ids"], (lead["duration_ms"] / F.lit(1000.0)).alias("sql_duration_sec"), j["job_id"],
            (j["_job_ms"] / F.lit(1000.0)).alias("job_duration_sec"), j["job_status"],
        )
    )


def app_overview(apps: DataFrame, sql: DataFrame, configs: DataFrame, dt: str, cluster: str, k: int = 20) -> DataFrame:
    group = ["app_id", "app_name", "app_user", "status", "duration_ms"]
    a = in_scope(apps, dt, cluster).groupBy(*group).agg(F.max("start_time").alias("_start"))
    s = in_scope(sql, dt, cluster).groupBy("app_id").agg(F.count_distinct("execution_id").alias("sql_count"))
    c = in_scope(configs, dt, cluster).groupBy("app_id").agg(F.count_distinct("config_key").alias("config_count"))
    return (
        a.join(s, "app_id", "left")
        .join(c, "app_id", "left")
        .orderBy(F.col("_start").desc(), "app_id", "app_name", "app_user", "status", "duration_ms")
        .limit(k)
        .select(
            "app_id", "app_name", "app_user", F.col("status").alias("app_status"),
            (F.col("duration_ms") / F.lit(60000.0)).alias("app_duration_minutes"),
            F.coalesce("sql_count", F.lit(0)).cast("bigint").alias("sql_count"),
            F.coalesce("config_count", F.lit(0)).cast("bigint").alias("config_count"),
        )
    )


def sql_heavy_apps(apps: DataFrame, sql: DataFrame, dt: str, cluster: str, min_sql: int = 10) -> DataFrame:
    """Applications with more than ``min_sql`` executions; pair counts come from per-side aggregates."""
    s = in_scope(sql, dt, cluster).groupBy("app_id").agg(
        F.count_distinct("execution_id").alias("sql_execution_count"),
        F.count_if(F.col("status") == "FAILED").alias("_failed_rows"),
    )
    a = in_scope(apps, dt, cluster).groupBy("app_id", "app_name", "duration_ms").agg(F.count(F.lit(1)).alias("_a"))
    return (
        a.join(s, "app_id")
        .filter(F.col("sql_execution_count") > min_sql)
        .select(
            "app_id", "app_name", "sql_execution_count",
            (F.col("_a") * F.col("_failed_rows")).alias("failed_sql_count"),
            (F.col("duration_ms") / F.lit(60000.0)).alias("app_duration_minutes"),
        )
        .orderBy(F.col("sql_execution_count").desc(), "app_id")
    )


# Configuration reports


def app_configs(configs: DataFrame, dt: str, cluster: str, app_id: str | None = None) -> DataFrame:
    """One application's settings; by default the smallest app id of the scope."""
    scoped = in_scope(configs, dt, cluster)
    if app_id is not None:
        picked = scoped.filter(F.col("app_id") == app_id)
    else:
        first = scoped.agg(F.min("app_id").alias("app_id"))
        picked = scoped.join(F.broadcast(first), "app_id", "left_semi")
    return picked.select("config_key", "config_value", "config_category").orderBy("config_category", "config_key", "config_value")


def apps_using_config(configs: DataFrame, dt: str, cluster: str, key: str = "spark.sql.shuffle.partitions") -> DataFrame:
    return (
        in_scope(configs, dt, cluster)
        .filter(F.col("config_key") == key)
        .select("app_id", "config_value")
        .distinct()
        .orderBy("app_id", "config_value")
    )


def config_popularity(configs: DataFrame, dt: str, cluster: str, k: int = 50) -> DataFrame:
    return (
        in_scope(configs, dt, cluster)
        .filter(F.col("config_category") == "spark")
        .groupBy("config_key")
        .agg(F.count_distinct("app_id").alias("app_count"), F.count(F.lit(1)).alias("total_configs"))
        .orderBy(F.col("app_count").desc(), "config_key")
        .limit(k)
    )


def memory_config_pivot(configs: DataFrame, dt: str, cluster: str) -> DataFrame:
    keys = ["spark.executor.memory", "spark.driver.memory"]
    return (
        in_scope(configs, dt, cluster)
        .filter(F.col("config_key").isin(*keys))
        .groupBy("app_id")
        .agg(
            F.max(F.when(F.col("config_key") == keys[0], F.col("config_value"))).alias("executor_memory"),
            F.max(F.when(F.col("config_key") == keys[1], F.col("config_value"))).alias("driver_memory"),
        )
        .filter(F.col("executor_memory").isNotNull() | F.col("driver_memory").isNotNull())
        .orderBy("app_id")
    )


def partition_overwrite_modes(configs: DataFrame, dt: str, cluster: str) -> DataFrame:
    return (
        in_scope(configs, dt, cluster)
        .filter(F.col("config_key") == "spark.sql.sources.partitionOverwriteMode")
        .select("app_id", F.col("config_value").alias("partition_mode"))
        .distinct()
        .orderBy("app_id", "partition_mode")
    )


def app_full_profile(
    apps: DataFrame, jobs: DataFrame, stages: DataFrame, executors: DataFrame, sql: DataFrame, configs: DataFrame,
    dt: str, cluster: str, app_id: str | None = None,
) -> DataFrame:
    """One application's identity and status with its per-table counts and worst stage skew."""

    def scoped(df: DataFrame) -> DataFrame:
        out = in_scope(df, dt, cluster)
        return out.filter(F.col("app_id") == app_id) if app_id is not None else out

    a = scoped(apps).groupBy("app_id").agg(
        F.max_by(
            F.struct("app_name", "app_user", "status", "duration_ms"),
            # Latest write, then latest start; remaining ties go to the longest, then the greatest status, name, user.
            F.struct("create_time", "start_time", "duration_ms", "status", "app_name", "app_user"),
        ).alias("a")
    )
    j = scoped(jobs).groupBy("app_id").agg(
        F.count_distinct("job_id").alias("job_count"),
        F.count_distinct(F.when(F.col("status") == "FAILED", F.col("job_id"))).alias("failed_jobs"),
    )
    s = scoped(stages).groupBy("app_id").agg(
        F.count_distinct("stage_id").alias("stage_count"), F.max("skew_factor").alias("max_skew")
    )
    e = scoped(executors).groupBy("app_id").agg(F.count_distinct("executor_id").alias("executor_count"))
    q = scoped(sql).groupBy("app_id").agg(
        F.count_distinct("execution_id").alias("sql_count"),
        F.count_distinct(F.when(F.col("status") == "FAILED", F.col("execution_id"))).alias("failed_sql"),
    )
    c = scoped(configs).groupBy("app_id").agg(F.count_distinct("config_key").alias("config_count"))
    out = a.join(j, "app_id", "left").join(s, "app_id", "left").join(e, "app_id", "left").join(q, "app_id", "left").join(c, "app_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "app_id", "a.app_name", "a.app_user", "a.status", "a.duration_ms",
        F.coalesce("job_count", zero).alias("job_count"),
        F.coalesce("failed_jobs", zero).alias("failed_jobs"),
        F.coalesce("stage_count", zero).alias("stage_count"),
        "max_skew",
        F.coalesce("executor_count", zero).alias("executor_count"),
        F.coalesce("sql_count", zero).alias("sql_count"),
        F.coalesce("failed_sql", zero).alias("failed_sql"),
        F.coalesce("config_count", zero).alias("config_count"),
    )
