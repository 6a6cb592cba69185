"""Applications fact table (one row per log) and per-log executor totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions import paths as P
from tideline.functions.fields import get
from tideline.functions.numbers import clamp_duration
from tideline.operators.events import of_type

APP_COLUMNS = [
    "cluster_name", "dt", "log_path", "app_id", "app_name", "start_time", "end_time", "duration_ms",
    "status", "app_user", "spark_version", "executor_count", "total_cores", "total_memory_mb",
]


def _when_type(name: str):
    return F.when(F.col("event_type") == name, F.col("seq"))


def app_identity(events: DataFrame) -> DataFrame:
    """Per log with any event: identity, times and version from the application events.

    One aggregate over the events keyed by log; partial aggregation happens
    before the shuffle, so a log with many events costs one row per task.
    """
    start = F.struct(
        get("string", "App ID").alias("app_id"),
        get("string", "App Name").alias("app_name"),
        get("string", "User").alias("app_user"),
        get("bigint", "Timestamp").alias("start_time"),
        get("string", "Spark Version").alias("version"),
    )
    agg = events.groupBy("log_path").agg(
        F.max_by(start, _when_type("ApplicationStart")).alias("s"),
        F.max_by(get("string", "Spark Version"), _when_type("LogStart")).alias("log_version"),
        F.max_by(get("bigint", "Timestamp"), _when_type("ApplicationEnd")).alias("end_time"),
        F.max((F.col("event_type") == "ApplicationEnd").cast("int")).alias("has_end"),
    )
    unknown = F.lit("unknown")
    return agg.select(
        "log_path",
        F.when(F.col("s").isNull(), P.app_id_from_name(F.col("log_path")))
        .otherwise(F.coalesce(F.col("s.app_id"), unknown))
        .alias("app_id"),
        F.coalesce(F.col("s.app_name"), unknown).alias("app_name"),
        F.coalesce(F.col("s.app_user"), unknown).alias("app_user"),
        F.coalesce(F.col("s.start_time"), F.lit(0).cast("bigint")).alias("start_time"),
        F.coalesce(F.col("s.version"), F.col("log_version"), unknown).alias("spark_version"),
        F.col("end_time"),
        (F.col("has_end") == 1).alias("has_end"),
    )


def app_ids(events: DataFrame) -> DataFrame:
    """``(log_path, app_id)`` for logs with an ApplicationStart ('unknown' when it lacks the id).

    Logs without one take their id from the path; see :func:`attach_app_id`.
    Only ApplicationStart lines are parsed.
    """
    starts = of_type(events, "ApplicationStart")
    return starts.groupBy("log_path").agg(F.max_by(get("string", "App ID"), "seq").alias("_id")).select(
        "log_path", F.coalesce(F.col("_id"), F.lit("unknown")).alias("app_id")
    )


def app_names(events: DataFrame) -> DataFrame:
    """``(log_path, app_id, app_name)`` of logs, as the applications table has them, from ApplicationStart lines only.

    Joined on ``log_path`` to rows that come from a log's events, it gives the
    same id and name as the applications table without parsing other lines.
    """
    starts = of_type(events, "ApplicationStart")
    unknown = F.lit("unknown")
    last = starts.groupBy("log_path").agg(
        F.max_by(F.struct(get("string", "App ID").alias("i"), get("string", "App Name").alias("n")), "seq").alias("s")
    )
    return last.select("log_path", F.coalesce("s.i", unknown).alias("app_id"), F.coalesce("s.n", unknown).alias("app_name"))


def attach_app_name(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``app_id`` and ``app_name`` to rows of logs with events (path id and 'unknown' without a start)."""
    n = names.withColumnRenamed("app_id", "_i").withColumnRenamed("app_name", "_n")
    return (
        df.join(n, "log_path", "left")
        .withColumn("app_id", F.coalesce(F.col("_i"), P.app_id_from_name(F.col("log_path"))))
        .withColumn("app_name", F.coalesce(F.col("_n"), F.lit("unknown")))
        .drop("_i", "_n")
    )


def attach_app_id(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``app_id``: from the log's ApplicationStart, else from its path."""
    return df.join(ids.withColumnRenamed("app_id", "_start_id"), "log_path", "left").withColumn(
        "app_id", F.coalesce(F.col("_start_id"), P.app_id_from_name(F.col("log_path")))
    ).drop("_start_id")


def application_resources(executors: DataFrame, logs: DataFrame) -> DataFrame:
    """Executor count, total cores and total memory over every executor ever added; zeros without any."""
    per_log = executors.groupBy("log_path").agg(
        F.count(F.lit(1)).alias("executor_count"),
        F.sum("total_cores").alias("total_cores"),
        F.sum("max_memory_mb").alias("total_memory_mb"),
    )
    return logs.select("log_path").join(per_log, "log_path", "left").select(
        "log_path",
        F.coalesce("executor_count", F.lit(0)).cast("int").alias("executor_count"),
        F.coalesce("total_cores", F.lit(0)).cast("int").alias("total_cores"),
        F.coalesce("total_memory_mb", F.lit(0)).cast("bigint").alias("total_memory_mb"),
    )


def build_applications(events: DataFrame, jobs: DataFrame, executors: DataFrame) -> DataFrame:
    """Applications: identity, times, duration, status and executor totals, one row per log.

    ``jobs`` and ``executors`` are the outputs of ``build_jobs`` and
    ``build_executors`` over the same events.
    """
    ident = app_identity(events)
    failed = jobs.filter(F.col("status") == "FAILED").select("log_path").distinct().withColumn("_failed", F.lit(True))
    res = application_resources(executors, ident)
    out = ident.join(failed, "log_path", "left").join(res, "log_path", "left")
    status = (
        F.when(F.col("_failed"), "FAILED").when(F.col("has_end"), "FINISHED").otherwise("RUNNING")
    )
    return out.select(
        P.cluster_of(F.col("log_path")).alias("cluster_name"),
        P.date_dir_of(F.col("log_path")).alias("dt"),
        "log_path",
        "app_id",
        "app_name",
        "start_time",
        "end_time",
        clamp_duration(F.col("end_time"), F.col("start_time")).alias("duration_ms"),
        status.alias("status"),
        "app_user",
        "spark_version",
        "executor_count",
        "total_cores",
        "total_memory_mb",
    )
