"""Task-level table: one row per task end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.fields import get
from tideline.functions.numbers import clamp_duration
from tideline.operators.applications import attach_app_id
from tideline.operators.events import of_type

TASK_COLUMNS = [
    "log_path", "seq", "app_id", "stage_id", "stage_attempt", "task_id", "executor_id", "host", "launch_time",
    "finish_time", "duration_ms", "status", "input_bytes", "output_bytes", "shuffle_read_bytes",
    "shuffle_write_bytes", "gc_time",
]


def build_tasks(events: DataFrame, ids: DataFrame, **more: Column) -> DataFrame:
    """Executor, host, times, status, I/O, shuffle bytes and GC time per task end; ``more`` names further fields to read."""
    z = F.lit(0).cast("bigint")

    def metric(*keys: str):
        return F.coalesce(get("bigint", "Task Metrics", *keys), z)

    launch = get("bigint", "Task Info", "Launch Time")
    finish = get("bigint", "Task Info", "Finish Time")
    status = (
        F.when(F.coalesce(get("boolean", "Task Info", "Failed"), F.lit(False)), "FAILED")
        .when(F.coalesce(get("boolean", "Task Info", "Killed"), F.lit(False)), "KILLED")
        .otherwise("SUCCESS")
    )
    te = of_type(events, "TaskEnd").select(
        "log_path",
        "seq",
        get("int", "Stage ID").alias("stage_id"),
        F.coalesce(get("int", "Stage Attempt ID"), F.lit(0)).alias("stage_attempt"),
        get("bigint", "Task Info", "Task ID").alias("task_id"),
        get("string", "Task Info", "Executor ID").alias("executor_id"),
        get("string", "Task Info", "Host").alias("host"),
        launch.alias("launch_time"),
        finish.alias("finish_time"),
        clamp_duration(finish, launch).alias("duration_ms"),
        status.alias("status"),
        metric("Input Metrics", "Bytes Read").alias("input_bytes"),
        metric("Output Metrics", "Bytes Written").alias("output_bytes"),
        (metric("Shuffle Read Metrics", "Local Bytes Read") + metric("Shuffle Read Metrics", "Remote Bytes Read")).alias(
            "shuffle_read_bytes"
        ),
        metric("Shuffle Write Metrics", "Shuffle Bytes Written").alias("shuffle_write_bytes"),
        metric("JVM GC Time").alias("gc_time"),
        *(value.alias(name) for name, value in more.items()),
    )
    return attach_app_id(te, ids).select(*TASK_COLUMNS, *more)


def executor_task_time(tasks: DataFrame) -> DataFrame:
    """Per executor of each log: tasks, failed and killed tasks, task and GC time, GC share, bytes moved.

    Built from the task table; a host whose executors show a high GC share or
    many failed tasks is a candidate for a bad node or undersized memory.
    """
    z = F.lit(0).cast("bigint")
    agg = tasks.groupBy("log_path", "app_id", "executor_id", "host").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("status") == "FAILED").alias("failed_tasks"),
        F.count_if(F.col("status") == "KILLED").alias("killed_tasks"),
        F.coalesce(F.sum("duration_ms"), z).alias("task_time_ms"),
        F.coalesce(F.sum("gc_time"), z).alias("gc_time_ms"),
        F.coalesce(F.sum("input_bytes"), z).alias("input_bytes"),
        F.coalesce(F.sum("shuffle_read_bytes"), z).alias("shuffle_read_bytes"),
        F.coalesce(F.sum("shuffle_write_bytes"), z).alias("shuffle_write_bytes"),
    )
    share = F.when(F.col("task_time_ms") > 0, F.round(F.col("gc_time_ms") / F.col("task_time_ms").cast("double"), 4)).otherwise(0.0)
    return agg.withColumn("gc_share", share)
