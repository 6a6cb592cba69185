"""Why tasks, stages and jobs fail, and what it costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions import paths as P
from tideline.functions.fields import get
from tideline.operators.applications import attach_app_id
from tideline.operators.events import of_type


def task_end_cause() -> Column:
    """What ended a task: the class of its exception, else the reason of its end, else 'unknown'."""
    reason, kind = get("string", "Task End Reason", "Reason"), get("string", "Task End Reason", "Class Name")
    return F.coalesce(F.when((reason == "ExceptionFailure") & (kind != ""), kind).otherwise(reason), F.lit("unknown"))


def task_failure_causes(tasks: DataFrame) -> DataFrame:
    """Per cluster, date and cause: unsuccessful tasks, the time they took, and the applications and hosts hit.

    ``tasks`` is the task table with a ``cause`` (:func:`task_end_cause`).
    """
    log = F.col("log_path")
    bad = tasks.where("status <> 'SUCCESS'").select(P.cluster_of(log).alias("cluster_name"), P.date_dir_of(log).alias("dt"), "cause", "app_id", "host", "duration_ms")
    return bad.groupBy("cluster_name", "dt", "cause").agg(
        F.count("*").alias("task_count"),
        F.sum("duration_ms").alias("lost_time_ms"),
        F.count_distinct("app_id").alias("app_count"),
        F.count_distinct("host").alias("host_count"),
        F.mode("host", True).alias("worst_host"),
    )


def stage_attempts(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """``(log_path, stage_id, stage_attempt, info, failure_reason, task_time_ms, failed_tasks)`` of every attempt seen.

    ``info`` has the stage's name and submission time from the attempt's last submission, or without one from its last completion.
    """
    keys = ["log_path", "stage_id", "stage_attempt"]
    done = F.col("event_type") == "StageCompleted"
    rows = of_type(events, "StageSubmitted", "StageCompleted").select(
        "log_path", "seq", done.alias("done"),
        get("int", "Stage Info", "Stage ID").alias("stage_id"),
        F.coalesce(get("int", "Stage Info", "Stage Attempt ID"), F.lit(0)).alias("stage_attempt"),
        F.struct(get("string", "Stage Info", "Stage Name").alias("stage_name"), get("bigint", "Stage Info", "Submission Time").alias("submitted")).alias("info"),
        get("string", "Stage Info", "Failure Reason").alias("reason"),
    )
    told = rows.where("stage_id IS NOT NULL").groupBy(*keys).agg(
        F.max_by("info", F.struct(~F.col("done"), "seq")).alias("info"), F.nullif(F.max_by("reason", F.when(F.col("done"), F.col("seq"))), F.lit("")).alias("failure_reason")
    )
    used = tasks.where("stage_id IS NOT NULL").groupBy(*keys).agg(F.sum("duration_ms").alias("task_time_ms"), F.count_if(F.col("status") == "FAILED").alias("failed_tasks"))
    return told.join(used, keys, "full").fillna(0, ["task_time_ms", "failed_tasks"])


def stage_retry_cost(attempts: DataFrame, ids: DataFrame) -> DataFrame:
    """Stages that needed more than one attempt: how many failed and why, and the task and waiting time lost before the last one."""
    number = F.col("stage_attempt")
    stages = attempts.groupBy("log_path", "stage_id").agg(
        F.count("*").alias("attempts"),
        F.count("failure_reason").alias("failed_attempts"),
        F.max_by("failure_reason", F.when(F.col("failure_reason").isNotNull(), number)).alias("failure_reason"),
        F.sum("task_time_ms").alias("task_time_ms"),
        F.sum("failed_tasks").alias("failed_tasks"),
        F.min_by("info", number).alias("first"),
        F.max_by(F.struct("info", "task_time_ms"), number).alias("last"),
    )
    wait = F.col("last.info.submitted") - F.col("first.submitted")
    return attach_app_id(stages.where("attempts > 1"), ids).select(
        "log_path", "app_id", "stage_id",
        F.coalesce("last.info.stage_name", F.concat(F.lit("Stage "), "stage_id")).alias("stage_name"),
        "attempts", "failed_attempts", "failure_reason", "task_time_ms", "failed_tasks",
        (F.col("task_time_ms") - F.col("last.task_time_ms")).alias("lost_task_time_ms"),
        F.when(wait < 0, 0).otherwise(wait).alias("lost_time_ms"),
    )


def explain_failed_jobs(events: DataFrame, jobs: DataFrame, stages: DataFrame, tasks: DataFrame, sql: DataFrame, names: DataFrame) -> DataFrame:
    """Each failed job with its error, the stage that broke, the main cause among that stage's tasks, and its SQL statement.

    The tables are those built from the same ``events``; ``tasks`` has a ``cause`` (:func:`task_end_cause`), ``names`` the id and name of each log's application.
    """
    failed = jobs.where("status = 'FAILED'").select("log_path", "job_id")
    errors = of_type(events, "JobEnd").select("log_path", "seq", get("int", "Job ID").alias("job_id"), get("string", "Job Result", "Exception", "Message").alias("error"))
    errors = errors.groupBy("log_path", "job_id").agg(F.max_by("error", "seq").alias("error"))

    completed = of_type(events, "StageCompleted").select("log_path", "seq", get("int", "Stage Info", "Stage ID").alias("stage_id"), get("string", "Stage Info", "Failure Reason").alias("reason"))
    reasons = completed.groupBy("log_path", "stage_id").agg(F.max_by("reason", "seq").alias("failure_reason"))
    broken = stages.where("status = 'FAILED'").groupBy("log_path", "job_id").agg(
        F.max_by(F.struct("stage_id", "stage_attempt", "stage_name"), F.struct("completion_time", "stage_id")).alias("s")
    ).select("log_path", "job_id", "s.*").join(reasons, ["log_path", "stage_id"])
    causes = tasks.where("status <> 'SUCCESS'").groupBy("log_path", "stage_id", "stage_attempt").agg(F.count("*").alias("bad_tasks"), F.mode("cause", True).alias("main_cause"))
    broken = broken.join(causes, ["log_path", "stage_id", "stage_attempt"], "left").drop("stage_attempt")

    ran = sql.select("log_path", "execution_id", "sql_text", F.explode(F.from_json("job_ids", "array<int>")).alias("job_id"))
    ran = ran.groupBy("log_path", "job_id").agg(F.max("execution_id").alias("execution_id"), F.max_by("sql_text", "execution_id").alias("sql_text"))
    key = ["log_path", "job_id"]
    found = failed.join(errors, key, "left").join(broken, key, "left").join(ran, key, "left").join(names, "log_path")
    return found.select(
        *key, "app_id", "app_name", "error", "stage_id", "stage_name", "failure_reason",
        F.coalesce("bad_tasks", F.lit(0)).alias("bad_tasks"), "main_cause", "execution_id", "sql_text",
    )
