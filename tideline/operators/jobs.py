"""Jobs fact table and the stage-to-job owner map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.fields import get, kind, raw
from tideline.functions.numbers import clamp_duration
from tideline.operators.applications import attach_app_id
from tideline.operators.events import of_type

JOB_COLUMNS = ["log_path", "app_id", "job_id", "submission_time", "completion_time", "duration_ms", "status", "stage_count"]


def _job_result() -> F.Column:
    jr = raw("Job Result")
    return F.coalesce(
        get("string", "Job Result", "Result"),
        get("string", "Job Result", "result"),
        F.when(kind(jr) == "STRING", jr.cast("string")),
    )


def build_jobs(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Each job's times, duration, status and stage count.

    One aggregation per (log, job) over its start and end events.  The end
    that matches the last start is the last end overall when that comes
    later in the log, so no join between starts and ends is needed.
    ``ids`` is ``app_ids`` over the same events.
    """
    is_start = F.col("event_type") == "JobStart"
    rows = of_type(events, "JobStart", "JobEnd").select(
        "log_path",
        "seq",
        get("int", "Job ID").alias("job_id"),
        is_start.alias("_start"),
        F.when(
            is_start,
            F.struct(
                get("bigint", "Submission Time").alias("submission_time"),
                F.when(get("array<string>", "Stage IDs").isNull(), 0).otherwise(F.size(get("array<string>", "Stage IDs"))).alias("stage_count"),
            ),
        ).alias("_s"),
        F.when(
            ~is_start, F.struct(get("bigint", "Completion Time").alias("completion_time"), _job_result().alias("result"))
        ).alias("_e"),
    )
    start_seq = F.when(F.col("_start"), F.col("seq"))
    end_seq = F.when(~F.col("_start"), F.col("seq"))
    agg = (
        rows.filter(F.col("job_id").isNotNull())
        .groupBy("log_path", "job_id")
        .agg(
            F.max(start_seq).alias("_sseq"),
            F.max_by("_s", start_seq).alias("s"),
            F.max(end_seq).alias("_eseq"),
            F.max_by("_e", end_seq).alias("_last_end"),
        )
        .filter(F.col("_sseq").isNotNull())
    )
    e = F.when(F.col("_eseq") > F.col("_sseq"), F.col("_last_end"))
    res = F.lower(e["result"])
    status = (
        F.when(e.isNull(), "RUNNING")
        .when(res.isNull() | res.contains("succeed") | res.contains("success"), "SUCCEEDED")
        .otherwise("FAILED")
    )
    completion = e["completion_time"]
    return attach_app_id(agg, ids).select(
        "log_path",
        "app_id",
        "job_id",
        F.col("s.submission_time").alias("submission_time"),
        completion.alias("completion_time"),
        clamp_duration(completion, F.col("s.submission_time")).alias("duration_ms"),
        status.alias("status"),
        F.col("s.stage_count").cast("int").alias("stage_count"),
    )


def map_stages_to_jobs(events: DataFrame) -> DataFrame:
    """Owner of each listed stage: the job of the last start (by log order) that lists it."""
    listed = of_type(events, "JobStart").select(
        "log_path",
        "seq",
        get("int", "Job ID").alias("job_id"),
        F.explode(F.array_distinct(get("array<int>", "Stage IDs"))).alias("stage_id"),
    ).filter(F.col("job_id").isNotNull() & F.col("stage_id").isNotNull())
    return listed.groupBy("log_path", "stage_id").agg(F.max_by("job_id", "seq").alias("job_id"))
