"""Stages fact table: last completed attempt, I/O counters and task statistics.

Task samples are aggregated per stage attempt, not per application, so one
large application spreads over many tasks.  The exact percentiles keep one
count per distinct duration, merged across map-side partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.fields import get, raw
from tideline.functions.numbers import clamp_duration, disc_percentile_desc, ratio_half_up_2
from tideline.operators.applications import attach_app_id
from tideline.operators.events import of_type

STAGE_COLUMNS = [
    "log_path", "app_id", "job_id", "stage_id", "stage_attempt", "stage_name", "submission_time",
    "completion_time", "duration_ms", "status", "input_bytes", "input_records", "output_bytes",
    "output_records", "shuffle_read_bytes", "shuffle_read_records", "shuffle_write_bytes",
    "shuffle_write_records", "num_tasks", "num_failed_tasks", "task_duration_p50", "task_duration_p75",
    "task_duration_p95", "task_duration_max", "skew_factor", "input_skew_factor", "peak_memory_max",
]
IO_COLUMNS = [
    "input_bytes", "input_records", "output_bytes", "output_records",
    "shuffle_read_bytes", "shuffle_read_records", "shuffle_write_bytes", "shuffle_write_records",
]
STAT_COLUMNS = [
    "task_duration_p50", "task_duration_p75", "task_duration_p95", "task_duration_max",
    "skew_factor", "input_skew_factor", "peak_memory_max",
]

# Legacy per-stage metrics: (output column, path below 'Stage Info'.'Task Metrics').
LEGACY_IO = [
    ("input_bytes", ("Input Metrics", "Bytes Read")),
    ("input_records", ("Input Metrics", "Records Read")),
    ("output_bytes", ("Output Metrics", "Bytes Written")),
    ("output_records", ("Output Metrics", "Records Written")),
    ("shuffle_read_bytes", ("Shuffle Read Metrics", "Total Bytes Read")),
    ("shuffle_read_records", ("Shuffle Read Metrics", "Total Records Read")),
    ("shuffle_write_bytes", ("Shuffle Write Metrics", "Shuffle Bytes Written")),
    ("shuffle_write_records", ("Shuffle Write Metrics", "Shuffle Records Written")),
]
# Accumulator names (after "internal.metrics.") for the same counters; shuffle read bytes is local + remote.
ACCUMULATOR_IO = [
    ("input_bytes", ["input.bytesRead"]),
    ("input_records", ["input.recordsRead"]),
    ("output_bytes", ["output.bytesWritten"]),
    ("output_records", ["output.recordsWritten"]),
    ("shuffle_read_bytes", ["shuffle.read.localBytesRead", "shuffle.read.remoteBytesRead"]),
    ("shuffle_read_records", ["shuffle.read.recordsRead"]),
    ("shuffle_write_bytes", ["shuffle.write.bytesWritten"]),
    ("shuffle_write_records", ["shuffle.write.recordsWritten"]),
]

DEALS = 16  # tasks that share the samples of one stage attempt


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _accumulator(acc: Column, name: str) -> Column:
    hit = F.try_element_at(F.filter(acc, lambda a: a["Name"] == F.lit("internal.metrics." + name)), F.lit(1))
    return F.coalesce(hit["Value"], _zero())


def io_counters() -> list[Column]:
    """The eight counters of a StageCompleted event, legacy metrics first, else accumulables."""
    legacy_present = raw("Stage Info", "Task Metrics").isNotNull()
    acc = get("array<struct<Name:string,Value:bigint>>", "Stage Info", "Accumulables")
    cols = []
    for (name, legacy_path), (_, acc_names) in zip(LEGACY_IO, ACCUMULATOR_IO):
        legacy = F.coalesce(get("bigint", "Stage Info", "Task Metrics", *legacy_path), _zero())
        from_acc = _zero()
        for n in acc_names:
            from_acc = from_acc + _accumulator(acc, n)
        cols.append(F.when(legacy_present, legacy).otherwise(from_acc).alias(name))
    return cols


def completed_stages(events: DataFrame) -> DataFrame:
    """Every StageCompleted event with its fields and counters."""
    si = "Stage Info"
    return of_type(events, "StageCompleted").select(
        "log_path",
        "seq",
        get("int", si, "Stage ID").alias("stage_id"),
        F.coalesce(get("int", si, "Stage Attempt ID"), F.lit(0)).alias("stage_attempt"),
        get("string", si, "Stage Name").alias("stage_name"),
        get("bigint", si, "Submission Time").alias("submission_time"),
        get("bigint", si, "Completion Time").alias("completion_time"),
        get("int", si, "Number of Tasks").alias("num_tasks"),
        get("int", si, "Number of Failed Tasks").alias("num_failed_tasks"),
        get("string", si, "Failure Reason").alias("failure_reason"),
        *io_counters(),
    ).filter(F.col("stage_id").isNotNull())


def stage_io_metrics(events: DataFrame) -> DataFrame:
    """Eight I/O counters per completed stage attempt, from its last StageCompleted."""
    done = completed_stages(events)
    last = done.groupBy("log_path", "stage_id", "stage_attempt").agg(
        F.max_by(F.struct(*IO_COLUMNS), "seq").alias("io")
    )
    return last.select("log_path", "stage_id", "stage_attempt", *[F.col("io." + c).alias(c) for c in IO_COLUMNS])


def task_samples(events: DataFrame, enabled: bool = True) -> DataFrame:
    """One sample per task end: duration, input bytes, peak memory and failure flag."""
    te = of_type(events, "TaskEnd")
    if not enabled:
        te = te.limit(0)
    launch = F.coalesce(get("bigint", "Task Info", "Launch Time"), _zero())
    finish = F.coalesce(get("bigint", "Task Info", "Finish Time"), _zero())
    return te.select(
        "log_path",
        "seq",
        get("int", "Stage ID").alias("stage_id"),
        F.coalesce(get("int", "Stage Attempt ID"), F.lit(0)).alias("stage_attempt"),
        get("bigint", "Task Info", "Task ID").alias("task_id"),
        F.greatest(_zero(), finish - launch).alias("duration_ms"),
        F.coalesce(get("bigint", "Task Metrics", "Input Metrics", "Bytes Read"), _zero()).alias("input_bytes"),
        F.coalesce(get("bigint", "Task Metrics", "Peak Execution Memory"), _zero()).alias("peak_memory"),
        F.coalesce(get("boolean", "Task Info", "Failed"), F.lit(False)).alias("failed"),
    )


def first_completions(events: DataFrame) -> DataFrame:
    """Log position of the first StageCompleted of each attempt."""
    return (
        completed_stages(events)
        .groupBy("log_path", "stage_id", "stage_attempt")
        .agg(F.min("seq").alias("completed_seq"))
    )


def _stats_aggregates(counted: Column) -> tuple[list[Column], Column, Column]:
    """Aggregates over samples; ``counted`` says which samples the statistics use."""
    d = F.when(counted & (F.col("duration_ms") > 0), F.col("duration_ms"))
    b = F.when(counted & (F.col("input_bytes") > 0), F.col("input_bytes"))
    return [
        disc_percentile_desc("_d", 0.5).alias("_p50"),
        disc_percentile_desc("_d", 0.75).alias("_p75"),
        disc_percentile_desc("_d", 0.95).alias("_p95"),
        F.max("_d").alias("_max"),
        disc_percentile_desc("_b", 0.5).alias("_b50"),
        F.max("_b").alias("_bmax"),
        F.max(F.when(counted, F.col("peak_memory"))).alias("_peak"),
        F.count(F.when(counted, F.lit(1))).alias("_counted"),
        F.count_if(F.col("failed")).alias("_failed_all"),
    ], d, b


def _stats_select(prefix_cols: list[str]) -> list[Column]:
    z = _zero()
    p50 = F.coalesce(F.col("_p50").cast("bigint"), z)
    mx = F.coalesce(F.col("_max").cast("bigint"), z)
    b50 = F.coalesce(F.col("_b50").cast("bigint"), z)
    bmax = F.coalesce(F.col("_bmax").cast("bigint"), z)
    return [
        *[F.col(c) for c in prefix_cols],
        p50.alias("task_duration_p50"),
        F.coalesce(F.col("_p75").cast("bigint"), z).alias("task_duration_p75"),
        F.coalesce(F.col("_p95").cast("bigint"), z).alias("task_duration_p95"),
        mx.alias("task_duration_max"),
        ratio_half_up_2(mx, p50).alias("skew_factor"),
        ratio_half_up_2(bmax, b50).alias("input_skew_factor"),
        F.coalesce(F.col("_peak"), z).alias("peak_memory_max"),
    ]


def with_completion(samples: DataFrame, completions: DataFrame) -> DataFrame:
    """``samples`` with ``completed_seq`` of their attempt.

    The samples of an attempt are dealt over ``DEALS`` tasks, each of which gets its completion, so a stage with very many
    tasks is not gathered in one.  A following aggregation by attempt then combines values on each side before it shuffles.
    """
    dealt = samples.withColumn("_deal", F.pmod("seq", F.lit(DEALS)).cast("int"))
    copied = completions.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
    return dealt.join(copied, ["log_path", "stage_id", "stage_attempt", "_deal"], "left").drop("_deal")


def _attempt_stats(samples: DataFrame, completions: DataFrame) -> DataFrame:
    keys = ["log_path", "stage_id", "stage_attempt"]
    joined = with_completion(samples, completions)
    counted = F.col("completed_seq").isNull() | (F.col("seq") < F.col("completed_seq"))
    aggs, d, b = _stats_aggregates(counted)
    return joined.withColumn("_d", d).withColumn("_b", b).groupBy(*keys).agg(*aggs)


def stage_task_stats(samples: DataFrame, completions: DataFrame) -> DataFrame:
    """Per attempt: duration percentiles, max, skew factors and peak memory of samples before completion."""
    keys = ["log_path", "stage_id", "stage_attempt"]
    return _attempt_stats(samples, completions).select(*_stats_select(keys))


def group_percentile(samples: DataFrame, ps: tuple[float, ...] = (0.5, 0.95), keys: tuple[str, ...] = ("log_path", "stage_id", "stage_attempt"), value: str = "duration_ms") -> DataFrame:
    """Exact lower-index percentiles ``v[floor((n - 1) * p)]`` per group.

    Values are first counted per (group, value), which collapses repeats
    before the shuffle; a running count over each group's distinct values
    then finds the value at each target rank.
    """
    keys = list(keys)
    counts = samples.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys)
    ranked = (
        counts.withColumn("_n", F.sum("_c").over(w))
        .withColumn("_cum", F.sum("_c").over(w.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)))
    )
    aggs = []
    for p in ps:
        target = F.floor((F.col("_n") - 1) * F.lit(p)) + 1
        hit = (F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target)
        aggs.append(F.max(F.when(hit, F.col(value))).alias(f"p{int(round(p * 100))}"))
    return ranked.groupBy(*keys).agg(*aggs)


def build_stages(events: DataFrame, ids: DataFrame, owners: DataFrame, samples: DataFrame) -> DataFrame:
    """The last completed attempt of each stage with status, timing, counters and task statistics.

    One aggregation per (log, stage) over its submitted and completed events
    picks the last completion and the submission of the same attempt before
    it; task statistics are aggregated per attempt separately.  ``ids`` maps
    logs to app ids, ``owners`` is ``map_stages_to_jobs`` and ``samples`` is
    ``task_samples`` over the same events.
    """
    si = "Stage Info"
    done = F.col("event_type") == "StageCompleted"
    rows = of_type(events, "StageSubmitted", "StageCompleted").select(
        "log_path",
        "seq",
        "event_type",
        get("int", si, "Stage ID").alias("stage_id"),
        F.coalesce(get("int", si, "Stage Attempt ID"), F.lit(0)).alias("stage_attempt"),
        F.struct(
            get("string", si, "Stage Name").alias("stage_name"),
            get("bigint", si, "Submission Time").alias("submission_time"),
            get("int", si, "Number of Tasks").alias("num_tasks"),
        ).alias("_info"),
        F.when(
            done,
            F.struct(
                get("bigint", si, "Completion Time").alias("completion_time"),
                get("int", si, "Number of Failed Tasks").alias("num_failed_tasks"),
                get("string", si, "Failure Reason").alias("failure_reason"),
                *io_counters(),
            ),
        ).alias("_done"),
    ).filter(F.col("stage_id").isNotNull())
    cseq = F.when(done, F.col("seq"))
    submitted = F.when(~done, F.struct("seq", "stage_attempt", "_info"))
    agg = (
        rows.groupBy("log_path", "stage_id")
        .agg(
            F.max_by(F.struct("seq", "stage_attempt", "_info", "_done"), cseq).alias("c"),
            F.collect_list(F.when(done, F.struct("stage_attempt", "seq"))).alias("_completions"),
            F.collect_list(submitted).alias("_submits"),
        )
        .filter(F.col("c").isNotNull())
    )
    attempt = F.col("c.stage_attempt")
    sub = F.array_max(F.filter("_submits", lambda x: (x["stage_attempt"] == attempt) & (x["seq"] < F.col("c.seq"))))
    first_completion = F.array_min(
        F.transform(F.filter("_completions", lambda x: x["stage_attempt"] == attempt), lambda x: x["seq"])
    )
    stages = agg.select(
        "log_path",
        "stage_id",
        attempt.alias("stage_attempt"),
        F.col("c.seq").alias("_cseq"),
        first_completion.alias("completed_seq"),
        F.coalesce(sub["_info"], F.col("c._info")).alias("_info"),
        F.col("c._done").alias("_done"),
    )

    keys = ["log_path", "stage_id", "stage_attempt"]
    stats = _attempt_stats(samples, stages.select(*keys, "completed_seq")).select(*_stats_select(keys), "_failed_all")
    out = stages.join(stats, keys, "left").join(owners, ["log_path", "stage_id"], "left")

    info, d = F.col("_info"), F.col("_done")
    name = F.coalesce(info["stage_name"], F.concat(F.lit("Stage "), F.col("stage_id").cast("string")))
    sub_time = info["submission_time"]
    failed = F.coalesce(d["num_failed_tasks"], F.col("_failed_all").cast("int"), F.lit(0))
    status = F.when(F.coalesce(d["failure_reason"], F.lit("")) != "", "FAILED").otherwise("SUCCEEDED")
    z = _zero()
    return attach_app_id(out, ids).select(
        "log_path",
        "app_id",
        F.coalesce(F.col("job_id"), F.lit(-1)).cast("int").alias("job_id"),
        "stage_id",
        "stage_attempt",
        name.alias("stage_name"),
        sub_time.alias("submission_time"),
        d["completion_time"].alias("completion_time"),
        clamp_duration(d["completion_time"], sub_time).alias("duration_ms"),
        status.alias("status"),
        *[d[c].alias(c) for c in IO_COLUMNS],
        F.coalesce(info["num_tasks"], F.lit(0)).cast("int").alias("num_tasks"),
        failed.cast("int").alias("num_failed_tasks"),
        *[F.coalesce(F.col(c), z).alias(c) for c in STAT_COLUMNS[:4]],
        F.coalesce(F.col("skew_factor"), F.lit(0.0)).alias("skew_factor"),
        F.coalesce(F.col("input_skew_factor"), F.lit(0.0)).alias("input_skew_factor"),
        F.coalesce(F.col("peak_memory_max"), z).alias("peak_memory_max"),
    )
