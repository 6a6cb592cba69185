"""Cores that applications hold over time, from the stored executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def core_spans(executors: DataFrame, apps: DataFrame) -> DataFrame:
    """``(cluster_name, app_id, executor_id, cores, start_ms, end_ms)``, one row per executor that held cores for some time.

    An executor stored several times counts once, from its first start to its last removal.  One that was never removed ends with its application.
    """
    per_executor = executors.groupBy("cluster_name", "app_id", "executor_id").agg(
        F.max("total_cores").cast("bigint").alias("cores"), F.min("add_time").alias("start_ms"), F.max("remove_time").alias("removed")
    )
    ends = apps.groupBy("cluster_name", "app_id").agg(F.max("end_time").alias("app_end"))
    spans = per_executor.join(ends, ["cluster_name", "app_id"], "left").withColumn("end_ms", F.coalesce("removed", "app_end"))
    return spans.where("end_ms > start_ms AND cores > 0").select("cluster_name", "app_id", "executor_id", "cores", "start_ms", "end_ms")


def held_levels(spans: DataFrame) -> DataFrame:
    """``(cluster_name, hour, core_ms, peak_cores)`` for every hour (since the epoch) in which cores were held.

    Starts and ends are changes of the number of cores held.  Each hour's changes are summed in order by themselves, on top of
    the sum of all earlier hours, so the work of a cluster spreads over its hours.  Hours without a change stay at the level before them.
    """
    change = lambda at, sign: spans.select("cluster_name", F.col(at).alias("at"), (sign * F.col("cores")).alias("delta"))
    changes = change("start_ms", 1).unionByName(change("end_ms", -1)).groupBy("cluster_name", "at").agg(F.sum("delta").alias("delta"))
    changes = changes.withColumn("hour", F.floor(F.col("at") / HOUR_MS))

    by_hour = Window.partitionBy("cluster_name").orderBy("hour")
    hours = changes.groupBy("cluster_name", "hour").agg(F.sum("delta").alias("delta"))
    hours = hours.withColumn("after", F.sum("delta").over(by_hour)).withColumn("next", F.lead("hour").over(by_hour))
    hours = hours.withColumn("before", F.col("after") - F.col("delta"))

    # The level that an hour starts with is one more piece of it.
    opening = hours.select("cluster_name", "hour", (F.col("hour") * HOUR_MS).alias("at"), F.col("before").alias("delta"), F.lit(0).alias("turn"))
    in_hour = Window.partitionBy("cluster_name", "hour").orderBy("at", "turn")
    pieces = changes.withColumn("turn", F.lit(1)).unionByName(opening).select(
        "cluster_name", "hour", F.sum("delta").over(in_hour).alias("level"),
        (F.coalesce(F.lead("at").over(in_hour), (F.col("hour") + 1) * HOUR_MS) - F.col("at")).alias("ms"),
    )
    busy = pieces.where("ms > 0 AND level > 0").groupBy("cluster_name", "hour").agg(F.sum(F.col("level") * F.col("ms")).alias("core_ms"), F.max("level").alias("peak_cores"))
    quiet = hours.where("after > 0 AND next > hour + 1").select(
        "cluster_name", F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), (F.col("after") * HOUR_MS).alias("core_ms"), F.col("after").alias("peak_cores")
    )
    return busy.unionByName(quiet)


def cluster_core_load(executors: DataFrame, apps: DataFrame) -> DataFrame:
    """Per cluster and hour: core hours held, the most cores held at one moment, and the applications that held them."""
    spans = core_spans(executors, apps)
    hour_of = lambda ms: F.floor(ms / HOUR_MS)
    # Executors of one application mostly span the same hours, so few rows remain to be spread over hours.
    ranges = spans.select("cluster_name", "app_id", hour_of(F.col("start_ms")).alias("first"), hour_of(F.col("end_ms") - 1).alias("last")).distinct()
    holders = ranges.select("cluster_name", "app_id", F.explode(F.sequence("first", "last")).alias("hour")).distinct()
    holders = holders.groupBy("cluster_name", "hour").agg(F.count("*").alias("app_count"))
    return held_levels(spans).join(holders, ["cluster_name", "hour"]).select(
        "cluster_name", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), (F.col("core_ms") / HOUR_MS).alias("core_hours"), "peak_cores", "app_count"
    )


def app_core_utilization(apps: DataFrame, executors: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per log with executors: the core time they held against the time their tasks used.

    An executor that was never removed holds its cores to the application's end, or without one to the last task's end.  ``apps`` has ``log_path``, ``app_id``,
    ``app_name``, ``app_user`` and ``end_time``.
    """
    used = tasks.groupBy("log_path", "executor_id").agg(F.sum("duration_ms").alias("busy"), F.max("finish_time").alias("finished"))
    last = used.groupBy("log_path").agg(F.max("finished").alias("last_finish"))
    spans = executors.select("log_path", "executor_id", "add_time", "remove_time", "total_cores").join(used, ["log_path", "executor_id"], "left")
    spans = spans.join(apps.select("log_path", "app_id", "app_name", "app_user", "end_time"), "log_path").join(last, "log_path", "left")
    held = F.coalesce("remove_time", "end_time", "last_finish") - F.col("add_time")
    logs = spans.groupBy("log_path", "app_id", "app_name", "app_user").agg(
        F.coalesce(F.sum(F.when(held > 0, held * F.col("total_cores"))), F.lit(0)).alias("held_core_ms"), F.coalesce(F.sum("busy"), F.lit(0)).alias("busy_core_ms")
    )
    idle = F.col("held_core_ms") - F.col("busy_core_ms")
    return logs.withColumn("utilization", F.try_divide("busy_core_ms", "held_core_ms")).withColumn("idle_core_hours", F.greatest(idle, F.lit(0)) / HOUR_MS)
