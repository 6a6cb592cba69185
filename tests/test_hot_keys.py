"""One dominant log or stage is shared by several tasks, with unchanged results."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import functions as F

from tideline.operators.stages import stage_task_stats, with_completion
from tideline.sources import lines as L


@contextmanager
def _shuffled(spark):
    """Joins shuffle and small partitions stay apart, as on large tables."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], "-1")
    spark.conf.set(keys[1], "false")
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _largest_share(df) -> float:
    counts = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    return max(counts) / sum(counts)


def test_samples_of_one_stage(spark):
    samples = spark.range(40_000).selectExpr(
        "if(id < 0, '', 'log') AS log_path", "id AS seq", "if(id < 0, 0, 1) AS stage_id", "if(id < 0, 1, 0) AS stage_attempt", "id AS task_id", "id % 1000 + 1 AS duration_ms", "7L AS input_bytes", "id AS peak_memory", "false AS failed"
    )
    completions = spark.createDataFrame([("log", 1, 0, 30_000)], "log_path string, stage_id int, stage_attempt int, completed_seq bigint")
    with _shuffled(spark):
        assert _largest_share(with_completion(samples, completions)) < 0.5
        stats = stage_task_stats(samples, completions)
        plan = stats._jdf.queryExecution().executedPlan().toString()
        r = stats.first()
    final, partial, *_ = plan.split("Exchange hashpartitioning(log_path")  # values are combined before the last shuffle
    assert "partial_" not in final and "partial_" in partial
    assert (r.task_duration_p50, r.task_duration_max, r.peak_memory_max) == (501, 1000, 29_999)


def test_lines_of_one_file_with_gaps(spark, monkeypatch):
    monkeypatch.setattr(L, "RANGE_LINES", 500)
    numbers = spark.range(20_000).where("id % 7 <> 3")
    rows = numbers.unionByName(numbers.where("id % 11 = 0")).selectExpr("'hdfs://ns-c1/spark-history/2024-06-07/a' AS file_path", "id AS line_no", "string(id) AS line")
    with _shuffled(spark):
        read = L.read_log_lines(rows)
        assert _largest_share(read) < 0.4
        found = {r.log_seq: r.line for r in read.collect()}
    assert [found[i + 1] for i in range(len(found))] == [str(i) for i in range(20_000) if i % 7 != 3]
