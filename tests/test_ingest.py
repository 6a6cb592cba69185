"""The daily ingest and its warehouse laws on small made-up logs."""

from __future__ import annotations

import gzip
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.eventlog import app_log, to_frames
from tideline import jobs
from tideline.ingest import daily
from tideline.operators.events import MAX_LINE_CHARS, decode_events
from tideline.plans.quality import QualityGateFailed, QualityRules
from tideline.sources.listing import list_files
from tideline.session import scratch_path
from tideline.warehouse.catalog import create_warehouse
from tideline.warehouse.maintenance import keep_latest, repair_duplicates

ROOT1 = "hdfs://ns-c1/spark-history/2024-06-07"
ROOT2 = "hdfs://ns-c2/spark-history/2024-06-07"
FACTS = ["spark_applications", "spark_jobs", "spark_stages", "spark_executors", "spark_sql_executions", "spark_configs"]


def _wh(spark):
    return create_warehouse(spark, f"t_{uuid.uuid4().hex[:8]}", scratch_path(spark, "test-wh"))


def _logs():
    return {
        f"{ROOT1}/application_1_0001": app_log("application_1_0001", 1_717_718_400_000, 1_717_718_500_000, jobs=[(0, True)]),
        f"{ROOT1}/application_1_0002": app_log("application_1_0002", 1_717_718_600_000, None, jobs=[(0, False)]),
        f"{ROOT1}/junk.log": ["not json", "", "[1, 2]"],
        f"{ROOT2}/application_2_0001": app_log("application_2_0001", 1_717_718_400_000, 1_717_718_900_000),
    }


def _snapshot(wh):
    return {t: sorted(tuple(r) for r in wh.table(t).drop("create_time").collect()) for t in FACTS}


def test_ingest_writes_scope_and_ledger(spark):
    wh = _wh(spark)
    listing, lines = to_frames(spark, _logs(), extra_files={f"{ROOT1}/application_1_0003.lz4": 100})
    res = daily.ingest_day(spark, wh, listing, daily.IngestSettings("cluster1", "2024-06-07"), lines)
    s = res.summary.first()
    assert (s.total_files, s.success_files, s.failed_files) == (4, 2, 2)
    assert s.app_rows == 2 and s.failed_run
    apps = {r.app_id: r.status for r in wh.scope("spark_applications", "2024-06-07", "cluster1").collect()}
    assert apps == {"application_1_0001": "FINISHED", "application_1_0002": "FAILED"}
    ledger = {r.file_path: (r.status, r.record_count, r.error_msg is None) for r in wh.table("spark_parser_status").collect()}
    assert ledger[f"{ROOT1}/application_1_0001"] == ("SUCCESS", 1, True)
    assert ledger[f"{ROOT1}/junk.log"][0:2] == ("FAILED", 0)
    assert ledger[f"{ROOT1}/application_1_0003.lz4"][0:2] == ("FAILED", 0)
    assert wh.scope("spark_applications", "2024-06-07", "cluster2").count() == 0


def test_second_run_changes_nothing_and_retries_failed(spark):
    wh = _wh(spark)
    listing, lines = to_frames(spark, _logs())
    s = daily.IngestSettings("cluster1", "2024-06-07")
    daily.ingest_day(spark, wh, listing, s, lines)
    before = _snapshot(wh)
    again = daily.ingest_day(spark, wh, listing, s, lines).summary.first()
    assert again.total_files == 1 and again.failed_files == 1  # only the junk log is retried
    assert _snapshot(wh) == before


def test_other_cluster_of_same_date_is_kept(spark):
    wh = _wh(spark)
    listing, lines = to_frames(spark, _logs())
    daily.ingest_day(spark, wh, listing, daily.IngestSettings("cluster2", "2024-06-07"), lines)

    def cluster2_rows():
        return {t: sorted(tuple(r) for r in wh.scope(t, "2024-06-07", "cluster2").drop("create_time").collect()) for t in FACTS}

    before = cluster2_rows()
    assert before["spark_applications"]
    daily.ingest_day(spark, wh, listing, daily.IngestSettings("cluster1", "2024-06-07"), lines)
    daily.reset_and_reingest_day(spark, wh, listing, daily.IngestSettings("cluster1", "2024-06-07"), lines)
    assert cluster2_rows() == before


def test_reset_gives_the_same_result_whatever_the_scope_held(spark):
    listing, lines = to_frames(spark, _logs())
    s = daily.IngestSettings("cluster1", "2024-06-07")
    fresh = _wh(spark)
    one = daily.reset_and_reingest_day(spark, fresh, listing, s, lines).summary.first()
    used = _wh(spark)
    daily.ingest_day(spark, used, listing, s, lines)
    daily.ingest_day(spark, used, listing, s, lines)
    two = daily.reset_and_reingest_day(spark, used, listing, s, lines).summary.first()
    assert one == two
    assert _snapshot(fresh) == _snapshot(used)


def test_merge_keeps_stored_rows_that_started_later(spark):
    wh = _wh(spark)
    stored = spark.createDataFrame(
        [
            ("cluster1", "application_1_0001", "old", 1_717_718_400_000 + 1, 1, 0, "FINISHED", "u", "v", 1, 1, 1, "2024-06-07"),
            ("cluster1", "application_1_0002", "old", 1, 1, 0, "FINISHED", "u", "v", 1, 1, 1, "2024-06-07"),
            ("cluster1", "application_9_0009", "kept", 1, 1, 0, "FINISHED", "u", "v", 1, 1, 1, "2024-06-07"),
        ],
        "cluster_name string, app_id string, app_name string, start_time bigint, end_time bigint, duration_ms bigint, "
        "status string, app_user string, spark_version string, executor_count int, total_cores int, total_memory_mb bigint, dt string",
    ).withColumn("create_time", F.current_timestamp())
    wh.append("spark_applications", stored)
    listing, lines = to_frames(spark, _logs())
    res = daily.ingest_day(spark, wh, listing, daily.IngestSettings("cluster1", "2024-06-07"), lines)
    rows = {(r.app_id, r.source): r.app_name if hasattr(r, "app_name") else None for r in res.applications.collect()}
    assert set(rows) == {("application_1_0001", "stored"), ("application_1_0002", "batch"), ("application_9_0009", "stored")}
    jobs = {r.app_id for r in wh.scope("spark_jobs", "2024-06-07", "cluster1").collect()}
    assert jobs == {"application_1_0002"}


def test_keep_latest_and_repair(spark):
    wh = _wh(spark)
    base = ("cluster1", "a", "n", 1, 2, 1, "FINISHED", "u", "v", 1, 1, 1)
    rows = spark.createDataFrame(
        [base + ("2024-06-07 00:00:00", "2024-06-05"), base[:2] + ("newer",) + base[3:] + ("2024-06-07 01:00:00", "2024-06-05"),
         base + ("2024-06-07 00:00:00", "2024-06-06")],
        "cluster_name string, app_id string, app_name string, start_time bigint, end_time bigint, duration_ms bigint, "
        "status string, app_user string, spark_version string, executor_count int, total_cores int, total_memory_mb bigint, "
        "create_time string, dt string",
    ).withColumn("create_time", F.to_timestamp("create_time"))
    wh.append("spark_applications", rows)
    assert keep_latest(wh.table("spark_applications"), ["app_id"]).count() == 2
    repair_duplicates(wh, "spark_applications")
    got = sorted((r.dt, r.app_name) for r in wh.table("spark_applications").collect())
    assert got == [("2024-06-05", "newer"), ("2024-06-06", "n")]


@pytest.mark.parametrize("failed,total,expect", [(1, 10, False), (2, 10, True)])
def test_failed_run_threshold(failed, total, expect):
    assert (failed > daily.MAX_FAILED_SHARE * total) is expect


def test_task_table_and_diagnosis_writes(spark):
    from tideline.operators.applications import app_ids
    from tideline.operators.events import decode_events
    from tideline.operators.tasks import build_tasks
    from tideline.plans.quality import diagnose
    from tideline.sources.lines import read_log_lines
    from tideline.warehouse.catalog import write_diagnosis, write_tasks

    wh = _wh(spark)
    listing, lines = to_frames(spark, _logs())
    ev = decode_events(read_log_lines(lines, listing))
    write_tasks(wh, build_tasks(ev, app_ids(ev)))
    got = {(r.cluster_name, r.dt): r["count"] for r in wh.table("spark_tasks").groupBy("cluster_name", "dt").count().collect()}
    assert got == {("cluster1", "2024-06-07"): 6}
    stages = spark.createDataFrame([("cluster1", "2024-06-07", "a", 1, 12.0), ("cluster2", "2024-06-06", "b", 2, 6.0)],
                                   "cluster_name string, dt string, app_id string, stage_id int, skew_factor double")
    apps = spark.createDataFrame([], "cluster_name string, dt string, app_id string, duration_ms bigint")
    write_diagnosis(wh, diagnose(stages, apps))
    write_diagnosis(wh, diagnose(stages.filter("cluster_name = 'cluster1'"), apps))
    assert sorted((r.cluster_name, r.severity) for r in wh.table("spark_diagnosis").collect()) == [
        ("cluster1", "CRITICAL"), ("cluster2", "WARNING")]


def test_ingest_reads_log_files_and_rejects_bad_ones_alone(spark, tmp_dir):
    import gzip
    import os

    import zstandard

    from tideline.sources.listing import list_files

    day = os.path.join(tmp_dir, "spark-history", "2024-06-07")
    os.makedirs(day)

    def put(name, data):
        with open(os.path.join(day, name), "wb") as f:
            f.write(data)

    def text(app):
        return ("\n".join(app_log(app, 1_717_718_400_000, 1_717_718_500_000, jobs=[(0, True)])) + "\n").encode()

    put("application_1_0001", text("application_1_0001"))
    put("application_1_0002.gz", gzip.compress(text("application_1_0002")))
    put("application_1_0003.zstd", zstandard.ZstdCompressor().compress(text("application_1_0003")))
    # A gzip stream cut short and an lz4-named file, both made up for this test.
    put("application_1_0004.gz", gzip.compress(text("application_1_0004"))[:200])
    put("application_1_0005.lz4", b"\x04\x22\x4d\x18 made-up bytes")
    listing = list_files(spark, os.path.join(tmp_dir, "spark-history"))
    root = listing.first().file_path.split("/spark-history/")[0] + "/spark-history"
    wh = _wh(spark)
    res = daily.ingest_day(spark, wh, listing, daily.IngestSettings("cluster1", "2024-06-07", root=root))
    ledger = {r.file_path.rsplit("/", 1)[-1]: (r.status, r.error_msg) for r in res.ledger_rows.collect()}
    assert {k: v[0] for k, v in ledger.items()} == {
        "application_1_0001": "SUCCESS", "application_1_0002.gz": "SUCCESS", "application_1_0003.zstd": "SUCCESS",
        "application_1_0004.gz": "FAILED", "application_1_0005.lz4": "FAILED"}
    assert "truncated lz4 block" in ledger["application_1_0005.lz4"][1]
    apps = sorted(r.app_id for r in wh.scope("spark_applications", "2024-06-07", "cluster1").collect())
    assert apps == ["application_1_0001", "application_1_0002", "application_1_0003"]


def test_task_rows_of_earlier_runs_stay(spark):
    wh = _wh(spark)
    first, second = f"{ROOT1}/application_1_0001", f"{ROOT1}/application_1_0002"
    settings = daily.IngestSettings("cluster1", "2024-06-07", write_tasks=True)
    logs = {first: app_log("application_1_0001", 1_717_718_400_000, 1_717_718_500_000, jobs=[(0, True)])}
    daily.ingest_day(spark, wh, *_listing_first(spark, logs, settings))
    logs[second] = app_log("application_1_0002", 1_717_718_400_000, 1_717_718_500_000, jobs=[(0, True)])
    daily.ingest_day(spark, wh, *_listing_first(spark, logs, settings))
    assert {r.app_id: r["count"] for r in wh.table("spark_tasks").groupBy("app_id").count().collect()} == {"application_1_0001": 3, "application_1_0002": 3}


def _listing_first(spark, logs, settings):
    listing, lines = to_frames(spark, logs)
    return listing, settings, lines


def test_folder_of_any_name_is_one_log_and_gate_can_stop(spark):
    wh = _wh(spark)
    log = app_log("application_1_0009", 1_717_718_400_000, 1_717_718_500_000, jobs=[(0, True)])
    logs = {f"{ROOT1}/my_app/events_1_x": log[:5], f"{ROOT1}/my_app/events_2_x": log[5:]}
    listing, settings, lines = _listing_first(spark, logs, daily.IngestSettings("cluster1", "2024-06-07"))
    done = daily.ingest_day(spark, wh, listing, settings, lines)
    assert [(r.file_path, r.status) for r in done.ledger_rows.collect()] == [(f"{ROOT1}/my_app", "SUCCESS")]
    assert [(r.app_id, r.status) for r in wh.table("spark_applications").collect()] == [("application_1_0009", "FINISHED")]
    strict = daily.IngestSettings("cluster1", "2024-06-07", gate=QualityRules(min_records=5, fail_fast=True))
    with pytest.raises(QualityGateFailed):
        daily.ingest_day(spark, wh, listing, strict, lines)


def test_log_with_a_damaged_part_writes_nothing(spark, tmp_dir):
    root = os.path.join(tmp_dir, "history")
    folder = os.path.join(root, "2024-06-07", "eventlog_v2_application_1_0004")
    os.makedirs(folder)
    log = app_log("application_1_0004", 1_717_718_400_000, 1_717_718_500_000, jobs=[(0, False)])
    with open(os.path.join(folder, "events_1_application_1_0004"), "w") as f:
        f.write("\n".join(log[:6]))
    with open(os.path.join(folder, "events_2_application_1_0004.gz"), "wb") as f:  # cut short on purpose
        f.write(gzip.compress("\n".join(log[6:]).encode())[:60])
    wh = _wh(spark)
    settings = daily.IngestSettings("cluster1", "2024-06-07", root=f"file:{root}")
    done = daily.ingest_day(spark, wh, list_files(spark, root), settings)
    assert [r.status for r in done.ledger_rows.collect()] == ["FAILED"]
    assert wh.table("spark_applications").count() == wh.table("spark_jobs").count() == 0


def test_reports_read_the_ingested_warehouse(spark):
    wh = _wh(spark)
    listing, lines = to_frames(spark, _logs())
    daily.ingest_day(spark, wh, listing, daily.IngestSettings("cluster1", "2024-06-07"), lines)
    assert jobs.daily_app_stats(spark, f"file:{wh.root}" if wh.root.startswith("/") else wh.root).count() > 0


def test_only_a_lost_line_of_a_used_type_fails_its_log(spark):
    """The long lines are made up for the test."""
    long = lambda event, end: F.concat(F.lit(f'{{"Event":"{event}","text":"'), F.repeat(F.lit("x"), F.col("id").cast("int")), F.lit(end))
    start = F.lit('{"Event":"SparkListenerApplicationStart","App ID":"a"}')
    logs = {
        "unused": long("org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate", '"'),
        "parsed": long("SparkListenerJobStart", '"}'),
        "lost": long("SparkListenerJobStart", '"'),
    }
    lines = F.explode(F.array(*(F.struct(F.lit(log).alias("log_path"), F.lit(k).cast("bigint").alias("log_seq"), line.alias("line")) for log, long_line in logs.items() for k, line in enumerate((start, long_line)))))
    log_lines = spark.range(MAX_LINE_CHARS, MAX_LINE_CHARS + 1).select(lines.alias("l")).select("l.*")
    pending = spark.createDataFrame([(log,) for log in logs], "log_path string")
    got = {r.log_path: r.status for r in daily.log_outcomes(pending, log_lines, decode_events(log_lines)).collect()}
    assert got == {"unused": "SUCCESS", "parsed": "SUCCESS", "lost": "FAILED"}
