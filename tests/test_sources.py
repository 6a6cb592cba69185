"""Listing selectors, line numbering and event typing on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tideline.operators.events import decode_events
from tideline.sources import listing as L
from tideline.sources.lines import SPREAD_BYTES, lines_of, read_log_lines, runs_from_one, spread

ROOT = "hdfs://ns-c1/spark-history"
LISTING_SCHEMA = "file_path string, length bigint, modification_time timestamp"


def _listing(spark, rows):
    return spark.createDataFrame([(p, n, dt.datetime.fromisoformat(t)) for p, n, t in rows], LISTING_SCHEMA)


def test_logs_in_date_dir(spark):
    d = f"{ROOT}/2024-06-07"
    listing = _listing(spark, [
        (f"{d}/application_1_0001", 10, "2024-06-07 01:00:00"),
        (f"{d}/application_1_0002.inprogress", 10, "2024-06-07 01:00:00"),
        (f"{d}/empty_log", 0, "2024-06-07 01:00:00"),
        (f"{d}/eventlog_v2_application_1_0003/events_1_application_1_0003", 5, "2024-06-07 02:00:00"),
        (f"{d}/eventlog_v2_application_1_0003/events_2_application_1_0003", 7, "2024-06-07 03:00:00"),
        (f"{d}/eventlog_v2_application_1_0004/events_1_application_1_0004", 5, "2024-06-07 02:00:00"),
        (f"{d}/eventlog_v2_application_1_0004/appstatus_application_1_0004.inprogress", 0, "2024-06-07 02:00:00"),
        (f"{d}/deeper/nested/file", 5, "2024-06-07 02:00:00"),
        (f"{ROOT}/2024-06-08/application_1_0009", 10, "2024-06-07 05:00:00"),
    ])
    got = {r.log_path: (r.length, r.file_count, r.is_rolling) for r in L.logs_in_date_dir(listing, ROOT, "2024-06-07").collect()}
    assert got == {
        f"{d}/application_1_0001": (10, 1, False),
        f"{d}/empty_log": (0, 1, False),
        f"{d}/eventlog_v2_application_1_0003": (12, 2, True),
    }
    everything = {r.log_path for r in L.logs_in_date_dir(listing, ROOT, "2024-06-07", skip_inprogress=False).collect()}
    assert f"{d}/application_1_0002.inprogress" in everything and f"{d}/eventlog_v2_application_1_0004" in everything
    by_time = {r.log_path for r in L.logs_by_mtime(listing, ROOT, "2024-06-07").collect()}
    assert f"{ROOT}/2024-06-08/application_1_0009" in by_time and f"{d}/deeper/nested/file" in by_time


def test_logs_by_mtime_brings_whole_rolling_folder(spark):
    d = f"{ROOT}/2024-06-06/eventlog_v2_app_x"
    listing = _listing(spark, [
        (f"{d}/events_1_app_x", 5, "2024-06-06 10:00:00"),
        (f"{d}/events_2_app_x", 6, "2024-06-07 00:30:00"),
        (f"{ROOT}/2024-06-06/application_1_0005", 3, "2024-06-06 23:30:00"),
    ])
    got = {r.log_path: (r.length, r.file_count) for r in L.logs_by_mtime(listing, ROOT, "2024-06-07").collect()}
    assert got == {d: (11, 2)}
    shifted = {r.log_path for r in L.logs_by_mtime(listing, ROOT, "2024-06-07", tz="Asia/Shanghai").collect()}
    assert f"{ROOT}/2024-06-06/application_1_0005" in shifted


def test_profile_logs_sizes_and_ids(spark):
    mib = 1024 * 1024
    listing = _listing(spark, [
        (f"{ROOT}/2024-06-07/application_1234567890_0002.inprogress", 100 * mib, "2024-06-07 00:00:00"),
        (f"{ROOT}/2024-06-07/b", 10 * mib, "2024-06-07 00:00:00"),
        (f"{ROOT}/2024-06-07/c", 200 * mib, "2024-06-07 00:00:00"),
        (f"{ROOT}/2024-06-07/d", 50 * mib, "2024-06-07 00:00:00"),
        (f"{ROOT}/2024-06-07/x/y/too_deep", 5, "2024-06-07 00:00:00"),
    ])
    got = {r.file_path.rsplit("/", 1)[-1]: (r.size_class, r.app_id, r.depth) for r in L.profile_logs(listing).collect()}
    assert got["application_1234567890_0002.inprogress"] == ("large", "application_1234567890_0002", 2)
    assert [got[k][0] for k in ("b", "c", "d")] == ["small", "large", "small"]
    assert "too_deep" not in got


def test_pending_logs_retries_failed(spark):
    cands = spark.createDataFrame([("a", 1, None, 1, False), ("b", 1, None, 1, False), ("c", 1, None, 1, False)],
                                  "log_path string, length bigint, modification_time timestamp, file_count int, is_rolling boolean")
    ledger = spark.createDataFrame(
        [("cluster1", "a", "SUCCESS", "2024-06-07"), ("cluster1", "b", "FAILED", "2024-06-07"), ("cluster2", "c", "SUCCESS", "2024-06-07")],
        "cluster_name string, file_path string, status string, dt string")
    assert sorted(r.log_path for r in L.pending_logs(cands, ledger, "cluster1", "2024-06-07").collect()) == ["b", "c"]


def test_name_selectors(spark):
    listing = _listing(spark, [
        (f"{ROOT}/2024-01-15/application_1705276800000_0001", 1, "2024-01-15 00:00:00"),
        (f"{ROOT}/2024-01-15/application_1705276800000_0002.inprogress", 1, "2024-01-15 00:00:00"),
        (f"{ROOT}/2024-01-15/gc-0.log.0", 1, "2024-01-15 00:00:00"),
    ])
    assert [r.file_name for r in L.logs_by_name_pattern(listing).collect()] == ["application_1705276800000_0001"]
    assert L.logs_by_name_pattern(listing, include="", exclude="").count() == 3
    named = L.logs_by_name_date(listing, "2024-01-15").collect()
    assert sorted(r.app_id for r in named) == ["application_1705276800000_0001", "application_1705276800000_0002"]
    assert named[0].name_time == dt.datetime(2024, 1, 15, 0, 0)


def test_line_numbering_across_parts_repeats_and_gaps(spark):
    d = f"{ROOT}/2024-06-07/eventlog_v2_app"
    rows = []
    for part, n in ((10, 2), (2, 3), (1, 2)):
        rows += [(f"{d}/events_{part}_app", i, f"p{part}l{i}") for i in range(1, n + 1)]
    rows += rows[:2]  # a part loaded twice
    rows += [(f"{ROOT}/2024-06-07/gappy", 3, "g3"), (f"{ROOT}/2024-06-07/gappy", 7, "g7")]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    got = sorted((r.log_path, r.log_seq, r.line, r.part_index) for r in read_log_lines(lines).collect())
    assert [x[2] for x in got if x[0] == d] == ["p1l1", "p1l2", "p2l1", "p2l2", "p2l3", "p10l1", "p10l2"]
    assert [x[1] for x in got if x[0] == d] == list(range(1, 8))
    assert [(x[1], x[2]) for x in got if x[0].endswith("gappy")] == [(1, "g3"), (2, "g7")]


def test_decode_keeps_only_handled_json_objects(spark):
    raw = [
        '{"Event":"SparkListenerJobStart","Job ID":1}',
        '{"Event":"org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart","executionId":0}',
        "",
        '{"Event":"SparkListenerJobEnd","Job ID":1',
        '[{"Event":"SparkListenerJobStart"}]',
        '{"Event":"SparkListenerUnpersistRDD","RDD ID":3}',
        '{"Event":5}',
        '{"Event":"sparklistenerjobstart"}',
    ]
    lines = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(raw)], "file_path string, line_no bigint, line string")
    got = [(r.seq, r.event_type) for r in decode_events(read_log_lines(lines)).orderBy("seq").collect()]
    assert got == [(1, "JobStart"), (2, "SQLExecutionStart")]


def test_lines_that_are_one_json_object(spark):
    start = '{"Event":"SparkListenerApplicationStart","App ID":"a","App ID":"b"}'
    rows = [start, start + " trailing", start + start, start + "," + start, "[" + start + "]", " " + start + "  ", '{"Event":"SparkListenerApplicationStart","x":"' + "y" * 2_000_000 + '"}']
    lines = spark.createDataFrame([("log", "f", 0, i, i, x) for i, x in enumerate(rows)], "log_path string, file_path string, part_index int, line_no bigint, log_seq bigint, line string")
    found = decode_events(lines).selectExpr("seq", "try_variant_get(v, '$[\\'App ID\\']', 'string') AS id").collect()
    assert sorted((r.seq, r.id) for r in found) == [(0, "b"), (5, "b"), (6, None)]


def test_very_long_files_count_as_clean(spark):
    def clean(n, change=0):
        sums = (n * (n + 1) // 2, n * (n + 1) * (2 * n + 1) // 6 + change, (n * (n + 1) // 2) ** 2)
        row = ", ".join(f"CAST('{s}' AS decimal(38,0)) AS _s{i + 1}" for i, s in enumerate(sums))
        return spark.sql(f"SELECT {n}L AS _rows, 1L AS _min, {n}L AS _max, {row}").select(runs_from_one()).first()[0]

    assert [clean(n) for n in (1, 150_000_000, 2_000_000_000)] == [True] * 3
    assert not clean(150_000_000, 1)


def test_lines_with_json_white_space_at_either_end(spark):
    whole = '{"Event":"SparkListenerLogStart","n":1}'
    lines = [whole + end for end in ("\r", "\t", "\n", " \r\n", "")] + ["\t\r " + whole, whole + "x", whole + "\x0b"]
    rows = spark.createDataFrame([("log", i, x) for i, x in enumerate(lines)], "log_path string, log_seq bigint, line string")
    assert sorted(r.seq for r in decode_events(rows).select("seq").collect()) == [0, 1, 2, 3, 4, 5]


def test_lines_are_spread_over_more_tasks_as_the_table_grows(spark):
    def tasks(rows):
        lines = spark.range(rows).select(F.lit("log").alias("file_path"), F.col("id").alias("line_no"), F.lit("{}").alias("line"))
        plan = spread(lines, 8)._jdf.queryExecution().optimizedPlan()
        return plan.numPartitions(), int(plan.stats().sizeInBytes())

    assert tasks(1000)[0] == 8
    for rows in (2_000_000, 8_000_000):
        count, size = tasks(rows)
        assert count > 8 and size / count <= SPREAD_BYTES


def test_lines_of_listed_files_are_not_gathered_by_file(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")], "file_path string, line_no bigint, line string")
        files = spark.createDataFrame([("a",), ("a",), ("c",)], "file_path string")
        kept = lines_of(lines, files)
        assert sorted(r.line for r in kept.collect()) == ["x", "y"]
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
