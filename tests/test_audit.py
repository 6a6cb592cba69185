"""Lost rows and changed settings, on small made-up tables."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from tests.eventlog import app_log, to_frames
from tideline.ingest.daily import IngestSettings, ingest_day
from tideline.operators.events import decode_events
from tideline.operators.facts import build_facts
from tideline.plans.audit import audit_warehouse
from tideline.plans.trends import config_change_impact
from tideline.session import scratch_path
from tideline.sources import listing as L
from tideline.sources.lines import read_log_lines
from tideline.warehouse.catalog import create_warehouse

ROOT = "hdfs://ns-c1/spark-history/2024-06-07"
START = 1_717_718_400_000


def test_audit_finds_lost_and_extra_rows(spark):
    logs = {f"{ROOT}/application_1_{n}": app_log(f"application_1_{n}", START, START + 9000, jobs=[(0, True), (1, True)]) for n in (1, 2, 3)}
    logs[f"{ROOT}/application_1_1_again"] = app_log("application_1_1", START - 5, START, jobs=[(k, True) for k in range(9)])  # an earlier attempt
    listing, lines = to_frames(spark, logs)
    wh = create_warehouse(spark, f"a_{uuid.uuid4().hex[:8]}", scratch_path(spark, "test-wh"))
    ingest_day(spark, wh, listing, IngestSettings("cluster1", "2024-06-07"), lines)
    facts = build_facts(decode_events(read_log_lines(lines)).checkpoint())
    clean = audit_warehouse(facts, wh.table, wh.table("spark_parser_status")).collect()
    assert sorted((r.app_id, r.missing_rows, r.extra_rows, r.incomplete_tables, r.recorded_done) for r in clean) == [(f"application_1_{n}", 0, 0, [], True) for n in (1, 2, 3)]

    def damaged(table):
        rows = wh.table(table)
        if table == "spark_jobs":
            return rows.where("NOT (app_id = 'application_1_2' AND job_id = 1)").unionByName(rows.where("app_id = 'application_1_3'").withColumn("job_id", F.col("job_id") + 50))
        return rows.where("app_id <> 'application_1_1'") if table in ("spark_applications", "spark_executors") else rows

    found = {r.app_id: tuple(r)[3:] for r in audit_warehouse(facts, damaged, wh.table("spark_parser_status").where("file_path LIKE '%_2'")).collect()}
    assert found == {
        "application_1_1": (f"{ROOT}/application_1_1", 3, 0, ["spark_applications", "spark_executors"], False),
        "application_1_2": (f"{ROOT}/application_1_2", 1, 0, ["spark_jobs"], True),
        "application_1_3": (f"{ROOT}/application_1_3", 0, 2, [], False),
    }


def test_date_folders_of_all_clusters(spark, data_dir):
    listing = spark.read.parquet(f"{data_dir}/sf0.01/log_files.parquet")
    every = {r.log_path for r in L.logs_in_date_dirs(listing).collect()}
    one_by_one = set()
    for n in (1, 2, 3):
        for day in range(1, 10):
            one_by_one |= {r.log_path for r in L.logs_in_date_dir(listing, f"hdfs://ns-c{n}/spark-history", f"2024-06-0{day}").collect()}
    assert every == one_by_one and every


def test_changed_settings(spark):
    apps = [  # dt, app_id, name, start, duration, status, written
        ("d1", "a1", "x", 10, 100, "FINISHED", 1), ("d1", "a2", "x", 20, 50, "FAILED", 1), ("d1", "a3", "x", 25, 1, "FINISHED", 1), ("d2", "a4", "x", 30, 7, "FAILED", 1), ("d2", "a4", "x", 30, 400, "FINISHED", 2),
        ("d2", "a5", "x ", 40, 9, "FINISHED", 1), ("d3", "a6", "x", 50, 300, "FINISHED", 1),
    ]
    configs = [("d1", "a1", "k", "1", 1), ("d1", "a1", "gone", "g", 1), ("d1", "a2", "k", "9", 1), ("d2", "a4", "k", "1", 1), ("d2", "a4", "k", "0", 2), ("d2", "a4", "new", "n", 1), ("d2", "a5", "k", "5", 1), ("d3", "a6", "k", "0", 1), ("d3", "a6", "new", "n", 1)]
    a = spark.createDataFrame([("c", *r, "u") for r in apps], "cluster_name string, dt string, app_id string, app_name string, start_time bigint, duration_ms bigint, status string, create_time int, app_user string")
    c = spark.createDataFrame([("c", *r) for r in configs], "cluster_name string, dt string, app_id string, config_key string, config_value string, create_time int")
    found = sorted(config_change_impact(a, c).collect(), key=lambda r: r.config_key)
    assert [tuple(r)[1:] for r in found] == [
        ("d2", "a4", "gone", "x", "g", None, 400, "d1", "a1", 100), ("d2", "a4", "k", "x", "1", "0", 400, "d1", "a1", 100), ("d2", "a4", "new", "x", None, "n", 400, "d1", "a1", 100),
    ]
