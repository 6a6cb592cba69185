"""Warehouses under other names: stored history, views and ingest."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tests.eventlog import app_log, to_frames
from tideline import jobs
from tideline.ingest.daily import IngestSettings, ingest_day
from tideline.plans import views
from tideline.session import scratch_path
from tideline.sources.tables import read_table
from tideline.warehouse.catalog import Warehouse, create_warehouse, load_history
from tideline.warehouse.schemas import FACT_TABLES

NAMES = {"applications": "apps", "stages": "my_stages", "parser_status": "ledger", "spark_configs": "conf"}


def test_history_is_loaded_once_under_any_names(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    one, two = (f"w_{uuid.uuid4().hex[:8]}" for _ in range(2))
    plain = {r.object_name: (r.kind, r.row_count) for r in jobs.create_warehouse(spark, root, one).collect()}
    assert len(plain) == 12 and sum(kind == "view" for kind, _ in plain.values()) == 3
    for table in (*FACT_TABLES, "spark_parser_status"):
        assert plain[table] == ("table", read_table(spark, root, table).count())
    assert plain["spark_tasks"][1] == plain["spark_diagnosis"][1] == 0
    renamed = jobs.create_warehouse(spark, root, two, NAMES).collect()
    assert {r.object_name for r in renamed} >= set(NAMES.values()) and not {r.object_name for r in renamed} & {"spark_applications", "spark_configs"}
    assert sorted((r.kind, r.row_count) for r in renamed) == sorted(plain.values())
    assert sorted(jobs.create_warehouse(spark, root, two, NAMES).collect()) == sorted(renamed)

    apps, stages = read_table(spark, root, "spark_applications"), read_table(spark, root, "spark_stages")
    for view, plan in (("daily_app_stats", views.daily_app_stats(apps)), ("skewed_stages", views.skewed_stages(stages)), ("long_running_apps", views.long_running_apps(apps))):
        stored = spark.table(f"{two}.spark_{view}")
        assert stored.dtypes == plan.dtypes
        assert sorted(map(str, stored.collect())) == sorted(map(str, plan.collect()))


def test_ingest_and_stopped_load(spark, monkeypatch):
    wh = create_warehouse(spark, f"w_{uuid.uuid4().hex[:8]}", scratch_path(spark, "test-wh"), NAMES)
    log = "hdfs://ns-c1/spark-history/2024-06-07/application_1_0001"
    listing, lines = to_frames(spark, {log: app_log("application_1_0001", 1_717_718_400_000, 1_717_718_500_000, jobs=[(0, True)])})
    ingest_day(spark, wh, listing, IngestSettings("cluster1", "2024-06-07"), lines)
    assert spark.table(f"{wh.db}.apps").count() == spark.table(f"{wh.db}.my_stages").count() == spark.table(f"{wh.db}.ledger").count() == 1

    fresh = create_warehouse(spark, f"w_{uuid.uuid4().hex[:8]}", scratch_path(spark, "test-wh"))
    write = Warehouse.overwrite_partitions

    def stop(self, table, rows):
        write(self, table, rows)
        if table == "spark_jobs":
            raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "overwrite_partitions", stop)
        load_history(fresh, wh.table)
    for _ in range(2):
        load_history(fresh, wh.table)
        assert [fresh.table(t).count() for t in FACT_TABLES] == [wh.table(t).count() for t in FACT_TABLES]
    ids = [r.app_id for r in wh.table("spark_applications").collect()]
    load_history(wh, lambda table: fresh.table(table).withColumn("app_id", F.lit("other")) if table in FACT_TABLES else fresh.table(table))
    assert [r.app_id for r in wh.table("spark_applications").collect()] == ids  # rows of another origin stay
