"""The nightly run on small made-up logs: its report, its gate, and runs that stop between steps."""

from __future__ import annotations

import uuid

import pytest

from tests.eventlog import app_log, to_frames
from tideline.ingest import nightly
from tideline.ingest.daily import IngestSettings
from tideline.plans.quality import QualityGateFailed, QualityRules
from tideline.session import scratch_path
from tideline.warehouse.catalog import Warehouse, create_warehouse
from tideline.warehouse.schemas import FACT_TABLES

ROOT = "hdfs://ns-c1/spark-history/2024-06-07"
SCOPE = IngestSettings("cluster1", "2024-06-07")
START = 1_717_718_400_000
LOGS = {
    f"{ROOT}/application_1_0001": app_log("application_1_0001", START, START + 7_200_000, jobs=[(0, True)]),
    f"{ROOT}/application_1_0002": app_log("application_1_0002", START, START + 1_800_000, jobs=[(0, False), (1, True)]),
    f"{ROOT}/junk.log": ["not json"],
}


def _warehouse(spark) -> Warehouse:
    return create_warehouse(spark, f"n_{uuid.uuid4().hex[:8]}", scratch_path(spark, "nightly-wh"))


def _stored(wh):
    return {t: sorted(map(str, wh.table(t).drop("create_time", "process_time").collect())) for t in (*FACT_TABLES, "spark_diagnosis")}


def test_report_comes_from_the_written_tables_and_repeats(spark):
    wh = _warehouse(spark)
    listing, lines = to_frames(spark, LOGS)
    one = nightly.nightly_run(spark, wh, listing, SCOPE, lines).first()
    assert (one.total_files, one.failed_files, one.app_rows, one.finished_apps, one.failed_apps) == (3, 1, 2, 1, 1)
    assert one.runtime_hours == pytest.approx(2.5)
    assert (one.critical_findings, one.warning_findings, one.info_findings) == (3, 0, 1)  # slowest task 15 times the median
    assert one.failed_rules == ["failure_rate", "min_records"] and not one.gate_passed
    before = _stored(wh)
    two = nightly.nightly_run(spark, wh, listing, SCOPE, lines).first()
    assert two[4:] == one[4:] and two.total_files == 1 and _stored(wh) == before


def test_failing_gate_stops_before_findings(spark):
    wh = _warehouse(spark)
    listing, lines = to_frames(spark, LOGS)
    with pytest.raises(QualityGateFailed):
        nightly.nightly_run(spark, wh, listing, SCOPE, lines, QualityRules(fail_fast=True))
    assert wh.table("spark_applications").count() == 2 and wh.table("spark_parser_status").count() == 3
    assert wh.table("spark_diagnosis").count() == 0


def test_run_can_go_on_after_a_stop_at_any_step(spark, monkeypatch):
    whole = _warehouse(spark)
    listing, lines = to_frames(spark, LOGS)
    nightly.nightly_run(spark, whole, listing, SCOPE, lines)
    wh, write, append = _warehouse(spark), Warehouse.overwrite_scope_staged, Warehouse.append

    def run_until(table):
        def stop(self, name, *rest):
            if name == table:
                raise ConnectionError("stopped")
            return (append if table == "spark_parser_status" else write)(self, name, *rest)

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Warehouse, "append" if table == "spark_parser_status" else "overwrite_scope_staged", stop)
            nightly.nightly_run(spark, wh, listing, SCOPE, lines)

    for table in ("spark_stages", "spark_parser_status", "spark_diagnosis"):
        run_until(table)
    nightly.nightly_run(spark, wh, listing, SCOPE, lines)
    assert _stored(wh) == _stored(whole)


def test_nothing_pending_rewrites_nothing(spark, monkeypatch):
    wh = _warehouse(spark)
    listing, lines = to_frames(spark, {p: ls for p, ls in LOGS.items() if "junk" not in p})
    first = nightly.ingest_day(spark, wh, listing, SCOPE, lines).summary.first()
    monkeypatch.setattr(Warehouse, "overwrite_scope_staged", None)
    again = nightly.ingest_day(spark, wh, listing, SCOPE, lines)
    assert again.summary.first()[4:10] == first[4:10] and again.summary.first().total_files == 0
    assert {r.source for r in again.applications.collect()} == {"stored"} and again.ledger_rows.count() == 0
