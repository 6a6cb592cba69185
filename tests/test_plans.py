"""Diagnosis findings and the approximate dashboards against exact computations."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tideline import jobs
from tideline.plans import reports
from tideline.sources import tables as T


def test_diagnose_one_finding_per_key_with_highest_severity(spark):
    stages = spark.createDataFrame(
        [("cluster1", "2024-06-05", "a", 1, 12.0), ("cluster1", "2024-06-05", "a", 1, 7.0), ("cluster1", "2024-06-05", "a", 2, 5.0),
         ("cluster1", "2024-06-05", "a", 3, 6.0)],
        "cluster_name string, dt string, app_id string, stage_id int, skew_factor double")
    apps = spark.createDataFrame([("cluster1", "2024-06-05", "a", 3_600_001), ("cluster1", "2024-06-05", "b", 3_600_000)],
                                 "cluster_name string, dt string, app_id string, duration_ms bigint")
    from tideline.plans.quality import diagnose, diagnosis_by_severity
    found = diagnose(stages, apps)
    got = sorted((r.app_id, r.stage_id or -1, r.rule_id, r.severity) for r in found.collect())
    assert got == [("a", -1, "long_running_app", "INFO"), ("a", 1, "stage_skew", "CRITICAL"), ("a", 3, "stage_skew", "WARNING")]
    assert all(r.rule_desc and r.suggestion and r.diagnosis_detail.startswith("{") for r in found.collect())
    ordered = [r.severity for r in diagnosis_by_severity(found, "2024-06-05").collect()]
    assert ordered == ["CRITICAL", "WARNING"]


def test_approx_quantiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    apps = T.read_table(spark, root, "spark_applications").filter(F.col("duration_ms").isNotNull())
    values = {}
    for r in apps.select("dt", "cluster_name", "duration_ms").collect():
        values.setdefault((r.dt, r.cluster_name), []).append(r.duration_ms)
    for r in jobs.approx_daily_duration_quantiles(spark, root).collect():
        v = sorted(values[(r.dt, r.cluster_name)])
        n = len(v)
        assert r.n_apps == n and r.max_ms == v[-1]
        for p, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            target = math.ceil(p * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_within_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = (
        T.read_table(spark, root, "spark_applications")
        .groupBy("dt", "cluster_name", "app_user")
        .agg(F.count_distinct("app_id").alias("exact"), F.count(F.lit(1)).alias("rows"))
    )
    approx = jobs.approx_distinct_apps(spark, root)
    joined = approx.join(exact, ["dt", "cluster_name", "app_user"], "full").collect()
    assert joined
    for r in joined:
        assert r.row_count == r.rows
        assert abs(r.approx_apps - r.exact) <= max(1, 0.05 * r.exact)


def test_quality_gate_and_fail_fast(spark):
    import pytest

    from tideline.plans.quality import QualityGateFailed, QualityRules, enforce_gate, quality_gate

    apps = spark.createDataFrame(
        [("cluster1", "2024-06-05", "a", "n", 10, 5), ("cluster1", "2024-06-05", "a", None, 1, 2)],
        "cluster_name string, dt string, app_id string, app_name string, start_time bigint, end_time bigint")
    ledger = spark.createDataFrame([("cluster1", "2024-06-05", "FAILED"), ("cluster1", "2024-06-05", "SUCCESS")],
                                   "cluster_name string, dt string, status string")
    gate = quality_gate(apps, ledger, "2024-06-05", "cluster1", QualityRules(min_records=1))
    got = {r.rule_id: (r.observed, r.passed, r.gate_passed) for r in gate.collect()}
    assert got == {"required_columns": (1.0, False, False), "time_order": (1.0, False, False), "unique_app_id": (1.0, False, False),
                   "min_records": (2.0, True, False), "failure_rate": (50.0, False, False)}
    assert enforce_gate(gate) is False
    with pytest.raises(QualityGateFailed):
        enforce_gate(gate, QualityRules(fail_fast=True))


def test_invalid_time_apps_counts_all_and_samples_some(spark):
    rows = [("c", "d", f"a{i}", 10, end, ms) for i, (end, ms) in enumerate([(9, 0), (None, 0), (None, -1), (11, -1), (10, 0), (12, 2), (5, None)])] + [("c", "other", "x", 10, 9, 0), ("o", "d", "x", 10, 9, 0)]
    apps = spark.createDataFrame(rows, "cluster_name string, dt string, app_id string, start_time bigint, end_time bigint, duration_ms bigint")
    every = reports.invalid_time_apps(apps, "d", "c", 10).collect()
    assert sorted((r.app_id, r.invalid_count) for r in every) == [("a0", 4), ("a2", 4), ("a3", 4), ("a6", 4)]
    some = reports.invalid_time_apps(apps, "d", "c", 2).collect()
    assert len(some) == 2 and {tuple(r) for r in some} <= {tuple(r) for r in every}
    assert reports.invalid_time_apps(apps, "none", "c", 2).collect() == []
