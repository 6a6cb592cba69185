"""The whole nightly run of one cluster and date: ingest, quality gate, findings, report.

Each step reads the tables that the one before has written and replaces its own output for the scope as a whole.  A run that
stops anywhere can therefore simply be started again: logs recorded as done are skipped, an unrecorded batch is merged
again, and gate and findings are computed anew.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.ingest.daily import IngestSettings, ingest_day
from tideline.plans.quality import DiagnosisRules, QualityRules, diagnose, enforce_gate, quality_gate
from tideline.warehouse.catalog import Warehouse


def write_findings(wh: Warehouse, cluster: str, dt: str, rules: DiagnosisRules = DiagnosisRules()) -> int:
    """Replace the scope's findings by those of its stored stages and applications; returns how many there are."""
    found = diagnose(wh.scope("spark_stages", dt, cluster), wh.scope("spark_applications", dt, cluster), rules)
    return wh.overwrite_scope("spark_diagnosis", found.withColumn("create_time", F.current_timestamp()), dt, cluster)


def scope_report(wh: Warehouse, cluster: str, dt: str) -> DataFrame:
    """One row on a scope's stored applications and findings."""
    status, severity = F.col("status"), F.col("severity")
    apps = wh.scope("spark_applications", dt, cluster).agg(
        F.count("*").alias("app_rows"),
        F.count_if(status == "FINISHED").alias("finished_apps"),
        F.count_if(status == "FAILED").alias("failed_apps"),
        F.coalesce(F.sum("duration_ms") / 3_600_000, F.lit(0.0)).alias("runtime_hours"),
    )
    findings = wh.scope("spark_diagnosis", dt, cluster).agg(
        *(F.count_if(severity == s.upper()).alias(f"{s}_findings") for s in ("critical", "warning", "info"))
    )
    scope = (F.lit(cluster).alias("cluster_name"), F.lit(dt).alias("dt"))
    return apps.select(*scope, "*").join(findings.select(*scope, "*"), ["cluster_name", "dt"])


def nightly_run(
    spark: SparkSession,
    wh: Warehouse,
    listing: DataFrame,
    settings: IngestSettings = IngestSettings(),
    lines: DataFrame | None = None,
    gate: QualityRules = QualityRules(),
    diagnosis: DiagnosisRules = DiagnosisRules(),
) -> DataFrame:
    """Run all steps for ``settings``' scope and return one row about it.

    With ``gate.fail_fast`` a failed quality rule ends the run with :class:`~tideline.plans.quality.QualityGateFailed`: facts and ledger are
    written then, findings are not.
    """
    cluster, dt = settings.cluster, settings.dt
    run = ingest_day(spark, wh, listing, replace(settings, gate=None), lines).summary.first()
    checks = quality_gate(wh.table("spark_applications"), wh.table("spark_parser_status"), dt, cluster, gate).checkpoint(eager=True)
    enforce_gate(checks, gate)
    write_findings(wh, cluster, dt, diagnosis)
    failed = sorted(r["rule_id"] for r in checks.where("NOT passed").collect())
    return scope_report(wh, cluster, dt).select(
        "cluster_name", "dt",
        F.lit(run["total_files"]).cast("bigint").alias("total_files"),
        F.lit(run["failed_files"]).cast("bigint").alias("failed_files"),
        "app_rows", "finished_apps", "failed_apps", "runtime_hours", "critical_findings", "warning_findings", "info_findings",
        F.array(*map(F.lit, failed)).cast("array<string>").alias("failed_rules"),
        F.lit(not failed).alias("gate_passed"),
    )
