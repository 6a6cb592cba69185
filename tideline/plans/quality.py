"""Diagnosis findings, the data-quality gate, ingest alerts and the cluster health summary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEVERITY_RANK = {"CRITICAL": 3, "WARNING": 2, "INFO": 1}


@dataclass(frozen=True)
class DiagnosisRules:
    """Thresholds of the built-in findings (the reports' own thresholds)."""

    critical_skew: float = 10.0
    warning_skew: float = 5.0
    long_app_ms: int = 3_600_000


def _rank(sev: Column) -> Column:
    return F.when(sev == "CRITICAL", 3).when(sev == "WARNING", 2).when(sev == "INFO", 1).otherwise(0)


def diagnose(stages: DataFrame, apps: DataFrame, rules: DiagnosisRules = DiagnosisRules()) -> DataFrame:
    """Findings for skewed stages and long applications, one per (scope, app, stage, rule)."""
    skew = F.col("skew_factor")
    stage_hits = stages.filter(skew > rules.warning_skew).select(
        "cluster_name", "dt", "app_id", "stage_id",
        F.lit("stage_skew").alias("rule_id"),
        F.when(skew > rules.critical_skew, "CRITICAL").otherwise("WARNING").alias("severity"),
        skew.alias("_value"),
    )
    app_hits = apps.filter(F.col("duration_ms") > rules.long_app_ms).select(
        "cluster_name", "dt", "app_id",
        F.lit(None).cast("int").alias("stage_id"),
        F.lit("long_running_app").alias("rule_id"),
        F.lit("INFO").alias("severity"),
        F.col("duration_ms").cast("double").alias("_value"),
    )
    keys = ["cluster_name", "dt", "app_id", "stage_id", "rule_id"]
    found = stage_hits.unionByName(app_hits).groupBy(*keys).agg(
        F.max_by("severity", _rank(F.col("severity"))).alias("severity"),
        F.max("_value").alias("_value"),
    )
    is_skew = F.col("rule_id") == "stage_skew"
    desc = F.when(
        is_skew, F.concat(F.lit("Slowest task exceeds "), F.lit(str(rules.warning_skew)), F.lit(" times the median task"))
    ).otherwise(F.concat(F.lit("Application ran longer than "), F.lit(str(rules.long_app_ms // 60000)), F.lit(" minutes")))
    detail = F.when(is_skew, F.to_json(F.struct(F.col("_value").alias("skew_factor")))).otherwise(
        F.to_json(F.struct(F.col("_value").cast("bigint").alias("duration_ms")))
    )
    suggestion = F.when(
        is_skew,
        F.lit("Check the stage's partitioning key for hot values; enable AQE skew join or salt the key."),
    ).otherwise(F.lit("Review the application's largest stages and its resources; split the job if possible."))
    return found.select(
        "cluster_name", "dt", "app_id", "stage_id", "rule_id", "severity",
        desc.alias("rule_desc"), detail.alias("diagnosis_detail"), suggestion.alias("suggestion"),
    )


def diagnosis_by_severity(findings: DataFrame, dt: str, severities=("CRITICAL", "WARNING"), k: int | None = None) -> DataFrame:
    sev = F.col("severity")
    order = F.when(sev == "CRITICAL", 0).when(sev == "WARNING", 1).otherwise(2)
    out = findings.filter(F.col("dt") == dt)
    if severities:
        out = out.filter(sev.isin(*severities))
    out = out.orderBy(order, "cluster_name", "app_id", F.col("stage_id").asc_nulls_first(), "rule_id")
    if k is not None:
        out = out.limit(k)
    return out.select(
        "cluster_name", "app_id", "stage_id", "rule_id", "severity", "rule_desc", "diagnosis_detail", "suggestion"
    )


@dataclass(frozen=True)
class QualityRules:
    min_records: int = 1000
    max_failure_pct: float = 5.0
    fail_fast: bool = False


class QualityGateFailed(RuntimeError):
    pass


def quality_gate(apps: DataFrame, ledger: DataFrame, dt: str, cluster: str, rules: QualityRules = QualityRules()) -> DataFrame:
    """Pass or fail per data-quality rule for one scope, and the gate as a whole."""
    a = apps.filter((F.col("dt") == dt) & (F.col("cluster_name") == cluster)).agg(
        F.count_if(F.col("app_id").isNull() | F.col("app_name").isNull() | F.col("start_time").isNull()).alias("required_columns"),
        F.count_if(F.col("end_time") < F.col("start_time")).alias("time_order"),
        (F.count(F.lit(1)) - F.count_distinct("app_id")).alias("unique_app_id"),
        F.count(F.lit(1)).alias("min_records"),
    )
    led = ledger.filter((F.col("dt") == dt) & (F.col("cluster_name") == cluster)).agg(
        F.coalesce(
            F.count_if(F.col("status") == "FAILED") * F.lit(100.0) / F.nullif(F.count(F.lit(1)), F.lit(0)),
            F.lit(0.0),
        ).alias("failure_rate")
    )
    both = a.withColumn("_one", F.lit(1)).join(led.withColumn("_one", F.lit(1)), "_one")
    stacked = both.select(
        F.explode(
            F.array(
                F.struct(F.lit("required_columns").alias("rule_id"), F.col("required_columns").cast("double").alias("observed"), (F.col("required_columns") == 0).alias("passed")),
                F.struct(F.lit("time_order").alias("rule_id"), F.col("time_order").cast("double").alias("observed"), (F.col("time_order") == 0).alias("passed")),
                F.struct(F.lit("unique_app_id").alias("rule_id"), F.col("unique_app_id").cast("double").alias("observed"), (F.col("unique_app_id") == 0).alias("passed")),
                F.struct(F.lit("min_records").alias("rule_id"), F.col("min_records").cast("double").alias("observed"), (F.col("min_records") >= rules.min_records).alias("passed")),
                F.struct(F.lit("failure_rate").alias("rule_id"), F.col("failure_rate").cast("double").alias("observed"), (F.col("failure_rate") <= rules.max_failure_pct).alias("passed")),
            )
        ).alias("r")
    ).select("r.*")
    # Five rows: the window is over the rule rows only.
    return stacked.withColumn("gate_passed", F.min(F.col("passed").cast("int")).over(Window.partitionBy()) == 1)


def enforce_gate(gate: DataFrame, rules: QualityRules = QualityRules()) -> bool:
    """Raise when the gate fails and fail-fast is set; return whether it passed."""
    passed = bool(gate.agg(F.min(F.col("passed").cast("int"))).first()[0])
    if not passed and rules.fail_fast:
        failed = [r["rule_id"] for r in gate.filter(~F.col("passed")).select("rule_id").collect()]
        raise QualityGateFailed(f"quality gate failed: {failed}")
    return passed


def file_outcomes(ledger: DataFrame) -> DataFrame:
    """Each file's outcome per (cluster, date): its latest ledger row, SUCCESS winning ties."""
    order = F.struct(F.col("process_time"), (F.col("status") == "SUCCESS").alias("_s"))
    return ledger.groupBy("cluster_name", "dt", "file_path").agg(F.max_by("status", order).alias("status"))


def ingest_alerts(ledger: DataFrame, apps: DataFrame, max_failure: float = 0.05, max_volume_change: float = 0.30) -> DataFrame:
    """Per date and cluster: file outcomes, application volume and its change from the previous date."""
    files = file_outcomes(ledger).groupBy("cluster_name", "dt").agg(
        F.count_if(F.col("status") == "SUCCESS").alias("success_files"),
        F.count_if(F.col("status") == "FAILED").alias("failed_files"),
    )
    volume = apps.groupBy("cluster_name", "dt").agg(F.count_distinct("app_id").alias("app_count"))
    day = files.join(volume, ["cluster_name", "dt"], "full")
    day = day.select(
        "cluster_name", "dt",
        F.coalesce("success_files", F.lit(0)).cast("bigint").alias("success_files"),
        F.coalesce("failed_files", F.lit(0)).cast("bigint").alias("failed_files"),
        F.coalesce("app_count", F.lit(0)).cast("bigint").alias("app_count"),
    )
    prev = day.select(
        "cluster_name",
        F.date_format(F.date_add(F.to_date("dt"), 1), "yyyy-MM-dd").alias("dt"),
        F.col("app_count").alias("prev_app_count"),
    )
    out = day.join(prev, ["cluster_name", "dt"], "left")
    total = F.col("success_files") + F.col("failed_files")
    rate = F.when(total > 0, F.col("failed_files") / total.cast("double"))
    change = F.when(F.col("prev_app_count") > 0, (F.col("app_count") - F.col("prev_app_count")) / F.col("prev_app_count").cast("double"))
    return out.select(
        "cluster_name", "dt", "success_files", "failed_files", "app_count",
        rate.alias("failure_rate"), "prev_app_count", change.alias("volume_change"),
        F.coalesce(rate > max_failure, F.lit(False)).alias("failure_alert"),
        F.coalesce(F.abs(change) > max_volume_change, F.lit(False)).alias("volume_alert"),
    )


def cluster_day_health(apps: DataFrame, stages: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per (date, cluster) with applications: outcomes, long runs, skewed stages, failed files."""
    keys = ["dt", "cluster_name"]
    a = apps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_apps"),
        F.count_if(F.col("status") == "FAILED").alias("failed_apps"),
        F.count_if(F.col("status") == "RUNNING").alias("running_apps"),
        F.count_if(F.col("duration_ms") > 3_600_000).alias("long_apps"),
    )
    s = stages.groupBy(*keys).agg(
        F.count_if(F.col("skew_factor") > 5).alias("skewed_stages"),
        F.count_if(F.col("skew_factor") > 10).alias("critical_stages"),
    )
    per_file = ledger.groupBy("cluster_name", "dt", "file_path").agg(
        F.max((F.col("status") == "FAILED").cast("int")).alias("_f"),
        F.max((F.col("status") == "SUCCESS").cast("int")).alias("_s"),
    )
    f = per_file.filter((F.col("_f") == 1) & (F.col("_s") == 0)).groupBy(*keys).agg(F.count(F.lit(1)).alias("failed_files"))
    out = a.join(s, keys, "left").join(f, keys, "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "dt", "cluster_name", "total_apps", "failed_apps", "running_apps", "long_apps",
        F.coalesce("skewed_stages", z).alias("skewed_stages"),
        F.coalesce("critical_stages", z).alias("critical_stages"),
        F.coalesce("failed_files", z).alias("failed_files"),
    )
