"""The daily ingest: discover, skip done logs, build six fact tables, merge, record.

Everything after the listing is one Catalyst plan per table over a decoded
event set that is checkpointed once, so each log line is parsed once and a
lost executor recomputes from the checkpoint.  The ledger is written last
and a failure writing it fails the run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import paths as P
from tideline.ingest.merge import choose_sources, merge_rows
from tideline.operators.applications import app_ids
from tideline.operators.configs import ConfigPolicy
from tideline.operators.events import MAX_LINE_CHARS, decode_events, is_lost
from tideline.operators.facts import build_facts
from tideline.operators.tasks import build_tasks
from tideline.plans.quality import QualityRules, enforce_gate, quality_gate
from tideline.session import ensure_checkpoint_dir
from tideline.sources.codecs import read_checked_logs
from tideline.sources.lines import read_log_lines
from tideline.sources.listing import logs_by_mtime, logs_in_date_dir, pending_logs
from tideline.warehouse.catalog import Warehouse
from tideline.warehouse.schemas import FACT_BY_BUILDER, FACT_TABLES, columns

ERROR_LIMIT = 500
MAX_FAILED_SHARE = 0.10

SUMMARY_SCHEMA = (
    "total_files bigint, success_files bigint, failed_files bigint, success_rate double, app_rows bigint, "
    "job_rows bigint, stage_rows bigint, executor_rows bigint, sql_rows bigint, config_rows bigint, failed_run boolean"
)
ROW_FIELDS = {
    "spark_applications": "app_rows",
    "spark_jobs": "job_rows",
    "spark_stages": "stage_rows",
    "spark_executors": "executor_rows",
    "spark_sql_executions": "sql_rows",
    "spark_configs": "config_rows",
}


@dataclass(frozen=True)
class IngestSettings:
    cluster: str = "cluster1"
    dt: str = "2024-06-07"
    root: str | None = None
    date_format: str = "yyyy-MM-dd"
    tz: str = "UTC"
    skip_inprogress: bool = True
    collect_tasks: bool = True
    write_tasks: bool = False
    policy: ConfigPolicy = field(default_factory=ConfigPolicy)
    max_failed_share: float = MAX_FAILED_SHARE
    gate: QualityRules | None = None

    def log_root(self) -> str:
        return self.root or P.cluster_root(self.cluster)


@dataclass
class IngestResult:
    summary: DataFrame
    applications: DataFrame
    ledger_rows: DataFrame
    failed_run: bool


def candidate_logs(listing: DataFrame, s: IngestSettings) -> DataFrame:
    """Logs of the date folder, or of the modification date when the folder holds none."""
    in_dir = logs_in_date_dir(listing, s.log_root(), s.dt, s.date_format, s.skip_inprogress)
    if in_dir.isEmpty():
        return logs_by_mtime(listing, s.log_root(), s.dt, s.tz, s.skip_inprogress)
    return in_dir


def files_of_logs(listing: DataFrame, logs: DataFrame) -> DataFrame:
    """Listing rows that belong to the given logs (the file itself, or the files of a folder), with their ``log_path``."""
    own = listing.join(logs.select(F.col("log_path").alias("file_path")), "file_path", "left_semi").withColumn("log_path", F.col("file_path"))
    parent = listing.withColumn("_parent", P.parent_dir(F.col("file_path")))
    rolled = parent.join(logs.filter("is_rolling").select(F.col("log_path").alias("_parent")), "_parent", "left_semi").withColumnRenamed("_parent", "log_path")
    return own.unionByName(rolled)


def log_lines_for(spark: SparkSession, files: DataFrame, lines: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    """Lines of the selected files, and the files rejected while reading them (or None).

    From a lines table when given; else the files are read from storage, with
    compressed files checked one by one first.  The path list of one scope's
    pending files goes through the driver, as the file reader takes paths.
    """
    if lines is not None:
        return read_log_lines(lines, files, logs=files), None
    paths = [r["file_path"] for r in files.filter(F.col("length") > 0).select("file_path").collect()]
    text, rejected = read_checked_logs(spark, paths)
    return read_log_lines(text, logs=files), rejected.join(files.select("file_path", "log_path").distinct(), "file_path")


def log_outcomes(pending: DataFrame, log_lines: DataFrame, events: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """SUCCESS for a log with at least one valid event, no rejected file and no lost line, else FAILED with the reason."""
    line_counts = log_lines.groupBy("log_path").agg(F.count(F.lit(1)).alias("_lines"), F.max(is_lost(F.col("line"))).alias("_lost"))
    event_counts = events.groupBy("log_path").agg(F.count(F.lit(1)).alias("_events"))
    out = pending.select("log_path").join(line_counts, "log_path", "left").join(event_counts, "log_path", "left")
    if rejected is not None:
        bad = rejected.groupBy("log_path").agg(
            F.first(F.concat(P.file_name(F.col("file_path")), F.lit(": "), F.coalesce("reason", F.lit("unreadable")))).alias("_rejected")
        )
        out = out.join(bad, "log_path", "left")
    else:
        out = out.withColumn("_rejected", F.lit(None).cast("string"))
    too_long = F.coalesce("_lost", F.lit(False))
    ok = (F.coalesce(F.col("_events"), F.lit(0)) > 0) & F.col("_rejected").isNull() & ~too_long
    reason = (
        F.when(F.col("_rejected").isNotNull(), F.concat(F.lit("rejected while reading: "), F.col("_rejected")))
        .when(too_long, f"a line of more than {MAX_LINE_CHARS} bytes cannot be decoded")
        .when(F.coalesce(F.col("_lines"), F.lit(0)) == 0, "no readable lines (empty, unreadable or unsupported codec)")
        .otherwise("no valid listener event in the log")
    )
    return out.select(
        "log_path",
        F.when(ok, "SUCCESS").otherwise("FAILED").alias("status"),
        F.when(ok, None).otherwise(F.substring(reason, 1, ERROR_LIMIT)).alias("error_msg"),
    )


def record_file_status(outcomes: DataFrame, cluster: str, dt: str) -> DataFrame:
    """Ledger rows for one run: one per pending log."""
    ok = F.col("status") == "SUCCESS"
    return outcomes.select(
        F.lit(cluster).alias("cluster_name"),
        F.col("log_path").alias("file_path"),
        F.lit(dt).alias("process_date"),
        "status",
        F.when(ok, 1).otherwise(0).cast("int").alias("record_count"),
        F.current_timestamp().alias("process_time"),
        F.lit(0).cast("bigint").alias("duration_ms"),
        "error_msg",
        F.lit(dt).alias("dt"),
    )


def conform(table: str, df: DataFrame, cluster: str, dt: str) -> DataFrame:
    """Fact rows in the stored layout, with the run's scope and write time."""
    cols = [c for c in columns(table) if c not in ("cluster_name", "dt", "create_time")]
    return df.select(
        F.lit(cluster).alias("cluster_name"),
        *cols,
        F.current_timestamp().alias("create_time"),
        F.lit(dt).alias("dt"),
        "log_path",
    )


def merge_into_scope(wh: Warehouse, facts, cluster: str, dt: str, tasks: DataFrame | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Merge batch facts into the stored scope of every fact table; returns applications with source and row counts.

    ``tasks`` are merged into the task table in the same way.
    """
    batch_apps = facts.applications
    stored_apps = wh.scope("spark_applications", dt, cluster)
    winners = choose_sources(batch_apps, stored_apps).checkpoint(eager=True)
    counts: dict[str, int] = {}
    merged_apps = None
    for builder, table in FACT_BY_BUILDER.items():
        batch = conform(table, getattr(facts, builder), cluster, dt)
        stored = wh.scope(table, dt, cluster)
        staged, counts[table] = wh.overwrite_scope_staged(table, merge_rows(stored, batch, winners), dt, cluster, FACT_TABLES[table][1])
        if table == "spark_applications":
            merged_apps = staged
    if tasks is not None:
        batch = conform("spark_tasks", tasks, cluster, dt)
        wh.overwrite_scope("spark_tasks", merge_rows(wh.scope("spark_tasks", dt, cluster), batch, winners), dt, cluster)
    return merged_apps, counts


def ingest_day(
    spark: SparkSession,
    wh: Warehouse,
    listing: DataFrame,
    settings: IngestSettings = IngestSettings(),
    lines: DataFrame | None = None,
    candidates: DataFrame | None = None,
) -> IngestResult:
    """Ingest one cluster's logs for one date into six fact tables and the ledger.

    ``listing`` is the storage listing of the log roots; ``lines`` optionally
    supplies log text as a table ``(file_path, line_no, line)``.  Logs with a
    SUCCESS ledger row for the scope are skipped; failed ones are retried.  A log
    counts as a whole: if any of its files is rejected, none of its rows are written.
    With ``settings.gate`` the quality rules are applied to the scope after the
    ledger is written; a failing gate with fail-fast raises.
    """
    ensure_checkpoint_dir(spark)
    s = settings
    cands = candidates if candidates is not None else candidate_logs(listing, s)
    pending = pending_logs(cands, wh.table("spark_parser_status"), s.cluster, s.dt).checkpoint(eager=True)
    if pending.isEmpty():  # nothing to merge, so no stored partition is rewritten
        _gate(wh, s)
        stored = wh.scope("spark_applications", s.dt, s.cluster).withColumn("source", F.lit("stored"))
        counts = {t: wh.scope(t, s.dt, s.cluster).count() for t in ROW_FIELDS}
        return _result(spark, s, 0, 0, counts, stored, wh.scope("spark_parser_status", s.dt, s.cluster).limit(0))
    files = files_of_logs(listing, pending)
    log_lines, rejected = log_lines_for(spark, files, lines)
    # Parse once; keep raw text only where a builder reads it (environment updates, error objects).
    events = decode_events(log_lines)
    events = events.withColumn(
        "payload", F.when(F.col("event_type").isin("EnvironmentUpdate", "SQLExecutionEnd"), F.col("payload"))
    ).checkpoint(eager=True)
    outcomes = log_outcomes(pending, log_lines, events, rejected).checkpoint(eager=True)
    events = events.join(outcomes.filter("status = 'SUCCESS'").select("log_path"), "log_path", "left_semi")
    facts = build_facts(events, s.policy, s.collect_tasks)
    tasks = build_tasks(events, app_ids(events)) if s.write_tasks else None
    merged_apps, counts = merge_into_scope(wh, facts, s.cluster, s.dt, tasks)

    ledger_rows = record_file_status(outcomes, s.cluster, s.dt).checkpoint(eager=True)
    wh.append("spark_parser_status", ledger_rows)
    _gate(wh, s)
    tally = outcomes.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "SUCCESS").alias("ok")
    ).first()
    return _result(spark, s, int(tally["total"]), int(tally["ok"]), counts, merged_apps, ledger_rows)


def _result(spark: SparkSession, s: IngestSettings, total: int, ok: int, counts: dict[str, int], apps: DataFrame, ledger_rows: DataFrame) -> IngestResult:
    failed = total - ok
    failed_run = failed > s.max_failed_share * total
    row = (total, ok, failed, (ok / total) if total else 0.0, *[counts[t] for t in ROW_FIELDS], failed_run)
    return IngestResult(spark.createDataFrame([row], SUMMARY_SCHEMA), apps, ledger_rows, failed_run)


def _gate(wh: Warehouse, s: IngestSettings) -> None:
    if s.gate is not None:
        enforce_gate(quality_gate(wh.table("spark_applications"), wh.table("spark_parser_status"), s.dt, s.cluster, s.gate), s.gate)


def reset_partition(wh: Warehouse, cluster: str, dt: str) -> None:
    """Drop one scope from the ledger, the six fact tables and the task table so it can be ingested again."""
    for table in ("spark_parser_status", "spark_tasks", *FACT_TABLES):
        wh.clear_scope(table, dt, cluster)


def reset_and_reingest_day(spark: SparkSession, wh: Warehouse, listing: DataFrame, settings: IngestSettings, lines: DataFrame | None = None) -> IngestResult:
    reset_partition(wh, settings.cluster, settings.dt)
    return ingest_day(spark, wh, listing, settings, lines)
