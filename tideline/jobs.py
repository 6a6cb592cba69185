"""Runnable jobs: one function per query, each taking ``(spark, root, **parameters)``.

``root`` is the folder holding the tables (``event_lines``, ``log_files``,
the ledger and the six fact tables, as Parquet files or folders).  Defaults
are the ones a daily operator uses; every job returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import paths as P
from tideline.ingest.daily import files_of_logs
from tideline.operators import applications as A
from tideline.operators import configs as C
from tideline.operators import executors as X
from tideline.operators import jobs as J
from tideline.operators import sql as S
from tideline.operators import stages as G
from tideline.operators import tasks as K
from tideline.operators.events import EVENT_COLUMNS, decode_events
from tideline.operators.facts import build_facts
from tideline.plans import approx, audit, capacity, failures, lineage, quality, reports, runbook, trends, views
from tideline.sources import archives
from tideline.sources import listing as L
from tideline.sources import tables as T
from tideline.sources.codecs import compressed_log_report
from tideline.session import ensure_checkpoint_dir, scratch_path
from tideline.sources.lines import read_log_lines
from tideline.streaming.logstream import line_stream, run_until_caught_up
from tideline.warehouse import catalog

DEFAULT_CLUSTER = "cluster1"
REPORT_DT = "2024-06-05"
INGEST_DT = "2024-06-07"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return T.read_table(spark, root, name)


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_log_lines(T.event_lines(spark, root), T.log_files(spark, root))


def events(spark: SparkSession, root: str, types=None) -> DataFrame:
    return decode_events(log_lines(spark, root), types)


def _ids(ev: DataFrame) -> DataFrame:
    return A.app_ids(ev)


# Sources


def logs_in_date_dir(spark, root, cluster=DEFAULT_CLUSTER, dt=INGEST_DT, skip_inprogress=True):
    return L.logs_in_date_dir(T.log_files(spark, root), P.cluster_root(cluster), dt, skip_inprogress=skip_inprogress)


def logs_by_mtime(spark, root, cluster=DEFAULT_CLUSTER, dt=INGEST_DT, tz="UTC", skip_inprogress=True):
    return L.logs_by_mtime(T.log_files(spark, root), P.cluster_root(cluster), dt, tz, skip_inprogress)


def profile_logs(spark, root, threshold_bytes=52428800, max_depth=3):
    return L.profile_logs(T.log_files(spark, root), threshold_bytes, max_depth)


def pending_logs(spark, root, cluster=DEFAULT_CLUSTER, dt=INGEST_DT):
    cands = logs_in_date_dir(spark, root, cluster, dt)
    return L.pending_logs(cands, _t(spark, root, "spark_parser_status"), cluster, dt)


def logs_by_name_pattern(spark, root, include=r"^application_[0-9]+_[0-9]+", exclude=r"\.inprogress$"):
    return L.logs_by_name_pattern(T.log_files(spark, root), include, exclude)


def logs_by_name_date(spark, root, dt="2024-05-22", tz="UTC"):
    return L.logs_by_name_date(T.log_files(spark, root), dt, tz)


def read_log_lines_job(spark, root):
    return log_lines(spark, root)


def read_compressed_logs(spark, root):
    return compressed_log_report(T.log_files(spark, root), T.event_lines(spark, root))


def decode_events_job(spark, root):
    return events(spark, root).select(*EVENT_COLUMNS)


# Fact tables from logs


def build_applications(spark, root):
    """Applications from one decoding of the logs: of other events than the used ones, only that they exist is stored."""
    ensure_checkpoint_dir(spark)
    used = F.col("event_type").isin("LogStart", "ApplicationStart", "ApplicationEnd", "JobStart", "JobEnd", "ExecutorAdded", "ExecutorRemoved", "BlockManagerAdded")
    ev = events(spark, root).withColumn("payload", F.lit(None).cast("string")).withColumn("v", F.when(used, F.col("v"))).checkpoint(eager=True)
    ids = _ids(ev)
    return A.build_applications(ev, J.build_jobs(ev, ids), X.build_executors(ev, ids))


def application_resources(spark, root):
    ev = events(spark, root)
    return A.application_resources(X.build_executors(ev, _ids(ev)), A.app_identity(ev))


def build_jobs(spark, root):
    ev = events(spark, root)
    return J.build_jobs(ev, _ids(ev))


def map_stages_to_jobs(spark, root):
    return J.map_stages_to_jobs(events(spark, root, ["JobStart"]))


def build_stages(spark, root):
    ev = events(spark, root)
    return G.build_stages(ev, _ids(ev), J.map_stages_to_jobs(ev), G.task_samples(ev))


def stage_io_metrics(spark, root):
    return G.stage_io_metrics(events(spark, root, ["StageCompleted"]))


def task_samples(spark, root, enabled=True):
    return G.task_samples(events(spark, root, ["TaskEnd"]), enabled)


def stage_task_stats(spark, root):
    ev = events(spark, root, ["TaskEnd", "StageCompleted"])
    return G.stage_task_stats(G.task_samples(ev), G.first_completions(ev))


def group_percentile(spark, root, ps=(0.5, 0.95)):
    return G.group_percentile(G.task_samples(events(spark, root, ["TaskEnd"])), tuple(ps))


def build_executors(spark, root):
    ev = events(spark, root)
    return X.build_executors(ev, _ids(ev))


def sql_statement_events(spark, root):
    return S.sql_statement_events(events(spark, root, ["SQLExecutionStart"]))


def build_sql_executions(spark, root):
    ev = events(spark, root)
    return S.build_sql_executions(ev, _ids(ev))


def link_sql_jobs(spark, root):
    return S.link_sql_jobs(events(spark, root, ["SQLExecutionStart", "SQLExecutionEnd", "JobStart"]))


def filter_configs(spark, root, policy: C.ConfigPolicy = C.ConfigPolicy()):
    return C.filter_configs(C.config_entries(events(spark, root, ["EnvironmentUpdate"])), policy)


def mask_config_values(spark, root, policy: C.ConfigPolicy = C.ConfigPolicy()):
    return C.mask_config_values(filter_configs(spark, root, policy), policy)


def cap_configs_per_app(spark, root, n=200, policy: C.ConfigPolicy = C.ConfigPolicy()):
    return C.cap_configs_per_app(mask_config_values(spark, root, policy), n)


def build_configs(spark, root, policy: C.ConfigPolicy = C.ConfigPolicy()):
    ev = events(spark, root)
    return C.build_configs(ev, _ids(ev), policy)


def build_tasks(spark, root):
    ev = events(spark, root)
    return K.build_tasks(ev, _ids(ev))


def executor_task_time(spark, root):
    """Per executor: task counts, task and GC time, GC share and bytes, from the task ends in the logs."""
    return K.executor_task_time(build_tasks(spark, root))


def skewed_stages_from_logs(spark, root, cluster=DEFAULT_CLUSTER, dt="2024-06-06", min_skew=5.0, k=50):
    """End to end from raw logs: skewed stages and their applications for one cluster's date folder."""
    logs = logs_in_date_dir(spark, root, cluster, dt)
    listing = T.log_files(spark, root)
    files = files_of_logs(listing, logs)
    lines = read_log_lines(T.event_lines(spark, root), files)
    ev = decode_events(lines)
    stages = G.build_stages(ev, _ids(ev), J.map_stages_to_jobs(ev), G.task_samples(ev))
    # Id and name are all the report takes from the applications table; read them from the start events.
    logs_with_events = ev.select("log_path").distinct()
    apps = A.attach_app_name(logs_with_events, A.app_names(ev))
    return reports.top_skewed(stages.drop("app_id"), apps, min_skew, k, ["log_path"])


# Views and reports over stored tables


def daily_app_stats(spark, root):
    return views.daily_app_stats(_t(spark, root, "spark_applications"))


def skewed_stages(spark, root, min_skew=5.0):
    return views.skewed_stages(_t(spark, root, "spark_stages"), min_skew)


def long_running_apps(spark, root, min_ms=3_600_000):
    return views.long_running_apps(_t(spark, root, "spark_applications"), min_ms)


def daily_app_counts(spark, root, as_of=INGEST_DT, days=7):
    return reports.daily_app_counts(_t(spark, root, "spark_applications"), as_of, days)


def day_status_summary(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER):
    return reports.day_status_summary(_t(spark, root, "spark_applications"), dt, cluster)


def latest_apps(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, k=10):
    return reports.latest_apps(_t(spark, root, "spark_applications"), dt, cluster, k)


def longest_apps(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, k=20):
    return reports.longest_apps(_t(spark, root, "spark_applications"), dt, cluster, k)


def failed_apps(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER):
    return reports.failed_apps(_t(spark, root, "spark_applications"), dt, cluster)


def skewed_stages_with_app(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, min_skew=5.0, k=50):
    return reports.skewed_stages_with_app(
        _t(spark, root, "spark_stages"), _t(spark, root, "spark_applications"), dt, cluster, min_skew, k
    )


def top_shuffle_stages(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, k=20):
    return reports.top_shuffle_stages(_t(spark, root, "spark_stages"), dt, cluster, k)


def user_resource_usage(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER):
    return reports.user_resource_usage(_t(spark, root, "spark_applications"), dt, cluster)


def executor_usage(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, k=20):
    return reports.executor_usage(_t(spark, root, "spark_executors"), dt, cluster, k)


def failure_rate_trend(spark, root, cluster=DEFAULT_CLUSTER, as_of=INGEST_DT, days=30):
    return reports.failure_rate_trend(_t(spark, root, "spark_applications"), cluster, as_of, days)


def resource_trend(spark, root, cluster=DEFAULT_CLUSTER, as_of=INGEST_DT, days=7):
    return reports.resource_trend(_t(spark, root, "spark_applications"), cluster, as_of, days)


def duplicate_apps(spark, root, dt=REPORT_DT):
    return reports.duplicate_apps(_t(spark, root, "spark_applications"), dt)


def completeness_check(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER):
    return reports.completeness_check(_t(spark, root, "spark_applications"), dt, cluster)


def invalid_time_apps(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, k=10):
    return reports.invalid_time_apps(_t(spark, root, "spark_applications"), dt, cluster, k)


def apps_by_start_hour(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, tz="UTC"):
    return reports.apps_by_start_hour(_t(spark, root, "spark_applications"), dt, cluster, tz)


def apps_with_failed_jobs(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, k=20):
    return reports.apps_with_failed_jobs(_t(spark, root, "spark_applications"), _t(spark, root, "spark_jobs"), dt, cluster, k)


def app_stage_summary(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, min_max_skew=10.0, k=20):
    return reports.app_stage_summary(_t(spark, root, "spark_stages"), dt, cluster, min_max_skew, k)


def daily_report(spark, root, as_of=INGEST_DT, days=7):
    return reports.daily_report(_t(spark, root, "spark_applications"), as_of, days)


def recent_sql(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, k=20):
    return reports.recent_sql(_t(spark, root, "spark_sql_executions"), dt, cluster, k)


def failed_sql(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER):
    return reports.failed_sql(_t(spark, root, "spark_sql_executions"), dt, cluster)


def slowest_sql(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, k=20):
    return reports.slowest_sql(_t(spark, root, "spark_sql_executions"), dt, cluster, k)


def sql_stats_by_app(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER):
    return reports.sql_stats_by_app(_t(spark, root, "spark_sql_executions"), dt, cluster)


def search_sql(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, pattern="%INSERT%"):
    return reports.search_sql(_t(spark, root, "spark_sql_executions"), dt, cluster, pattern)


def app_configs(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, app_id=None):
    return reports.app_configs(_t(spark, root, "spark_configs"), dt, cluster, app_id)


def apps_using_config(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, key="spark.sql.shuffle.partitions"):
    return reports.apps_using_config(_t(spark, root, "spark_configs"), dt, cluster, key)


def config_popularity(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, k=50):
    return reports.config_popularity(_t(spark, root, "spark_configs"), dt, cluster, k)


def memory_config_pivot(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER):
    return reports.memory_config_pivot(_t(spark, root, "spark_configs"), dt, cluster)


def partition_overwrite_modes(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER):
    return reports.partition_overwrite_modes(_t(spark, root, "spark_configs"), dt, cluster)


def sql_with_jobs(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, k=50, linked_only=False):
    return reports.sql_with_jobs(_t(spark, root, "spark_sql_executions"), _t(spark, root, "spark_jobs"), dt, cluster, k, linked_only)


def app_overview(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, k=20):
    return reports.app_overview(
        _t(spark, root, "spark_applications"), _t(spark, root, "spark_sql_executions"), _t(spark, root, "spark_configs"), dt, cluster, k
    )


def sql_heavy_apps(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, min_sql=10):
    return reports.sql_heavy_apps(_t(spark, root, "spark_applications"), _t(spark, root, "spark_sql_executions"), dt, cluster, min_sql)


def app_full_profile(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, app_id=None):
    names = ["spark_applications", "spark_jobs", "spark_stages", "spark_executors", "spark_sql_executions", "spark_configs"]
    return reports.app_full_profile(*[_t(spark, root, n) for n in names], dt, cluster, app_id)


def parsed_file_count(spark, root, dt=REPORT_DT, cluster=None):
    return runbook.parsed_file_count(_t(spark, root, "spark_parser_status"), dt, cluster)


def table_row_counts(spark, root, dt=REPORT_DT):
    names = ["spark_applications", "spark_jobs", "spark_stages", "spark_executors", "spark_parser_status"]
    return runbook.table_row_counts({n: _t(spark, root, n) for n in names}, dt)


def parse_status_share(spark, root, dt=REPORT_DT):
    return runbook.parse_status_share(_t(spark, root, "spark_parser_status"), dt)


def app_status_distribution(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER):
    return runbook.app_status_distribution(_t(spark, root, "spark_applications"), dt, cluster)


def diagnose(spark, root):
    return quality.diagnose(_t(spark, root, "spark_stages"), _t(spark, root, "spark_applications"))


def diagnosis_by_severity(spark, root, dt=REPORT_DT, severities=("CRITICAL", "WARNING"), k=None):
    return quality.diagnosis_by_severity(diagnose(spark, root), dt, severities, k)


def quality_gate(spark, root, dt=REPORT_DT, cluster=DEFAULT_CLUSTER, rules: quality.QualityRules = quality.QualityRules()):
    """The data-quality rules of one scope; with ``rules.fail_fast`` a failing gate raises."""
    gate = quality.quality_gate(_t(spark, root, "spark_applications"), _t(spark, root, "spark_parser_status"), dt, cluster, rules)
    if rules.fail_fast:
        quality.enforce_gate(gate, rules)
    return gate


def ingest_alerts(spark, root):
    return quality.ingest_alerts(_t(spark, root, "spark_parser_status"), _t(spark, root, "spark_applications"))


def cluster_day_health(spark, root):
    return quality.cluster_day_health(
        _t(spark, root, "spark_applications"), _t(spark, root, "spark_stages"), _t(spark, root, "spark_parser_status")
    )


def approx_daily_duration_quantiles(spark, root):
    return approx.approx_daily_duration_quantiles(_t(spark, root, "spark_applications"))


def approx_distinct_apps(spark, root):
    return approx.approx_distinct_apps(_t(spark, root, "spark_applications"))


# Continuous ingest


def _line_stream(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the files that the storage listing names."""
    loc = T.table_location(root, "event_lines")
    lines = line_stream(spark, root, glob="event_lines.parquet") if loc.endswith(".parquet") else line_stream(spark, loc)
    return lines.join(T.log_files(spark, root).select("file_path").distinct(), "file_path", "left_semi")


def stream_ingest_applications(spark, root, out_root: str | None = None):
    """Run the continuous ingest over the lines available now; returns the applications it maintains."""
    out = out_root or scratch_path(spark, "stream")
    return run_until_caught_up(spark, _line_stream(spark, root), out).applications()


def stream_skewed_stage_alerts(spark, root, min_skew=10.0, out_root: str | None = None):
    """Run the continuous ingest over the lines available now; returns the skew alerts it emitted."""
    out = out_root or scratch_path(spark, "stream")
    return run_until_caught_up(spark, _line_stream(spark, root), out, min_skew).alerts()


# Capacity, trends and lineage


def recover_archived_logs(spark, root):
    return archives.recover_archived_logs(_t(spark, root, "archived_logs"))


def cluster_core_load(spark, root):
    return capacity.cluster_core_load(_t(spark, root, "spark_executors"), _t(spark, root, "spark_applications"))


def recurring_app_drift(spark, root):
    return trends.recurring_app_drift(_t(spark, root, "spark_applications"))


def ingest_lag(spark, root):
    return trends.ingest_lag(T.log_files(spark, root), _t(spark, root, "spark_parser_status"))


def sql_table_usage(spark, root):
    return lineage.sql_table_usage(_t(spark, root, "spark_sql_executions"))


def sql_cost_by_pattern(spark, root):
    return lineage.sql_cost_by_pattern(_t(spark, root, "spark_sql_executions"))


def downstream_tables(spark, root):
    return lineage.downstream_tables(_t(spark, root, "spark_sql_executions"))


def _decoded_once(spark, root, types):
    """Events of the given types without the text of most, stored so that several tables can be built from one decoding."""
    ensure_checkpoint_dir(spark)
    return events(spark, root, types).withColumn("payload", F.when(F.col("event_type") == "SQLExecutionEnd", F.col("payload"))).checkpoint(eager=True)


def app_core_utilization(spark, root):
    ev = _decoded_once(spark, root, ["ApplicationStart", "ApplicationEnd", "ExecutorAdded", "ExecutorRemoved", "BlockManagerAdded", "TaskEnd"])
    ids = _ids(ev)
    return capacity.app_core_utilization(A.app_identity(ev), X.build_executors(ev, ids), K.build_tasks(ev, ids))


def task_failure_causes(spark, root):
    ev = events(spark, root, ["ApplicationStart", "TaskEnd"])
    return failures.task_failure_causes(K.build_tasks(ev, _ids(ev), cause=failures.task_end_cause()))


def stage_retry_cost(spark, root):
    ev = events(spark, root, ["ApplicationStart", "StageSubmitted", "StageCompleted", "TaskEnd"])
    ids = _ids(ev)
    return failures.stage_retry_cost(failures.stage_attempts(ev, K.build_tasks(ev, ids)), ids)


def explain_failed_jobs(spark, root):
    ev = _decoded_once(spark, root, None)
    ids = _ids(ev)
    tasks = K.build_tasks(ev, ids, cause=failures.task_end_cause())
    stages = G.build_stages(ev, ids, J.map_stages_to_jobs(ev), G.task_samples(ev))
    return failures.explain_failed_jobs(ev, J.build_jobs(ev, ids), stages, tasks, S.build_sql_executions(ev, ids), A.app_identity(ev).select("log_path", "app_id", "app_name"))


def create_warehouse(spark, root, database="meta", table_names=None, location=None):
    """Create or open a warehouse, load the stored history into it once, and count the rows of its tables and views.

    A new database lies at ``location``, or else in a new folder below the checkpoint folder; an existing one stays where it is.
    """
    if spark.catalog.databaseExists(database):
        location = spark.catalog.getDatabase(database).locationUri
    wh = catalog.create_warehouse(spark, database, location or scratch_path(spark, "warehouse"), table_names)
    catalog.load_history(wh, lambda table: _t(spark, root, table))
    return catalog.contents(wh)


def config_change_impact(spark, root):
    return trends.config_change_impact(_t(spark, root, "spark_applications"), _t(spark, root, "spark_configs"))


def audit_warehouse(spark, root):
    ensure_checkpoint_dir(spark)
    listing = T.log_files(spark, root)
    files = files_of_logs(listing, L.logs_in_date_dirs(listing))
    ev = decode_events(read_log_lines(T.event_lines(spark, root), files, logs=files))
    text = F.when(F.col("event_type") == "EnvironmentUpdate", F.col("payload"))
    facts = build_facts(ev.withColumn("payload", text).checkpoint(eager=True))
    return audit.audit_warehouse(facts, lambda table: _t(spark, root, table), _t(spark, root, "spark_parser_status"))
