"""Reference SQL (DuckDB dialect) for the reports and listings, with their default parameters.

Each statement reads the stored tables as views under their own names and
states what the matching Spark plan returns; tests run both and compare.
Defaults: report scope dt 2024-06-05 / cluster1, trailing windows as of
2024-06-07, ingest scope 2024-06-07 / cluster1.
"""

from __future__ import annotations

APPS_SCOPE = "(SELECT * FROM spark_applications WHERE dt = '2024-06-05' AND cluster_name = 'cluster1')"

DAILY_APP_STATS_SQL = """
SELECT dt, cluster_name, COUNT(*) AS total_apps,
       COUNT(*) FILTER (WHERE status = 'FINISHED') AS finished_apps,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_apps,
       COUNT(*) FILTER (WHERE status = 'KILLED') AS killed_apps,
       AVG(duration_ms)::DOUBLE AS avg_duration_ms,
       QUANTILE_CONT(duration_ms, 0.5)::DOUBLE AS p50_duration_ms,
       QUANTILE_CONT(duration_ms, 0.95)::DOUBLE AS p95_duration_ms,
       MAX(duration_ms) AS max_duration_ms
FROM spark_applications GROUP BY dt, cluster_name
"""

SKEWED_STAGES_SQL = """
SELECT dt, cluster_name, app_id, stage_id, stage_name, skew_factor, input_skew_factor, task_duration_max,
       task_duration_p50, num_tasks
FROM spark_stages WHERE skew_factor > 5
ORDER BY dt DESC, skew_factor DESC, cluster_name, app_id, stage_id
"""

LONG_RUNNING_APPS_SQL = """
SELECT dt, cluster_name, app_id, app_name, app_user, duration_ms, duration_ms / 60000.0 AS duration_minutes,
       status, executor_count, total_cores
FROM spark_applications WHERE duration_ms > 3600000
ORDER BY dt DESC, duration_ms DESC, cluster_name, app_id
"""

DAILY_APP_COUNTS_SQL = """
SELECT dt, cluster_name, COUNT(*) AS app_count FROM spark_applications
WHERE CAST(dt AS DATE) >= DATE '2024-06-07' - INTERVAL 7 DAY
GROUP BY dt, cluster_name ORDER BY dt DESC, cluster_name
"""

DAY_STATUS_SUMMARY_SQL = f"""
SELECT COUNT(DISTINCT app_id) AS unique_apps, COUNT(*) AS total_apps,
       COUNT(*) FILTER (WHERE status = 'FINISHED') AS finished,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed,
       COUNT(*) FILTER (WHERE status = 'KILLED') AS killed
FROM {APPS_SCOPE}
"""

LATEST_APPS_SQL = f"""
SELECT app_id, app_name, app_user, status, ROUND(duration_ms / 1000.0, 2) AS duration_sec, executor_count, total_cores
FROM {APPS_SCOPE} ORDER BY start_time DESC, app_id, create_time DESC LIMIT 10
"""

LONGEST_APPS_SQL = f"""
SELECT app_id, app_name, app_user, ROUND(duration_ms / 60000.0, 2) AS duration_min, status
FROM {APPS_SCOPE} ORDER BY duration_ms DESC, app_id, create_time DESC LIMIT 20
"""

FAILED_APPS_SQL = f"""
SELECT app_id, app_name, app_user, ROUND(duration_ms / 1000.0, 2) AS duration_sec, spark_version
FROM {APPS_SCOPE} WHERE status = 'FAILED' ORDER BY start_time DESC, app_id
"""

SKEWED_STAGES_WITH_APP_SQL = """
SELECT s.app_id, a.app_name, s.stage_id, s.stage_name, s.skew_factor, s.task_duration_p50, s.task_duration_p95,
       s.task_duration_max, ROUND(s.duration_ms / 1000.0, 2) AS stage_duration_sec
FROM spark_stages s
JOIN spark_applications a ON s.app_id = a.app_id AND s.dt = a.dt AND s.cluster_name = a.cluster_name
WHERE s.dt = '2024-06-05' AND s.cluster_name = 'cluster1' AND s.skew_factor > 5
ORDER BY s.skew_factor DESC, s.app_id, s.stage_id LIMIT 50
"""

TOP_SHUFFLE_STAGES_SQL = """
SELECT app_id, stage_id, stage_name,
       ROUND(shuffle_read_bytes / 1073741824.0, 2) AS shuffle_read_gb,
       ROUND(shuffle_write_bytes / 1073741824.0, 2) AS shuffle_write_gb,
       ROUND((shuffle_read_bytes + shuffle_write_bytes) / 1073741824.0, 2) AS total_shuffle_gb
FROM spark_stages
WHERE dt = '2024-06-05' AND cluster_name = 'cluster1' AND (shuffle_read_bytes > 0 OR shuffle_write_bytes > 0)
ORDER BY shuffle_read_bytes + shuffle_write_bytes DESC, app_id, stage_id LIMIT 20
"""

USER_RESOURCE_USAGE_SQL = f"""
SELECT app_user, COUNT(DISTINCT app_id) AS app_count, AVG(executor_count)::DOUBLE AS avg_executors,
       AVG(total_cores)::DOUBLE AS avg_cores, SUM(duration_ms / 3600000.0) AS total_runtime_hours
FROM {APPS_SCOPE} GROUP BY app_user ORDER BY total_runtime_hours DESC NULLS LAST, app_user NULLS FIRST
"""

EXECUTOR_USAGE_SQL = """
SELECT app_id, COUNT(DISTINCT executor_id) AS executor_count, AVG(total_cores)::DOUBLE AS avg_cores_per_executor,
       AVG(max_memory_mb)::DOUBLE AS avg_memory_mb_per_executor
FROM spark_executors WHERE dt = '2024-06-05' AND cluster_name = 'cluster1'
GROUP BY app_id ORDER BY executor_count DESC, app_id LIMIT 20
"""

FAILURE_RATE_TREND_SQL = """
SELECT dt, COUNT(*) AS total_apps, COUNT(*) FILTER (WHERE status = 'FINISHED') AS finished,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed,
       ROUND(COUNT(*) FILTER (WHERE status = 'FAILED') * 100.0 / COUNT(*), 2) AS failure_rate
FROM spark_applications
WHERE cluster_name = 'cluster1' AND CAST(dt AS DATE) >= DATE '2024-06-07' - INTERVAL 30 DAY
GROUP BY dt ORDER BY dt DESC
"""

RESOURCE_TREND_SQL = """
SELECT dt, SUM(duration_ms / 3600000.0) AS total_runtime_hours, AVG(executor_count)::DOUBLE AS avg_executors,
       AVG(total_cores)::DOUBLE AS avg_cores
FROM spark_applications
WHERE cluster_name = 'cluster1' AND CAST(dt AS DATE) >= DATE '2024-06-07' - INTERVAL 7 DAY
GROUP BY dt ORDER BY dt DESC
"""

DUPLICATE_APPS_SQL = """
SELECT cluster_name, app_id, dt, COUNT(*) AS cnt FROM spark_applications WHERE dt = '2024-06-05'
GROUP BY cluster_name, app_id, dt HAVING COUNT(*) > 1
"""

COMPLETENESS_CHECK_SQL = f"""
SELECT COUNT(*) AS total,
       COUNT(*) FILTER (WHERE app_id IS NULL) AS null_app_id,
       COUNT(*) FILTER (WHERE app_name IS NULL) AS null_app_name,
       COUNT(*) FILTER (WHERE start_time IS NULL) AS null_start_time,
       COUNT(*) FILTER (WHERE end_time IS NULL) AS null_end_time,
       COUNT(*) FILTER (WHERE duration_ms < 0) AS negative_duration,
       COUNT(*) FILTER (WHERE app_id IS NULL OR cluster_name IS NULL) AS missing_id_or_cluster
FROM {APPS_SCOPE}
"""

APPS_BY_START_HOUR_SQL = f"""
SELECT CAST(HOUR(EPOCH_MS(start_time)) AS INTEGER) AS hour, COUNT(*) AS app_count
FROM {APPS_SCOPE} GROUP BY 1 ORDER BY 1
"""

APPS_WITH_FAILED_JOBS_SQL = """
SELECT a.app_id, a.app_name, COUNT(DISTINCT j.job_id) AS job_count,
       AVG(j.duration_ms / 1000.0) AS avg_job_duration_sec,
       COUNT(*) FILTER (WHERE j.status = 'FAILED') AS failed_jobs
FROM (SELECT * FROM spark_applications WHERE dt = '2024-06-05' AND cluster_name = 'cluster1') a
LEFT JOIN spark_jobs j ON a.app_id = j.app_id AND a.dt = j.dt AND a.cluster_name = j.cluster_name
GROUP BY a.app_id, a.app_name HAVING COUNT(*) FILTER (WHERE j.status = 'FAILED') > 0
ORDER BY failed_jobs DESC, a.app_id, a.app_name NULLS FIRST LIMIT 20
"""

APP_STAGE_SUMMARY_SQL = """
SELECT app_id, COUNT(DISTINCT stage_id) AS stage_count, SUM(num_tasks)::BIGINT AS total_tasks,
       SUM(num_failed_tasks)::BIGINT AS total_failed_tasks, ROUND(AVG(skew_factor), 2) AS avg_skew_factor,
       MAX(skew_factor) AS max_skew_factor
FROM spark_stages WHERE dt = '2024-06-05' AND cluster_name = 'cluster1'
GROUP BY app_id HAVING MAX(skew_factor) > 10 ORDER BY max_skew_factor DESC, app_id LIMIT 20
"""

DAILY_REPORT_SQL = """
SELECT dt, cluster_name, COUNT(DISTINCT app_id) AS app_count, ROUND(SUM(duration_ms) / 3600000.0, 2) AS runtime_hours,
       ROUND(AVG(executor_count), 2)::DOUBLE AS avg_executors,
       COUNT(*) FILTER (WHERE status = 'FINISHED') AS finished, COUNT(*) FILTER (WHERE status = 'FAILED') AS failed,
       ROUND(COUNT(*) FILTER (WHERE status = 'FAILED') * 100.0 / COUNT(*), 2) AS failure_rate
FROM spark_applications WHERE CAST(dt AS DATE) >= DATE '2024-06-07' - INTERVAL 7 DAY
GROUP BY dt, cluster_name ORDER BY dt DESC, cluster_name
"""

SQL_SCOPE = "(SELECT * FROM spark_sql_executions WHERE dt = '2024-06-05' AND cluster_name = 'cluster1')"

RECENT_SQL_SQL = f"""
SELECT app_id, execution_id, sql_text, status, duration_ms / 1000.0 AS duration_sec, start_time, end_time
FROM {SQL_SCOPE} ORDER BY start_time DESC, app_id, execution_id LIMIT 20
"""

FAILED_SQL_SQL = f"""
SELECT app_id, execution_id, sql_text, error_message, duration_ms / 1000.0 AS duration_sec
FROM {SQL_SCOPE} WHERE status = 'FAILED' ORDER BY start_time DESC, app_id, execution_id
"""

SLOWEST_SQL_SQL = f"""
SELECT app_id, execution_id, LEFT(sql_text, 100) AS sql_preview, duration_ms / 60000.0 AS duration_minutes, status
FROM {SQL_SCOPE} ORDER BY duration_ms DESC, app_id, execution_id LIMIT 20
"""

SQL_STATS_BY_APP_SQL = f"""
SELECT app_id, COUNT(*) AS total_sql_executions, COUNT(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed, AVG(duration_ms / 1000.0) AS avg_duration_sec,
       MAX(duration_ms / 1000.0) AS max_duration_sec
FROM {SQL_SCOPE} GROUP BY app_id ORDER BY total_sql_executions DESC, app_id
"""

SEARCH_SQL_SQL = f"""
SELECT app_id, execution_id, sql_text, duration_ms / 1000.0 AS duration_sec
FROM {SQL_SCOPE} WHERE sql_text LIKE '%INSERT%' ORDER BY start_time DESC, app_id, execution_id
"""

CONFIG_SCOPE = "(SELECT * FROM spark_configs WHERE dt = '2024-06-05' AND cluster_name = 'cluster1')"

APP_CONFIGS_SQL = f"""
SELECT config_key, config_value, config_category FROM {CONFIG_SCOPE}
WHERE app_id = (SELECT MIN(app_id) FROM {CONFIG_SCOPE})
ORDER BY config_category, config_key, config_value
"""

APPS_USING_CONFIG_SQL = f"""
SELECT DISTINCT app_id, config_value FROM {CONFIG_SCOPE} WHERE config_key = 'spark.sql.shuffle.partitions'
ORDER BY app_id, config_value
"""

CONFIG_POPULARITY_SQL = f"""
SELECT config_key, COUNT(DISTINCT app_id) AS app_count, COUNT(*) AS total_configs
FROM {CONFIG_SCOPE} WHERE config_category = 'spark'
GROUP BY config_key ORDER BY app_count DESC, config_key LIMIT 50
"""

MEMORY_CONFIG_PIVOT_SQL = f"""
SELECT app_id,
       MAX(CASE WHEN config_key = 'spark.executor.memory' THEN config_value END) AS executor_memory,
       MAX(CASE WHEN config_key = 'spark.driver.memory' THEN config_value END) AS driver_memory
FROM {CONFIG_SCOPE} WHERE config_key IN ('spark.executor.memory', 'spark.driver.memory')
GROUP BY app_id ORDER BY app_id
"""

PARTITION_OVERWRITE_MODES_SQL = f"""
SELECT DISTINCT app_id, config_value AS partition_mode FROM {CONFIG_SCOPE}
WHERE config_key = 'spark.sql.sources.partitionOverwriteMode' ORDER BY app_id, partition_mode
"""

SQL_WITH_JOBS_SQL = f"""
SELECT s.app_id, s.execution_id, LEFT(s.sql_text, 80) AS sql_preview, s.job_ids,
       s.duration_ms / 1000.0 AS sql_duration_sec, j.job_id, j.duration_ms / 1000.0 AS job_duration_sec,
       j.status AS job_status
FROM {SQL_SCOPE} s
LEFT JOIN spark_jobs j ON s.app_id = j.app_id AND s.dt = j.dt AND s.cluster_name = j.cluster_name
ORDER BY s.start_time DESC, s.app_id, s.execution_id, j.job_id NULLS FIRST LIMIT 50
"""

APP_OVERVIEW_SQL = f"""
WITH a AS (
  SELECT app_id, app_name, app_user, status, duration_ms, MAX(start_time) AS start_time
  FROM {APPS_SCOPE} GROUP BY app_id, app_name, app_user, status, duration_ms),
s AS (SELECT app_id, COUNT(DISTINCT execution_id) AS sql_count FROM {SQL_SCOPE} GROUP BY app_id),
c AS (SELECT app_id, COUNT(DISTINCT config_key) AS config_count FROM {CONFIG_SCOPE} GROUP BY app_id)
SELECT a.app_id, a.app_name, a.app_user, a.status AS app_status, a.duration_ms / 60000.0 AS app_duration_minutes,
       COALESCE(s.sql_count, 0) AS sql_count, COALESCE(c.config_count, 0) AS config_count
FROM a LEFT JOIN s ON a.app_id = s.app_id LEFT JOIN c ON a.app_id = c.app_id
ORDER BY a.start_time DESC, a.app_id, a.app_name NULLS FIRST, a.app_user NULLS FIRST, a.status NULLS FIRST,
         a.duration_ms NULLS FIRST
LIMIT 20
"""

SQL_HEAVY_APPS_SQL = f"""
SELECT a.app_id, a.app_name, COUNT(DISTINCT s.execution_id) AS sql_execution_count,
       COUNT(*) FILTER (WHERE s.status = 'FAILED') AS failed_sql_count, a.duration_ms / 60000.0 AS app_duration_minutes
FROM {APPS_SCOPE} a
JOIN spark_sql_executions s ON a.app_id = s.app_id AND a.dt = s.dt AND a.cluster_name = s.cluster_name
GROUP BY a.app_id, a.app_name, a.duration_ms HAVING COUNT(DISTINCT s.execution_id) > 10
ORDER BY sql_execution_count DESC, a.app_id
"""

PARSED_FILE_COUNT_SQL = """
SELECT COUNT(DISTINCT file_path) AS parsed_files FROM spark_parser_status
WHERE dt = '2024-06-05' AND status = 'SUCCESS'
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'spark_applications' AS table_name, COUNT(*) AS cnt FROM spark_applications WHERE dt = '2024-06-05'
UNION ALL SELECT 'spark_jobs', COUNT(*) FROM spark_jobs WHERE dt = '2024-06-05'
UNION ALL SELECT 'spark_stages', COUNT(*) FROM spark_stages WHERE dt = '2024-06-05'
UNION ALL SELECT 'spark_executors', COUNT(*) FROM spark_executors WHERE dt = '2024-06-05'
UNION ALL SELECT 'spark_parser_status', COUNT(*) FROM spark_parser_status WHERE dt = '2024-06-05'
"""

PARSE_STATUS_SHARE_SQL = """
SELECT status, COUNT(*) AS cnt, ROUND(COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (), 2) AS pct
FROM spark_parser_status WHERE dt = '2024-06-05' GROUP BY status ORDER BY cnt DESC, status
"""

APP_STATUS_DISTRIBUTION_SQL = f"""
SELECT status, COUNT(*) AS cnt FROM {APPS_SCOPE} GROUP BY status ORDER BY cnt DESC, status
"""

QUALITY_GATE_SQL = """
WITH a AS (
  SELECT COUNT(*) FILTER (WHERE app_id IS NULL OR app_name IS NULL OR start_time IS NULL) AS required_columns,
         COUNT(*) FILTER (WHERE end_time < start_time) AS time_order,
         COUNT(*) - COUNT(DISTINCT app_id) AS unique_app_id,
         COUNT(*) AS min_records
  FROM spark_applications WHERE dt = '2024-06-05' AND cluster_name = 'cluster1'),
l AS (
  SELECT COALESCE(COUNT(*) FILTER (WHERE status = 'FAILED') * 100.0 / NULLIF(COUNT(*), 0), 0.0) AS failure_rate
  FROM spark_parser_status WHERE dt = '2024-06-05' AND cluster_name = 'cluster1'),
r AS (
  SELECT 'required_columns' AS rule_id, required_columns::DOUBLE AS observed, required_columns = 0 AS passed FROM a
  UNION ALL SELECT 'time_order', time_order::DOUBLE, time_order = 0 FROM a
  UNION ALL SELECT 'unique_app_id', unique_app_id::DOUBLE, unique_app_id = 0 FROM a
  UNION ALL SELECT 'min_records', min_records::DOUBLE, min_records >= 1000 FROM a
  UNION ALL SELECT 'failure_rate', failure_rate::DOUBLE, failure_rate <= 5 FROM l)
SELECT rule_id, observed, passed, BOOL_AND(passed) OVER () AS gate_passed FROM r
"""

INGEST_ALERTS_SQL = """
WITH outcome AS (
  SELECT cluster_name, dt, file_path,
         ARG_MAX(status, (process_time, CASE WHEN status = 'SUCCESS' THEN 1 ELSE 0 END)) AS status
  FROM spark_parser_status GROUP BY cluster_name, dt, file_path),
files AS (
  SELECT cluster_name, dt, COUNT(*) FILTER (WHERE status = 'SUCCESS') AS success_files,
         COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_files
  FROM outcome GROUP BY cluster_name, dt),
vol AS (SELECT cluster_name, dt, COUNT(DISTINCT app_id) AS app_count FROM spark_applications GROUP BY cluster_name, dt),
day AS (
  SELECT COALESCE(f.cluster_name, v.cluster_name) AS cluster_name, COALESCE(f.dt, v.dt) AS dt,
         COALESCE(f.success_files, 0) AS success_files, COALESCE(f.failed_files, 0) AS failed_files,
         COALESCE(v.app_count, 0) AS app_count
  FROM files f FULL JOIN vol v ON f.cluster_name = v.cluster_name AND f.dt = v.dt),
joined AS (
  SELECT d.*, p.app_count AS prev_app_count,
         CASE WHEN d.success_files + d.failed_files > 0
              THEN d.failed_files / (d.success_files + d.failed_files)::DOUBLE END AS failure_rate
  FROM day d LEFT JOIN day p
    ON p.cluster_name = d.cluster_name AND CAST(p.dt AS DATE) + INTERVAL 1 DAY = CAST(d.dt AS DATE))
SELECT cluster_name, dt, success_files, failed_files, app_count, failure_rate, prev_app_count,
       CASE WHEN prev_app_count > 0 THEN (app_count - prev_app_count) / prev_app_count::DOUBLE END AS volume_change,
       COALESCE(failure_rate > 0.05, FALSE) AS failure_alert,
       COALESCE(ABS(CASE WHEN prev_app_count > 0 THEN (app_count - prev_app_count) / prev_app_count::DOUBLE END) > 0.30, FALSE)
         AS volume_alert
FROM joined
"""

CLUSTER_DAY_HEALTH_SQL = """
WITH a AS (
  SELECT dt, cluster_name, COUNT(*) AS total_apps, COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_apps,
         COUNT(*) FILTER (WHERE status = 'RUNNING') AS running_apps,
         COUNT(*) FILTER (WHERE duration_ms > 3600000) AS long_apps
  FROM spark_applications GROUP BY dt, cluster_name),
s AS (
  SELECT dt, cluster_name, COUNT(*) FILTER (WHERE skew_factor > 5) AS skewed_stages,
         COUNT(*) FILTER (WHERE skew_factor > 10) AS critical_stages
  FROM spark_stages GROUP BY dt, cluster_name),
f AS (
  SELECT dt, cluster_name, COUNT(*) AS failed_files FROM (
    SELECT dt, cluster_name, file_path FROM spark_parser_status GROUP BY dt, cluster_name, file_path
    HAVING BOOL_OR(status = 'FAILED') AND NOT BOOL_OR(status = 'SUCCESS')) x
  GROUP BY dt, cluster_name)
SELECT a.dt, a.cluster_name, a.total_apps, a.failed_apps, a.running_apps, a.long_apps,
       COALESCE(s.skewed_stages, 0) AS skewed_stages, COALESCE(s.critical_stages, 0) AS critical_stages,
       COALESCE(f.failed_files, 0) AS failed_files
FROM a LEFT JOIN s ON a.dt = s.dt AND a.cluster_name = s.cluster_name
LEFT JOIN f ON a.dt = f.dt AND a.cluster_name = f.cluster_name
"""

APP_FULL_PROFILE_SQL = """
WITH a AS (
  SELECT app_id, ARG_MAX(app_name, (create_time, start_time, duration_ms, status, app_name, app_user)) AS app_name,
         ARG_MAX(app_user, (create_time, start_time, duration_ms, status, app_name, app_user)) AS app_user,
         ARG_MAX(status, (create_time, start_time, duration_ms, status, app_name, app_user)) AS status,
         ARG_MAX(duration_ms, (create_time, start_time, duration_ms, status, app_name, app_user)) AS duration_ms
  FROM spark_applications WHERE dt = '2024-06-05' AND cluster_name = 'cluster1' GROUP BY app_id),
j AS (SELECT app_id, COUNT(DISTINCT job_id) AS job_count,
             COUNT(DISTINCT CASE WHEN status = 'FAILED' THEN job_id END) AS failed_jobs
      FROM spark_jobs WHERE dt = '2024-06-05' AND cluster_name = 'cluster1' GROUP BY app_id),
s AS (SELECT app_id, COUNT(DISTINCT stage_id) AS stage_count, MAX(skew_factor) AS max_skew
      FROM spark_stages WHERE dt = '2024-06-05' AND cluster_name = 'cluster1' GROUP BY app_id),
e AS (SELECT app_id, COUNT(DISTINCT executor_id) AS executor_count
      FROM spark_executors WHERE dt = '2024-06-05' AND cluster_name = 'cluster1' GROUP BY app_id),
q AS (SELECT app_id, COUNT(DISTINCT execution_id) AS sql_count,
             COUNT(DISTINCT CASE WHEN status = 'FAILED' THEN execution_id END) AS failed_sql
      FROM spark_sql_executions WHERE dt = '2024-06-05' AND cluster_name = 'cluster1' GROUP BY app_id),
c AS (SELECT app_id, COUNT(DISTINCT config_key) AS config_count
      FROM spark_configs WHERE dt = '2024-06-05' AND cluster_name = 'cluster1' GROUP BY app_id)
SELECT a.app_id, a.app_name, a.app_user, a.status, a.duration_ms, COALESCE(j.job_count, 0) AS job_count,
       COALESCE(j.failed_jobs, 0) AS failed_jobs, COALESCE(s.stage_count, 0) AS stage_count, s.max_skew,
       COALESCE(e.executor_count, 0) AS executor_count, COALESCE(q.sql_count, 0) AS sql_count,
       COALESCE(q.failed_sql, 0) AS failed_sql, COALESCE(c.config_count, 0) AS config_count
FROM a LEFT JOIN j USING (app_id) LEFT JOIN s USING (app_id) LEFT JOIN e USING (app_id)
LEFT JOIN q USING (app_id) LEFT JOIN c USING (app_id)
"""

# Listings over log_files: a log is a file, or a folder directly in the date folder with its files.
_DATE_DIR = "hdfs://ns-c1/spark-history/2024-06-07/"

LOGS_IN_DATE_DIR_SQL = f"""
WITH f AS (
  SELECT file_path, length, modification_time, substr(file_path, {len(_DATE_DIR) + 1}) AS rel
  FROM log_files WHERE starts_with(file_path, '{_DATE_DIR}')),
t AS (
  SELECT *, len(string_split(rel, '/')) AS depth FROM f),
g AS (
  SELECT CASE WHEN depth = 2 THEN '{_DATE_DIR}' || split_part(rel, '/', 1) ELSE file_path END AS log_path,
         length, modification_time, depth, ends_with(file_path, '.inprogress') AS inprog
  FROM t WHERE depth <= 2)
SELECT log_path, SUM(length)::BIGINT AS length, MAX(modification_time) AS modification_time,
       COUNT(*)::INTEGER AS file_count, BOOL_OR(depth = 2) AS is_rolling
FROM g GROUP BY log_path HAVING NOT BOOL_OR(inprog)
"""

LOGS_BY_MTIME_SQL = """
WITH f AS (
  SELECT file_path, length, modification_time,
         CASE WHEN starts_with(regexp_extract(regexp_extract(file_path, '^(.*)/[^/]*$', 1), '[^/]*$'), 'eventlog_v2_')
              THEN regexp_extract(file_path, '^(.*)/[^/]*$', 1) ELSE file_path END AS log_path,
         CAST(timezone('UTC', modification_time) AS DATE) = DATE '2024-06-07' AS on_day,
         ends_with(file_path, '.inprogress') AS inprog
  FROM log_files WHERE starts_with(file_path, 'hdfs://ns-c1/spark-history/'))
SELECT log_path, SUM(length)::BIGINT AS length, MAX(modification_time) AS modification_time,
       COUNT(*)::INTEGER AS file_count, BOOL_OR(log_path <> file_path) AS is_rolling
FROM f GROUP BY log_path HAVING BOOL_OR(on_day) AND NOT BOOL_OR(inprog)
"""

PENDING_LOGS_SQL = f"""
SELECT * FROM ({LOGS_IN_DATE_DIR_SQL}) c
WHERE c.log_path NOT IN (
  SELECT file_path FROM spark_parser_status
  WHERE status = 'SUCCESS' AND cluster_name = 'cluster1' AND dt = '2024-06-07' AND file_path IS NOT NULL)
"""

PROFILE_LOGS_SQL = """
SELECT file_path, length AS size_bytes, CASE WHEN length > 52428800 THEN 'large' ELSE 'small' END AS size_class,
       regexp_replace(regexp_extract(file_path, '[^/]*$'), '\\.inprogress$', '') AS app_id,
       CAST(len(string_split(regexp_replace(file_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/spark-history/', ''), '/')) AS INTEGER)
         AS depth
FROM log_files
WHERE len(string_split(regexp_replace(file_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/spark-history/', ''), '/')) <= 3
"""

LOGS_BY_NAME_PATTERN_SQL = """
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name FROM log_files
WHERE regexp_matches(regexp_extract(file_path, '[^/]*$'), '^application_[0-9]+_[0-9]+')
  AND NOT regexp_matches(regexp_extract(file_path, '[^/]*$'), '\\.inprogress$')
"""

LOGS_BY_NAME_DATE_SQL = """
WITH n AS (
  SELECT file_path, regexp_extract(regexp_extract(file_path, '[^/]*$'), 'application_([0-9]+)_([0-9]+)', 0) AS app_id,
         TRY_CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), 'application_([0-9]+)_([0-9]+)', 1) AS BIGINT) AS ms
  FROM log_files)
SELECT file_path, app_id, EPOCH_MS(ms) AS name_time FROM n
WHERE app_id <> '' AND ms IS NOT NULL AND CAST(EPOCH_MS(ms) AS DATE) = DATE '2024-05-22'
"""

READ_LOG_LINES_SQL = """
WITH listed AS (
  SELECT DISTINCT e.file_path, e.line_no, e.line FROM event_lines e
  WHERE e.file_path IN (SELECT file_path FROM log_files)),
tagged AS (
  SELECT CASE WHEN starts_with(regexp_extract(regexp_extract(file_path, '^(.*)/[^/]*$', 1), '[^/]*$'), 'eventlog_v2_')
              THEN regexp_extract(file_path, '^(.*)/[^/]*$', 1) ELSE file_path END AS log_path,
         file_path,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_path, '[^/]*$'), '^events_([0-9]+)_', 1), '') AS INTEGER), 0)
           AS part_index,
         line_no, line
  FROM listed)
SELECT log_path, file_path, part_index, line_no,
       ROW_NUMBER() OVER (PARTITION BY log_path ORDER BY part_index, file_path, line_no) AS log_seq, line
FROM tagged
"""

REFERENCE_SQL: dict[str, str] = {
    "daily_app_stats": DAILY_APP_STATS_SQL,
    "skewed_stages": SKEWED_STAGES_SQL,
    "long_running_apps": LONG_RUNNING_APPS_SQL,
    "daily_app_counts": DAILY_APP_COUNTS_SQL,
    "day_status_summary": DAY_STATUS_SUMMARY_SQL,
    "latest_apps": LATEST_APPS_SQL,
    "longest_apps": LONGEST_APPS_SQL,
    "failed_apps": FAILED_APPS_SQL,
    "skewed_stages_with_app": SKEWED_STAGES_WITH_APP_SQL,
    "top_shuffle_stages": TOP_SHUFFLE_STAGES_SQL,
    "user_resource_usage": USER_RESOURCE_USAGE_SQL,
    "executor_usage": EXECUTOR_USAGE_SQL,
    "failure_rate_trend": FAILURE_RATE_TREND_SQL,
    "resource_trend": RESOURCE_TREND_SQL,
    "duplicate_apps": DUPLICATE_APPS_SQL,
    "completeness_check": COMPLETENESS_CHECK_SQL,
    "apps_by_start_hour": APPS_BY_START_HOUR_SQL,
    "apps_with_failed_jobs": APPS_WITH_FAILED_JOBS_SQL,
    "app_stage_summary": APP_STAGE_SUMMARY_SQL,
    "daily_report": DAILY_REPORT_SQL,
    "recent_sql": RECENT_SQL_SQL,
    "failed_sql": FAILED_SQL_SQL,
    "slowest_sql": SLOWEST_SQL_SQL,
    "sql_stats_by_app": SQL_STATS_BY_APP_SQL,
    "search_sql": SEARCH_SQL_SQL,
    "app_configs": APP_CONFIGS_SQL,
    "apps_using_config": APPS_USING_CONFIG_SQL,
    "config_popularity": CONFIG_POPULARITY_SQL,
    "memory_config_pivot": MEMORY_CONFIG_PIVOT_SQL,
    "partition_overwrite_modes": PARTITION_OVERWRITE_MODES_SQL,
    "sql_with_jobs": SQL_WITH_JOBS_SQL,
    "app_overview": APP_OVERVIEW_SQL,
    "sql_heavy_apps": SQL_HEAVY_APPS_SQL,
    "parsed_file_count": PARSED_FILE_COUNT_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "parse_status_share": PARSE_STATUS_SHARE_SQL,
    "app_status_distribution": APP_STATUS_DISTRIBUTION_SQL,
    "quality_gate": QUALITY_GATE_SQL,
    "ingest_alerts": INGEST_ALERTS_SQL,
    "cluster_day_health": CLUSTER_DAY_HEALTH_SQL,
    "app_full_profile": APP_FULL_PROFILE_SQL,
    "logs_in_date_dir": LOGS_IN_DATE_DIR_SQL,
    "logs_by_mtime": LOGS_BY_MTIME_SQL,
    "pending_logs": PENDING_LOGS_SQL,
    "profile_logs": PROFILE_LOGS_SQL,
    "logs_by_name_pattern": LOGS_BY_NAME_PATTERN_SQL,
    "logs_by_name_date": LOGS_BY_NAME_DATE_SQL,
    "read_log_lines": READ_LOG_LINES_SQL,
}
