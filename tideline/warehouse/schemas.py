"""Column lists of the warehouse tables, in stored order (partition columns last)."""

from __future__ import annotations

APPLICATIONS = (
    "cluster_name string, app_id string, app_name string, start_time bigint, end_time bigint, "
    "duration_ms bigint, status string, app_user string, spark_version string, executor_count int, "
    "total_cores int, total_memory_mb bigint, create_time timestamp, dt string"
)
JOBS = (
    "cluster_name string, app_id string, job_id int, submission_time bigint, completion_time bigint, "
    "duration_ms bigint, status string, stage_count int, create_time timestamp, dt string"
)
STAGES = (
    "cluster_name string, app_id string, job_id int, stage_id int, stage_name string, submission_time bigint, "
    "completion_time bigint, duration_ms bigint, status string, input_bytes bigint, input_records bigint, "
    "output_bytes bigint, output_records bigint, shuffle_read_bytes bigint, shuffle_read_records bigint, "
    "shuffle_write_bytes bigint, shuffle_write_records bigint, num_tasks int, num_failed_tasks int, "
    "task_duration_p50 bigint, task_duration_p75 bigint, task_duration_p95 bigint, task_duration_max bigint, "
    "skew_factor double, input_skew_factor double, peak_memory_max bigint, create_time timestamp, dt string"
)
EXECUTORS = (
    "cluster_name string, app_id string, executor_id string, host string, add_time bigint, remove_time bigint, "
    "total_cores int, max_memory_mb bigint, create_time timestamp, dt string"
)
SQL_EXECUTIONS = (
    "cluster_name string, app_id string, execution_id int, sql_text string, description string, "
    "physical_plan_description string, start_time bigint, end_time bigint, duration_ms bigint, job_ids string, "
    "status string, error_message string, create_time timestamp, dt string"
)
CONFIGS = (
    "cluster_name string, app_id string, config_key string, config_value string, config_category string, "
    "create_time timestamp, dt string"
)
PARSER_STATUS = (
    "cluster_name string, file_path string, process_date string, status string, record_count int, "
    "process_time timestamp, duration_ms bigint, error_msg string, dt string"
)
DIAGNOSIS = (
    "cluster_name string, app_id string, stage_id int, rule_id string, rule_desc string, severity string, "
    "diagnosis_detail string, suggestion string, create_time timestamp, dt string"
)
TASKS = (
    "cluster_name string, app_id string, stage_id int, stage_attempt int, task_id bigint, executor_id string, "
    "host string, launch_time bigint, finish_time bigint, duration_ms bigint, status string, input_bytes bigint, "
    "output_bytes bigint, shuffle_read_bytes bigint, shuffle_write_bytes bigint, gc_time bigint, "
    "create_time timestamp, dt string"
)

TABLE_SCHEMAS = {
    "spark_applications": APPLICATIONS,
    "spark_jobs": JOBS,
    "spark_stages": STAGES,
    "spark_executors": EXECUTORS,
    "spark_sql_executions": SQL_EXECUTIONS,
    "spark_configs": CONFIGS,
    "spark_parser_status": PARSER_STATUS,
    "spark_diagnosis": DIAGNOSIS,
    "spark_tasks": TASKS,
}

# Fact table name -> (key columns within a scope, output file cap).
FACT_TABLES = {
    "spark_applications": (("app_id",), 40),
    "spark_jobs": (("app_id", "job_id"), 40),
    "spark_stages": (("app_id", "stage_id"), 40),
    "spark_executors": (("app_id", "executor_id"), 20),
    "spark_sql_executions": (("app_id", "execution_id"), 20),
    "spark_configs": (("app_id", "config_key"), 20),
}

FACT_BY_BUILDER = {
    "applications": "spark_applications",
    "jobs": "spark_jobs",
    "stages": "spark_stages",
    "executors": "spark_executors",
    "sql_executions": "spark_sql_executions",
    "configs": "spark_configs",
}


def columns(table: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in TABLE_SCHEMAS[table].split(",")]
