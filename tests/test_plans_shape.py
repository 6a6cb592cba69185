"""Physical plans: no Python evaluation in the builders, and scope filters reach the Parquet scan."""

from __future__ import annotations

from tideline import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_builders_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for fn in (jobs.build_stages, jobs.build_sql_executions, jobs.build_configs, jobs.build_applications, jobs.build_executors):
        plan = _plan(fn(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, fn.__name__


def test_report_scans_push_scope_and_prune_columns(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    plan = _plan(jobs.skewed_stages_with_app(spark, root))
    assert "PushedFilters: [IsNotNull(dt), IsNotNull(cluster_name), IsNotNull(skew_factor), EqualTo(dt,2024-06-05)" in plan
    assert "ReadSchema: struct<cluster_name:string,app_id:string,stage_id:int,stage_name:string" in plan
    assert "peak_memory_max" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_type_hint_reaches_the_line_scan(spark, data_dir):
    plan = _plan(jobs.map_stages_to_jobs(spark, f"{data_dir}/sf0.001"))
    assert "Contains(line,JobStart)" in plan


def test_applications_read_the_log_text_once(spark, data_dir):
    plan = _plan(jobs.build_applications(spark, f"{data_dir}/sf0.001"))
    assert "Scan ExistingRDD" in plan and "FileScan" not in plan
