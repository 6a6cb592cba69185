"""The Spark fact builders against the plain-Python model, over whole tables."""

from __future__ import annotations

import pytest

from tests import model
from tideline import jobs as J
from tideline.sources import tables as T

SCALES = ["sf0.001", "odd"]


def _rows(spark, root):
    lines = [tuple(r) for r in T.event_lines(spark, root).select("file_path", "line_no", "line").collect()]
    listed = {r[0] for r in T.log_files(spark, root).select("file_path").collect()}
    return model.decode(model.log_lines(lines, listed))


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, _rows(spark, root)


def test_log_lines_match(spark, case, data_dir):
    root, _ = case
    lines = [tuple(r) for r in T.event_lines(spark, root).select("file_path", "line_no", "line").collect()]
    listed = {r[0] for r in T.log_files(spark, root).select("file_path").collect()}
    expect = {(lp, seq): line for lp, items in model.log_lines(lines, listed).items() for seq, line in items}
    got = {(r.log_path, r.log_seq): r.line for r in J.log_lines(spark, root).collect()}
    assert got == expect


def test_decode_matches(spark, case):
    root, evs = case
    expect = {(lp, seq): t for lp, items in evs.items() for seq, t, _, _ in items}
    got = {(r.log_path, r.seq): r.event_type for r in J.decode_events_job(spark, root).collect()}
    assert got == expect


def test_applications_match(spark, case):
    root, evs = case
    expect = model.applications(evs)
    got = {
        r.log_path: (r.app_id, r.app_name, r.start_time, r.end_time, r.duration_ms, r.status, r.app_user, r.spark_version,
                     r.executor_count, r.total_cores, r.total_memory_mb)
        for r in J.build_applications(spark, root).collect()
    }
    assert got == expect


def test_jobs_match(spark, case):
    root, evs = case
    expect = model.jobs(evs)
    got = {
        (r.log_path, r.job_id): (r.app_id, r.submission_time, r.completion_time, r.duration_ms, r.status, r.stage_count)
        for r in J.build_jobs(spark, root).collect()
    }
    assert got == expect


def test_executors_match(spark, case):
    root, evs = case
    expect = model.executors(evs)
    got = {
        (r.log_path, r.executor_id): (r.app_id, r.host, r.add_time, r.remove_time, r.total_cores, r.max_memory_mb)
        for r in J.build_executors(spark, root).collect()
    }
    assert got == expect


def test_stage_task_stats_match(spark, case):
    root, evs = case
    expect = model.stage_task_stats(evs)
    got = {
        (r.log_path, r.stage_id, r.stage_attempt): (
            r.task_duration_p50, r.task_duration_p75, r.task_duration_p95, r.task_duration_max, r.skew_factor,
            r.input_skew_factor, r.peak_memory_max,
        )
        for r in J.stage_task_stats(spark, root).collect()
    }
    assert got == expect


def test_group_percentile_match(spark, case):
    root, evs = case
    groups = {}
    for s in model.task_samples(evs):
        groups.setdefault((s["log_path"], s["stage_id"], s["stage_attempt"]), []).append(s["duration_ms"])
    expect = {k: (model.lower_percentile(v, 0.5), model.lower_percentile(v, 0.95)) for k, v in groups.items()}
    got = {(r.log_path, r.stage_id, r.stage_attempt): (r.p50, r.p95) for r in J.group_percentile(spark, root).collect()}
    assert got == expect


def test_task_samples_match(spark, case):
    root, evs = case
    expect = {(s["log_path"], s["seq"]): (s["stage_id"], s["stage_attempt"], s["task_id"], s["duration_ms"], s["input_bytes"],
                                          s["peak_memory"], s["failed"]) for s in model.task_samples(evs)}
    got = {
        (r.log_path, r.seq): (r.stage_id, r.stage_attempt, r.task_id, r.duration_ms, r.input_bytes, r.peak_memory, r.failed)
        for r in J.task_samples(spark, root).collect()
    }
    assert got == expect


def test_stages_match(spark, case):
    root, evs = case
    expect = model.stages(evs)
    got = {
        (r.log_path, r.stage_id): (
            r.app_id, r.job_id, r.stage_attempt, r.stage_name, r.submission_time, r.completion_time, r.duration_ms, r.status,
            r.input_bytes, r.input_records, r.output_bytes, r.output_records, r.shuffle_read_bytes, r.shuffle_read_records,
            r.shuffle_write_bytes, r.shuffle_write_records, r.num_tasks, r.num_failed_tasks, r.task_duration_p50,
            r.task_duration_p75, r.task_duration_p95, r.task_duration_max, r.skew_factor, r.input_skew_factor, r.peak_memory_max,
        )
        for r in J.build_stages(spark, root).collect()
    }
    assert got == expect


def test_sql_executions_match(spark, case):
    root, evs = case
    expect = model.sql_executions(evs)
    got = {
        (r.log_path, r.execution_id): (
            r.app_id, r.sql_text, r.description, r.physical_plan_description, r.start_time, r.end_time, r.duration_ms,
            r.job_ids, r.status, r.error_message,
        )
        for r in J.build_sql_executions(spark, root).collect()
    }
    assert got == expect


def test_configs_match(spark, case):
    root, evs = case
    expect = model.configs(evs)
    got = {(r.log_path, r.config_key): (r.app_id, r.config_value, r.config_category) for r in J.build_configs(spark, root).collect()}
    assert got == expect


def test_tasks_match(spark, case):
    root, evs = case
    got = {
        (r.log_path, r.seq): (r.app_id, r.stage_id, r.stage_attempt, r.task_id, r.executor_id, r.host, r.launch_time,
                              r.finish_time, r.duration_ms, r.status, r.input_bytes, r.output_bytes, r.shuffle_read_bytes,
                              r.shuffle_write_bytes, r.gc_time)
        for r in J.build_tasks(spark, root).collect()
    }
    assert got == model.tasks(evs)


def test_owners_match(spark, case):
    root, evs = case
    got = {(r.log_path, r.stage_id): r.job_id for r in J.map_stages_to_jobs(spark, root).collect()}
    assert got == model.owners(evs)


def test_stage_io_match(spark, case):
    root, evs = case
    got = {
        (r.log_path, r.stage_id, r.stage_attempt): (r.input_bytes, r.input_records, r.output_bytes, r.output_records,
                                                     r.shuffle_read_bytes, r.shuffle_read_records, r.shuffle_write_bytes,
                                                     r.shuffle_write_records)
        for r in J.stage_io_metrics(spark, root).collect()
    }
    assert got == model.stage_io(evs)


def test_statements_match(spark, case):
    root, evs = case
    got = {(r.log_path, r.seq): (r.execution_id, r.statement, r.source) for r in J.sql_statement_events(spark, root).collect()}
    assert got == model.statements(evs)


def test_resources_match(spark, case):
    root, evs = case
    apps = model.applications(evs)
    got = {r.log_path: (r.executor_count, r.total_cores, r.total_memory_mb) for r in J.application_resources(spark, root).collect()}
    assert got == {lp: v[8:11] for lp, v in apps.items()}


def test_executor_task_time_match(spark, case):
    root, evs = case
    expect = {}
    for (lp, _), t in model.tasks(evs).items():
        key = (lp, t[0], t[4], t[5])
        e = expect.setdefault(key, [0, 0, 0, 0, 0, 0, 0, 0])
        e[0] += 1
        e[1] += t[9] == "FAILED"
        e[2] += t[9] == "KILLED"
        e[3] += t[8]
        e[4] += t[14]
        e[5] += t[10]
        e[6] += t[12]
        e[7] += t[13]
    got = {
        (r.log_path, r.app_id, r.executor_id, r.host): [r.tasks, r.failed_tasks, r.killed_tasks, r.task_time_ms, r.gc_time_ms,
                                                         r.input_bytes, r.shuffle_read_bytes, r.shuffle_write_bytes]
        for r in J.executor_task_time(spark, root).collect()
    }
    assert got == expect
