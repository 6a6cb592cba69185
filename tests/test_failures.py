"""Causes and costs of failed work, on small made-up logs."""

from __future__ import annotations

import pytest

from tests.eventlog import ev, to_frames
from tideline.operators.applications import app_identity, app_ids
from tideline.operators.events import decode_events
from tideline.operators.jobs import build_jobs, map_stages_to_jobs
from tideline.operators.sql import build_sql_executions
from tideline.operators.stages import build_stages, task_samples
from tideline.operators.tasks import build_tasks
from tideline.plans import failures
from tideline.plans.capacity import app_core_utilization
from tideline.sources.lines import read_log_lines

LOG = "hdfs://ns-c1/spark-history/2024-06-07/application_1_1"
BARE = "hdfs://ns-c2/spark-history/2024-06-07/application_2_1"


def _task(stage, attempt, start, ms, host="h1", executor="1", reason=None, kind=None, killed=False):
    end = {"Task End Reason": {"Reason": reason, **({"Class Name": kind} if kind is not None else {})}} if reason else {}
    info = {"Task ID": start, "Host": host, "Executor ID": executor, "Launch Time": start, "Finish Time": start + ms, "Failed": reason is not None and not killed, "Killed": killed}
    return ev("TaskEnd", **{"Stage ID": stage, **({"Stage Attempt ID": attempt} if attempt else {}), "Task Info": info, **end})


def _stage(name, stage, attempt, submitted, done=None, reason=None, label="s"):
    info = {"Stage ID": stage, "Stage Attempt ID": attempt, "Submission Time": submitted, "Stage Name": label}
    return ev(name, **{"Stage Info": info | ({"Completion Time": done} if done else {}) | ({"Failure Reason": reason} if reason is not None else {})})


@pytest.fixture(scope="module")
def events(spark):
    log = [
        ev("ApplicationStart", **{"App Name": "n", "App ID": "app", "Timestamp": 0, "User": "u"}),
        ev("ExecutorAdded", **{"Timestamp": 100, "Executor ID": "1", "Executor Info": {"Host": "h1", "Total Cores": 4}}),
        ev("ExecutorAdded", **{"Timestamp": 200, "Executor ID": "2", "Executor Info": {"Host": "h2", "Total Cores": 2}}),
        ev("ExecutorRemoved", **{"Timestamp": 700, "Executor ID": "2"}),
        '{"Event":"org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart","executionId":7,"sqlText":"select 1","time":1,"jobIds":[3]}',
        ev("JobStart", **{"Job ID": 3, "Submission Time": 1, "Stage IDs": [1, 2], "Properties": {"spark.sql.execution.id": "7"}}),
        _stage("StageSubmitted", 1, 0, 1000, label="first"),
        _task(1, 0, 1000, 50), _task(1, 0, 1001, 70, reason="FetchFailed"), _task(1, 0, 1002, 5, "h2", "2", "TaskKilled", killed=True),
        _stage("StageCompleted", 1, 0, 1000, 1500, "Lost a block"),
        _stage("StageSubmitted", 1, 1, 1600, label="second"), _task(1, 1, 1600, 30),
        _stage("StageCompleted", 1, 1, 1600, 1700),
        _stage("StageSubmitted", 2, 0, 1700), _task(2, 0, 1700, 10, "h2", "9", "ExceptionFailure", "java.Oops"), _task(2, 0, 1701, 20, "h1", "1", "ExceptionFailure", ""),
        _task(2, 0, 1702, 10, "h1", "1", "ExceptionFailure", "java.Oops"), _stage("StageCompleted", 2, 0, 1700, 1800, "Job aborted"),
        ev("JobEnd", **{"Job ID": 3, "Completion Time": 1900, "Job Result": {"Result": "JobFailed", "Exception": {"Message": "It broke\n"}}}),
        ev("JobStart", **{"Job ID": 4, "Submission Time": 2, "Stage IDs": [9]}), ev("JobEnd", **{"Job ID": 4, "Completion Time": 3, "Job Result": "JobFailed"}),
        ev("ApplicationEnd", Timestamp=2100),
    ]
    bare = [ev("ExecutorAdded", **{"Timestamp": 100, "Executor ID": "1", "Executor Info": {"Host": "h1", "Total Cores": 1}}), _task(0, 0, 150, 150), _task(0, 0, 150, 9, None, None, "Odd", killed=True)]
    _, lines = to_frames(spark, {LOG: log, BARE: bare})
    return decode_events(read_log_lines(lines)).checkpoint()


def test_causes(events):
    tasks = build_tasks(events, app_ids(events), cause=failures.task_end_cause())
    found = {(r.cluster_name, r.cause): tuple(r)[3:] for r in failures.task_failure_causes(tasks).collect()}
    assert found == {
        ("cluster1", "FetchFailed"): (1, 70, 1, 1, "h1"), ("cluster1", "TaskKilled"): (1, 5, 1, 1, "h2"), ("cluster1", "ExceptionFailure"): (1, 20, 1, 1, "h1"),
        ("cluster1", "java.Oops"): (2, 20, 1, 2, "h1"), ("cluster2", "Odd"): (1, 9, 1, 0, None),
    }


def test_retries(events):
    ids = app_ids(events)
    (r,) = failures.stage_retry_cost(failures.stage_attempts(events, build_tasks(events, ids)), ids).collect()
    assert tuple(r) == (LOG, "app", 1, "second", 2, 1, "Lost a block", 155, 1, 125, 600)


def test_failed_jobs(events):
    ids = app_ids(events)
    stages = build_stages(events, ids, map_stages_to_jobs(events), task_samples(events))
    tasks = build_tasks(events, ids, cause=failures.task_end_cause())
    names = app_identity(events).select("log_path", "app_id", "app_name")
    found = failures.explain_failed_jobs(events, build_jobs(events, ids), stages, tasks, build_sql_executions(events, ids), names).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [
        (LOG, 3, "app", "n", "It broke\n", 2, "s", "Job aborted", 3, "java.Oops", 7, "select 1"),
        (LOG, 4, "app", "n", None, None, None, None, 0, None, None, None),
    ]


def test_error_object_without_message_keeps_its_text(spark):
    end = '{"Event":"x.SparkListenerSQLExecutionEnd","executionId":1,"sqlText":"select 1","error":{"z":1.5,"a":{"y":"ä","b":[1]}}}'
    rows = spark.createDataFrame([("log", 1, end)], "log_path string, log_seq bigint, line string")
    events = decode_events(rows)
    assert build_sql_executions(events, app_ids(events)).first().error_message == '{"z":1.5,"a":{"y":"ä","b":[1]}}'
