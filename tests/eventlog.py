"""Builders of small, made-up listener logs for tests."""

from __future__ import annotations

import datetime as dt
import json


def ev(name: str, **fields) -> str:
    return json.dumps({"Event": "SparkListener" + name, **fields}, separators=(",", ":"))


def app_log(app_id: str, start: int, end: int | None = None, user: str = "svc_test", name: str = "test_app",
            jobs: list[tuple[int, bool]] = (), executors: int = 2) -> list[str]:
    """A plain application log: start, executors, jobs (id, succeeded), optional end."""
    lines = [ev("LogStart", **{"Spark Version": "3.5.1"}),
             ev("ApplicationStart", **{"App Name": name, "App ID": app_id, "Timestamp": start, "User": user})]
    for i in range(executors):
        lines.append(ev("ExecutorAdded", **{"Timestamp": start + 10 + i, "Executor ID": str(i + 1),
                                            "Executor Info": {"Host": f"node{i}", "Total Cores": 4, "Maximum Memory": 1024 * 1048576}}))
    t = start + 100
    for job_id, ok in jobs:
        lines.append(ev("JobStart", **{"Job ID": job_id, "Submission Time": t, "Stage IDs": [job_id * 2, job_id * 2 + 1]}))
        lines.append(ev("StageSubmitted", **{"Stage Info": {"Stage ID": job_id * 2, "Stage Attempt ID": 0, "Stage Name": "s",
                                                             "Number of Tasks": 3, "Submission Time": t + 1}}))
        for k, d in enumerate((100, 200, 3000)):
            lines.append(ev("TaskEnd", **{"Stage ID": job_id * 2, "Stage Attempt ID": 0,
                                          "Task Info": {"Task ID": k, "Launch Time": t + 2, "Finish Time": t + 2 + d, "Failed": False},
                                          "Task Metrics": {"Peak Execution Memory": 10, "Input Metrics": {"Bytes Read": 5}}}))
        lines.append(ev("StageCompleted", **{"Stage Info": {"Stage ID": job_id * 2, "Stage Attempt ID": 0, "Stage Name": "s",
                                                             "Number of Tasks": 3, "Submission Time": t + 1,
                                                             "Completion Time": t + 3500, "Accumulables": []}}))
        lines.append(ev("JobEnd", **{"Job ID": job_id, "Completion Time": t + 4000,
                                     "Job Result": {"Result": "JobSucceeded" if ok else "JobFailed"}}))
        t += 5000
    if end is not None:
        lines.append(ev("ApplicationEnd", Timestamp=end))
    return lines


def to_frames(spark, logs: dict[str, list[str]], extra_files: dict[str, int] | None = None, mtime: str = "2024-06-07 01:00:00"):
    """(listing, lines) DataFrames for logs keyed by file path; ``extra_files`` lists files without lines."""
    ts = dt.datetime.fromisoformat(mtime)
    listing = [(p, sum(len(x) + 1 for x in ls), ts) for p, ls in logs.items()]
    listing += [(p, n, ts) for p, n in (extra_files or {}).items()]
    lines = [(p, i + 1, x) for p, ls in logs.items() for i, x in enumerate(ls)]
    return (
        spark.createDataFrame(listing, "file_path string, length bigint, modification_time timestamp"),
        spark.createDataFrame(lines, "file_path string, line_no bigint, line string"),
    )
