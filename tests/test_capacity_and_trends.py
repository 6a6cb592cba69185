"""Core load, runtime drift and ingest lag against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import pytest

from tideline.plans.capacity import cluster_core_load
from tideline.plans.trends import ingest_lag, recurring_app_drift

HOUR = 3_600_000
EXECUTOR = "cluster_name string, app_id string, executor_id string, total_cores int, add_time bigint, remove_time bigint"


def _load(spark, executors, apps):
    found = cluster_core_load(spark.createDataFrame(executors, EXECUTOR), spark.createDataFrame(apps, "cluster_name string, app_id string, end_time bigint"))
    return {(r.cluster_name, int(r.hour.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600): (r.core_hours, r.peak_cores, r.app_count) for r in found.selectExpr("cluster_name", "to_timestamp_ntz(hour) AS hour", "core_hours", "peak_cores", "app_count").collect()}


def test_core_load_against_brute_force(spark):
    rng = random.Random(3)
    minute = HOUR // 60
    executors, apps = [], [(f"c{a % 2}", f"a{a}", rng.choice([None, 900 * minute])) for a in range(12)]
    for n in range(120):
        a, start = rng.randrange(12), rng.randrange(0, 800) * minute
        executors.append((f"c{a % 2}", f"a{a}", f"e{n // 2}", rng.choice([0, 1, 4, 8]), start, rng.choice([None, start, start + rng.randrange(1, 600) * minute])))
    ends, merged = {(c, a): e for c, a, e in apps}, defaultdict(list)
    for c, a, e, cores, start, end in executors:
        merged[c, a, e].append((cores, start, end))
    held, holders, total = defaultdict(int), defaultdict(set), 0
    for (c, a, _), rows in merged.items():
        cores, start = max(r[0] for r in rows), min(r[1] for r in rows)
        end = max((r[2] for r in rows if r[2] is not None), default=ends[c, a])
        if cores and end is not None and end > start:
            total += cores * (end - start) / HOUR
            for m in range(start // minute, end // minute):
                held[c, m] += cores
                holders[c, m // 60].add(a)
    expected = {}
    for c, hour in holders:
        levels = [held.get((c, hour * 60 + m), 0) for m in range(60)]
        expected[c, hour] = (pytest.approx(sum(levels) / 60), max(levels), len(holders[c, hour]))
    found = _load(spark, executors, apps)
    assert found == expected
    assert sum(v[0] for v in found.values()) == pytest.approx(total)


def test_cores_handed_over_and_quiet_hours(spark):
    rows = [("c", "a", "1", 4, 0, 10), ("c", "a", "2", 4, 10, 5 * HOUR), ("c", "b", "1", 2, 5 * HOUR, 5 * HOUR + 1)]
    found = _load(spark, rows, [])
    assert found[("c", 0)] == (4.0, 4, 1) and found[("c", 3)] == (4.0, 4, 1)
    assert sorted(h for _, h in found) == [0, 1, 2, 3, 4, 5] and found[("c", 5)][1:] == (2, 1)
    assert _load(spark, [], []) == {}


def test_drift_against_brute_force(spark):
    rng = random.Random(5)
    rows = [(f"c{rng.randrange(2)}", f"2024-06-{rng.randrange(1, 9):02}", f"a{rng.randrange(400)}", rng.choice(["", "x", "X ", "ä", None, "unknown"]), rng.choice([0, 5, rng.randrange(50)]), rng.choice(["FINISHED", "FINISHED", "FAILED"])) for _ in range(900)]
    runs = {r for r in rows if r[5] == "FINISHED" and r[3] not in (None, "unknown")}
    found = recurring_app_drift(spark.createDataFrame(rows, "cluster_name string, dt string, app_id string, app_name string, duration_ms bigint, status string").repartition(4)).collect()
    assert {(r.cluster_name, r.app_name, r.dt) for r in found} == {(c, n, d) for c, d, _, n, *_ in runs}
    for r in found:
        own = lambda keep: [x[4] for x in runs if (x[0], x[3]) == (r.cluster_name, r.app_name) and keep(x[1])]
        day, prior = own(lambda d: d == r.dt), own(lambda d: d < r.dt)
        before = median(prior) if prior else None
        assert (r.runs, r.median_ms, r.prior_runs, r.prior_median_ms) == (len(day), median(day), len(prior), before)
        assert r.change == (pytest.approx((median(day) - before) / before) if before else None)


def test_lag_takes_the_first_row_after_the_last_change(spark):
    at = lambda s: dt.datetime(2024, 6, 7) + dt.timedelta(seconds=s)
    listing = spark.createDataFrame(
        [("r/one", at(0)), ("r/eventlog_v2_a/events_1_a", at(5)), ("r/eventlog_v2_a/events_2_a", at(9)), ("r/late", at(100)), ("r/unread", at(0))],
        "file_path string, modification_time timestamp",
    )
    rows = [("r/one", at(-3)), ("r/one", at(2.5)), ("r/one", at(2.5)), ("r/one", at(50)), ("r/eventlog_v2_a", at(9)), ("r/eventlog_v2_a/events_1_a", at(9)), ("r/late", at(99)), ("r/gone", at(9))]
    ledger = spark.createDataFrame([("c", p, t, d) for p, t in rows for d in ("d1", "d2") if d == "d1" or p == "r/late"], "cluster_name string, file_path string, process_time timestamp, dt string")
    found = {r.dt: tuple(r)[2:] for r in ingest_lag(listing, ledger).collect()}
    assert found == {"d1": (3, 1, 1.25, 1.25, pytest.approx(2.375), 2.5), "d2": (1, 1, None, None, None, None)}
