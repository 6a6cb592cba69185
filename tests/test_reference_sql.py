"""Reports and listings against their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os

import duckdb
import pytest

from tideline import jobs
from tideline.plans.reference_sql import REFERENCE_SQL

SCALES = ["sf0.01", "odd"]
JOB_NAMES = {"read_log_lines": "read_log_lines_job"}


def _norm(v):
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, _duck(root)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, scale, name):
    root, con = scale
    df = getattr(jobs, JOB_NAMES.get(name, name))(spark, root)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    res = con.execute(REFERENCE_SQL[name])
    cols = [d[0] for d in res.description]
    expect = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert cols == df.columns
    assert got == expect
