"""A plain-Python model of the log-to-table rules, used to check the Spark operators.

It reads the lines of each log in order and applies the rules event by
event, the obvious way; it is only meant for small inputs in tests.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

HANDLED = {
    "ApplicationStart", "ApplicationEnd", "JobStart", "JobEnd", "StageSubmitted", "StageCompleted", "TaskEnd",
    "ExecutorAdded", "ExecutorRemoved", "EnvironmentUpdate", "SQLExecutionStart", "SQLExecutionEnd", "LogStart",
    "BlockManagerAdded",
}


def log_path_of(fp: str) -> str:
    parent, _, _ = fp.rpartition("/")
    return parent if parent.rsplit("/", 1)[-1].startswith("eventlog_v2_") else fp


def part_of(fp: str) -> int:
    m = re.match(r"^events_([0-9]+)_", fp.rsplit("/", 1)[-1])
    return int(m.group(1)) if m else 0


def log_lines(rows, listed=None):
    """rows: (file_path, line_no, line) -> {log_path: [(seq, line)]} with gap-free seq."""
    uniq = {}
    for fp, no, line in rows:
        if listed is not None and fp not in listed:
            continue
        uniq[(fp, no)] = line
    by_log = defaultdict(list)
    for (fp, no), line in uniq.items():
        by_log[log_path_of(fp)].append((part_of(fp), fp, no, line))
    out = {}
    for lp, items in by_log.items():
        items.sort()
        out[lp] = [(i + 1, it[3]) for i, it in enumerate(items)]
    return out


def _loads(line):
    try:
        return json.loads(line)
    except Exception:
        return None


def decode(lines_by_log):
    """{log_path: [(seq, type, obj, line)]} for handled events."""
    out = {}
    for lp, lines in lines_by_log.items():
        evs = []
        for seq, line in lines:
            obj = _loads(line)
            if not isinstance(obj, dict) or not isinstance(obj.get("Event"), str):
                continue
            t = obj["Event"].rsplit(".", 1)[-1]
            if t.startswith("SparkListener"):
                t = t[len("SparkListener"):]
            if t in HANDLED:
                evs.append((seq, t, obj, line))
        out[lp] = evs
    return out


def _s(v):
    """A JSON value read as a Spark string: strings as they are, numbers as text."""
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _i(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"\s*-?[0-9]+\s*", v):
        return int(v)
    return None


def _g(obj, *keys):
    for k in keys:
        if not isinstance(obj, dict) or k not in obj:
            return None
        obj = obj[k]
    return obj


def dur(end, start):
    if end is None or start is None:
        return 0
    return max(0, end - start)


def app_id_from_path(lp):
    name = lp.rsplit("/", 1)[-1]
    name = re.sub(r"\.inprogress$", "", name)
    return re.sub(r"^eventlog_v2_", "", name)


def app_ids(evs_by_log):
    out = {}
    for lp, evs in evs_by_log.items():
        starts = [o for _, t, o, _ in evs if t == "ApplicationStart"]
        if starts:
            out[lp] = _s(starts[-1].get("App ID")) or "unknown"
        else:
            out[lp] = app_id_from_path(lp)
    return out


def jobs(evs_by_log):
    ids = app_ids(evs_by_log)
    rows = {}
    for lp, evs in evs_by_log.items():
        state = {}
        for seq, t, o, _ in evs:
            jid = _i(o.get("Job ID"))
            if jid is None:
                continue
            if t == "JobStart":
                stage_ids = o.get("Stage IDs")
                state[jid] = {"sub": _i(o.get("Submission Time")), "n": len(stage_ids) if isinstance(stage_ids, list) else 0, "end": None}
            elif t == "JobEnd" and jid in state:
                jr = o.get("Job Result")
                res = None
                if isinstance(jr, dict):
                    res = _s(jr.get("Result"))
                    if res is None:
                        res = _s(jr.get("result"))
                elif isinstance(jr, str):
                    res = jr
                state[jid]["end"] = (_i(o.get("Completion Time")), res)
        for jid, st in state.items():
            end = st["end"]
            if end is None:
                status, comp = "RUNNING", None
            else:
                comp = end[0]
                r = end[1]
                status = "SUCCEEDED" if r is None or "succeed" in r.lower() or "success" in r.lower() else "FAILED"
            rows[(lp, jid)] = (ids[lp], st["sub"], comp, dur(comp, st["sub"]), status, st["n"])
    return rows


def executors(evs_by_log):
    ids = app_ids(evs_by_log)
    rows = {}
    for lp, evs in evs_by_log.items():
        adds, bm = {}, {}
        for seq, t, o, _ in evs:
            if t == "ExecutorAdded":
                eid = _s(o.get("Executor ID"))
                if eid is None:
                    continue
                info = o.get("Executor Info") if isinstance(o.get("Executor Info"), dict) else {}
                adds[eid] = {"add": _i(o.get("Timestamp")), "host": _s(info.get("Host")), "cores": _i(info.get("Total Cores")),
                             "mem": _i(info.get("Maximum Memory")), "rm": None}
            elif t == "ExecutorRemoved":
                eid = _s(o.get("Executor ID"))
                if eid in adds:
                    adds[eid]["rm"] = _i(o.get("Timestamp"))
            elif t == "BlockManagerAdded":
                eid = _s(_g(o, "Block Manager ID", "Executor ID"))
                if eid is not None:
                    bm[eid] = _i(o.get("Maximum Memory"))
        for eid, a in adds.items():
            mem = a["mem"] if a["mem"] is not None else bm.get(eid)
            rows[(lp, eid)] = (ids[lp], a["host"] or "unknown", a["add"], a["rm"], a["cores"] or 0,
                               (mem // 1048576) if mem is not None else 0)
    return rows


def applications(evs_by_log):
    job_rows = jobs(evs_by_log)
    ex_rows = executors(evs_by_log)
    out = {}
    for lp, evs in evs_by_log.items():
        if not evs:
            continue
        start = None
        log_version = None
        end, has_end = None, False
        for seq, t, o, _ in evs:
            if t == "ApplicationStart":
                start = o
            elif t == "LogStart":
                log_version = _s(o.get("Spark Version"))
            elif t == "ApplicationEnd":
                end, has_end = _i(o.get("Timestamp")), True
        if start is None:
            aid, name, user, st, ver = app_id_from_path(lp), "unknown", "unknown", 0, None
        else:
            aid = _s(start.get("App ID")) or "unknown"
            name = _s(start.get("App Name")) or "unknown"
            user = _s(start.get("User")) or "unknown"
            st = _i(start.get("Timestamp"))
            st = 0 if st is None else st
            ver = _s(start.get("Spark Version"))
        ver = ver or log_version or "unknown"
        failed = any(v[4] == "FAILED" for (l, _), v in job_rows.items() if l == lp)
        status = "FAILED" if failed else ("FINISHED" if has_end else "RUNNING")
        exs = [v for (l, _), v in ex_rows.items() if l == lp]
        out[lp] = (aid, name, st, end, dur(end, st), status, user, ver, len(exs), sum(v[4] for v in exs), sum(v[5] for v in exs))
    return out


def disc(v, p):
    n = len(v)
    return v[min(math.floor(n * p), n - 1)]


def half_up(a, b):
    if not b:
        return 0.0
    return math.floor((200 * a + b) // (2 * b)) / 100


def task_samples(evs_by_log):
    out = []
    for lp, evs in evs_by_log.items():
        for seq, t, o, _ in evs:
            if t != "TaskEnd":
                continue
            ti = o.get("Task Info") if isinstance(o.get("Task Info"), dict) else {}
            tm = o.get("Task Metrics") if isinstance(o.get("Task Metrics"), dict) else {}
            launch = _i(ti.get("Launch Time")) or 0
            finish = _i(ti.get("Finish Time")) or 0
            att = _i(o.get("Stage Attempt ID"))
            out.append({
                "log_path": lp, "seq": seq, "stage_id": _i(o.get("Stage ID")), "stage_attempt": 0 if att is None else att,
                "task_id": _i(ti.get("Task ID")), "duration_ms": max(0, finish - launch),
                "input_bytes": _i(_g(tm, "Input Metrics", "Bytes Read")) or 0,
                "peak_memory": _i(tm.get("Peak Execution Memory")) or 0, "failed": bool(ti.get("Failed")) if isinstance(ti.get("Failed"), bool) else False,
            })
    return out


def stats_of(samples):
    d = sorted(s["duration_ms"] for s in samples if s["duration_ms"] > 0)
    b = sorted(s["input_bytes"] for s in samples if s["input_bytes"] > 0)
    p50 = disc(d, 0.5) if d else 0
    mx = d[-1] if d else 0
    b50 = disc(b, 0.5) if b else 0
    bmx = b[-1] if b else 0
    return (p50, disc(d, 0.75) if d else 0, disc(d, 0.95) if d else 0, mx, half_up(mx, p50), half_up(bmx, b50),
            max((s["peak_memory"] for s in samples), default=0))


def stage_task_stats(evs_by_log):
    samples = task_samples(evs_by_log)
    first_done = {}
    for lp, evs in evs_by_log.items():
        for seq, t, o, _ in evs:
            if t == "StageCompleted":
                si = o.get("Stage Info") if isinstance(o.get("Stage Info"), dict) else {}
                sid = _i(si.get("Stage ID"))
                att = _i(si.get("Stage Attempt ID"))
                key = (lp, sid, 0 if att is None else att)
                if sid is not None and key not in first_done:
                    first_done[key] = seq
    groups = defaultdict(list)
    for s in samples:
        key = (s["log_path"], s["stage_id"], s["stage_attempt"])
        c = first_done.get(key)
        if c is None or s["seq"] < c:
            groups[key].append(s)
        else:
            groups.setdefault(key, [])
    return {k: stats_of(v) for k, v in groups.items()}


def lower_percentile(values, p):
    v = sorted(values)
    return v[math.floor((len(v) - 1) * p)]


LEGACY_IO = [
    ("Input Metrics", "Bytes Read"), ("Input Metrics", "Records Read"), ("Output Metrics", "Bytes Written"),
    ("Output Metrics", "Records Written"), ("Shuffle Read Metrics", "Total Bytes Read"),
    ("Shuffle Read Metrics", "Total Records Read"), ("Shuffle Write Metrics", "Shuffle Bytes Written"),
    ("Shuffle Write Metrics", "Shuffle Records Written"),
]
ACC_IO = [["input.bytesRead"], ["input.recordsRead"], ["output.bytesWritten"], ["output.recordsWritten"],
          ["shuffle.read.localBytesRead", "shuffle.read.remoteBytesRead"], ["shuffle.read.recordsRead"],
          ["shuffle.write.bytesWritten"], ["shuffle.write.recordsWritten"]]


def io_of(si):
    tm = si.get("Task Metrics")
    if tm is not None:
        return tuple(_i(_g(tm, *p)) or 0 for p in LEGACY_IO)
    acc = si.get("Accumulables") if isinstance(si.get("Accumulables"), list) else []
    out = []
    for names in ACC_IO:
        total = 0
        for n in names:
            hit = [a for a in acc if isinstance(a, dict) and a.get("Name") == "internal.metrics." + n]
            total += (_i(hit[0].get("Value")) or 0) if hit else 0
        out.append(total)
    return tuple(out)


def stages(evs_by_log):
    ids = app_ids(evs_by_log)
    samples = task_samples(evs_by_log)
    out = {}
    for lp, evs in evs_by_log.items():
        owners, submits, last_done, first_done = {}, defaultdict(list), {}, {}
        for seq, t, o, _ in evs:
            if t == "JobStart":
                jid = _i(o.get("Job ID"))
                sids = o.get("Stage IDs") if isinstance(o.get("Stage IDs"), list) else []
                if jid is not None:
                    for s in sids:
                        if _i(s) is not None:
                            owners[_i(s)] = jid
            elif t in ("StageSubmitted", "StageCompleted"):
                si = o.get("Stage Info") if isinstance(o.get("Stage Info"), dict) else {}
                sid = _i(si.get("Stage ID"))
                if sid is None:
                    continue
                att = _i(si.get("Stage Attempt ID"))
                att = 0 if att is None else att
                if t == "StageSubmitted":
                    submits[(sid, att)].append((seq, si))
                else:
                    last_done[sid] = (seq, att, si)
                    first_done.setdefault((sid, att), seq)
        for sid, (cseq, att, si) in last_done.items():
            subs = [s for s in submits[(sid, att)] if s[0] < cseq]
            info = subs[-1][1] if subs else si
            name = _s(info.get("Stage Name")) or f"Stage {sid}"
            sub = _i(info.get("Submission Time"))
            ntasks = _i(info.get("Number of Tasks")) or 0
            comp = _i(si.get("Completion Time"))
            status = "FAILED" if (_s(si.get("Failure Reason")) or "") != "" else "SUCCEEDED"
            mine = [s for s in samples if s["log_path"] == lp and s["stage_id"] == sid and s["stage_attempt"] == att]
            nfailed = _i(si.get("Number of Failed Tasks"))
            if nfailed is None:
                nfailed = sum(1 for s in mine if s["failed"])
            counted = [s for s in mine if s["seq"] < first_done[(sid, att)]]
            st = stats_of(counted)
            out[(lp, sid)] = (ids[lp], owners.get(sid, -1), att, name, sub, comp, dur(comp, sub), status, *io_of(si), ntasks, nfailed, *st)
    return out


EXEC_KEYS = ("executionId", "Execution ID", "execution_id")
TEXT_KEYS = ("sqlText", "SQL Text", "sql")
PLAN_KEYS = ("physicalPlanDescription", "Physical Plan Description", "physicalPlan")
TIME_KEYS = ("timestamp", "time", "Timestamp")
ERR_KEYS = ("error", "Error", "exception", "Exception", "errorMessage")
JOBS_KEYS = ("jobIds", "Job IDs", "job_ids")
MARKERS = (" AT ", ".JAVA:", ".SCALA:", ".PY:", "$$ANONFUN", "NATIVEMETHODACCESSORIMPL", "LAMBDA$")
WORDS = ("SELECT", "INSERT", "UPDATE", "DELETE", "CREATE", "DROP", "ALTER", "TRUNCATE", "MERGE", "WITH", "SHOW", "DESCRIBE",
         "EXPLAIN", "USE", "SET", "ANALYZE", "GRANT", "REVOKE", "LOAD", "UNLOAD", "MSCK", "REFRESH", "CACHE", "UNCACHE", "ADD",
         "LIST", "RESET")


def _first_str(o, keys):
    for k in keys:
        v = _s(o.get(k))
        if v:
            return v
    return None


def _blank(s):
    return s is None or re.fullmatch(r"\s*", s) is not None


def sql_like(desc):
    if desc is None:
        return False
    d = re.sub(r"^\s+|\s+$", "", desc).upper()
    return not any(m in d for m in MARKERS) and any(d.startswith(w) for w in WORDS)


def _error(o):
    for k in ERR_KEYS:
        v = o.get(k)
        if v is None:
            continue
        if isinstance(v, dict):
            msg = _s(v.get("message")) or _s(v.get("Message")) or json.dumps(v, separators=(",", ":"))
        elif isinstance(v, str):
            msg = v
        else:
            msg = json.dumps(v, separators=(",", ":"))
        if msg:
            return msg
    return None


def _end_jobs(o):
    for k in JOBS_KEYS:
        v = o.get(k)
        if isinstance(v, list) and v:
            return [x for x in (_i(y) for y in v) if x is not None]
        if _i(v) is not None and not isinstance(v, list):
            return [_i(v)]
    return []


def sql_executions(evs_by_log):
    ids = app_ids(evs_by_log)
    out = {}
    for lp, evs in evs_by_log.items():
        starts, ends, job_starts = {}, defaultdict(list), []
        for seq, t, o, _ in evs:
            if t == "JobStart":
                props = o.get("Properties") if isinstance(o.get("Properties"), dict) else {}
                eid = _i(_s(props.get("spark.sql.execution.id")))
                if eid is not None and _i(o.get("Job ID")) is not None:
                    job_starts.append((seq, eid, _i(o.get("Job ID"))))
                continue
            if t not in ("SQLExecutionStart", "SQLExecutionEnd"):
                continue
            raw_id = _first_str(o, EXEC_KEYS)
            eid = _i(raw_id) if raw_id is not None and re.fullmatch(r"\s*-?[0-9]+\s*", raw_id) else None
            if eid is None:
                continue
            text = _first_str(o, TEXT_KEYS)
            desc = _s(o.get("description"))
            if t == "SQLExecutionStart":
                if not _blank(text):
                    stmt = text
                elif sql_like(desc):
                    stmt = desc
                else:
                    continue
                starts[eid] = (seq, stmt, desc, _first_str(o, PLAN_KEYS), next((_i(o.get(k)) for k in TIME_KEYS if _i(o.get(k)) is not None), None))
            else:
                ends[eid].append((seq, o, text, desc))
        for eid in set(starts) | set(ends):
            st = starts.get(eid)
            if st is not None:
                after = [e for e in ends[eid] if e[0] > st[0]]
                end = after[-1] if after else None
                sql_text, desc, plan, start = st[1], st[2], st[3], st[4] or 0
                linked = {j for s, e, j in job_starts if e == eid and s > st[0]}
            else:
                with_text = [e for e in ends[eid] if not _blank(e[2])]
                if not with_text:
                    continue
                end = ends[eid][-1]
                sql_text, desc, plan, start = with_text[-1][2], end[3], _first_str(end[1], PLAN_KEYS), 0
                linked = set()
            if end is not None:
                eo = end[1]
                end_time = next((_i(eo.get(k)) for k in TIME_KEYS if _i(eo.get(k)) is not None), None)
                err = _error(eo)
                linked |= set(_end_jobs(eo))
                status = "FAILED" if err is not None else "SUCCEEDED"
            else:
                end_time, err, status = None, None, "RUNNING"
            duration = dur(end_time, start) if start > 0 else 0
            out[(lp, eid)] = (ids[lp], sql_text, desc or None, plan or None, start, end_time, duration,
                              "[" + ",".join(str(j) for j in sorted(linked)) + "]", status, err[:1000] if err else None)
    return out


def config_entries(evs_by_log):
    out = []
    for lp, evs in evs_by_log.items():
        for seq, t, o, line in evs:
            if t != "EnvironmentUpdate":
                continue
            raw = json.loads(line, object_pairs_hook=list)
            top = dict(raw)
            for kind, key in (("spark", "Spark Properties"), ("system", "System Properties")):
                props = top.get(key)
                if props is None and isinstance(top.get("Environment Update"), list):
                    props = dict(top["Environment Update"]).get(key)
                if props is None:
                    continue
                if props and isinstance(props[0], tuple):
                    pairs = [(k, v) for k, v in props]
                elif isinstance(props, list) and all(isinstance(p, list) for p in props):
                    pairs = [(p[0] if len(p) > 0 else None, p[1] if len(p) > 1 else None) for p in props]
                else:
                    pairs = []
                for pos, (k, v) in enumerate(pairs):
                    if k is None:
                        continue
                    cat = "spark" if kind == "spark" else ("java" if str(k).startswith("java.") else "system")
                    out.append((lp, seq, cat, pos, k, v if v is None or isinstance(v, str) else json.dumps(v)))
    return out


def configs(evs_by_log, n=200, max_len=1024):
    ids = app_ids(evs_by_log)
    rank = {"spark": 0, "system": 1, "java": 2}
    kept = [e for e in config_entries(evs_by_log) if e[2] == "spark" and e[4].startswith("spark.")]
    by_log = defaultdict(list)
    for e in kept:
        by_log[e[0]].append(e)
    out = {}
    for lp, es in by_log.items():
        es.sort(key=lambda e: (e[1], rank[e[2]], e[3]))
        for e in es[:n]:
            k, v = e[4], e[5]
            v = "None" if v is None else v
            if any(w in k.lower() for w in ("password", "secret", "token", "credential", "key")):
                v = "***redacted***"
            elif len(v) > max_len:
                v = v[:max_len] + "...(truncated)"
            out[(lp, k)] = (ids[lp], v, e[2])
    return out


def tasks(evs_by_log):
    ids = app_ids(evs_by_log)
    out = {}
    for lp, evs in evs_by_log.items():
        for seq, t, o, _ in evs:
            if t != "TaskEnd":
                continue
            ti = o.get("Task Info") if isinstance(o.get("Task Info"), dict) else {}
            tm = o.get("Task Metrics") if isinstance(o.get("Task Metrics"), dict) else {}
            launch, finish = _i(ti.get("Launch Time")), _i(ti.get("Finish Time"))
            status = "FAILED" if ti.get("Failed") is True else ("KILLED" if ti.get("Killed") is True else "SUCCESS")
            att = _i(o.get("Stage Attempt ID"))
            out[(lp, seq)] = (
                ids[lp], _i(o.get("Stage ID")), 0 if att is None else att, _i(ti.get("Task ID")), _s(ti.get("Executor ID")),
                _s(ti.get("Host")), launch, finish, dur(finish, launch), status,
                _i(_g(tm, "Input Metrics", "Bytes Read")) or 0, _i(_g(tm, "Output Metrics", "Bytes Written")) or 0,
                (_i(_g(tm, "Shuffle Read Metrics", "Local Bytes Read")) or 0) + (_i(_g(tm, "Shuffle Read Metrics", "Remote Bytes Read")) or 0),
                _i(_g(tm, "Shuffle Write Metrics", "Shuffle Bytes Written")) or 0, _i(tm.get("JVM GC Time")) or 0,
            )
    return out


def owners(evs_by_log):
    out = {}
    for lp, evs in evs_by_log.items():
        for seq, t, o, _ in evs:
            if t == "JobStart" and _i(o.get("Job ID")) is not None and isinstance(o.get("Stage IDs"), list):
                for s in o["Stage IDs"]:
                    if _i(s) is not None:
                        out[(lp, _i(s))] = _i(o.get("Job ID"))
    return out


def stage_io(evs_by_log):
    out = {}
    for lp, evs in evs_by_log.items():
        for seq, t, o, _ in evs:
            if t == "StageCompleted":
                si = o.get("Stage Info") if isinstance(o.get("Stage Info"), dict) else {}
                sid = _i(si.get("Stage ID"))
                if sid is not None:
                    att = _i(si.get("Stage Attempt ID"))
                    out[(lp, sid, 0 if att is None else att)] = io_of(si)
    return out


def statements(evs_by_log):
    out = {}
    for lp, evs in evs_by_log.items():
        for seq, t, o, _ in evs:
            if t != "SQLExecutionStart":
                continue
            raw_id = _first_str(o, EXEC_KEYS)
            eid = _i(raw_id) if raw_id is not None and re.fullmatch(r"\s*-?[0-9]+\s*", raw_id) else None
            if eid is None:
                continue
            text, desc = _first_str(o, TEXT_KEYS), _s(o.get("description"))
            if not _blank(text):
                out[(lp, seq)] = (eid, text, "sqlText")
            elif sql_like(desc):
                out[(lp, seq)] = (eid, desc, "description")
    return out
