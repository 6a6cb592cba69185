"""SQL executions fact table, statement detection and SQL-to-job links."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.fields import first_nonempty_string, get, is_blank, kind, nonempty, raw
from tideline.functions.numbers import clamp_duration
from tideline.operators.applications import attach_app_id
from tideline.operators.events import of_type

SQL_COLUMNS = [
    "log_path", "app_id", "execution_id", "sql_text", "description", "physical_plan_description",
    "start_time", "end_time", "duration_ms", "job_ids", "status", "error_message",
]

# Aliases, in order of preference.
EXECUTION_ID_KEYS = ("executionId", "Execution ID", "execution_id")
SQL_TEXT_KEYS = ("sqlText", "SQL Text", "sql")
PLAN_KEYS = ("physicalPlanDescription", "Physical Plan Description", "physicalPlan")
TIME_KEYS = ("timestamp", "time", "Timestamp")
ERROR_KEYS = ("error", "Error", "exception", "Exception", "errorMessage")
JOB_ID_KEYS = ("jobIds", "Job IDs", "job_ids")

# A description is a statement when, stripped and upper-cased, it contains none of
# these call-site markers and starts with one of the statement words below.
CALL_SITE_MARKERS = (" AT ", ".JAVA:", ".SCALA:", ".PY:", "$$ANONFUN", "NATIVEMETHODACCESSORIMPL", "LAMBDA$")
STATEMENT_WORDS = (
    "SELECT", "INSERT", "UPDATE", "DELETE", "CREATE", "DROP", "ALTER", "TRUNCATE", "MERGE", "WITH", "SHOW",
    "DESCRIBE", "EXPLAIN", "USE", "SET", "ANALYZE", "GRANT", "REVOKE", "LOAD", "UNLOAD", "MSCK", "REFRESH",
    "CACHE", "UNCACHE", "ADD", "LIST", "RESET",
)
ERROR_TEXT_LIMIT = 1000


def execution_id() -> Column:
    """First non-empty execution id alias as an integer; NULL when it is not an integer."""
    return first_nonempty_string(*EXECUTION_ID_KEYS).try_cast("int")


def event_time() -> Column:
    return F.coalesce(*[get("bigint", k) for k in TIME_KEYS])


_MARKER_REGEX = "|".join(re.escape(m) for m in CALL_SITE_MARKERS)
_WORD_REGEX = "^(?:" + "|".join(STATEMENT_WORDS) + ")"


def looks_like_sql(text: Column) -> Column:
    """The statement test for descriptions: no call-site marker, starts with a statement word.

    Both tests are single regular expressions built from the lists above.
    """
    norm = F.upper(F.regexp_replace(text, r"^\s+|\s+$", ""))
    return F.coalesce(~norm.rlike(_MARKER_REGEX) & norm.rlike(_WORD_REGEX), F.lit(False))


def error_text() -> Column:
    """First non-empty error alias; an object gives its message, else its JSON text with keys in the order of the line."""
    parts = []
    for k in ERROR_KEYS:
        x = raw(k)
        obj_msg = F.coalesce(nonempty(get("string", k, "message")), nonempty(get("string", k, "Message")), F.get_json_object("payload", f"$.{k}"), F.to_json(x))
        parts.append(nonempty(F.when(kind(x) == "OBJECT", obj_msg).otherwise(x.cast("string"))))
    return F.coalesce(*parts)


def sql_statement_events(events: DataFrame) -> DataFrame:
    """SQLExecutionStart events that are real statements: non-blank SQL text, or a SQL-like description."""
    starts = of_type(events, "SQLExecutionStart").select(
        "log_path",
        "seq",
        execution_id().alias("execution_id"),
        first_nonempty_string(*SQL_TEXT_KEYS).alias("_text"),
        get("string", "description").alias("_desc"),
    ).filter(F.col("execution_id").isNotNull())
    has_text = ~is_blank(F.col("_text"))
    kept = starts.filter(has_text | looks_like_sql(F.col("_desc")))
    return kept.select(
        "log_path",
        "seq",
        "execution_id",
        F.when(has_text, F.col("_text")).otherwise(F.col("_desc")).alias("statement"),
        F.when(has_text, "sqlText").otherwise("description").alias("source"),
    )


def _job_ids_on_event() -> Column:
    """Job ids named on an event: the first non-empty alias, a list or a single number."""
    options = []
    for k in JOB_ID_KEYS:
        lst = get("array<int>", k)
        one = get("int", k)
        options.append(F.when(F.size(lst) > 0, lst).when(one.isNotNull(), F.array(one)))
    return F.coalesce(*options, F.array().cast("array<int>"))


def _execution_state(events: DataFrame) -> DataFrame:
    """One aggregation per (log, execution id) over kept starts, ends and the job starts naming it.

    The end that matches the last kept start is the last end overall when it
    comes later in the log.  Job starts are collected per execution (a few
    per execution) and filtered by position after the aggregation.
    """
    t = F.col("event_type")
    is_start, is_end, is_job = t == "SQLExecutionStart", t == "SQLExecutionEnd", t == "JobStart"
    text = first_nonempty_string(*SQL_TEXT_KEYS)
    desc = get("string", "description")
    kept_start = is_start & (~is_blank(text) | looks_like_sql(desc))
    rows = of_type(events, "SQLExecutionStart", "SQLExecutionEnd", "JobStart").select(
        "log_path",
        "seq",
        "event_type",
        F.when(is_job, get("string", "Properties", "spark.sql.execution.id").try_cast("int"))
        .otherwise(execution_id())
        .alias("execution_id"),
        kept_start.alias("_kept"),
        F.when(
            kept_start,
            F.struct(
                F.when(~is_blank(text), text).otherwise(desc).alias("statement"),
                desc.alias("description"),
                first_nonempty_string(*PLAN_KEYS).alias("plan"),
                event_time().alias("start_time"),
            ),
        ).alias("_s"),
        F.when(
            is_end,
            F.struct(
                event_time().alias("end_time"),
                error_text().alias("error"),
                _job_ids_on_event().alias("end_jobs"),
                desc.alias("description"),
                first_nonempty_string(*PLAN_KEYS).alias("plan"),
            ),
        ).alias("_e"),
        F.when(is_end & ~is_blank(text), text).alias("_end_text"),
        F.when(is_job, F.struct(F.col("seq").alias("seq"), get("int", "Job ID").alias("job_id"))).alias("_job"),
    )
    start_seq = F.when(F.col("_kept"), F.col("seq"))
    end_seq = F.when(F.col("event_type") == "SQLExecutionEnd", F.col("seq"))
    agg = (
        rows.filter(F.col("execution_id").isNotNull() & (F.col("_kept") | (F.col("event_type") != "SQLExecutionStart")))
        .groupBy("log_path", "execution_id")
        .agg(
            F.max(start_seq).alias("start_seq"),
            F.max_by("_s", start_seq).alias("s"),
            F.max(end_seq).alias("_eseq"),
            F.max_by("_e", end_seq).alias("_last_end"),
            F.max_by("_end_text", F.when(F.col("_end_text").isNotNull(), F.col("seq"))).alias("_end_text"),
            F.collect_list("_job").alias("_jobs"),
        )
    )
    started = F.col("start_seq").isNotNull()
    agg = agg.filter(started | F.col("_end_text").isNotNull())
    e = F.when(started, F.when(F.col("_eseq") > F.col("start_seq"), F.col("_last_end"))).otherwise(F.col("_last_end"))
    by_property = F.when(
        started,
        F.transform(F.filter("_jobs", lambda j: (j["seq"] > F.col("start_seq")) & j["job_id"].isNotNull()), lambda j: j["job_id"]),
    ).otherwise(F.array().cast("array<int>"))
    ids = F.array_sort(F.array_distinct(F.concat(by_property, F.coalesce(e["end_jobs"], F.array().cast("array<int>")))))
    return agg.select(
        "log_path",
        "execution_id",
        "start_seq",
        F.when(started, F.col("s.statement")).otherwise(F.col("_end_text")).alias("sql_text"),
        F.when(started, F.col("s.description")).otherwise(e["description"]).alias("description"),
        F.when(started, F.col("s.plan")).otherwise(e["plan"]).alias("plan"),
        F.when(started, F.col("s.start_time")).alias("start_time"),
        e.alias("e"),
        F.to_json(ids).alias("job_ids"),
    )


def link_sql_jobs(events: DataFrame) -> DataFrame:
    """Distinct job ids per execution: jobs started under its id after its start, plus ids on its end."""
    return _execution_state(events).select("log_path", "execution_id", "job_ids")


def build_sql_executions(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Statement, plan, times, status, error and linked jobs per SQL execution."""
    ex = _execution_state(events)
    start = F.coalesce(F.col("start_time"), F.lit(0).cast("bigint"))
    end = F.col("e.end_time")
    duration = F.when(start > 0, clamp_duration(end, start)).otherwise(F.lit(0).cast("bigint"))
    status = F.when(F.col("e").isNull(), "RUNNING").when(F.col("e.error").isNotNull(), "FAILED").otherwise("SUCCEEDED")
    return attach_app_id(ex, ids).select(
        "log_path",
        "app_id",
        "execution_id",
        "sql_text",
        nonempty(F.col("description")).alias("description"),
        nonempty(F.col("plan")).alias("physical_plan_description"),
        start.alias("start_time"),
        end.alias("end_time"),
        duration.alias("duration_ms"),
        "job_ids",
        status.alias("status"),
        F.substring(F.col("e.error"), 1, ERROR_TEXT_LIMIT).alias("error_message"),
    )
