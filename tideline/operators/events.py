"""Typing log lines as listener events.

Each line is parsed once into a VARIANT (``try_parse_json``): cut JSON,
blank lines and invalid text give NULL, and arrays have no ``Event`` field.
A line is read as the only element of an array, so text behind the object or a
second object makes it invalid.  Of a repeated key the last value counts.
A line longer than ``MAX_LINE_CHARS`` may be beyond what the parser holds in one
value; if it is, and its event type is used, the ingest fails the log with that reason
instead of dropping the line.
The event type is the text after the last '.' of ``Event`` without the
``SparkListener`` prefix, and only the types the fact tables use are kept.

When a caller needs only some types, lines that cannot contain those type
names are dropped before parsing (a substring test that runs in generated
code), so the large task-end lines are not parsed for the application, job,
executor, SQL and configuration tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Event types the fact tables are built from (names without "SparkListener").
HANDLED_EVENTS = (
    "ApplicationStart",
    "ApplicationEnd",
    "JobStart",
    "JobEnd",
    "StageSubmitted",
    "StageCompleted",
    "TaskEnd",
    "ExecutorAdded",
    "ExecutorRemoved",
    "EnvironmentUpdate",
    "SQLExecutionStart",
    "SQLExecutionEnd",
    "LogStart",
    "BlockManagerAdded",
)

MAX_LINE_CHARS = 16_000_000
JSON_SPACE = " \t\n\r"
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

EVENT_COLUMNS = ["log_path", "seq", "event_type", "payload"]


def _in_array(line):
    return F.when(F.rtrim(line, F.lit(JSON_SPACE)).endswith("}"), F.concat(F.lit("["), line, F.lit("]")))


def is_lost(line):
    """True for a line over ``MAX_LINE_CHARS`` that names a handled event type and does not parse."""
    named = line.rlike(rf'"Event"\s*:\s*"(?:[^"]*\.)?(?:SparkListener)?(?:{"|".join(HANDLED_EVENTS)})"')
    return F.coalesce(F.when((F.octet_length(line) > MAX_LINE_CHARS) & named, F.try_parse_json(_in_array(line)).isNull()), F.lit(False))


def decode_events(log_lines: DataFrame, event_types: Iterable[str] | None = None) -> DataFrame:
    """``(log_path, seq, event_type, payload, v)`` for every line that is a handled event.

    ``log_lines`` is the output of :func:`tideline.sources.lines.read_log_lines`.
    ``v`` is the parsed line; ``payload`` the line unchanged.
    """
    wanted = tuple(event_types) if event_types is not None else HANDLED_EVENTS
    unknown = set(wanted) - set(HANDLED_EVENTS)
    if unknown:
        raise ValueError(f"unhandled event types: {sorted(unknown)}")
    src = log_lines.select("log_path", F.col("log_seq").alias("seq"), F.col("line").alias("payload"))
    if event_types is not None:
        src = src.filter(type_hint(F.col("payload"), wanted))
    # The parsed value is produced by a generator: filters on it cannot move below the
    # generator, so each line is parsed once, after the lines are spread over tasks.
    log_lines.sparkSession.conf.set(REPEATED_KEYS, "true")
    parsed = src.select("log_path", "seq", "payload", F.explode(F.array(F.try_parse_json(_in_array(F.col("payload"))))).alias("_line")).select(
        "log_path", "seq", "payload", F.when(F.expr("try_variant_get(_line, '$[1]', 'variant') IS NULL"), F.expr("try_variant_get(_line, '$[0]', 'variant')")).alias("v")
    )
    event = F.try_variant_get("v", "$.Event", "string")
    etype = F.regexp_replace(F.substring_index(event, ".", -1), "^SparkListener", "")
    return (
        parsed.withColumn("event_type", F.when(F.schema_of_variant(F.try_variant_get("v", "$.Event", "variant")) == "STRING", etype))
        .filter(F.col("event_type").isin(*wanted))
        .select("log_path", "seq", "event_type", "payload", "v")
    )


def type_hint(payload, types) :
    """True when the raw line may be one of ``types``: it contains one of their names.

    The test reads only the raw text, so Catalyst evaluates it below the JSON
    parse and lines of other types are never parsed.  A NULL payload (events
    stored without their text) passes.
    """
    hint = F.lit(False)
    for name in types:
        hint = hint | payload.contains(name)
    return payload.isNull() | hint


def of_type(events: DataFrame, *types: str) -> DataFrame:
    """Events of the given types; lines of other types are skipped before parsing."""
    return events.filter(type_hint(F.col("payload"), types)).filter(F.col("event_type").isin(*types))

