"""Configuration policy: filter, masking and the per-log cap, on made-up environment updates."""

from __future__ import annotations

import json

from tideline.operators.configs import ConfigPolicy, cap_configs_per_app, config_entries, filter_configs, mask_config_values
from tideline.operators.events import decode_events
from tideline.sources.lines import read_log_lines


def _events(spark, updates):
    lines = [json.dumps({"Event": "SparkListenerEnvironmentUpdate", **u}) for u in updates]
    df = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], "file_path string, line_no bigint, line string")
    return decode_events(read_log_lines(df))


def test_entries_from_objects_pairs_and_nested(spark):
    ev = _events(spark, [
        {"Spark Properties": {"spark.b": "2", "spark.a": "1"}, "System Properties": {"java.home": "/j", "user.dir": "/u"}},
        {"Environment Update": {"Spark Properties": [["spark.c", "3"], ["spark.d", None]]}},
    ])
    got = sorted((r.seq, r.config_category, r.pos, r.config_key, r.config_value) for r in config_entries(ev).collect())
    assert got == [
        (1, "java", 0, "java.home", "/j"), (1, "spark", 0, "spark.b", "2"), (1, "spark", 1, "spark.a", "1"),
        (1, "system", 1, "user.dir", "/u"), (2, "spark", 0, "spark.c", "3"), (2, "spark", 1, "spark.d", None),
    ]


def test_filter_rules(spark):
    ev = _events(spark, [{"Spark Properties": {"spark.x": "1", "spark.deny.me": "2", "other.key": "3", "spark.exact": "4"},
                          "System Properties": {"java.version": "17", "os.name": "linux"}}])
    entries = config_entries(ev)

    def keys(policy):
        return sorted(r.config_key for r in filter_configs(entries, policy).collect())

    assert keys(ConfigPolicy()) == ["spark.deny.me", "spark.exact", "spark.x"]
    assert keys(ConfigPolicy(deny_prefixes=("spark.deny",), deny_keys=("spark.x",))) == ["spark.exact"]
    everything = ConfigPolicy(allow_prefixes=(), include_system=True, include_java=True)
    assert keys(everything) == ["java.version", "os.name", "other.key", "spark.deny.me", "spark.exact", "spark.x"]
    assert keys(ConfigPolicy(allow_prefixes=(), allow_keys=("spark.exact", "java.version"), include_java=True)) == [
        "java.version", "spark.exact"]


def test_masking(spark):
    limit = "v" * 10
    # The password and token values are made up for this test.
    ev = _events(spark, [{"Spark Properties": {"spark.db.password": "hunter2", "spark.long": limit + "x", "spark.edge": limit,
                                                "spark.nothing": None, "spark.API_Token": "t"}}])
    entries = filter_configs(config_entries(ev))
    masked = {r.config_key: r.config_value for r in mask_config_values(entries, ConfigPolicy(max_len=10)).collect()}
    assert masked == {"spark.db.password": "***redacted***", "spark.long": limit + "...(truncated)", "spark.edge": limit,
                      "spark.nothing": "None", "spark.API_Token": "***redacted***"}
    twice = mask_config_values(mask_config_values(entries, ConfigPolicy(max_len=10)), ConfigPolicy(max_len=10))
    assert {r.config_key: r.config_value for r in twice.collect()} == masked
    audit = {r.config_key: r.config_value for r in mask_config_values(entries, ConfigPolicy(audit_mode=True)).collect()}
    assert audit["spark.db.password"] == "***redacted***" and audit["spark.edge"] == ""


def test_cap_counts_across_events(spark):
    ev = _events(spark, [{"Spark Properties": {"spark.a": "1", "spark.b": "2"}}, {"Spark Properties": {"spark.a": "3", "spark.c": "4"}}])
    capped = cap_configs_per_app(filter_configs(config_entries(ev)), n=3).collect()
    assert sorted((r.slot, r.config_key, r.config_value) for r in capped) == [(1, "spark.a", "1"), (2, "spark.b", "2"), (3, "spark.a", "3")]
