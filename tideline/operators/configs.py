"""Configuration entries: unnesting, policy filter, masking, per-log cap, last value per key.

Properties are read in document order from the raw JSON (an object as a map,
or a list of ``[key, value]`` pairs), because the cap counts entries in the
order they were logged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.applications import attach_app_id
from tideline.operators.events import of_type

ENTRY_COLUMNS = ["log_path", "seq", "config_category", "pos", "config_key", "config_value"]
CONFIG_COLUMNS = ["log_path", "app_id", "config_key", "config_value", "config_category"]
CATEGORY_ORDER = {"spark": 0, "system": 1, "java": 2}
REDACTED = "***redacted***"
TRUNCATED = "...(truncated)"

_PROPS_SCHEMA = (
    "struct<`Spark Properties`: string, `System Properties`: string, "
    "`Environment Update`: struct<`Spark Properties`: string, `System Properties`: string>>"
)


@dataclass(frozen=True)
class ConfigPolicy:
    """Which properties are kept and how values are masked.

    Deny rules win over allow rules; with both allow lists empty every key is
    allowed.  Rules are case-sensitive and apply to every category.
    """

    include_system: bool = False
    include_java: bool = False
    allow_keys: tuple[str, ...] = ()
    allow_prefixes: tuple[str, ...] = ("spark.",)
    deny_keys: tuple[str, ...] = ()
    deny_prefixes: tuple[str, ...] = ()
    sensitive_words: tuple[str, ...] = ("password", "secret", "token", "credential", "key")
    redact: bool = True
    audit_mode: bool = False
    max_len: int = 1024
    max_entries: int = 200

    @staticmethod
    def listify(value) -> tuple[str, ...]:
        """Settings accept NULL (empty), a single string or a list."""
        if value is None:
            return ()
        if isinstance(value, str):
            return (value,)
        return tuple(value)


def _entries(props: Column) -> Column:
    """Array of (key, value) structs from a raw JSON object or list of pairs, in document order."""
    as_map = F.map_entries(F.from_json(props, "map<string,string>"))
    as_pairs = F.transform(
        F.from_json(props, "array<array<string>>"),
        lambda p: F.struct(F.get(p, 0).alias("key"), F.get(p, 1).alias("value")),
    )
    trimmed = F.ltrim(props)
    return F.when(trimmed.startswith("{"), as_map).when(trimmed.startswith("["), as_pairs)


def config_entries(events: DataFrame) -> DataFrame:
    """Every property of every EnvironmentUpdate, with its category and position in its list."""
    env = of_type(events, "EnvironmentUpdate").select(
        "log_path", "seq", F.from_json(F.col("payload"), _PROPS_SCHEMA).alias("p")
    )
    spark_props = F.coalesce(F.col("p.`Spark Properties`"), F.col("p.`Environment Update`.`Spark Properties`"))
    system_props = F.coalesce(F.col("p.`System Properties`"), F.col("p.`Environment Update`.`System Properties`"))
    lists = env.select(
        "log_path",
        "seq",
        F.explode(
            F.array(
                F.struct(F.lit("spark").alias("list"), _entries(spark_props).alias("items")),
                F.struct(F.lit("system").alias("list"), _entries(system_props).alias("items")),
            )
        ).alias("l"),
    )
    items = lists.select("log_path", "seq", F.col("l.list").alias("list"), F.posexplode(F.col("l.items")).alias("pos", "kv"))
    key = F.col("kv.key")
    category = (
        F.when(F.col("list") == "spark", "spark").when(key.startswith("java."), "java").otherwise("system")
    )
    return items.filter(key.isNotNull()).select(
        "log_path",
        "seq",
        category.alias("config_category"),
        F.col("pos").cast("int").alias("pos"),
        key.alias("config_key"),
        F.col("kv.value").alias("config_value"),
    )


def _any_prefix(key: Column, prefixes) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | key.startswith(p)
    return cond


def filter_configs(entries: DataFrame, policy: ConfigPolicy = ConfigPolicy()) -> DataFrame:
    """Keep the entries the policy accepts: category switches, then deny, then allow."""
    key = F.col("config_key")
    cat = F.col("config_category")
    keep = F.lit(True)
    if not policy.include_system:
        keep = keep & (cat != "system")
    if not policy.include_java:
        keep = keep & (cat != "java")
    deny_keys = ConfigPolicy.listify(policy.deny_keys)
    deny_prefixes = ConfigPolicy.listify(policy.deny_prefixes)
    allow_keys = ConfigPolicy.listify(policy.allow_keys)
    allow_prefixes = ConfigPolicy.listify(policy.allow_prefixes)
    if deny_keys:
        keep = keep & ~key.isin(*deny_keys)
    if deny_prefixes:
        keep = keep & ~_any_prefix(key, deny_prefixes)
    if allow_keys or allow_prefixes:
        allowed = F.lit(False)
        if allow_keys:
            allowed = allowed | key.isin(*allow_keys)
        if allow_prefixes:
            allowed = allowed | _any_prefix(key, allow_prefixes)
        keep = keep & allowed
    return entries.filter(keep).select(*ENTRY_COLUMNS)


def mask_value(key: Column, value: Column, policy: ConfigPolicy = ConfigPolicy()) -> Column:
    """Masked value: NULL as 'None', sensitive keys redacted, audit mode blank, long values cut."""
    v = F.coalesce(value, F.lit("None"))
    lower = F.lower(key)
    sensitive = F.lit(False)
    for w in ConfigPolicy.listify(policy.sensitive_words):
        sensitive = sensitive | lower.contains(w.lower())
    cut = F.when(F.length(v) > policy.max_len, F.concat(F.substring(v, 1, policy.max_len), F.lit(TRUNCATED))).otherwise(v)
    out = F.lit("") if policy.audit_mode else cut
    if policy.redact:
        out = F.when(sensitive, F.lit(REDACTED)).otherwise(out)
    return out


def mask_config_values(entries: DataFrame, policy: ConfigPolicy = ConfigPolicy()) -> DataFrame:
    return entries.withColumn("config_value", mask_value(F.col("config_key"), F.col("config_value"), policy)).select(
        *ENTRY_COLUMNS
    )


def _category_rank() -> Column:
    return F.when(F.col("config_category") == "spark", 0).when(F.col("config_category") == "system", 1).otherwise(2)


def cap_configs_per_app(entries: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` entries of each log in event order (seq, then spark/system/java, then position).

    An entry's slot is the number of entries of earlier (event, category)
    groups of its log plus its rank within its own group.  Ranks are windows
    over one event's category list, and the offsets a running sum over the
    per-group counts, so no window ever holds all entries of a log.
    """
    group = ["log_path", "seq", "config_category"]
    ranked = entries.withColumn("_r", F.row_number().over(Window.partitionBy(*group).orderBy("pos")))
    sizes = entries.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).withColumn("_cr", _category_rank())
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("log_path").orderBy("seq", "_cr").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(*group, "_off")
    slotted = ranked.join(offsets, group).withColumn("slot", (F.col("_off") + F.col("_r")).cast("int"))
    return slotted.filter(F.col("slot") <= n).select(
        "log_path", "seq", "config_category", "pos", "slot", "config_key", "config_value"
    )


def accepted_configs(events: DataFrame, policy: ConfigPolicy = ConfigPolicy()) -> DataFrame:
    """Entries after filter, mask and cap under ``policy``."""
    entries = config_entries(events)
    return cap_configs_per_app(mask_config_values(filter_configs(entries, policy), policy), policy.max_entries)


def build_configs(events: DataFrame, ids: DataFrame, policy: ConfigPolicy = ConfigPolicy()) -> DataFrame:
    """One row per (log, key): the value and category of the key's last accepted entry."""
    capped = accepted_configs(events, policy)
    order = F.struct("seq", _category_rank().alias("r"), "pos")
    last = capped.groupBy("log_path", "config_key").agg(
        F.max_by(F.struct("config_value", "config_category"), order).alias("c")
    )
    return attach_app_id(last, ids).select(
        "log_path", "app_id", "config_key", F.col("c.config_value").alias("config_value"), F.col("c.config_category").alias("config_category")
    )
