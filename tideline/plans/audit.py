"""Comparing the stored fact tables with the logs that are still on storage."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions import paths as P
from tideline.operators.facts import Facts
from tideline.warehouse.schemas import FACT_BY_BUILDER, FACT_TABLES


def _keys(rows: DataFrame, table: str, *scope: str) -> DataFrame:
    """Distinct ``(*scope, app_id, table_name, key)``; the applications table has no key besides the application."""
    own = FACT_TABLES[table][0][1:]
    key = F.col(own[0]).cast("string") if own else F.lit("")
    return rows.select(*scope, "app_id", F.lit(table).alias("table_name"), key.alias("key")).distinct()


def audit_warehouse(facts: Facts, stored: Callable[[str], DataFrame], ledger: DataFrame) -> DataFrame:
    """Per application with a log: rows that the fact tables lack or have too many, the incomplete tables, and whether the ledger calls the log done.

    ``facts`` are built from the logs to check, ``stored`` reads a fact table.  Rows are compared by their keys.  If several logs of one
    cluster and date belong to one application, the one that started last counts.
    """
    scope, log = ["cluster_name", "dt"], F.col("log_path")
    app = [*scope, "app_id"]
    apps = facts.applications.select(P.cluster_of(log).alias("cluster_name"), P.date_dir_of(log).alias("dt"), "app_id", "log_path", "start_time")
    chosen = apps.groupBy(*app).agg(F.max_by("log_path", F.struct("start_time", "log_path")).alias("log_path"))

    given = reduce(DataFrame.unionByName, (_keys(getattr(facts, builder), table, "log_path") for builder, table in FACT_BY_BUILDER.items()))
    given = given.join(chosen.select(*scope, "log_path"), "log_path").drop("log_path").withColumn("given", F.lit(True)).withColumn("held", F.lit(False))
    held = reduce(DataFrame.unionByName, (_keys(stored(table), table, *scope) for table in FACT_TABLES))
    held = held.join(chosen.select(*app), app, "left_semi").withColumn("given", F.lit(False)).withColumn("held", F.lit(True))
    both = given.unionByName(held).groupBy(*app, "table_name", "key").agg(F.max("given").alias("given"), F.max("held").alias("held"))
    by_app = both.groupBy(*app).agg(
        F.count_if(~F.col("held")).alias("missing_rows"),
        F.count_if(~F.col("given")).alias("extra_rows"),
        F.sort_array(F.collect_set(F.when(~F.col("held"), F.col("table_name")))).alias("incomplete_tables"),
    )
    done = ledger.where("status = 'SUCCESS'").select(*scope, F.col("file_path").alias("log_path")).distinct().withColumn("recorded_done", F.lit(True))
    return chosen.join(by_app, app).join(done, [*scope, "log_path"], "left").select(
        *app, "log_path", "missing_rows", "extra_rows", "incomplete_tables", F.coalesce("recorded_done", F.lit(False)).alias("recorded_done")
    )
