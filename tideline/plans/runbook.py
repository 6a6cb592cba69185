"""Runbook checks over the ledger and the fact tables for one date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def parsed_file_count(ledger: DataFrame, dt: str, cluster: str | None = None) -> DataFrame:
    rows = ledger.filter((F.col("dt") == dt) & (F.col("status") == "SUCCESS"))
    if cluster is not None:
        rows = rows.filter(F.col("cluster_name") == cluster)
    return rows.agg(F.count_distinct("file_path").alias("parsed_files"))


def table_row_counts(tables: dict[str, DataFrame], dt: str) -> DataFrame:
    """Stored rows per table for one date; ``tables`` maps table names to DataFrames."""
    parts = [
        df.filter(F.col("dt") == dt).agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(name).alias("table_name"), "cnt")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_status_share(ledger: DataFrame, dt: str) -> DataFrame:
    counts = ledger.filter(F.col("dt") == dt).groupBy("status").agg(F.count(F.lit(1)).alias("cnt"))
    # One row per status value: the window spans a handful of rows.
    total = F.sum("cnt").over(Window.partitionBy())
    return counts.withColumn("pct", F.round(F.col("cnt") * F.lit(100.0) / total, 2)).orderBy(F.col("cnt").desc(), "status")


def app_status_distribution(apps: DataFrame, dt: str, cluster: str) -> DataFrame:
    return (
        apps.filter((F.col("dt") == dt) & (F.col("cluster_name") == cluster))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), "status")
    )
