"""Table maintenance: repairing duplicate rows in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.warehouse.catalog import Warehouse
from tideline.warehouse.schemas import FACT_TABLES


def keep_latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key within each (cluster, date): the row with the latest ``create_time``.

    The window is partitioned by the table key, so each group is one
    application's rows for one key; ties on ``create_time`` keep one row.
    """
    part = ["cluster_name", "dt", *keys]
    w = Window.partitionBy(*part).orderBy(F.col("create_time").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def repair_duplicates(wh: Warehouse, table: str) -> DataFrame:
    """Rewrite the partitions of ``table`` that hold duplicate keys, keeping the newest row per key.

    Returns the repaired rows of the affected partitions.
    """
    keys = list(FACT_TABLES[table][0])
    rows = wh.table(table)
    dup_scopes = (
        rows.groupBy("cluster_name", "dt", *keys).count().filter(F.col("count") > 1).select("cluster_name", "dt").distinct()
    )
    affected = rows.join(dup_scopes, ["cluster_name", "dt"], "left_semi")
    repaired = keep_latest(affected, keys).checkpoint(eager=True)
    wh.overwrite_partitions(table, repaired)
    return repaired
