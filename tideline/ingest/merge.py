"""Merging a batch of applications into a stored scope.

Each application keeps the rows of exactly one source in every fact table:
the batch (its newest log) replaces the stored rows of the same app id
unless a stored row started strictly later.  Stored applications the batch
does not contain stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_winners(batch_apps: DataFrame) -> DataFrame:
    """One log per app id in the batch: latest start, then greatest log path."""
    return batch_apps.groupBy("app_id").agg(
        F.max_by(F.struct("log_path", "start_time"), F.struct("start_time", "log_path")).alias("w")
    ).select("app_id", F.col("w.log_path").alias("log_path"), F.col("w.start_time").alias("start_time"))


def choose_sources(batch_apps: DataFrame, stored_apps: DataFrame) -> DataFrame:
    """``(app_id, log_path)`` of batch logs that win over the stored rows of their app id."""
    latest_stored = stored_apps.groupBy("app_id").agg(F.max("start_time").alias("_stored_start"))
    w = batch_winners(batch_apps).join(latest_stored, "app_id", "left")
    keep_batch = F.col("_stored_start").isNull() | ~(F.col("_stored_start") > F.col("start_time"))
    return w.filter(keep_batch).select("app_id", "log_path")


def merge_rows(stored: DataFrame, batch: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored rows of apps the batch does not win, plus the winning logs' batch rows.

    ``stored`` and ``batch`` have the same columns, plus ``log_path`` on the
    batch side; the result carries ``source`` ('stored' or 'batch').
    """
    kept = stored.join(winners.select("app_id"), "app_id", "left_anti").withColumn("source", F.lit("stored"))
    fresh = batch.join(winners.select("log_path"), "log_path", "left_semi").drop("log_path").withColumn("source", F.lit("batch"))
    return kept.unionByName(fresh)
