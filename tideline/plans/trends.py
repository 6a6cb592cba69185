"""How recurring applications and the ingest itself develop from day to day."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions import paths as P

DRIFT = "cluster_name string, app_name string, dt string, runs bigint, median_ms double, prior_runs bigint, prior_median_ms double"


class ValueCounts:
    """A growing multiset of numbers, kept as sorted distinct values with their counts."""

    def __init__(self):
        self.values, self.counts, self.n = np.empty(0, np.int64), np.empty(0, np.int64), 0

    def merge(self, values: np.ndarray, counts: np.ndarray) -> None:
        """Add sorted distinct values; the ones already held are not sorted again."""
        at = np.searchsorted(self.values, values)
        known = np.zeros(len(values), bool)
        inside = at < len(self.values)
        known[inside] = self.values[at[inside]] == values[inside]
        self.counts[at[known]] += counts[known]
        self.values = np.insert(self.values, at[~known], values[~known])
        self.counts = np.insert(self.counts, at[~known], counts[~known])
        self.n += int(counts.sum())

    def median(self) -> float | None:
        if not self.n:
            return None
        low, high = self.values[np.searchsorted(np.cumsum(self.counts), [(self.n - 1) // 2, self.n // 2], "right")].tolist()
        return (low + high) / 2


def recurring_app_drift(apps: DataFrame) -> DataFrame:
    """Each day's median runtime of every application name beside the median of all earlier days.

    Finished runs only; a run stored twice counts once.  Runs are counted by runtime per day before anything is shuffled by name.
    A name's days then pass in order through one task, which adds each day's counts to those of its history, so memory grows with
    distinct runtimes, not with runs.
    """
    key = ["cluster_name", "app_name", "dt"]
    runs = apps.where("status = 'FINISHED' AND app_name <> 'unknown' AND duration_ms IS NOT NULL").select(*key, "app_id", "duration_ms").distinct()
    counted = runs.groupBy(*key, "duration_ms").agg(F.count("*").alias("n"))
    days = counted.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("duration_ms", "n"))).alias("runs"))
    days = days.select(*key, F.col("runs.duration_ms").alias("values"), F.col("runs.n").alias("counts"))

    def run(batches):
        name, history = None, ValueCounts()
        for batch in batches:
            out = []
            for cluster, app_name, dt, values, counts in zip(*(batch.column(i) for i in range(5)), strict=True):
                own = (cluster.as_py(), app_name.as_py())
                if own != name:
                    name, history = own, ValueCounts()
                added = (values.values.to_numpy(), counts.values.to_numpy())
                day = ValueCounts()
                day.merge(*added)
                out.append((*own, dt.as_py(), day.n, day.median(), history.n, history.median()))
                history.merge(*added)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in out], schema)

    names = [c.split()[0] for c in DRIFT.split(", ")]
    kinds = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in DRIFT.split(", ")])
    drift = days.repartition("cluster_name", "app_name").sortWithinPartitions(*key).mapInArrow(run, DRIFT)
    return drift.withColumn("change", F.try_divide(F.col("median_ms") - F.col("prior_median_ms"), F.col("prior_median_ms")))


def ingest_lag(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per cluster and date, how long after a log's last change its ledger row was written.

    A log is matched with its earliest ledger row at or after its last change; a rolling folder changes with its newest file.  A log whose rows
    are all older counts in ``modified_later``, as its newest lines may be missing.
    """
    logs = listing.groupBy(P.log_path(F.col("file_path")).alias("file_path")).agg(F.max("modification_time").alias("modified"))
    seen = F.when(F.col("process_time") >= F.col("modified"), F.col("process_time"))
    per_log = ledger.join(logs, "file_path").groupBy("cluster_name", "dt", "file_path").agg(F.min(seen).alias("seen"), F.first("modified").alias("modified"))
    lag = per_log.withColumn("lag", (F.unix_micros("seen") - F.unix_micros("modified")) / 1e6)
    return lag.groupBy("cluster_name", "dt").agg(
        F.count("*").alias("log_count"),
        F.count_if(F.col("seen").isNull()).alias("modified_later"),
        F.avg("lag").alias("mean_lag_s"),
        F.percentile("lag", 0.5).alias("median_lag_s"),
        F.percentile("lag", 0.95).alias("p95_lag_s"),
        F.max("lag").alias("max_lag_s"),
    )


def config_change_impact(apps: DataFrame, configs: DataFrame) -> DataFrame:
    """Settings that changed between one finished run of a recurring application and the next, beside both durations.

    Of several stored rows of a run or a setting, the one written last counts.  Runs without any stored setting are passed over.
    """
    run = ["cluster_name", "dt", "app_id"]
    value = F.max(F.struct("create_time", "config_value"))["config_value"].alias("value")
    settings = configs.groupBy(*run, "config_key").agg(value)
    latest = F.max(F.struct("create_time", "start_time", "duration_ms", "status", "app_name", "app_user")).alias("r")
    runs = apps.groupBy(*run).agg(latest).select(*run, "r.app_name", "r.start_time", "r.duration_ms", "r.status")
    runs = runs.where("status = 'FINISHED' AND app_name <> 'unknown'").join(settings.select(*run), run, "left_semi")

    before = Window.partitionBy("cluster_name", "app_name").orderBy("start_time", "dt", "app_id")
    previous = F.lag(F.struct("dt", "app_id", "duration_ms")).over(before).alias("previous")
    pairs = runs.select(*run, "app_name", "duration_ms", previous).where("previous IS NOT NULL")
    new = pairs.select(*run).join(settings, run).select(*run, "config_key", F.col("value").alias("new_value"), F.lit(None).cast("string").alias("old_value"))
    of_previous = settings.select("cluster_name", F.struct("dt", "app_id").alias("of"), "config_key", F.col("value").alias("old_value"))
    old = pairs.select(*run, F.struct("previous.dt", "previous.app_id").alias("of")).join(of_previous, ["cluster_name", "of"])
    both = new.unionByName(old.select(*run, "config_key", F.lit(None).cast("string").alias("new_value"), "old_value"))
    changed = both.groupBy(*run, "config_key").agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    return changed.where("NOT (old_value <=> new_value)").join(pairs, run).select(
        *run, "config_key", "app_name", "old_value", "new_value", "duration_ms", F.col("previous.dt").alias("previous_dt"),
        F.col("previous.app_id").alias("previous_app_id"), F.col("previous.duration_ms").alias("previous_duration_ms"),
    )
