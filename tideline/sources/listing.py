"""Selecting log files from a storage listing.

A listing is a DataFrame ``(file_path, length, modification_time)`` with one
row per file, as produced by :func:`list_files` (Spark's ``binaryFile``
source without reading contents) or kept as a table.  Every selector here is a
filter and a small group-by over that listing; no file is opened.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import paths as P
from tideline.functions.time import epoch_ms, local_date

LOG_COLUMNS = ["log_path", "length", "modification_time", "file_count", "is_rolling"]


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file below ``root`` (any depth) without reading contents.

    ``binaryFile`` skips the content column when it is not selected.  Empty
    files are not listed by this source.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path").alias("file_path"),
            F.col("length"),
            F.col("modificationTime").alias("modification_time"),
        )
    )


def date_dir(root: str, dt: str, fmt: str = "yyyy-MM-dd") -> str:
    """``root/<dt formatted by fmt>``; ``fmt`` understands yyyy, MM and dd and may contain '/'."""
    d = datetime.strptime(dt, "%Y-%m-%d")
    name = fmt.replace("yyyy", f"{d.year:04d}").replace("MM", f"{d.month:02d}").replace("dd", f"{d.day:02d}")
    return root.rstrip("/") + "/" + name


def _group_logs(files: DataFrame, skip_inprogress: bool) -> DataFrame:
    """Fold files tagged with ``log_path`` / ``is_rolling`` into one row per log."""
    inprog = P.file_name(F.col("file_path")).endswith(P.INPROGRESS_SUFFIX)
    logs = files.groupBy("log_path").agg(
        F.sum("length").cast("bigint").alias("length"),
        F.max("modification_time").alias("modification_time"),
        F.count(F.lit(1)).cast("int").alias("file_count"),
        F.max("is_rolling").alias("is_rolling"),
        F.max(inprog.cast("int")).alias("_inprogress"),
    )
    if skip_inprogress:
        logs = logs.filter(F.col("_inprogress") == 0)
    return logs.select(*LOG_COLUMNS)


def logs_in_date_dir(listing: DataFrame, root: str, dt: str, fmt: str = "yyyy-MM-dd", skip_inprogress: bool = True) -> DataFrame:
    """Logs directly in ``root/<dt>``: files, and folders (rolling logs) with the files directly in them."""
    base = date_dir(root, dt, fmt) + "/"
    rel = F.substring(F.col("file_path"), len(base) + 1, 1 << 30)
    depth = F.size(F.split(rel, "/"))
    first = F.substring_index(rel, "/", 1)
    files = (
        listing.filter(F.col("file_path").startswith(base))
        .withColumn("_depth", depth)
        .filter(F.col("_depth") <= 2)
        .withColumn("is_rolling", F.col("_depth") == 2)
        .withColumn("log_path", F.when(F.col("is_rolling"), F.concat(F.lit(base), first)).otherwise(F.col("file_path")))
    )
    return _group_logs(files, skip_inprogress)


def logs_in_date_dirs(listing: DataFrame, skip_inprogress: bool = True) -> DataFrame:
    """The logs of :func:`logs_in_date_dir` for all clusters and dates at once."""
    place = F.split(P.relative_to_root(F.col("file_path")), "/")
    files = listing.where(P.date_dir_of(F.col("file_path")).rlike(r"^\d{4}-\d{2}-\d{2}$")).withColumn("_depth", F.size(place) - 1).where("_depth <= 2")
    files = files.withColumn("is_rolling", F.col("_depth") == 2)
    files = files.withColumn("log_path", F.when(F.col("is_rolling"), P.parent_dir(F.col("file_path"))).otherwise(F.col("file_path")))
    return _group_logs(files, skip_inprogress)


def logs_by_mtime(listing: DataFrame, root: str, dt: str, tz: str = "UTC", skip_inprogress: bool = True) -> DataFrame:
    """Logs anywhere below ``root`` whose modification date in ``tz`` is ``dt``.

    A rolling-log folder qualifies when any of its files does, and then brings
    all its files.
    """
    prefix = root.rstrip("/") + "/"
    files = (
        listing.filter(F.col("file_path").startswith(prefix))
        .withColumn("log_path", P.log_path(F.col("file_path")))
        .withColumn("is_rolling", F.col("log_path") != F.col("file_path"))
        .withColumn("_on_day", local_date(epoch_ms(F.col("modification_time")), tz) == F.lit(dt).cast("date"))
    )
    qualifying = files.groupBy("log_path").agg(F.max(F.col("_on_day").cast("int")).alias("_hit")).filter("_hit = 1")
    return _group_logs(files.join(qualifying.select("log_path"), "log_path", "left_semi"), skip_inprogress)


def finished_logs(logs: DataFrame, path_col: str = "log_path") -> DataFrame:
    """Drop logs whose name ends with ``.inprogress``."""
    return logs.filter(~P.file_name(F.col(path_col)).endswith(P.INPROGRESS_SUFFIX))


def profile_logs(listing: DataFrame, threshold_bytes: int = 50 * 1024 * 1024, max_depth: int | None = 3) -> DataFrame:
    """Size, size class, application id from the name, and depth below the cluster root."""
    depth = F.size(F.split(P.relative_to_root(F.col("file_path")), "/"))
    out = listing.select(
        "file_path",
        F.col("length").cast("bigint").alias("size_bytes"),
        F.when(F.col("length") > threshold_bytes, "large").otherwise("small").alias("size_class"),
        F.regexp_replace(P.file_name(F.col("file_path")), r"\.inprogress$", "").alias("app_id"),
        depth.cast("int").alias("depth"),
    )
    if max_depth is not None:
        out = out.filter(F.col("depth") <= max_depth)
    return out


def pending_logs(candidates: DataFrame, ledger: DataFrame, cluster: str, dt: str) -> DataFrame:
    """Candidates without a SUCCESS ledger row for the same path, cluster and date."""
    done = ledger.filter(
        (F.col("status") == "SUCCESS") & (F.col("cluster_name") == cluster) & (F.col("dt") == dt)
    ).select(F.col("file_path").alias("log_path"))
    return candidates.join(done, "log_path", "left_anti")


def _search(name: Column, pattern: str) -> Column:
    return name.rlike(pattern)


def logs_by_name_pattern(listing: DataFrame, include: str = r"^application_[0-9]+_[0-9]+", exclude: str = r"\.inprogress$") -> DataFrame:
    """Files whose name matches ``include`` and not ``exclude`` (regular expressions, searched anywhere)."""
    name = P.file_name(F.col("file_path"))
    cond = F.lit(True)
    if include:
        cond = cond & _search(name, include)
    if exclude:
        cond = cond & ~_search(name, exclude)
    return listing.filter(cond).select("file_path", name.alias("file_name"))


def logs_by_name_date(listing: DataFrame, dt: str, tz: str = "UTC") -> DataFrame:
    """Application logs whose name embeds a resource-manager start time on date ``dt`` in ``tz``."""
    name = P.file_name(F.col("file_path"))
    found = F.regexp_extract(name, r"application_([0-9]+)_([0-9]+)", 0)
    ms = F.regexp_extract(name, r"application_([0-9]+)_([0-9]+)", 1).try_cast("bigint")
    return (
        listing.select("file_path", found.alias("app_id"), ms.alias("_ms"))
        .filter((F.col("app_id") != "") & F.col("_ms").isNotNull())
        .filter(local_date(F.col("_ms"), tz) == F.lit(dt).cast("date"))
        .select("file_path", "app_id", F.timestamp_millis(F.col("_ms")).alias("name_time"))
    )


__all__ = [
    "list_files",
    "date_dir",
    "logs_in_date_dir",
    "logs_by_mtime",
    "finished_logs",
    "profile_logs",
    "pending_logs",
    "logs_by_name_pattern",
    "logs_by_name_date",
]
