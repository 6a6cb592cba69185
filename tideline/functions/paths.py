"""Column expressions over log paths.

Logs live below a per-cluster root such as ``hdfs://ns-c1/spark-history``, in
one folder per date.  A log is either one file or a rolling-log folder
``eventlog_v2_<appId>`` holding ``events_<n>_<appId>`` parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything up to and including the cluster's log root, e.g. "hdfs://ns-c1/spark-history/".
ROOT_REGEX = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/spark-history/"
ROLLING_DIR_PREFIX = "eventlog_v2_"
INPROGRESS_SUFFIX = ".inprogress"


def cluster_root(cluster: str, template: str = "hdfs://ns-c{n}/spark-history") -> str:
    """The log root of a cluster named ``cluster<N>`` (``cluster1`` -> ``hdfs://ns-c1/spark-history``)."""
    n = cluster[len("cluster"):] if cluster.startswith("cluster") else cluster
    return template.format(n=n, cluster=cluster)


def file_name(path: Column) -> Column:
    """Last path segment."""
    return F.substring_index(path, "/", -1)


def parent_dir(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def log_path(path: Column) -> Column:
    """The log a file belongs to: its rolling-log folder, or the file itself."""
    parent = parent_dir(path)
    return F.when(file_name(parent).startswith(ROLLING_DIR_PREFIX), parent).otherwise(path)


def part_index(path: Column) -> Column:
    """``n`` of a rolling part ``events_<n>_<appId>``, else 0."""
    n = F.regexp_extract(file_name(path), r"^events_([0-9]+)_", 1)
    return F.when(n != "", n.cast("int")).otherwise(F.lit(0))


def relative_to_root(path: Column) -> Column:
    return F.regexp_replace(path, ROOT_REGEX, "")


def cluster_of(path: Column) -> Column:
    """``clusterN`` from a host named ``ns-cN``."""
    n = F.regexp_extract(path, r"^[^:]+://ns-c([0-9]+)(/|$)", 1)
    return F.when(n != "", F.concat(F.lit("cluster"), n))


def date_dir_of(path: Column) -> Column:
    """The date folder directly below the cluster root."""
    d = F.regexp_extract(path, ROOT_REGEX + r"([^/]+)/", 1)
    return F.when(d != "", d)


def app_id_from_name(path: Column) -> Column:
    """Application id from a log path: last segment less ``.inprogress`` and ``eventlog_v2_``."""
    name = F.regexp_replace(file_name(path), r"\.inprogress$", "")
    return F.regexp_replace(name, "^" + ROLLING_DIR_PREFIX, "")
