"""The warehouse as Spark catalog tables.

Tables are external Parquet tables under one root folder, partitioned by
``(dt, cluster_name)`` so one cluster's date can be replaced without touching
other clusters.  A scope is replaced with ``INSERT OVERWRITE ... PARTITION
(dt=..., cluster_name=...)``: Spark replaces exactly that partition, and an
empty result empties it.  Rows written in a run are first checkpointed to the
shared checkpoint folder, so the overwrite never reads the partition it
replaces and a lost executor recomputes from the checkpoint, not from logs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.session import ensure_checkpoint_dir
from tideline.sources.tables import path_exists
from tideline.warehouse.schemas import FACT_TABLES, TABLE_SCHEMAS, columns

PARTITION_COLUMNS = ("dt", "cluster_name")
ROWS_PER_FILE = 100_000
HISTORY = "tideline.history"  # table property: whether stored history is being loaded or has been

# Short forms that may name a table to rename.
SHORT_NAMES = {
    "applications": "spark_applications",
    "jobs": "spark_jobs",
    "stages": "spark_stages",
    "executors": "spark_executors",
    "diagnosis": "spark_diagnosis",
    "sql_executions": "spark_sql_executions",
    "parser_status": "spark_parser_status",
}

VIEW_SQL = {
    "spark_daily_app_stats": """
        SELECT dt, cluster_name, COUNT(*) AS total_apps,
               COUNT_IF(status = 'FINISHED') AS finished_apps,
               COUNT_IF(status = 'FAILED') AS failed_apps,
               COUNT_IF(status = 'KILLED') AS killed_apps,
               AVG(duration_ms) AS avg_duration_ms,
               PERCENTILE(duration_ms, 0.5) AS p50_duration_ms,
               PERCENTILE(duration_ms, 0.95) AS p95_duration_ms,
               MAX(duration_ms) AS max_duration_ms
        FROM {spark_applications} GROUP BY dt, cluster_name""",
    "spark_skewed_stages": """
        SELECT dt, cluster_name, app_id, stage_id, stage_name, skew_factor, input_skew_factor,
               task_duration_max, task_duration_p50, num_tasks
        FROM {spark_stages} WHERE skew_factor > 5""",
    "spark_long_running_apps": """
        SELECT dt, cluster_name, app_id, app_name, app_user, duration_ms, duration_ms / 60000D AS duration_minutes,
               status, executor_count, total_cores
        FROM {spark_applications} WHERE duration_ms > 3600000""",
}


def stored_columns(table: str) -> list[str]:
    """Columns in the stored order (``cluster_name`` first, ``dt`` last)."""
    return columns(table)


def data_columns(table: str) -> list[str]:
    return [c for c in columns(table) if c not in PARTITION_COLUMNS]


@dataclass
class Warehouse:
    """A database of warehouse tables stored under ``root``.

    ``names`` gives tables other names than this library's; everything below goes by the library's names and finds them.
    """

    spark: SparkSession
    db: str
    root: str
    names: dict[str, str] = field(default_factory=dict)

    def own_name(self, table: str) -> str:
        return self.names.get(table, table)

    def name(self, table: str) -> str:
        return f"{self.db}.`{self.own_name(table)}`"

    def location(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.own_name(table)}"

    def table(self, table: str) -> DataFrame:
        """A table with its columns in the stored order."""
        return self.spark.table(self.name(table)).select(*stored_columns(table))

    def scope(self, table: str, dt: str, cluster: str) -> DataFrame:
        return self.table(table).filter((F.col("dt") == dt) & (F.col("cluster_name") == cluster))

    def overwrite_scope(self, table: str, rows: DataFrame, dt: str, cluster: str, file_cap: int | None = None) -> int:
        """Replace partition (dt, cluster) of ``table`` with ``rows``; returns the row count written.

        Output files: rows div 100000, at least 1, at most ``file_cap``.
        """
        return self.overwrite_scope_staged(table, rows, dt, cluster, file_cap)[1]

    def overwrite_scope_staged(self, table: str, rows: DataFrame, dt: str, cluster: str, file_cap: int | None = None):
        """As :meth:`overwrite_scope`; also returns the staged rows (extra columns kept) for later use."""
        ensure_checkpoint_dir(self.spark)
        cap = file_cap if file_cap is not None else FACT_TABLES.get(table, ((), 20))[1]
        kept = rows.checkpoint(eager=True)
        staged = kept.select(*data_columns(table))
        n = staged.count()
        files = max(1, min(cap, n // ROWS_PER_FILE))
        view = f"_stage_{table}_{abs(hash((dt, cluster))) % 10**8}"
        staged.repartition(files).createOrReplaceTempView(view)
        cols = ", ".join(f"`{c}`" for c in data_columns(table))
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (dt = '{dt}', cluster_name = '{cluster}') "
            f"SELECT {cols} FROM {view}"
        )
        self.spark.catalog.dropTempView(view)
        return kept, n

    def overwrite_partitions(self, table: str, rows: DataFrame) -> None:
        """Replace exactly the (dt, cluster) partitions present in ``rows`` (the table overwrites dynamically)."""
        view = f"_repl_{table}"
        rows.select(*data_columns(table), *PARTITION_COLUMNS).createOrReplaceTempView(view)
        cols = ", ".join(f"`{c}`" for c in (*data_columns(table), *PARTITION_COLUMNS))
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (dt, cluster_name) SELECT {cols} FROM {view}")
        self.spark.catalog.dropTempView(view)

    def append(self, table: str, rows: DataFrame) -> None:
        rows.select(*data_columns(table), *PARTITION_COLUMNS).write.insertInto(self.name(table), overwrite=False)

    def clear_scope(self, table: str, dt: str, cluster: str) -> None:
        """Empty partition (dt, cluster) of ``table``; other clusters of the date stay."""
        view = f"_empty_{table}"
        self.spark.createDataFrame([], self.spark.table(self.name(table)).schema).createOrReplaceTempView(view)
        cols = ", ".join(f"`{c}`" for c in data_columns(table))
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (dt = '{dt}', cluster_name = '{cluster}') "
            f"SELECT {cols} FROM {view}"
        )
        self.spark.catalog.dropTempView(view)


def write_diagnosis(wh: Warehouse, findings: DataFrame) -> None:
    """Store diagnosis findings, replacing the (dt, cluster) partitions they cover."""
    wh.overwrite_partitions("spark_diagnosis", findings.withColumn("create_time", F.current_timestamp()))


def task_rows(tasks: DataFrame, cluster: str | None = None, dt: str | None = None) -> DataFrame:
    """Task-table rows: scope from the arguments, else from each log's path."""
    from tideline.functions import paths as P

    return tasks.withColumn(
        "cluster_name", F.lit(cluster) if cluster else P.cluster_of(F.col("log_path"))
    ).withColumn("dt", F.lit(dt) if dt else P.date_dir_of(F.col("log_path"))).withColumn("create_time", F.current_timestamp())


def write_tasks(wh: Warehouse, tasks: DataFrame, cluster: str | None = None, dt: str | None = None) -> None:
    """Store the task table (output of ``build_tasks``), replacing the partitions it covers."""
    wh.overwrite_partitions("spark_tasks", task_rows(tasks, cluster, dt).checkpoint(eager=True))


def create_warehouse(spark: SparkSession, db: str, root: str, names: dict[str, str] | None = None) -> Warehouse:
    """Create the database, the nine tables (external Parquet under ``root``) and the three views.

    ``names`` renames tables, by this library's name or by its short form in ``SHORT_NAMES``.  Existing tables are kept and their
    partitions recovered.
    """
    names = {SHORT_NAMES.get(key, key): name for key, name in (names or {}).items()}
    if unknown := names.keys() - TABLE_SCHEMAS.keys():
        raise ValueError(f"no such tables: {sorted(unknown)}")
    wh = Warehouse(spark, db, root, names)
    own = [*map(wh.own_name, TABLE_SCHEMAS), *VIEW_SQL]
    if len({n.lower() for n in own}) < len(own):
        raise ValueError("two tables or views would have one name")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}'")
    for table, schema in TABLE_SCHEMAS.items():
        data = ", ".join(f"`{c.strip().split(' ')[0]}` {c.strip().split(' ')[1]}" for c in schema.split(",")
                         if c.strip().split(" ")[0] not in PARTITION_COLUMNS)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {wh.name(table)} ({data}, dt STRING, cluster_name STRING) "
            f"USING parquet OPTIONS ('partitionOverwriteMode' 'dynamic') "
            f"PARTITIONED BY (dt, cluster_name) LOCATION '{wh.location(table)}'"
        )
        if path_exists(spark, wh.location(table)):
            spark.sql(f"ALTER TABLE {wh.name(table)} RECOVER PARTITIONS")
    for view, sql in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{view} AS {sql.format(**{t: wh.name(t) for t in TABLE_SCHEMAS})}")
    return wh


def load_history(wh: Warehouse, read: Callable[[str], DataFrame]) -> None:
    """Fill the fact tables and the ledger with ``read(table)``, once.

    A table's property records when its load has begun and ended.  A stopped load is done again; a finished one is not,
    and a table that holds rows of another origin is left alone.
    """
    for table in (*FACT_TABLES, "spark_parser_status"):
        state = wh.spark.sql(f"SHOW TBLPROPERTIES {wh.name(table)}").where(F.col("key") == HISTORY).first()
        if state is None and not wh.table(table).isEmpty():
            continue
        if state is None or state["value"] != "loaded":
            wh.spark.sql(f"ALTER TABLE {wh.name(table)} SET TBLPROPERTIES ('{HISTORY}' = 'loading')")
            wh.overwrite_partitions(table, read(table))
            wh.spark.sql(f"ALTER TABLE {wh.name(table)} SET TBLPROPERTIES ('{HISTORY}' = 'loaded')")


def contents(wh: Warehouse) -> DataFrame:
    """``(object_name, kind, row_count)`` of every table and view, read by its name."""
    objects = [(wh.own_name(t), "table") for t in TABLE_SCHEMAS] + [(v, "view") for v in VIEW_SQL]
    counts = [wh.spark.table(f"{wh.db}.`{name}`").agg(F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), F.count("*").alias("row_count")) for name, kind in objects]
    return reduce(DataFrame.unionByName, counts)
