"""Reading the tables of a folder: raw-log tables and warehouse tables.

A table ``name`` is either a single Parquet file ``<root>/<name>.parquet`` or a
Parquet folder ``<root>/<name>`` (partitioned by ``dt`` and ``cluster_name``
when written by this library).  Warehouse tables are read with their declared
schema so partition values keep their STRING type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.warehouse.schemas import TABLE_SCHEMAS

RAW_SCHEMAS = {
    "event_lines": "file_path string, line_no bigint, line string",
    "log_files": "file_path string, length bigint, modification_time timestamp",
}


def table_location(root: str, name: str) -> str:
    """``<root>/<name>.parquet`` when the storage has it, else the folder ``<root>/<name>``; any storage Spark reads."""
    single = f"{root.rstrip('/')}/{name}.parquet"
    return single if path_exists(SparkSession.active(), single) else f"{root.rstrip('/')}/{name}"


def path_exists(spark: SparkSession, location: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = TABLE_SCHEMAS.get(name) or RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_location(root, name))


def event_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_lines")


def log_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_files")
