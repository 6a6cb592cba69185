"""Intermediate results on the storage that all executors share, and row identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.session import scratch_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
NO_ID = -(1 << 63)


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, what several steps use is
    computed once, and the shuffle files behind it are deleted as soon as it is written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def unused_prefix(df: DataFrame) -> str:
    """A start for names of helper columns that no column of ``df`` begins with."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


def with_row_key(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, text)``: ``part`` tells apart rows that share an id but not their text.

    It is 0 for every id that occurs once, and for all rows that repeat in full.  A missing id becomes
    the smallest integer, so it sorts first.  Only ids that do occur twice are looked at further.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text")
    twice = materialise(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "shared-ids")
    if twice.isEmpty():
        return docs.select("doc_id", F.lit(0).alias("part"), "text")
    tagged = docs.withColumn("tag", F.xxhash64("text"))
    parts = tagged.join(twice, "doc_id").select("doc_id", "tag").distinct()
    parts = parts.withColumn("part", F.row_number().over(Window.partitionBy("doc_id").orderBy("tag")) - 1)
    return tagged.join(materialise(parts, "row-parts"), ["doc_id", "tag"], "left").select("doc_id", F.coalesce("part", F.lit(0)).alias("part"), "text")
