"""Log lines in log order.

Input is a lines DataFrame ``(file_path, line_no, line)``: a table of decoded
log text, or the result of :func:`read_text_logs` over real files.  The
output numbers the lines of each log (a file, or a rolling-log folder whose
parts are ordered by part number) from 1 without gaps.

Scale notes
-----------
* Per-file statistics (count, min, max and the sums of ``line_no``, its
  square and its cube) are partial aggregates, so they cost one small row per
  file and task.  A file whose statistics equal those of ``1..N`` is clean: its
  position is its line number and its text is never shuffled.
* A file loaded twice drops its repeats by ``(file, line)``, which spreads it
  over tasks; a file with missing numbers is renumbered range by range, with a
  running sum of the ranges' line counts.
* The per-log numbering is ``offset(file) + position``; offsets come from the
  per-file statistics, so no task ever holds a whole log and one huge log is
  spread over as many tasks as its splits.
* The per-file table is computed once and checkpointed (it is small), so every
  consumer of the lines reuses it; it is broadcast to the line scan when it has
  at most ``MAX_BROADCAST_FILES`` rows, else joined with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions import paths as P

LINE_COLUMNS = ["log_path", "file_path", "part_index", "line_no", "log_seq", "line"]
_WIDE = "decimal(38,0)"
# The per-file table (a path, a log path and three numbers per file, about 250 bytes) is
# broadcast to the line scan only up to this many files (~125 MB); beyond it the join shuffles.
MAX_BROADCAST_FILES = 500_000
RANGE_LINES = 100_000  # line numbers handled together in a file with gaps
SPLIT_BYTES = 128 << 20  # a scan of this much per core has enough splits
SPREAD_BYTES = 4 << 20  # stored size of the lines one task gets when they are spread; as text they take over ten times as much


def runs_from_one() -> Column:
    """Whether the counts and sums of a file's line numbers are those of 1 to N, each once."""
    # n(n+1) = 2 S1, n(n+1)(2n+1) = 6 S2 and (n(n+1))^2 = 4 S3 in whole numbers.  Beyond the decimal's range (files of
    # over three billion lines) a product is NULL, and the file is handled as one that may hold repeats.
    big_n = F.col("_max").cast(_WIDE)
    twice = (big_n * (big_n + 1)).cast(_WIDE)
    return F.coalesce(
        (F.col("_min") == 1)
        & (F.col("_rows") == F.col("_max"))
        & (F.col("_s1") * 2 == twice)
        & (F.col("_s2") * 6 == F.try_multiply(twice, (big_n * 2 + 1).cast(_WIDE)))
        & (F.try_multiply(F.col("_s3"), F.lit(4).cast(_WIDE)) == F.try_multiply(twice, twice)),
        F.lit(False),
    )


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Per file: whether its line numbers are exactly ``1..N``, its distinct line count and log offset."""
    n = F.col("line_no").cast(_WIDE)
    stats = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("line_no").alias("_min"),
        F.max("line_no").alias("_max"),
        F.sum(n).alias("_s1"),
        F.sum(n * n).alias("_s2"),
        F.try_sum(n * n * n).alias("_s3"),
    )
    return stats.select("file_path", runs_from_one().alias("_clean"), "_rows", "_min", "_max")


def _distinct_counts(lines: DataFrame, stats: DataFrame) -> DataFrame:
    """Distinct line numbers per file, and whether they run 1..D without gaps once repeats are dropped."""
    dirty = lines.join(stats.filter(~F.col("_clean")).select("file_path"), "file_path", "left_semi")
    counted = dirty.groupBy("file_path").agg(F.count_distinct("line_no").alias("_distinct"))
    d = F.when(F.col("_clean"), F.col("_rows")).otherwise(F.col("_distinct"))
    return stats.join(counted, "file_path", "left").select(
        "file_path", "_clean", d.alias("_distinct"), ((F.col("_min") == 1) & (F.col("_max") == d)).alias("_gapless")
    )


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of ``files``, which are sent to the lines, so that no task gathers the text of a whole file."""
    wanted = files.select("file_path").distinct()
    small = wanted.limit(MAX_BROADCAST_FILES + 1).count() <= MAX_BROADCAST_FILES
    return lines.join(F.broadcast(wanted) if small else wanted, "file_path", "left_semi")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Hash-spread rows over at least ``min_partitions`` tasks when the scan yields fewer splits.

    A lines table stored as a few large Parquet row groups scans as a few
    tasks, and the JSON parse that follows would run on a few cores.  Large
    inputs already have more splits than cores and are left as they are.  The
    planner's size estimate tells them apart, so nothing is run to find out.
    The number of tasks grows with the input, so that the text one task gets does not.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size >= want * SPLIT_BYTES:
        return df
    return df.repartition(max(want, -(-size // SPREAD_BYTES)), "file_path", "line_no")


def _with_log(files: DataFrame, logs: DataFrame | None) -> DataFrame:
    own = P.log_path(F.col("file_path"))
    if logs is None:
        return files.withColumn("log_path", own)
    named = logs.groupBy("file_path").agg(F.min("log_path").alias("_log"))
    return files.join(named, "file_path", "left").withColumn("log_path", F.coalesce("_log", own)).drop("_log")


def _number_by_ranges(lines: DataFrame) -> DataFrame:
    """``lines`` of files with missing line numbers, with ``_pos``, their place among the file's lines.

    A line's place is the number of lines in earlier ranges of ``RANGE_LINES`` numbers plus its place in its own range, so
    one long file spreads over as many tasks as it has ranges.
    """
    ranged = lines.withColumn("_range", F.floor(F.col("line_no") / RANGE_LINES))
    sizes = ranged.groupBy("file_path", "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("file_path").orderBy("_range")) - F.col("_n")
    starts = sizes.select("file_path", "_range", earlier.alias("_earlier"))
    place = F.row_number().over(Window.partitionBy("file_path", "_range").orderBy("line_no"))
    return ranged.withColumn("_pos", place).join(starts, ["file_path", "_range"]).withColumn("_pos", F.col("_earlier") + F.col("_pos")).drop("_range", "_earlier")


def read_log_lines(lines: DataFrame, listing: DataFrame | None = None, min_partitions: int | None = None, logs: DataFrame | None = None) -> DataFrame:
    """One row per distinct ``(file_path, line_no)``, tagged with its log and numbered within it.

    With a ``listing``, only the lines of its files count.
    ``logs`` may say which log a file belongs to, as ``(file_path, log_path)``; else its path does.
    """
    src = lines.select("file_path", F.col("line_no").cast("bigint").alias("line_no"), "line")
    if listing is not None:
        src = lines_of(src, listing)
    src = spread(src, min_partitions)

    files = _distinct_counts(src, file_line_stats(src))
    files = (
        _with_log(files, logs)
        .withColumn("part_index", P.part_index(F.col("file_path")))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_distinct").over(
                    Window.partitionBy("log_path").orderBy("part_index", "file_path").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).cast("bigint"),
        )
        .select("file_path", "log_path", "part_index", "_offset", "_clean", "_gapless")
        .checkpoint(eager=True)
    )
    small = files.count() <= MAX_BROADCAST_FILES
    tagged = src.join(F.broadcast(files) if small else files, "file_path")
    clean = tagged.filter(F.col("_clean")).withColumn("_pos", F.col("line_no"))
    # Repeats in a file whose numbers run 1..D: drop them by (file, line), which spreads the file evenly.
    repeated = (
        tagged.filter(~F.col("_clean") & F.col("_gapless"))
        .dropDuplicates(["file_path", "line_no"])
        .withColumn("_pos", F.col("line_no"))
    )
    gappy = _number_by_ranges(tagged.filter(~F.col("_clean") & ~F.col("_gapless")).dropDuplicates(["file_path", "line_no"]))
    return (
        clean.unionByName(repeated)
        .unionByName(gappy)
        .withColumn("log_seq", F.col("_offset") + F.col("_pos"))
        .select(*LINE_COLUMNS)
    )


def read_text_logs(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read plain or compressed log files into ``(file_path, line_no, line)``.

    Spark's text source decompresses by extension.  The line number is the
    position within the file: ``monotonically_increasing_id`` counts rows
    within a scan partition, and each split's start is known from
    ``_metadata.file_block_start``, so positions are split offset plus row
    index, without a window over whole files.  File scans partition the same
    way on every evaluation, so a recomputed partition gets the same ids.
    A file that cannot be read fails the scan; check compressed files first
    with :func:`tideline.sources.codecs.check_log_files`.
    """
    if not paths:
        return spark.createDataFrame([], "file_path string, line_no bigint, line string")
    scan = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    splits = scan.groupBy("file_path", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    splits = splits.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return scan.join(splits, ["file_path", "_block"]).select(
        "file_path",
        (F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint").alias("line_no"),
        "line",
    )
