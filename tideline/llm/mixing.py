"""Mixing the sources of a corpus to target weights by weighted sampling without replacement.

Each document gets an exponential key divided by its quality weight (Efraimidis and Spirakis), so good
documents tend to come first in their source.  A source takes all its documents as often as its target
allows, then the first ones by key until the rest of the target is filled.  The place where that happens is found from
sums over narrow key ranges; only the range that holds it is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.storage import materialise, unused_prefix

WORD = r"[^\x20\x09-\x0D]+"
MARKS = "#*$%&|<>{}[]^~"
RANGE_ROWS = 10_000


def text_quality(text: Column) -> Column:
    """A weight from 0.05 to 1 that falls with the share of marks that prose seldom has."""
    marks = F.length(text) - F.length(F.translate(text, MARKS, ""))
    return F.greatest(F.lit(0.05), 1 - 10 * marks / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all sizes, dealt by weight, no source over ``most`` times its size.

    Sources take the weights in turn, by code point with null last.  What a full source cannot take goes to the
    others by weight, so all open sources end at one level per unit of weight.  That level is read off
    running sums over the sources in the order in which they fill up.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((place - 1) % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    total, filled = share * F.sum("source_size").over(every), F.coalesce(F.sum(most * F.col("source_size")).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (total - filled) / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    level = F.coalesce(F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(every)["level"], F.max("full_at").over(every))
    return levels.select("source", "source_size", F.least(most * F.col("source_size"), F.col("weight") * level).alias("target"))


def _join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null equals null; columns that ``left`` has are taken from it."""
    same = unused_prefix(left) + "source"
    right = right.select(F.col("source").alias(same), *(c for c in right.columns if c not in left.columns))
    return left.join(right, F.col("source").eqNullSafe(F.col(same)), how).drop(same)


def mix_sources(docs: DataFrame, quality: Column | None = None, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (of its source) and ``copies``, how often the mix takes it.

    Takes ``doc_id``, ``text`` and ``source``.  Documents without words have size 0.  ``quality`` must be positive.  The same
    rows and seed always give the same mix.  Rows that repeat in full share one key and are taken alike.
    Columns of the four names are replaced.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    quality = text_quality(F.col("text")) if quality is None else quality
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    key = F.coalesce(-F.log(chance) / quality, F.lit(0.0))
    sized = materialise(docs.select("source", size.alias("size"), key.alias("key")), "document-sizes")

    ranges = F.lit(64 + sized.count() // RANGE_ROWS)
    placed = sized.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * ranges))
    targets = materialise(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "source-targets")
    targets = targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    sums = placed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("range")) - F.col("size")
    cut = _join(sums.withColumn("before", before), targets).where("before <= rest AND rest < before + size").select("source", F.col("range").alias("cut"), "before", "rest")
    edge = _join(placed, cut).where("range = cut")
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0))
    taken = edge.withColumn("middle", upto - F.col("size") / 2)
    last = taken.groupBy("source").agg(F.max("cut").alias("cut"), F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("last_key"))
    plan = materialise(_join(targets, last, "left").select("source", "source_size", "target", "epochs", "cut", "last_key"), "mix")

    names = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    own = unused_prefix(docs)
    plan = plan.select("source", "source_size", "target", *(F.col(c).alias(own + c) for c in ("epochs", "cut", "last_key")))
    rows = _join(docs.select(*names, size.alias("size"), key.alias(own + "key")), plan)
    earlier = F.floor((1 - F.exp(-F.col(own + "key"))) * ranges) < F.col(own + "cut")
    more = F.coalesce(earlier, F.lit(False)) | F.coalesce(F.col(own + "key") <= F.col(own + "last_key"), F.lit(False))
    return rows.select(*names, "size", "source_size", "target", (F.col(own + "epochs") + more.cast("int")).cast("int").alias("copies"))
