"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import ensure_checkpoint_dir


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One star step on ``links(a, b)`` with ``a > b``.

    The large star hangs every larger neighbour of a node on the node's smallest
    neighbour (or itself); the small star does so for the node and its smaller
    neighbours.  The smallest neighbour comes from a partial aggregation and a join, so
    a node with very many neighbours is never gathered in one task.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger:
        both = both.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    hung = both.join(least, "node")
    if larger:
        hung = hung.where("near > node").select(F.col("near").alias("a"), F.least("least", "node").alias("b"))
    else:
        hung = hung.select(F.explode(F.array("node", "near")).alias("a"), F.col("least").alias("b"))
    hung = hung.where("a > b")
    return hung if larger else hung.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` of every id in ``links(a, b)``; the component is its smallest id.

    Each pass is checkpointed to shared storage.  The passes stop when the links are stars
    that no longer change, which takes about log2 of the component size passes.  No links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = _star(_star(links, larger=True), larger=False).checkpoint()
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    members = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return members.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
