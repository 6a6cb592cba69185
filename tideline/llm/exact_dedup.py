"""Removing exact copies with a minimal perfect hash over the digests of known texts.

Texts count as equal if they agree without their white space.  An index holds the digests of known texts in
shards.  Each shard has a minimal perfect hash, which sends every known digest to a slot of its own and needs about three
bits a digest.  A slot holds the full digest and where the text's chosen row is.  An unknown digest may be sent to any
slot, so a lookup counts only if all bytes of the digest agree.

Within one table only texts that occur twice or more are indexed; a text that misses the index stands alone.  A new
batch is looked up in the index of all earlier batches first, and what misses it is grouped by itself.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import IS_WORD, mix, slices, sum_within
from tideline.llm.storage import materialise

SHARD_ROWS = 50_000  # rows looked up in one shard at once, about
LAST = (1 << 63) - 1  # stands for a missing id, which comes after all others
DIGEST = "doc_id bigint, chars bigint, digest binary"
INDEX = "shard bigint, shards bigint, n_rows bigint, levels array<bigint>, bits binary, digests binary, owners binary, sizes binary, chars binary"
FOUND = f"{DIGEST}, keep_id bigint, group_size bigint, kept boolean"


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where digests ``(n, 4)`` of 64-bit parts fall in a level of the hash."""
    return (mix(digests[:, 0] + mix(digests[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, their bits end to end, and each distinct digest's slot, which is below the number of digests.

    A digest that falls on a place of its own sets the bit there; those that collide try the next level.
    """
    sizes, bits, slot = [], [], np.empty(len(digests), np.int64)
    left, taken = np.arange(len(digests)), 0
    while len(left):
        size = len(left) + len(left) // 2 + 8
        at = _places(digests[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        slot[left[placed]] = taken + np.cumsum(alone)[at[placed]] - 1
        taken += int(placed.sum())
        left = left[~placed]
        sizes.append(size)
        bits.append(alone)
    return sizes, np.concatenate(bits) if bits else np.empty(0, bool), slot


def find_slots(sizes: list[int], bits: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """The slot of each digest, or -1; an unknown digest may get any slot."""
    slot, left, rank, begin = np.full(len(digests), -1), np.arange(len(digests)), np.cumsum(bits) - 1, 0
    for level, size in enumerate(sizes):
        at = begin + _places(digests[left], level, size)
        slot[left[bits[at]]] = rank[at[bits[at]]]
        left, begin = left[~bits[at]], begin + size
    return slot


def digest_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, chars, digest)`` of each row: its code points, and SHA-256 of the text without white space.  A null text is empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("chars", pa.int64()), ("digest", pa.binary())])

    def run(batches):
        for texts in slices(batches):
            solid = IS_WORD[texts.data]
            packed, bounds = texts.data[solid].data, np.append(0, np.cumsum(solid))[texts.offsets].tolist()
            digests = [hashlib.sha256(packed[i:j]).digest() for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(sum_within((texts.data & 0xC0) != 0x80, texts.offsets)), pa.array(digests, pa.binary())], schema=schema)

    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("doc_id"), "text").mapInArrow(run, DIGEST)


def _parts(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, 4)


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def index_digests(rows: DataFrame, n_rows: int, least: int = 1) -> DataFrame:
    """An index of the texts that ``rows(doc_id, chars, digest)`` holds at least ``least`` times, one row per shard.

    Of equal texts, the row with the most code points and then the smallest id is the one the slot points to.
    Rows are combined before they are shuffled, so a text with very many copies is not gathered anywhere.
    """
    shards = max(1, n_rows // SHARD_ROWS)
    best = F.max(F.struct("chars", F.bitwise_not("doc_id").alias("turned")))
    known = rows.groupBy("digest").agg(F.count("*").alias("size"), best.alias("best")).where(F.col("size") >= least)

    def build(table: pa.Table) -> pa.Table:
        digests = _parts(table.column("digest"))
        sizes, bits, slot = perfect_hash(digests)
        order = np.argsort(slot)
        numbers = {c: table.column(c).to_numpy()[order] for c in ("owner", "size", "chars")}
        row = (table.column("shard")[0].as_py(), shards, int(numbers["size"].sum()), sizes, np.packbits(bits).tobytes(), digests[order].tobytes(), *(n.tobytes() for n in numbers.values()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 5]
        return pa.table([pa.array([value], kind) for value, kind in zip(row, kinds, strict=True)], names=[c.split()[0] for c in INDEX.split(", ")])

    flat = known.select(_shard(shards).alias("shard"), "digest", "size", "best.chars", F.bitwise_not("best.turned").alias("owner"))
    return materialise(flat.groupBy("shard").applyInArrow(build, INDEX), "digest-index")


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with ``keep_id``, ``group_size`` and ``kept`` from the index; null where it does not know the text.

    A shard whose texts have very many copies is sent to several tasks, which share its rows by id.
    """
    shards = index.agg(F.max("shards")).first()[0] or 1
    # At most one entry per SHARD_ROWS indexed rows.
    crowded = index.where(F.col("n_rows") >= SHARD_ROWS).select("shard", (1 + F.floor(F.col("n_rows") / SHARD_ROWS)).alias("copies"))
    dealt = rows.withColumn("shard", _shard(shards)).join(F.broadcast(crowded), "shard", "left")
    dealt = dealt.withColumn("copy", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.coalesce("copies", F.lit(1)))).drop("copies")
    copied = index.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("n_rows") / SHARD_ROWS))))

    def search(own: pa.Table, known: pa.Table) -> pa.Table:
        own = own.select(["doc_id", "chars", "digest"])
        n = own.num_rows
        if not n or not known.num_rows:
            return pa.table([*own.columns, pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.bool_())], names=[*own.column_names, "keep_id", "group_size", "kept"])
        (one,) = known.to_pylist()
        digests, held = _parts(own.column("digest")), np.frombuffer(one["digests"], "<u8").reshape(-1, 4)
        slot = find_slots(one["levels"], np.unpackbits(np.frombuffer(one["bits"], np.uint8), count=sum(one["levels"])).astype(bool), digests)
        missing = (slot < 0) | (held[slot] != digests).any(axis=1)
        owner, size, chars = (np.frombuffer(one[c], np.int64)[slot] for c in ("owners", "sizes", "chars"))
        chosen = np.flatnonzero(~missing & (own.column("doc_id").to_numpy() == owner) & (own.column("chars").to_numpy() == chars))
        kept = np.zeros(n, bool)
        kept[chosen[np.unique(slot[chosen], return_index=True)[1]]] = True
        return pa.table([*own.columns, *(pa.array(v, mask=missing) for v in (owner, size, kept))], names=[*own.column_names, "keep_id", "group_size", "kept"])

    return dealt.groupBy("shard", "copy").cogroup(copied.groupBy("shard", "copy")).applyInArrow(search, FOUND)


def index_history(docs: DataFrame) -> DataFrame:
    """An index of all texts of ``docs`` for :func:`exact_duplicates`; may be written as Parquet and read again."""
    rows = materialise(digest_texts(docs), "text-digests")
    return index_digests(rows, rows.count())


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Per row ``(doc_id, keep_id, group_size, kept, digest)``: its group of equal texts and whether it is the one that stays.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored.  The row with the most code points stays, then the one with the
    smallest id; a missing id comes last.  Of rows that repeat an id and its text one stays.  Null, empty and blank texts are all equal.
    A text that ``history`` knows is never kept: ``keep_id`` and ``group_size`` are those of the history.
    """
    rows = materialise(digest_texts(docs), "text-digests")
    told = []
    if history is not None:
        looked = materialise(look_up(rows, history), "known-texts")
        told.append(looked.where("keep_id IS NOT NULL").withColumn("kept", F.lit(False)))
        rows = looked.where("keep_id IS NULL").select("doc_id", "chars", "digest")
    found = look_up(rows, index_digests(rows, rows.count(), least=2))
    told.append(found.select("doc_id", "chars", "digest", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), F.coalesce("kept", F.lit(True)).alias("kept")))
    every = told[0] if len(told) == 1 else told[0].unionByName(told[1])
    known = lambda c: F.nullif(F.col(c), F.lit(LAST)).alias(c)
    return every.select(known("doc_id"), known("keep_id"), "group_size", "kept", "digest")
