"""Near-duplicate documents: MinHash bands propose pairs, full shingle sets confirm them, links join groups.

1. A document's words, lower-cased in A-Z, become a set of hashed word shingles.
   Documents with one and the same set form a class, and only its smallest id goes on, so
   a text copied a million times costs one row per task.
2. 576 universal hash functions give 576 minima, cut into 72 bands of 8.  Two sets of
   similarity 0.8 share no band with a probability of 2e-6, two of similarity 0.4 share one with 0.05.
3. In every band bucket all members are compared with one of them, its hub.  Where the members then
   still belong to different components, those outside the hub's are compared with another hub.
   A group of n copies so costs about n comparisons a turn, not n squared.  A pair is first judged
   by its sketches (one byte of each minimum), then confirmed by the exact overlap of the full sets.
4. What is left are pairs across components.  Their sketches only say which documents may belong
   together; each such cluster then compares its full sets, in blocks of bounded size.  Both steps
   report no more pairs than it takes to join their documents, so rows grow with documents, not with pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import LOWER, Texts, find_words, mix, slices, word_hashes
from tideline.llm.components import connected_components
from tideline.llm.storage import materialise

BANDS, ROWS = 72, 8
_rng = np.random.default_rng(7)
_FACTOR = _rng.integers(0, 1 << 31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32)
SKETCH_MARGIN = 0.06  # 3.6 standard deviations of the similarity estimated from 576 minima
HUB_TURNS = 3  # hubs tried in a bucket before all its pairs across components are compared
BLOCK = 4096  # bucket members compared at once; larger buckets are compared block by block
SET_BLOCK, SET_SHINGLES = 1024, 1 << 21  # documents of a cluster, and shingles of theirs, on each side of a block of full sets


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``size``-word shingles; a shorter text is one shingle."""
    data = LOWER[texts.data]
    words = find_words(Texts(texts.rows, data, texts.offsets))
    hashes = word_hashes(data, words)
    sets = []
    for i, j in zip(words.first[:-1], words.first[1:], strict=True):
        own = hashes[i:j]
        n = min(size, len(own))
        if not n:
            sets.append(np.empty(0, np.uint64))
            continue
        joined = np.full(len(own) - n + 1, n, np.uint64)
        for k in range(n):
            joined = joined * np.uint64(0xD6E8FEB86659FD93) + own[k : len(own) - n + 1 + k]
        sets.append(np.unique(mix(joined)))
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 128):  # so that a block stays in the processor's cache
        block = short[k : k + 128] * _FACTOR
        block += _SHIFT
        np.minimum(low, block.min(axis=1), out=low)
    return low


def _signatures(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("same1", pa.int64()), ("same2", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])
    place = np.arange(BANDS, dtype=np.uint64)

    def run(batches):
        for texts in slices(batches):
            rows = []
            for doc_id, own in zip(texts.rows.column("doc_id").to_pylist(), shingle_sets(texts, size), strict=True):
                if not len(own):
                    rows.append((doc_id, 0, 0, 0, [], b""))
                    continue
                low = minima(own)
                band = place + np.uint64(1)
                for part in low.reshape(BANDS, ROWS).T:
                    band = mix(band * np.uint64(0xD6E8FEB86659FD93) + part)
                same = (int(own.sum()), int(mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum()))
                rows.append((doc_id, len(own), *(s - (1 << 63) for s in same), band.view(np.int64), mix(low.astype(np.uint64)).astype(np.uint8).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return run


SIGNATURE = "doc_id bigint, n_shingles bigint, same1 bigint, same2 bigint, bands array<bigint>, sketch binary"


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _confirm(size: int, percent: int):
    """Keep pairs ``(a, b, text, other)`` whose shingle sets overlap by at least ``percent`` of their union."""

    def run(batches):
        for batch in batches:
            for texts in slices([batch]):
                others = next(iter(slices([texts.rows], "other", 1 << 62)))
                keep = [_similar(x, y, percent) for x, y in zip(shingle_sets(texts, size), shingle_sets(others, size), strict=True)]
                yield texts.rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _joining(i: int, others: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Of ``others``, one of each label; from then on, all that bear one of these labels bear that of ``i``."""
    joined, at = np.unique(label[others], return_index=True)
    if len(joined):
        label[np.isin(label, joined)] = label[i]
    return others[at]


def _pairs(ids: np.ndarray, found: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    x = np.repeat(ids[[i for i, _ in found]], [len(j) for _, j in found])
    y = ids[np.concatenate([j for _, j in found])]
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])


def _join_by_sets(rows: list[tuple], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join the parts of one block of ``(cluster, low, high, own, doc_id, part, set)``, the ``low`` side first."""
    low, high = rows[0][1:3]
    own, ids, part = (np.array([r[k] for r in rows]) for k in (3, 4, 5))
    sizes = np.array([len(r[6]) for r in rows])
    offsets = np.append(0, np.cumsum(sizes))
    known, shingles = np.unique(np.concatenate([r[6] for r in rows]), return_inverse=True)
    label = np.unique(part, return_inverse=True)[1]
    side = int((own == low).sum())
    mine, found = np.zeros(len(known), np.int32), []
    for i in range(side):
        j = i + 1 if low == high else side
        if (label[j:] == label[i]).all():
            continue
        mine[shingles[offsets[i] : offsets[i + 1]]] = 1
        both = np.add.reduceat(mine[shingles[offsets[j] :]], offsets[j:-1] - offsets[j])
        mine[shingles[offsets[i] : offsets[i + 1]]] = 0
        linked = 100 * both.astype(np.int64) >= percent * (sizes[i] + sizes[j:] - both)
        others = _joining(i, j + np.flatnonzero(linked & (label[j:] != label[i])), label)
        if len(others):
            found.append((i, others))
    if found:
        yield _pairs(ids, found)


def _likely(pairs: DataFrame, sketches: DataFrame, least: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches agree in at least ``least`` places."""
    mine = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("mine"))
    other = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("theirs"))

    def run(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("mine", "theirs"))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(axis=1) >= least))

    return pairs.join(mine, "a").join(other, "b").select("a", "b", "mine", "theirs").mapInArrow(run, "a bigint, b bigint")


def _dealt(members: DataFrame, blocks: Column, *columns: str) -> DataFrame:
    """``members`` dealt to ``blocks`` sides, each met by every side including itself: adds ``low``, ``high`` and the row's ``own`` side."""
    sides = members.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return sides.select(columns[0], F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", *columns[1:])


def _across(members: DataFrame, least: int) -> DataFrame:
    """Likely pairs ``(a, b)`` between different parts of a bucket, from ``members(band, place, n, doc_id, part, sketch, bands)``.

    A pair counts only in the first band that its two members share.  Of a block's pairs, only those
    are reported that join documents which the block's earlier ones have not joined.
    """
    dealt = _dealt(members, F.ceil(F.col("n") / BLOCK).cast("int"), "band", "place", "doc_id", "part", "sketch", "bands")

    def compare(rows: list[tuple]):
        low, high, place = rows[0][1], rows[0][2], rows[0][4]
        own, ids, part = (np.array([r[k] for r in rows]) for k in (3, 5, 6))
        sketch = np.frombuffer(b"".join(r[7] for r in rows), np.uint8).reshape(len(rows), -1)
        bands = np.stack([r[8] for r in rows])
        label, found = np.arange(len(rows)), []
        for i in np.flatnonzero(own == low):
            j = np.flatnonzero((own == high) & (part != part[i]) & (label != label[i]))
            j = j[(sketch[j] == sketch[i]).sum(axis=1) >= least]
            j = _joining(i, j[(bands[j] == bands[i]).argmax(axis=1) == place], label)
            if len(j):
                found.append((i, j))
        if found:
            yield _pairs(ids, found)

    def rows_of(batches):
        for batch in batches:
            bands = batch.column("bands").flatten().to_numpy().reshape(-1, BANDS)
            yield from zip(*(c.to_pylist() for c in batch.columns[:-1]), bands, strict=True)

    def run(batches):
        for _, rows in groupby(rows_of(batches), lambda row: row[:3]):
            yield from compare(list(rows))

    return dealt.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high").mapInArrow(run, "a bigint, b bigint")


def _links(likely: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs that the full sets confirm."""
    likely = materialise(likely, "likely-pairs")
    if likely.isEmpty():
        return likely
    with_text = likely.join(texts.select(F.col("doc_id").alias("a"), "text"), "a").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
    return materialise(with_text.select("a", "b", "text", "other").mapInArrow(_confirm(size, percent), "a bigint, b bigint"), "links")


def _links_in_clusters(likely: DataFrame, parts: DataFrame, sizes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that join the parts of documents which ``likely`` pairs connect, confirmed by the full sets.

    All documents of such a cluster are compared with each other.  A text travels once for each side of its
    cluster, and most clusters have one; ``sizes(doc_id, n_shingles)`` keeps a block's sets small.
    """
    likely = materialise(likely, "likely-pairs")
    if likely.isEmpty():
        return likely
    clusters = materialise(connected_components(likely).select(F.col("id").alias("doc_id"), F.col("component_id").alias("cluster")), "clusters")
    sides = F.ceil(F.greatest(F.count("*") / SET_BLOCK, F.sum("n_shingles") / SET_SHINGLES)).cast("int")
    placed = clusters.join(clusters.join(sizes, "doc_id").groupBy("cluster").agg(sides.alias("sides")), "cluster").join(parts, "doc_id")
    dealt = _dealt(placed.join(texts, "doc_id"), F.col("sides"), "cluster", "doc_id", "part", "text")

    def rows_of(batches):
        for texts in slices(batches):
            for *row, own in zip(*(c.to_pylist() for c in texts.rows.columns[:-1]), shingle_sets(texts, size), strict=True):
                if len(own):
                    yield *row, own

    def run(batches):
        for _, rows in groupby(rows_of(batches), lambda row: row[:3]):
            yield from _join_by_sets(list(rows), percent)

    rows = dealt.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high", "own")
    return materialise(rows.mapInArrow(run, "a bigint, b bigint"), "links")


def _hub_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """Pairs ``(a, b)`` of each bucket's hub and the members that do not belong to its part yet.

    All buckets choose their hub by one order of the ids, another one in each turn, so
    members that share many buckets mostly meet the same hub in all of them and are compared with it once.
    """
    hub = F.min_by(F.struct("doc_id", "part"), F.xxhash64("doc_id", F.lit(turn))).alias("hub")
    hubs = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"), hub).where("low < high")
    apart = placed.join(hubs.select("band", "hub"), "band").where("part <> hub.part")
    return apart.select(F.least("hub.doc_id", "doc_id").alias("a"), F.greatest("hub.doc_id", "doc_id").alias("b")).distinct()


def _joined(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts(doc_id, part)`` after ``links`` have joined some of them."""
    if links.isEmpty():
        return parts
    part_of = lambda c: parts.select(F.col("doc_id").alias(c), F.col("part").alias(f"part_{c}"))
    between = links.join(part_of("a"), "a").join(part_of("b"), "b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))
    merged = connected_components(between).select(F.col("id").alias("part"), F.col("component_id").alias("final"))
    return materialise(parts.join(merged, "part", "left").select("doc_id", F.coalesce("final", "part").alias("part")), "groups")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether the row's id is that one).  A document with fewer words than a shingle is one
    shingle.  Empty and null texts are linked with nothing.  Rows that share an id
    count as one node of the link graph.  A row without an id has no component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = materialise(docs.mapInArrow(_signatures(shingle_words), SIGNATURE), "signatures")
    known = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = known.groupBy("same1", "same2", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    members = materialise(known.select("doc_id", "same1", "same2", "n_shingles").join(classes, ["same1", "same2", "n_shingles"]).select("doc_id", "first_id").distinct(), "classes")
    first = known.join(members.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id", "same1", "same2"])

    home = members.groupBy("doc_id").agg(F.min("first_id").alias("home"))
    one_id = members.join(home, "doc_id").where("first_id <> home").select(F.col("first_id").alias("a"), F.col("home").alias("b"))
    groups = connected_components(one_id).withColumnRenamed("id", "home")
    parts = materialise(home.join(groups, "home", "left").select("doc_id", F.coalesce("component_id", "home").alias("part")), "groups")

    buckets = first.select("doc_id", F.posexplode("bands").alias("place", "band"))
    shared = materialise(buckets.join(buckets.groupBy("band").count().where("count > 1").select("band"), "band"), "buckets")
    sketches = first.select("doc_id", "sketch")
    least = int(BANDS * ROWS * (percent / 100 - SKETCH_MARGIN))
    for turn in range(HUB_TURNS):
        likely = _likely(_hub_pairs(shared.join(parts, "doc_id"), turn), sketches, least)
        parts = _joined(parts, _links(likely, docs, shingle_words, percent))
    placed = shared.join(parts, "doc_id")
    mixed = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("n")).where("low < high").select("band", "n")
    likely = _across(placed.join(mixed, "band").join(first.select("doc_id", "sketch", "bands"), "doc_id"), least)
    links = _links_in_clusters(likely, parts, first.select("doc_id", "n_shingles"), docs, shingle_words, percent)
    parts = _joined(parts, links).withColumnRenamed("part", "component_id")
    return signed.select("doc_id", "n_shingles").join(parts, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce(F.coalesce("component_id", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
