"""Finding sequences that repeat across a corpus by super-k-mer partitioning.

Every window of ``size`` items (words or bytes) is assigned to its minimiser, the shorter sequence
inside it with the smallest hash.  Equal windows have equal minimisers.  Consecutive windows
mostly share theirs, so they travel together as one packed string (a super-k-mer) to the bucket of that
minimiser, and each bucket can be searched for repeats on its own.

Strings that occur often in one task's input are combined before the shuffle: the first and the last
occurrence are sent, all between them are known to repeat.  A passage found in every document
so sends two strings per task, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import Texts, hash_spans, mix, slices

BUCKET_BYTES = 8 << 20  # packed strings per bucket, about
PACKED_SHARE = 3.3  # bytes of packed strings per byte of text
SPANS = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("span", pa.int64())])


@dataclass
class Runs:
    """Runs of consecutive windows that share a minimiser; one entry per run, but for ``text``."""

    doc_id: np.ndarray
    part: np.ndarray
    start: np.ndarray  # index in its document of the first item of the first window
    windows: np.ndarray
    key: np.ndarray  # 32 bits of the minimiser's hash
    length: np.ndarray  # bytes of the packed string
    begin: np.ndarray  # where the packed string begins in ``text``
    text: np.ndarray

    def take(self, rows: np.ndarray) -> Runs:
        """These runs in this order, with their strings end to end."""
        columns = [getattr(self, f.name)[rows] for f in fields(self)[:-2]]
        return Runs(*columns, np.cumsum(columns[-1]) - columns[-1], gather(self.text, self.begin[rows], columns[-1]))

    def content(self) -> np.ndarray:
        """A hash of each packed string."""
        return hash_spans(self.text, self.begin, self.begin + self.length)


def gather(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The given spans of ``data`` end to end."""
    view = data.data
    return np.frombuffer(b"".join([view[i:j] for i, j in zip(begin.tolist(), (begin + length).tolist(), strict=True)]), np.uint8)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return values if have == width else np.minimum(values[: have - width], values[width - have :])


def minimisers(grams: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of every ``width`` hashes in a row stands; among equal ones the leftmost counts."""
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    return (_sliding_least(ranked, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def minimiser_runs(grams: np.ndarray, first: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs of windows with one minimiser start, how many windows they have, and the minimiser's hash.

    ``grams[i]`` is the hash of the ``gram`` items from ``i`` on; items ``first[t]`` to ``first[t + 1]`` are text ``t``.
    """
    n = int(first[-1]) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    where = minimisers(grams, size - gram + 1)[:n]
    counts = np.maximum(np.diff(first) - size + 1, 0)
    texts = np.flatnonzero(counts)
    change = np.zeros(n + 1, bool)
    change[1:n] = where[1:] != where[:-1]
    change[first[texts]] = True
    change[np.minimum(first[texts] + counts[texts], n)] = True
    bounds = np.append(np.flatnonzero(change[:n]), n)
    starts, windows = bounds[:-1], np.diff(bounds)
    inside = starts < (first[:-1] + counts)[np.searchsorted(first, starts, "right") - 1]
    starts, windows = starts[inside], windows[inside]
    return starts, windows, grams[where[starts]]


HEAD = (np.int64, np.int32, np.int32, np.int32, np.uint32, np.int32)


def _pack(runs: Runs, i: int, j: int) -> bytes:
    """Runs ``i`` to ``j``: columns by byte place, ids as differences, then the strings, compressed together."""
    columns = [getattr(runs, f.name)[i:j] for f in fields(runs)[:-2]]
    columns[0] = np.diff(columns[0], prepend=0)
    head = [c.astype(k).view(np.uint8).reshape(-1, np.dtype(k).itemsize).T.tobytes() for c, k in zip(columns, HEAD, strict=True)]
    text = runs.text[runs.begin[i] : runs.begin[j - 1] + runs.length[j - 1]]
    return zstandard.ZstdCompressor(level=1).compress(b"".join([(j - i).to_bytes(8, "little"), *head, text.tobytes()]))


def _unpack(packed: bytes) -> Runs:
    data = zstandard.ZstdDecompressor().decompress(packed)
    n, at, columns = int.from_bytes(data[:8], "little"), 8, []
    for kind in HEAD:
        width = np.dtype(kind).itemsize
        columns.append(np.frombuffer(data, np.uint8, n * width, at).reshape(width, n).T.copy().view(kind).reshape(-1).astype(np.int64))
        at += n * width
    columns[0] = np.cumsum(columns[0])
    return Runs(*columns, np.cumsum(columns[-1]) - columns[-1], np.frombuffer(data, np.uint8, offset=at))


def group_equal(groups: list[np.ndarray], runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs ordered by ``groups`` and then by origin; where each group begins in that order, and its number for every run."""
    order = np.lexsort((runs.start, runs.part, runs.doc_id, *groups[::-1]))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([g[order][1:] != g[order][:-1] for g in groups], axis=0)
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def settle_equal(runs: Runs, every: bool) -> tuple[np.ndarray, np.ndarray]:
    """Compare whole strings first: rows that repeat from end to end, and one row per string still to be searched.

    With ``every`` all occurrences of a repeated string count, otherwise all but the first.  Strings whose
    minimiser no other string has need no search.
    """
    order, begins, group = group_equal([runs.key, runs.content()], runs)
    first = order[begins][group]
    differs = (runs.doc_id[order] != runs.doc_id[first]) | (runs.part[order] != runs.part[first]) | (runs.start[order] != runs.start[first])
    if every:
        differs = np.bincount(group, differs, len(begins))[group] > 0
    one = order[begins]
    _, key, count = np.unique(runs.key[one], return_inverse=True, return_counts=True)
    return order[differs], one[count[key] > 1]


def window_spans(runs: Runs, row: np.ndarray, window: np.ndarray, size: int) -> pa.RecordBatch:
    """Spans of the given windows, sorted by row and window; neighbours that follow each other become one."""
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(window) != 1)
    begins = np.flatnonzero(new)
    return spans(runs, row[begins], window[begins], np.diff(np.append(begins, len(row))) + size - 1)


def spans(runs: Runs, rows: np.ndarray, first: np.ndarray | int, items: np.ndarray) -> pa.RecordBatch:
    """Output rows: ``items`` items from ``first`` on within runs ``rows``, as start * 2**32 + items."""
    return pa.RecordBatch.from_arrays([pa.array(runs.doc_id[rows]), pa.array(runs.part[rows].astype(np.int32)), pa.array(((runs.start[rows] + first) << 32) + items)], schema=SPANS)


def repeated_spans(docs: DataFrame, size: int, pack: Callable[[Texts], tuple[Runs, np.ndarray]], search: Callable[[Runs], list[pa.RecordBatch]]) -> DataFrame:
    """``(doc_id, part, span)`` of what repeats in ``docs(doc_id, part, text)``.

    ``pack`` cuts texts into runs and gives each minimiser's hash; ``search`` gets all runs of a bucket.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    each = max(3, int(PACKED_SHARE * text_bytes / BUCKET_BYTES / partitions) + 1)
    buckets = partitions * each
    packed = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), ("content", pa.binary())])

    def send(batches):
        turn = 0
        for texts in slices(batches):
            runs, minimiser = pack(texts)
            if not len(minimiser):
                continue
            bucket = (mix(minimiser) % np.uint64(buckets)).astype(np.int64)
            order, begins, group = group_equal([bucket, runs.content()], runs)
            ends = np.append(begins[1:], len(order))
            place = np.arange(len(order))
            between = (place > begins[group]) & (place < ends[group] - 1)
            out = []
            if between.any():
                rows = order[between]
                low, high = order[begins[group[between]]], order[ends[group[between]] - 1]
                origin = lambda r: np.stack([runs.doc_id[r], runs.part[r], runs.start[r]])
                rows = rows[(origin(rows) != origin(low)).any(axis=0) & (origin(rows) != origin(high)).any(axis=0)]
                if len(rows):
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, SPANS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                        writer.write_batch(spans(runs, rows, 0, runs.windows[rows] + size - 1))
                    turn += 1
                    out.append((int(minimiser[0] + np.uint64(turn)) % buckets, True, sink.getvalue().to_pybytes()))
            sent = np.sort(order[~between])
            sent = sent[np.argsort(bucket[sent], kind="stable")]
            runs = runs.take(sent)
            cuts = np.flatnonzero(np.diff(bucket[sent], prepend=-1))
            for i, j in zip(cuts.tolist(), [*cuts[1:].tolist(), len(sent)], strict=True):
                out.append((int(bucket[sent[i]]), False, _pack(runs, i, j)))
            for k in range(0, len(out), 500):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out[k : k + 500], strict=True), packed, strict=True)], schema=packed)

    def receive(batches):
        current, held = None, []
        for batch in batches:
            for bucket, known, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if known:
                    yield from pa.ipc.open_stream(content)
                    continue
                if bucket != current and held:
                    yield from search(_join(held))
                    held = []
                current = bucket
                held.append(_unpack(content))
        if held:
            yield from search(_join(held))

    sent = docs.mapInArrow(send, "bucket int, known boolean, content binary")
    dealt = sent.repartitionById(partitions, F.col("bucket") % partitions).sortWithinPartitions("bucket")
    return dealt.mapInArrow(receive, "doc_id bigint, part int, span bigint")


def _join(parts: list[Runs]) -> Runs:
    columns = {f.name: np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Runs)}
    columns["begin"] = np.cumsum(columns["length"]) - columns["length"]
    return Runs(**columns)


def attach_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the array ``spans`` of each row; a document's spans are bounded by its own length."""
    grouped = found.groupBy("doc_id", "part").agg(F.collect_list("span").alias("spans"))
    return docs.join(grouped, ["doc_id", "part"], "left")
