"""Removing byte sequences that have occurred before, by sorting suffixes with a difference cover.

A suffix array of a whole corpus needs several shuffles of many bytes per input byte.  Only
suffixes that agree in their first bytes have to meet, though, so the suffixes are dealt to buckets by the
minimiser of their first ``size`` bytes, in packed runs.  In each bucket, strings that are equal from end to end are
settled first.  Equal suffixes have their minimiser at one and the same place, so half of ``size`` agrees on one side of
it; strings that share neither side with another are left out.  The suffixes of the remaining ones are sorted:

1. sort the suffixes at two of three positions by their first three symbols and name these triples;
2. where names repeat, sort the sequence of names in the same way;
3. sort the remaining third by first symbol and following rank, and merge it in;
4. neighbours in this order that share their first ``size`` bytes are one repeated string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import Texts, covered, hash_spans, slices
from tideline.llm.storage import NO_ID, materialise, with_row_key
from tideline.llm.superkmers import Runs, attach_spans, minimiser_runs, minimisers, repeated_spans, settle_equal, spans, window_spans

GRAM_BYTES = 12


def _name(s: np.ndarray, at: np.ndarray, symbols: int) -> np.ndarray:
    """Ranks, from 1, of the two or three symbols from each position on; equal ones share one."""
    key = s[at] << 32 | s[at + 1]
    if symbols == 3:
        key = np.unique(key, return_inverse=True)[1] << 32 | s[at + 2]
    return np.unique(key, return_inverse=True)[1] + 1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` (positive integers) in the order of the suffixes that start there."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([ones, twos])
    names = _name(s, sampled, 3)
    if names.max() < len(names):
        order = suffix_array(names)
        names[order] = np.arange(1, len(names) + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sampled] = names
    by_rank = np.empty(len(sampled), np.int64)
    by_rank[names - 1] = sampled
    by_rank = by_rank[by_rank < n]

    rest = np.arange(0, n, 3)
    rest = rest[np.lexsort((rank[rest + 1], s[rest]))]
    # How many sampled suffixes come before each of the rest: those at positions 1, 4, 7... and those at 2, 5, 8...
    one = by_rank[by_rank % 3 == 1]
    two = by_rank[by_rank % 3 == 2]
    before = np.searchsorted(s[one] << 32 | rank[one + 1], s[rest] << 32 | rank[rest + 1])
    pairs = _name(s, np.concatenate([two, rest]), 2)
    before += np.searchsorted(pairs[: len(two)] << 32 | rank[two + 2], pairs[len(two) :] << 32 | rank[rest + 2])
    merged = np.empty(n, np.int64)
    place = before + np.arange(len(rest))
    merged[place] = rest
    free = np.ones(n, bool)
    free[place] = False
    merged[free] = by_rank
    return merged


def _same_prefix(text: np.ndarray, left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Whether ``size`` bytes agree at each pair of positions."""
    eight = np.zeros(len(text) + 8, np.uint64)
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    for k in range(8):
        eight = eight << np.uint64(8) | padded[k : k + len(eight)]
    pairs = np.arange(len(left))
    for k in [*range(0, size - 7, 8), size - 8]:
        pairs = pairs[eight[left[pairs] + k] == eight[right[pairs] + k]]
    same = np.zeros(len(left), bool)
    same[pairs] = True
    return same


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM_BYTES`` bytes from each byte on."""
    have, grams = 1, data.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019)
    while have < GRAM_BYTES:
        step = min(have, GRAM_BYTES - have)
        joined = grams * np.uint64(0xD6E8FEB86659FD93 + 2 * have)
        joined[:-step] += grams[step:]
        grams, have = joined, have + step
    grams ^= grams >> np.uint64(32)
    return grams * np.uint64(0x9FB21C651E98DF25)


def _may_repeat(runs: Runs, size: int) -> np.ndarray:
    """Rows of the strings that share half of ``size`` bytes, on one side of the minimiser, with another string.

    A repeated window includes the minimiser and at least that much on its left or on its right.
    """
    middle = minimisers(_gram_hashes(runs.text), size - GRAM_BYTES + 1)[runs.begin]
    half = (size - GRAM_BYTES) // 2
    shared = np.zeros(len(middle), bool)
    for begin, end in ((middle - half, middle + GRAM_BYTES), (middle, middle + GRAM_BYTES + half)):
        rows = np.flatnonzero((begin >= runs.begin) & (end <= runs.begin + runs.length))
        _, side, count = np.unique(hash_spans(runs.text, begin[rows], end[rows]), return_inverse=True, return_counts=True)
        shared[rows[count[side] > 1]] = True
    return np.flatnonzero(shared)


def _pack_bytes(size: int):
    def pack(texts: Texts):
        grams = _gram_hashes(texts.data)
        at, windows, minimiser = minimiser_runs(grams, texts.offsets, size, GRAM_BYTES)
        owner = np.searchsorted(texts.offsets, at, "right") - 1
        ids, part = (texts.rows.column(c).to_numpy(zero_copy_only=False)[owner] for c in ("doc_id", "part"))
        return Runs(ids, part, at - texts.offsets[owner], windows, minimiser.astype(np.uint32), windows + size - 1, at, texts.data), minimiser

    return pack


def _search_bytes(size: int):
    def search(runs: Runs):
        repeated, left = settle_equal(runs, every=False)
        if len(repeated):
            yield spans(runs, repeated, 0, runs.windows[repeated] + size - 1)
        if not len(left):
            return
        some = runs.take(left)
        some = some.take(_may_repeat(some, size))
        if not len(some.begin):
            return
        order = suffix_array(some.text.astype(np.int64) + 1)
        row = np.searchsorted(some.begin, order, "right") - 1
        window = order - some.begin[row]
        whole = window < some.windows[row]
        order, row, window = order[whole], row[whole], window[whole]
        group = np.append(0, np.cumsum(~_same_prefix(some.text, order[:-1], order[1:], size)))
        shared = np.bincount(group)[group] > 1
        row, window, group = row[shared], window[shared], group[shared]
        by_origin = np.lexsort((some.start[row] + window, some.part[row], some.doc_id[row], group))
        later = by_origin[np.flatnonzero(np.diff(group[by_origin], prepend=-1) == 0)]
        later = later[np.lexsort((window[later], row[later]))]
        if len(later):
            yield window_spans(some, row[later], window[later], size)

    return search


def remove_repeated_bytes(docs: DataFrame, size: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``size`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same document.  Texts are taken as
    UTF-8, strings never cross documents and are judged on the input.  Takes ``doc_id`` (integer) and
    ``text``; other columns are ignored.  Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes (which may cut a
    character).  Null texts are empty.  Rows that repeat in full count as one document.
    Rows that share only an id, or have none, are documents of their own; those without an id come first.
    """
    if size < GRAM_BYTES:
        raise ValueError(f"size must be at least {GRAM_BYTES}")
    docs = with_row_key(docs)
    found = materialise(repeated_spans(docs, size, _pack_bytes(size), _search_bytes(size)), "repeated-bytes")

    def rest(batches):
        for texts in slices(batches):
            taken = texts.rows.column("spans")
            lists = np.flatnonzero(np.asarray(taken.is_valid()))
            span = taken.flatten().to_numpy()
            begin = np.repeat(texts.offsets[lists], np.diff(taken.drop_null().offsets.to_numpy())) + (span >> 32)
            gone = covered(len(texts.data), begin, begin + (span & 0xFFFFFFFF))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            opens[filled] = gone[filled]
            ends = np.append(0, np.cumsum(~gone))[texts.offsets]
            kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(texts.data[~gone])])
            length = np.diff(texts.offsets)
            n_spans = np.diff(np.append(0, np.cumsum(opens))[texts.offsets])
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(length), pa.array(length - np.diff(ends)), pa.array(n_spans), kept], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kept = attach_spans(docs, found).select("doc_id", "text", "spans").mapInArrow(rest, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
