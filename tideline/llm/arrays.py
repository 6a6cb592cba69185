"""Texts of an Arrow batch as numpy byte arrays: words, hashes and digests without a Python loop per word.

Spark hands a partition to ``mapInArrow`` as record batches.  The bytes of a
string column lie end to end in one buffer, so white space, words and hashes
of thousands of documents are found with a few array operations.  Words are
runs of bytes other than space and ``\\t\\n\\v\\f\\r``; all of these are single
bytes in UTF-8, so no text is ever decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20  # text handled at once; a longer document is handled alone

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

PIECE = 4096  # bytes hashed with one row of keys; longer spans are hashed piece by piece
_KEYS = np.random.default_rng(20240601).integers(0, 1 << 64, PIECE, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """Some rows of a batch: their texts' bytes end to end, with ``n + 1`` offsets."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> memoryview:
        return self.data[self.offsets[i] : self.offsets[i + 1]].data


def slices(batches, column: str = "text", most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut batches into runs of whole rows of at most ``most`` bytes of text, or one longer row.  A null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        if texts.null_count:
            texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
        width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
            last = min(last, len(texts))
            yield Texts(batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last


@dataclass
class Words:
    """Spans of all words of some texts; words ``first[i]`` to ``first[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(texts: Texts) -> Words:
    inside = IS_WORD[texts.data]
    filled = np.flatnonzero(np.diff(texts.offsets))
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[texts.offsets[filled]] = False
    after[texts.offsets[filled + 1] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per span; equal bytes give equal hashes wherever they stand.

    Every place within a span has a random key, and the hash adds up keys times bytes, so no regular text
    makes spans collide more often than chance.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    pieces = np.maximum(1, -(-(ends - starts) // PIECE))
    last = np.cumsum(pieces)
    number = np.arange(last[-1]) - np.repeat(last - pieces, pieces)
    begin = np.repeat(starts, pieces) + number * PIECE
    length = np.minimum(np.repeat(ends, pieces) - begin, PIECE)
    upto = np.append(0, np.cumsum(length))
    sums = np.empty(len(begin), np.uint64)
    i = 0
    while i < len(begin):
        j = max(i + 1, int(np.searchsorted(upto, upto[i] + (1 << 18), "right")) - 1)
        own = length[i:j]
        place = np.arange(upto[j] - upto[i]) - np.repeat(upto[i:j] - upto[i], own)
        parts = np.zeros(len(place) + 1, np.uint64)
        np.cumsum(_KEYS[place] * (data[place + np.repeat(begin[i:j], own)] + np.uint64(1)), out=parts[1:])
        sums[i:j] = np.diff(parts[upto[i : j + 1] - upto[i]])
        i = j
    if len(begin) == len(starts):
        return mix(sums)
    parts = np.append(np.uint64(0), np.cumsum(mix(sums + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))))
    return np.where(pieces == 1, mix(sums[last - 1]), mix(np.diff(parts[np.append(0, last)])))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    return hash_spans(data, words.starts, words.ends)


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` consecutive items of one text, and where each window starts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    whole = np.ones(n, bool)
    for k in range(1, size):
        crossing = first[1:-1] - k
        whole[crossing[(crossing >= 0) & (crossing < n)]] = False
    at = np.flatnonzero(whole)
    return mix(out[at]), at


def sum_within(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in at least one span."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0
