"""Removing word sequences that occur more than once in a corpus.

Windows of consecutive words are found by super-k-mer partitioning.  In each bucket the windows'
hashes are sorted, and a window counts as repeated when its hash stands next to an equal one
of another origin.  Two different windows are taken for equal only if two 64-bit hashes (the window's
and, in part, its minimiser's) agree at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import Texts, Words, covered, find_words, slices, window_hashes, word_hashes
from tideline.llm.storage import NO_ID, materialise, with_row_key
from tideline.llm.superkmers import Runs, attach_spans, minimiser_runs, repeated_spans, settle_equal, spans, window_spans

GRAM_WORDS = 5


def join_words(data: np.ndarray, words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen words, each followed by a space, end to end; and where each begins (with the end last)."""
    starts, lengths = words.starts[chosen], (words.ends - words.starts)[chosen] + 1
    begins = np.append(0, np.cumsum(lengths))
    index = np.repeat(starts - begins[:-1], lengths) + np.arange(begins[-1])
    out = data[np.minimum(index, len(data) - 1)] if len(data) else np.empty(0, np.uint8)
    out[begins[1:] - 1] = 0x20
    return out, begins


def _pack_words(size: int):
    def pack(texts: Texts):
        words = find_words(texts)
        hashes = word_hashes(texts.data, words)
        grams = hashes.copy()
        for k in range(1, GRAM_WORDS):
            grams[:-k] = grams[:-k] * np.uint64(0x9FB21C651E98DF25) ^ (hashes[k:] >> np.uint64(k))
        grams *= np.uint64(0xD6E8FEB86659FD93)
        grams ^= grams >> np.uint64(29)
        at, windows, minimiser = minimiser_runs(grams, words.first, size, GRAM_WORDS)
        joined, begins = join_words(texts.data, words, np.arange(len(words.starts)))
        owner = np.searchsorted(words.first, at, "right") - 1
        ids, part = (texts.rows.column(c).to_numpy(zero_copy_only=False)[owner] for c in ("doc_id", "part"))
        begin = begins[at]
        return Runs(ids, part, at - words.first[owner], windows, minimiser.astype(np.uint32), begins[at + windows + size - 1] - begin, begin, joined), minimiser

    return pack


def _search_words(size: int):
    def search(runs: Runs):
        repeated, left = settle_equal(runs, every=True)
        if len(repeated):
            yield spans(runs, repeated, 0, runs.windows[repeated] + size - 1)
        if not len(left):
            return
        some = runs.take(left)
        texts = Texts(None, some.text, np.append(some.begin, len(some.text)))
        words = find_words(texts)
        windows, at = window_hashes(word_hashes(some.text, words), words.first, size)
        row = np.searchsorted(words.first, at, "right") - 1
        order = np.lexsort((windows, some.key[row]))
        same = (np.diff(windows[order]) == 0) & (np.diff(some.key[row][order]) == 0)
        twice = np.zeros(len(order), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        if twice.any():
            yield window_spans(some, row[twice], (at - words.first[row])[twice], size)

    return search


def remove_repeated_words(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs anywhere else.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored.  Windows never cross documents and are
    judged on the input; all occurrences go, the first included.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by single spaces.
    Null and empty texts have no words.  Rows that repeat in full count as one document.
    Rows that share only an id, or have none, are documents of their own.
    """
    docs = with_row_key(docs)
    found = materialise(repeated_spans(docs, window_words, _pack_words(window_words), _search_words(window_words)), "repeated-words")

    def rest(batches):
        for texts in slices(batches):
            words = find_words(texts)
            taken = texts.rows.column("spans")
            lists = np.flatnonzero(np.asarray(taken.is_valid()))
            span = taken.flatten().to_numpy()
            begin = np.repeat(words.first[lists], np.diff(taken.drop_null().offsets.to_numpy())) + (span >> 32)
            gone = covered(len(words.starts), begin, begin + (span & 0xFFFFFFFF))
            kept = np.append(0, np.cumsum(~gone))[words.first]
            joined, begins = join_words(texts.data, words, np.flatnonzero(~gone))
            ends = begins[kept]
            filled = np.flatnonzero(np.diff(kept))
            inner = np.ones(len(joined), bool)
            inner[ends[filled + 1] - 1] = False
            offsets = np.append(0, np.cumsum(inner))[ends].astype(np.int32)
            text = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(joined[inner]))
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(words.counts), pa.array(words.counts - np.diff(kept)), text], ["doc_id", "n_words", "n_removed", "text"])

    kept = attach_spans(docs, found).select("doc_id", "text", "spans").mapInArrow(rest, "doc_id bigint, n_words bigint, n_removed bigint, text string")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
