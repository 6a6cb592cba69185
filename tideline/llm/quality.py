"""Quality rules for documents: repetition, length, and how well a public tokenizer's vocabulary fits the text.

Prose in a language that a vocabulary was made for takes few tokens per character and seldom falls back to
single bytes, and its tokens vary.  Tables, shouting, symbols and mojibake do not look so.  Each language has a band
for each measure, and a document outside any band is rejected.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tideline.llm.arrays import Texts, Words, covered, find_words, hash_spans, slices, sum_within, window_hashes, word_hashes
from tideline.llm.bpe import SLICE, Table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
MEASURES = ("chars_per_token", "fallback_share", "token_entropy", "stutter_share")
REPEAT_WINDOW = 8

# Per language: least and most characters per token, most byte fallback, least token entropy.
# None holds for all other languages and scripts, of which a vocabulary may know little.
BANDS = {
    "en": (1.7, 12.0, 0.05, 0.35),
    "de": (1.7, 12.0, 0.05, 0.35),
    "fr": (1.5, 12.0, 0.05, 0.35),
    "es": (1.5, 12.0, 0.05, 0.35),
    None: (0.2, 16.0, 0.95, 0.3),
}
MOST_SYMBOLS = 0.1  # of the characters in words
MOST_STUTTER = 0.25  # of the words


class Pieces(Table):
    """Pieces of words under a sentencepiece vocabulary with byte fallback."""

    def __init__(self, model: bytes):
        super().__init__()
        self.model, self.is_byte = pieces(model)

    def tokens(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.model.encode([s.decode("utf-8", "replace") for s in stretches], num_threads=1)
        return np.array([i for own in ids for i in own], np.int64), np.array([len(own) for own in ids], np.int64)


@lru_cache(maxsize=1)
def pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """The vocabulary, and which of its pieces are single bytes."""
    words = sentencepiece.SentencePieceProcessor(model_proto=model)
    return words, np.array([words.is_byte(i) or words.is_unknown(i) for i in range(words.get_piece_size())])


def repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(texts.data)]
    own = np.searchsorted(texts.offsets, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(texts.data))[np.searchsorted(breaks, starts)], texts.offsets[own + 1])
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, own = starts[filled], ends[filled], own[filled]
    line = hash_spans(texts.data, starts, ends)
    order = np.lexsort((line, own))
    again = (np.diff(line[order]) == 0) & (np.diff(own[order]) == 0)
    return np.bincount(own[order[1:][again]], minlength=len(texts))


def repeated_words(hashes: np.ndarray, words: Words) -> np.ndarray:
    """Per text, the words in windows that occur twice or more in it."""
    window, at = window_hashes(hashes, words.first, REPEAT_WINDOW)
    own = np.searchsorted(words.first, at, "right") - 1
    order = np.lexsort((window, own))
    again = (np.diff(window[order]) == 0) & (np.diff(own[order]) == 0)
    twice = np.zeros(len(order), bool)
    twice[order[1:][again]] = True
    twice[order[:-1][again]] = True
    return sum_within(covered(len(words.starts), at[twice], at[twice] + REPEAT_WINDOW), words.first)


def measure_quality(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with the counts and measures that the rules need.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines that repeat an earlier one),
    ``n_repeat_words`` (words in 8-word windows that occur twice or more), ``n_tokens``, ``chars_per_token``,
    ``fallback_share`` (tokens that are single bytes), ``token_entropy`` (bits per token, as a share of the most that
    so many tokens can have) and ``stutter_share`` (words equal to the word before).  Texts without words have zeros.  Columns of these names are replaced.
    """
    model = Path(model_file).read_bytes()
    docs = docs.drop(*COUNTS, *MEASURES)

    def run(batches):
        table = Pieces(model)
        for texts in slices(batches, most=SLICE):
            words = find_words(texts)
            ids, counts = table.look_up(texts.data, words.starts, words.ends)
            tokens = np.append(0, np.cumsum(counts))[words.first]
            n_tokens = np.diff(tokens)
            inside = (texts.data & 0xC0) != 0x80
            chars = np.append(0, np.cumsum(inside, dtype=np.int64))
            word_chars = sum_within(chars[words.ends] - chars[words.starts], words.first)
            own = np.repeat(np.arange(len(texts), dtype=np.int64), n_tokens)
            kinds, seen = np.unique(own << 32 | ids, return_counts=True)
            of = kinds >> 32
            share = seen / n_tokens[of]
            entropy = np.bincount(of, -share * np.log2(share), len(texts)) / np.log2(np.maximum(n_tokens, 2))
            some = np.maximum(n_tokens, 1)
            hashes = word_hashes(texts.data, words)
            again = np.zeros(len(hashes), bool)
            again[1:] = hashes[1:] == hashes[:-1]
            again[words.first[:-1][words.counts > 0]] = False
            found = (words.counts, word_chars, sum_within(SYMBOLS[texts.data], texts.offsets), repeated_lines(texts, words), repeated_words(hashes, words), n_tokens, word_chars / some, sum_within(table.is_byte[ids], tokens) / some, entropy, sum_within(again, words.first) / np.maximum(words.counts, 1))
            yield pa.RecordBatch.from_arrays([*texts.rows.columns, *map(pa.array, found)], [*texts.rows.schema.names, *COUNTS, *MEASURES])

    schema = StructType([*docs.schema, *(StructField(c, LongType()) for c in COUNTS), *(StructField(c, DoubleType()) for c in MEASURES)])
    return docs.mapInArrow(run, schema)


def judge_quality(docs: DataFrame, model_file: str, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """:func:`measure_quality` with ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``least_words`` words or with more than ``most_repeated`` percent of its
    words in repeated windows; null and empty texts do.  It is kept if it passes them and lies within the bands of
    its ``lang`` (a null or unknown one has the widest).  Repeated rows are judged alike.
    """
    measured = measure_quality(docs.drop("base_failed", "kept"), model_file)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))

    def inside(band: tuple[float, float, float, float]):
        return F.col("chars_per_token").between(band[0], band[1]) & (F.col("fallback_share") <= band[2]) & (F.col("token_entropy") >= band[3])

    verdict = F.when(F.col("lang").isNull(), inside(BANDS[None]))
    for lang, band in BANDS.items():
        verdict = verdict if lang is None else verdict.when(F.col("lang") == lang, inside(band))
    prose = (F.col("n_symbols") <= MOST_SYMBOLS * F.col("word_chars")) & (F.col("stutter_share") <= MOST_STUTTER)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & prose & verdict.otherwise(inside(BANDS[None])))
