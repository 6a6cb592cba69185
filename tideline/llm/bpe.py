"""Byte-level BPE encoding and decoding of whole corpora by replaying merges over a word table.

Most words of a corpus occur many times, so texts are cut at places where the split pattern always cuts (such
as before a space with a visible character behind it), and only distinct stretches are encoded.  All new ones of a batch
are encoded together: an inverted index lists, for each merge, the places where its pair stands.
Merges are applied in rank order over the whole table, and only the neighbours of a merged
place are looked up again.  Each document's ids are then gathered from the table.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tideline.llm.arrays import Texts, hash_spans, slices

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KNOWN_MOST = 500_000  # stretches a task remembers before it starts afresh, to bound its memory
SLICE = 2 << 20  # bytes of text encoded at once

_STARTS_WORD = np.ones(256, bool)
_STARTS_WORD[:0x21] = False
_STARTS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False  # may begin a white space character beyond ASCII
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?|*$%&#()<>@")] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True


def cuts(data: np.ndarray) -> np.ndarray:
    """Places where the split pattern cuts whatever stands around them.

    They are: before a space that a visible character follows, between a letter and a mark, and between a
    single newline after a visible character and a letter.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        cut[:-2] = (data[:-1] == 0x20) & _STARTS_WORD[data[1:]]
        cut[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        cut[2:-1] |= _VISIBLE[data[:-2]] & (data[1:-1] == 0x0A) & _LETTER[data[2:]]
    return cut


class Vocabulary:
    """Tokens by rank, and the rank that each pair of tokens merges to."""

    def __init__(self, content: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.text = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    self.pairs[left << 32 | right] = rank
        two = [[self.pairs.get(int(a) << 32 | int(b), -1) for b in self.byte] for a in self.byte]
        self.of_bytes = np.array(two, np.int64)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and how many each word has."""
        lengths = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        token = self.byte[data].tolist()
        n = len(token)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        ends = np.cumsum(lengths)
        for i in ends.tolist():
            after[i - 1] = -1
            if i < n:
                before[i] = -1
        pairs = self.pairs.get
        first = self.of_bytes[data[:-1], data[1:]]
        first[ends[:-1] - 1] = -1
        order = np.argsort(first, kind="stable")
        order = order[np.searchsorted(first[order], 0) :]
        begins = np.flatnonzero(np.diff(first[order], prepend=-1)).tolist()
        where = {int(first[order[i]]): order[i:j].tolist() for i, j in zip(begins, [*begins[1:], len(order)], strict=False)}
        queue = list(where)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            for i in sorted(where.pop(rank)):
                j = after[i]
                if token[i] < 0 or j < 0 or pairs(token[i] << 32 | token[j]) != rank:
                    continue
                token[i], token[j] = rank, -1
                right = after[i] = after[j]
                left = before[i]
                if right >= 0:
                    before[right] = i
                    if (new := pairs(rank << 32 | token[right])) is not None:
                        if new not in where:
                            where[new] = []
                            heapq.heappush(queue, new)
                        where[new].append(i)
                if left >= 0 and (new := pairs(token[left] << 32 | rank)) is not None:
                    if new not in where:
                        where[new] = []
                        heapq.heappush(queue, new)
                    where[new].append(left)
        token = np.array(token, np.int64)
        live = token >= 0
        return token[live], np.diff(np.append(0, np.cumsum(live))[np.append(0, ends)])


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


def spread(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given spans of ``values`` end to end."""
    total = np.cumsum(lengths)
    return values[np.repeat(begins - total + lengths, lengths) + np.arange(total[-1] if len(total) else 0)]


class Table:
    """The tokens of every stretch of text that a task has met so far, found by the stretch's hash."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.place = np.empty(0, np.int64)
        self.ids, self.begins, self.lengths = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def tokens(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all stretches end to end, and how many each has."""
        raise NotImplementedError

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given stretches end to end, and how many each has; new stretches are learned first."""
        distinct, first, number = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_MOST:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        known = self.hashes[np.minimum(at, len(self.hashes) - 1)] == distinct if len(self.hashes) else np.zeros(len(distinct), bool)
        if not known.all():
            new, view = first[~known], data.data
            ids, counts = self.tokens([bytes(view[i:j]) for i, j in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            self.place = np.append(self.place, len(self.lengths) + np.arange(len(counts)))
            self.begins = np.append(self.begins, len(self.ids) + np.cumsum(counts) - counts)
            self.lengths, self.ids = np.append(self.lengths, counts), np.append(self.ids, ids.astype(np.uint32))
            self.hashes = np.append(self.hashes, distinct[~known])
            order = np.argsort(self.hashes)
            self.hashes, self.place = self.hashes[order], self.place[order]
        row = self.place[np.searchsorted(self.hashes, distinct)][number] if len(distinct) else np.empty(0, np.int64)
        return spread(self.ids, self.begins[row], self.lengths[row]), self.lengths[row]


class Encoder(Table):
    """Encodes texts by replaying the merges of a vocabulary over all new words at once."""

    def __init__(self, words: Vocabulary):
        super().__init__()
        self.vocabulary = words

    def tokens(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        number: dict[str, int] = {}
        split = [[number.setdefault(w, len(number)) for w in SPLIT.findall(s.decode("utf-8", "replace"))] for s in stretches]
        ids, counts = self.vocabulary.replay([w.encode() for w in number])
        flat = np.array([w for words in split for w in words], np.int64)
        own = np.append(0, np.cumsum(counts[flat]))[np.append(0, np.cumsum([len(words) for words in split]))]
        return spread(ids, (np.cumsum(counts) - counts)[flat], counts[flat]), np.diff(own)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the ``n + 1`` offsets of the texts in them."""
        cut = cuts(texts.data)
        cut[texts.offsets] = True
        bounds = np.flatnonzero(cut)
        ids, counts = self.look_up(texts.data, bounds[:-1], bounds[1:])
        return ids, np.append(0, np.cumsum(counts))[np.searchsorted(bounds[:-1], texts.offsets)]


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def encode_texts(docs: DataFrame, ranks_file: str, column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids``, the ids as little-endian unsigned 32-bit integers.

    ``ranks_file`` has a base64 token and its rank on each line.  It is read here and travels with the tasks.  Special
    tokens are ordinary text.  A null or empty text has no tokens.  Columns of these two names are replaced.
    """
    content = Path(ranks_file).read_bytes()
    docs = docs.drop("n_tokens", "token_ids")

    def run(batches):
        own = Encoder(vocabulary(content))
        for texts in slices(batches, column, SLICE):
            ids, offsets = own.encode(texts)
            columns = [*texts.rows.columns, pa.array(np.diff(offsets)), _binary(ids.astype("<u4").view(np.uint8), offsets * 4)]
            yield pa.RecordBatch.from_arrays(columns, [*texts.rows.schema.names, "n_tokens", "token_ids"])

    schema = StructType([*docs.schema, StructField("n_tokens", LongType()), StructField("token_ids", BinaryType())])
    return docs.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``token_ids`` stand for; null ids give no bytes."""
    content = Path(ranks_file).read_bytes()
    encoded = encoded.drop("decoded")

    def run(batches):
        words = vocabulary(content)
        for batch in slices(batches, "token_ids"):
            ids = batch.data.view("<u4") if batch.data.ctypes.data % 4 == 0 else batch.data.copy().view("<u4")
            lengths = words.lengths[ids]
            offsets = np.append(0, np.cumsum(lengths))[batch.offsets // 4]
            yield pa.RecordBatch.from_arrays([*batch.rows.columns, _binary(spread(words.text, words.begins[ids], lengths), offsets)], [*batch.rows.schema.names, "decoded"])

    schema = StructType([*encoded.schema, StructField("decoded", BinaryType())])
    return encoded.mapInArrow(run, schema)
