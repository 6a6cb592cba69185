"""How filters interact: what each one removes in every order in which they can be applied.

Each document is reduced to a mask of the filters it fails, so a part of the corpus is a small table of counts by
mask.  A walk over all sets of filters in Gray-code order switches one filter at a time.  Each mask keeps a counter of its
filters that are on; its documents leave when the counter rises from zero and return when it falls back.  The survivors
of every set are stored, and what a filter removes at a step of an order is the difference of two of them.
"""

from __future__ import annotations

import hashlib
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import find_words, mix, slices, sum_within, word_hashes
from tideline.llm.storage import materialise

FILTERS = "ABCDE"  # short, repetitive, capitals, marks, copy
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 3
MARKS = np.isin(np.arange(256), list(b"#$%&*|"))
LAST = (1 << 63) - 1
AUDIT = "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"


def check_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, mask, digest)`` of ``docs(doc_id, lang, text)``: bits 0 to 3 of the mask are the failed filters A to D.

    A: fewer than 200 words.  B: under half of the words distinct.  C: capitals A-Z over 3% of all characters.
    D: any of the marks ``#$%&*|``.  A null text is empty; a missing language is the empty one.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("mask", pa.int32()), ("digest", pa.binary())])

    def run(batches):
        for texts in slices(batches):
            words = find_words(texts)
            _, one = np.unique(mix(word_hashes(texts.data, words) + mix(words.owner.astype(np.uint64))), return_index=True)
            distinct = np.bincount(words.owner[one], minlength=len(texts))
            capitals = sum_within((texts.data >= ord("A")) & (texts.data <= ord("Z")), texts.offsets)
            chars = sum_within((texts.data & 0xC0) != 0x80, texts.offsets)
            fails = (words.counts < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT * words.counts, 100 * capitals > MOST_CAPITALS * chars, sum_within(MARKS[texts.data], texts.offsets) > 0)
            mask = sum(f.astype(np.int32) << k for k, f in enumerate(fails)).astype(np.int32)
            digests = [hashlib.sha256(texts.text(i)).digest() for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), texts.rows.column("part"), pa.array(mask), pa.array(digests, pa.binary())], schema=schema)

    given = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    return given.mapInArrow(run, "doc_id bigint, part string, mask int, digest binary")


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, n, good, toxic)``: documents by language and failed filters, with the labelled good and toxic ones.

    The last filter fails a copy: a text that a smaller id has too.  A missing id comes last, and of rows that repeat an id and its text one is no copy.
    All copies of a text but the first fail it, so counting the firsts is enough, and no group of copies is ever gathered or joined.
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document is good or toxic if any of its label rows says so.
    """
    flag = lambda c: F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c)
    told = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(flag("quality"), flag("toxic"))
    checked = materialise(check_texts(docs), "failed-filters").join(told, "doc_id", "left").fillna(0, ["quality", "toxic"])
    # One row per distinct text and origin, so copies of rows are combined before the shuffle.
    texts = checked.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "part", "mask", "quality", "toxic")).alias("first"))
    count = lambda rows, *sign: rows.groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum("quality").alias("good"), F.sum("toxic").alias("toxic"))
    every, first = count(checked), count(texts.select("first.*"))
    copy = F.col("mask").bitwiseOR(1 << 4).alias("mask")
    minus = first.select("part", copy, *((-F.col(c)).alias(c) for c in ("n", "good", "toxic")))
    cells = every.withColumn("mask", copy).unionByName(minus).unionByName(first)
    return cells.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic"))).where("n > 0")


def survivors(cells: np.ndarray) -> np.ndarray:
    """What survives every set of filters; row ``m`` of ``cells`` counts what fails exactly the filters of mask ``m``."""
    masks = np.arange(len(cells))
    active = np.zeros(len(cells), np.int64)
    left, states, on = cells.sum(axis=0), np.empty_like(cells), 0
    states[0] = left
    for turn in range(1, len(cells)):
        switched = turn & -turn
        on ^= switched
        own = masks & switched > 0
        if on & switched:
            left = left - cells[own & (active == 0)].sum(axis=0)
            active[own] += 1
        else:
            active[own] -= 1
            left = left + cells[own & (active == 0)].sum(axis=0)
        states[on] = left
    return states


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of ``filters`` and step, from ``cells(part, mask, n, good, toxic)``; bit ``k`` of a mask is filter ``k``.

    ``removed`` counts what the step's filter removes there, ``redundant`` what it fails but an earlier one has removed, ``unique_fails`` what only it
    fails, and ``shapley`` what it removes over all orders together.  Parts without documents have no rows.
    """
    k = len(filters)
    orders = list(permutations(range(k)))
    names = ["".join(filters[f] for f in order) for order in orders]
    steps = np.array(orders)
    after = np.cumsum(1 << steps, axis=1)
    before = after - (1 << steps)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                table = np.zeros((1 << k, 3), np.int64)
                for c in row["cells"]:
                    table[c["mask"]] += (c["n"], c["good"], c["toxic"])
                state = survivors(table)
                lost = state[before] - state[after]
                removed = lost[:, :, 0]
                fails = np.array([table[np.arange(1 << k) & (1 << f) > 0, 0].sum() for f in range(k)])
                only = np.array([table[1 << f, 0] for f in range(k)])
                share = np.bincount(steps.ravel(), removed.ravel(), k).astype(np.int64)
                columns = (state[after][:, :, 0], removed, fails[steps] - removed, only[steps], lost[:, :, 1], lost[:, :, 2], share[steps])
                n = k * factorial(k)
                told = [pa.array([row["part"]] * n), pa.array(np.repeat(names, k)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders)))]
                yield pa.RecordBatch.from_arrays([*told, *(pa.array(c.ravel()) for c in columns)], [c.split()[0] for c in AUDIT.split(", ")])

    return cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")).mapInArrow(run, AUDIT)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_orders` of the five filters of :func:`failure_cells`, per language."""
    return audit_orders(failure_cells(docs, labels))
