"""Exact search for the vectors with the largest inner products, by branch and bound over dimensions.

Queries and candidates are dealt into blocks, and every block of candidates meets every block of queries
once.  Candidates lie dimension by dimension.  Their products with a query grow by some dimensions at a time, and
what the remaining ones can add at most (the product of both remaining lengths) rules out candidates that can
no longer reach the query's k-th best score.  Only the others are compacted and taken further.  The candidates that
lead after the first dimensions are scored in full at once, so that the bound works from the first block on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.storage import materialise

STEP = 16  # dimensions added at a time
QUERY_BLOCK, CANDIDATE_BLOCK = 2_000, 20_000
LARGEST = (1 << 63) - 1


def _matrix(vectors: list, width: int, scale: int) -> np.ndarray:
    """One column per vector, as whole numbers; shorter vectors end in zeros."""
    out = np.zeros((width, len(vectors)))
    for i, v in enumerate(vectors):
        out[: len(v), i] = np.floor(np.asarray(v, np.float64) * scale)
    return out


def _may_reach(floor: float, total: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which candidates can still reach ``floor`` with what they have and ``most`` they can gain; rounding errs on their side."""
    return total + most * (1 + 1e-9) + 1e-6 >= floor


def _search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, best: list, k: int) -> None:
    """Bring each query's ``best`` (scores, ids) up to date with a block of candidates."""
    width = len(rows)
    exact = width * max(np.abs(queries).max(initial=0), 1) * max(np.abs(rows).max(initial=0), 1) < 2**53
    if not exact:  # beyond what a double holds exactly
        whole = [[int(x) for x in c] for c in rows.T]
    ends = [*range(STEP, width, STEP), width]
    left = [np.sqrt((rows[e:] ** 2).sum(axis=0)) for e in ends]
    for q, own in enumerate(query_ids):
        scores, found = best[q]
        vector = queries[:, q]
        at = np.flatnonzero(ids != own)
        if exact:
            floor = scores[-1] if len(scores) == k else -np.inf
            total, begin = np.zeros(len(at)), 0
            for end, rest in zip(ends, left, strict=True):
                total += vector[begin:end] @ (rows[begin:end] if len(at) == rows.shape[1] else rows[begin:end, at])
                if begin == 0 and end < width and len(at) > k:
                    lead = at[np.argpartition(-total, k - 1)[:k]]
                    floor = max(floor, (vector @ rows[:, lead]).min())
                begin = end
                if floor > -np.inf and end < width:
                    alive = _may_reach(floor, total, rest[at] * np.sqrt((vector[end:] ** 2).sum()))
                    at, total = at[alive], total[alive]
            total = total.astype(np.int64)
        else:
            mine = [int(x) for x in vector]
            total = np.array([max(-LARGEST - 1, min(LARGEST, sum(a * b for a, b in zip(mine, whole[i], strict=True)))) for i in at], np.int64)
        total, names = np.append(scores, total), np.append(found, ids[at])
        if len(total) > 4 * k:
            least = np.partition(total, len(total) - k)[len(total) - k]
            total, names = total[total >= least], names[total >= least]
        order = np.lexsort((names, -total))[:k] if exact else np.array(sorted(range(len(total)), key=lambda i: (-int(total[i]), names[i]))[:k], np.int64)
        best[q] = (total[order], names[order])


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row the ``k`` other rows with the largest inner product.

    Takes ``vec_id`` and ``embedding``; other columns are ignored.  Components become ``floor(scale * x)``.  Ties go
    to the smaller id.  Rows without an id or vector, or with a null or non-finite component, take no part.
    Rows that share an id are never each other's result, and a query id that occurs twice
    is answered once, for its largest vector.  Vectors of unequal length are filled up with zeros.
    Scores beyond a long are cut to its range.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    n, asking, width = valid.agg(F.count("*"), F.count_if("asks"), F.max(F.size("embedding"))).first()
    query_blocks, candidate_blocks = max(1, -(-asking // QUERY_BLOCK)), max(1, -(-n // CANDIDATE_BLOCK))
    deal = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = valid.where("asks").groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    asked = asked.select(deal(query_blocks).alias("q"), every(candidate_blocks).alias("c"), F.lit(0).alias("kind"), "vec_id", "embedding")
    offered = valid.select(every(query_blocks).alias("q"), deal(candidate_blocks).alias("c"), F.lit(1).alias("kind"), "vec_id", "embedding")

    def run(batches):
        block, queries, ids, best = None, [], [], []

        def result():
            for own, (scores, found) in zip(ids, best, strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(scores), own, np.int64)), pa.array(found.astype(np.int64)), pa.array(scores.astype(np.int64))], ["query_id", "vec_id", "score"])

        for batch in batches:
            q, c, kind, vec_id = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            cuts = np.flatnonzero((np.diff(q, prepend=-1) != 0) | (np.diff(c, prepend=-1) != 0) | (np.diff(kind, prepend=-1) != 0))
            for i, j in zip(cuts.tolist(), [*cuts[1:].tolist(), len(q)], strict=True):
                if block != (q[i], c[i]):
                    yield from result()
                    block, queries, ids, best = (q[i], c[i]), [], [], []
                part = batch.column(4).slice(i, j - i)
                rows = _matrix([x.values.to_numpy() for x in part], width, scale)
                if kind[i] == 0:
                    queries.append(rows)
                    ids.extend(vec_id[i:j].tolist())
                    best.extend((np.empty(0, np.int64), np.empty(0, np.int64)) for _ in range(j - i))
                elif ids:
                    queries = [np.concatenate(queries, axis=1)]
                    _search(queries[0], np.array(ids), rows, vec_id[i:j], best, k)
        yield from result()

    met = asked.unionByName(offered).repartition("q", "c").sortWithinPartitions("q", "c", "kind").mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    met = materialise(met, "block-results")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
