import math
import random

import numpy as np
from pyspark.sql import functions as F

from tideline.llm import top_k


def brute_force(rows, k):
    valid = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, x in valid:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y, strict=False)), i) for i, y in valid if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 20)
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 90)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 0.2) for _ in range(40)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)]
    rows += [(400, None), (405, [math.nan] * 40), (410, [None] + [0.1] * 39), (415, []), (416, [0.5]), (None, [9.0] * 40), (420, [math.inf] * 40)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "1 AS score", "2 AS rank").repartition(4)
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got = sorted(map(tuple, top_k.top_products(table, F.col("vec_id") % 5 == 0).collect()))
    assert got == brute_force(rows, 5)


def test_the_bound_rules_candidates_out_in_the_first_block(monkeypatch):
    rng = np.random.default_rng(2)
    rows = np.floor(rng.normal(0, 60, (96, 5_000)) * np.exp(-np.arange(96) / 12)[:, None])
    queries, left, reach = rows[:, :20], [], top_k._may_reach

    def counted(*args):
        left.append(reach(*args))
        return left[-1]

    monkeypatch.setattr(top_k, "_may_reach", counted)
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in range(20)]
    top_k._search(queries, np.arange(20), rows, np.arange(5_000), best, 5)
    for q, (scores, ids) in enumerate(best):
        exact = sorted((-int(s), i) for i, s in enumerate(queries[:, q] @ rows) if i != q)[:5]
        assert list(zip((-scores).tolist(), ids.tolist(), strict=True)) == exact
    per_query = [left[i : i + 5] for i in range(0, len(left), 5)]
    assert np.mean([steps[1].sum() for steps in per_query]) < 500


def test_large_numbers_few_rows_and_empty_table(spark):
    build = lambda rows: spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    rows = [(0, [3e6, 1.0]), (5, [3e6, 2.0]), (7, [3e6, 2.0])]
    assert sorted(map(tuple, top_k.top_products(build(rows), F.col("vec_id") % 5 == 0).collect())) == brute_force(rows, 5)
    assert top_k.top_products(build([(0, [1.0])]), F.lit(True)).count() == 0
    assert top_k.top_products(build([]), F.lit(True)).count() == 0
