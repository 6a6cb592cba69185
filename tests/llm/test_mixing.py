import re
from collections import defaultdict

import pytest

from tideline.llm.mixing import mix_sources


def targets(sizes):
    """Deal the budget by weight and reshare what full sources cannot take, until nothing is left over."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    out, left = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-9:
        open_ = [s for s in order if out[s] < 2 * sizes[s] - 1e-9]
        share = left / sum(weight[s] for s in open_)
        for s in open_:
            out[s] += share * weight[s]
        left = sum(max(0.0, out[s] - 2 * sizes[s]) for s in order)
        out = {s: min(v, 2.0 * sizes[s]) for s, v in out.items()}
    return out


def test_mix(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), None if i % 11 == 0 else f"s{min(i % 17, 6)}") for i in range(3000)]
    rows += [(None, "a b", "s1"), (4000, None, "s2"), (4001, "", "empty"), (4002, "é" * 9000, "one"), (1, rows[1][1], rows[1][2])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "'x' AS size").repartition(5)
    found = mix_sources(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    goal = targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(goal[r.source])
    assert all(abs(taken[s] - goal[s]) <= 90 for s in goal)
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(2)).collect()))


def test_columns_with_names_of_helpers(documents):
    docs = documents([(i, "w " * (1 + i % 9)) for i in range(60)])
    clashing = docs.selectExpr("*", "7 AS epochs", "0 AS cut", "9 AS last_key", "8 AS _key", "'s' AS _source", "5 AS _epochs", "6 AS key", "4 AS range")
    found = mix_sources(clashing)
    assert {tuple(r) for r in found.select("epochs", "cut", "last_key", "_key", "_source", "_epochs", "key", "range").collect()} == {(7, 0, 9, 8, "s", 5, 6, 4)}
    assert sorted(found.select("doc_id", "copies").collect()) == sorted(mix_sources(docs).select("doc_id", "copies").collect())


def test_empty_table(documents):
    assert mix_sources(documents([])).count() == 0
    assert [r.copies for r in mix_sources(documents([(1, None), (2, "")])).collect()] == [0, 0]
