import random
import re

import pytest

from tideline.llm import near_dedup
from tideline.llm.components import connected_components
from tideline.llm.near_dedup import BANDS, ROWS, _across, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_force(rows, size, percent=80):
    sets = [(i, shingles(text, size)) for i, text in rows]
    part = {i: i for i, _ in rows}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    for k, (i, x) in enumerate(sets):
        for j, y in sets[:k]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(i), root(j)))
                part[high] = low
    return {i: (len(x), root(i), root(i) == i) for i, x in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(documents, size):
    rng = random.Random(size)
    vocabulary = [f"w{k}É" for k in range(400)]
    rows = []
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 30, 200]))
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(0, max(1, len(words) // 12) + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 3 + 1, rng.choice([" ", "\n", "\t "]).join(copy).upper() if rng.random() < 0.3 else " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n "), (903, "a b"), (904, "A B"), (905, "x" * 50_000), (906, "long " * 40_000)]
    rng.shuffle(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(rows), size).collect()}
    assert got == brute_force(rows, size)


def test_repeated_and_missing_ids(documents):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (7, "a b c d e f"), (7, "quite another text here")]
    got = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(documents(rows)).collect()), key=str)
    assert got == [(0, None, True), (5, 5, True), (5, 5, True), (7, 5, False), (7, 5, False)]


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_pair_meets_in_its_first_shared_band_though_sketches_agree_earlier(spark):
    sketch = bytearray(BANDS * ROWS)
    shared = {3: 1003, 5: 1005}
    bands = {i: [shared.get(k, 10_000 * i + k) for k in range(BANDS)] for i in (1, 2)}
    rows = [(band, place, 2, i, i, sketch, bands[i]) for place, band in shared.items() for i in (1, 2)]
    members = spark.createDataFrame(rows, "band bigint, place int, n bigint, doc_id bigint, part bigint, sketch binary, bands array<bigint>")
    assert [(r.a, r.b) for r in _across(members, BANDS * ROWS).collect()] == [(1, 2)]


def test_bucket_reports_no_more_pairs_than_join_its_members(spark):
    count, sketch = 60, bytearray(BANDS * ROWS)
    rows = [(1, 0, count, i, i, sketch, [1] + [1000 * i + k for k in range(1, BANDS)]) for i in range(1, count + 1)]
    members = spark.createDataFrame(rows, "band bigint, place int, n bigint, doc_id bigint, part bigint, sketch binary, bands array<bigint>")
    pairs = _across(members, BANDS * ROWS)
    assert pairs.count() == count - 1
    assert connected_components(pairs).where("component_id = 1").count() == count


def test_clusters_compared_in_many_blocks_equal_brute_force(documents, monkeypatch):
    for name, value in {"HUB_TURNS": 0, "BLOCK": 16, "SET_BLOCK": 8}.items():
        monkeypatch.setattr(near_dedup, name, value)
    rng = random.Random(3)
    base = [f"w{k}" for k in range(200)]
    rows = []
    for i in range(60):  # made-up copies of one text, most of them a little less than 0.8 similar to each other
        copy = list(base)
        for k in rng.sample(range(200), rng.choice([4, 12, 13])):
            copy[k] = f"n{rng.randrange(10**6)}"
        rows.append((i + 1, " ".join(copy)))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(rows), 2).collect()}
    want = brute_force(rows, 2)
    assert got == want and 1 < len({c for _, c, _ in want.values()}) < 60


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, k) for k in range(101, 400)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 400)}}
