import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tideline.llm import exact_dedup
from tideline.llm.exact_dedup import exact_duplicates, find_slots, index_history, perfect_hash

ROWS = [(5, "same text"), (3, "sametext"), (9, "same  text"), (2, "same\ttext "), (1, ""), (4, None), (7, " \n"), (8, "alone"), (10, "Alone"), (11, "é" * 50_000), (12, "é " * 50_000), (13, "a b"), (14, "ab")]


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    out = []
    for i, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keep = min(groups[solid])[1]
        out.append((i, keep, len(groups[solid]), i == keep, hashlib.sha256(solid.encode()).hexdigest()))
    return sorted(out)


def result(found):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in found.collect())


def test_groups_against_brute_force(documents, monkeypatch):
    many = ROWS + [(100 + k, ["copied  passage", "another one", f"single {k}"][min(k % 5, 2)]) for k in range(400)]
    for rows_per_shard in (exact_dedup.SHARD_ROWS, 40):  # with small shards, one text fills several tasks
        monkeypatch.setattr(exact_dedup, "SHARD_ROWS", rows_per_shard)
        assert result(exact_duplicates(documents(many))) == expected(many)


def test_repeated_rows_and_missing_ids(documents):
    found = exact_duplicates(documents([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in found) == [(0, 0, False), (0, 0, True), (0, 1, False), (1, 1, False), (1, 1, True)]


def test_batch_after_history(documents):
    history = index_history(documents([(1, "old one"), (2, "old  one"), (3, "old two")]))
    found = exact_duplicates(documents([(4, "oldone"), (5, "new"), (6, "n e w"), (7, "other")]), history).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [(4, 2, 2, False), (5, 6, 2, False), (6, 6, 2, True), (7, 7, 1, True)]


def test_empty_tables(documents):
    nothing = documents([])
    assert exact_duplicates(nothing).count() == 0
    assert exact_duplicates(documents([(1, "x")]), index_history(nothing)).first().kept


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 3000), st.integers(0, 1 << 30))
def test_perfect_hash_is_minimal(n, seed):
    digests = np.random.default_rng(seed).integers(0, 1 << 64, (n, 4), dtype=np.uint64)
    sizes, bits, slot = perfect_hash(digests)
    assert sorted(slot.tolist()) == list(range(n))
    assert find_slots(sizes, bits, digests).tolist() == slot.tolist()
    strangers = find_slots(sizes, bits, digests ^ np.uint64(1))
    assert ((strangers >= -1) & (strangers < n)).all() or not n
