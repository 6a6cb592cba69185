import random

import numpy as np
import pytest

from tideline.llm.suffix_dedup import remove_repeated_bytes, suffix_array


def brute_force(rows, size):
    first, out = {}, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - size + 1):
            if first.setdefault(data[k : k + size], (i, k)) != (i, k):
                gone[k : k + size] = b"\x01" * size
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("symbols", [1, 2, 5, 1 << 22])
def test_suffix_array(symbols):
    rng = np.random.default_rng(symbols)
    for n in [0, 1, 2, 3, 4, 5, 6, 7, 30, 100, 301]:
        text = rng.integers(1, symbols + 1, n)
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("size", [12, 33])
def test_equals_brute_force(documents, size):
    rng = random.Random(size)
    shared = ["".join(rng.choices("abc é\n", k=rng.randrange(10, 200))) for _ in range(15)]
    rows = []
    for i in range(150):
        parts = [rng.choice([rng.choice(shared), rng.choice(shared)[2:-3], "".join(rng.choices("abcdefgh ", k=rng.randrange(50))), "z" * rng.randrange(60), "xy" * rng.randrange(60)]) for _ in range(rng.randrange(6))]
        rows.append((i * 7 % 1009, "".join(parts)))
    rows += [(5000, None), (5001, ""), (5002, "q" * 60_000), (5003, rows[3][1]), (5004, rows[3][1])]
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(documents(rows), size).collect())
    assert got == brute_force(rows, size)


def test_rows_without_or_with_one_id_and_empty_table(documents):
    text = "".join(map(chr, range(40, 110)))
    got = remove_repeated_bytes(documents([(1, text), (1, text), (None, text), (2, text[5:40])]), 20).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 70), (1, 70), (2, 35)]
    assert remove_repeated_bytes(documents([]), 20).count() == 0
