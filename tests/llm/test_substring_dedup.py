import random
import re
from collections import Counter

from tideline.llm.substring_dedup import remove_repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size):
    docs = [(i, WORD.findall(text or "")) for i, text in rows]
    seen = Counter(tuple(w[k : k + size]) for _, w in docs for k in range(len(w) - size + 1))
    out = []
    for i, words in docs:
        gone = {k + j for k in range(len(words) - size + 1) if seen[tuple(words[k : k + size])] > 1 for j in range(size)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def texts(rng, n, passages):
    """Made-up documents that share passages, with edits near them and very regular stretches."""
    vocabulary = ["a", "of", "the", *(f"wört{k}" for k in range(60))]
    shared = [rng.choices(vocabulary, k=rng.randrange(8, 120)) for _ in range(passages)]
    rows = []
    for i in range(n):
        words = []
        for _ in range(rng.randrange(0, 6)):
            words += rng.choice([rng.choices(vocabulary, k=rng.randrange(0, 60)), rng.choice(shared), rng.choice(shared)[3:], ["again"] * rng.randrange(0, 60), ["ab", "ba"] * rng.randrange(0, 30)])
        rows.append((i * 7 % 1009, rng.choice(["", " ", "\n"]) + rng.choice([" ", " \t", "\r\n"]).join(words)))
    return rows


def test_equals_brute_force(documents):
    rng = random.Random(3)
    rows = [*texts(rng, 150, 12), (5000, None), (5001, ""), (5002, " \n"), (5003, "x" * 70_000), (5004, " ".join(map(str, range(50_000)))), (5005, "unique " + " ".join(map(str, range(900, 960))))]
    got = sorted(map(tuple, remove_repeated_words(documents(rows), 20).collect()))
    assert got == brute_force(rows, 20)


def test_rows_without_or_with_one_id(documents):
    text = " ".join(map(str, range(30)))
    got = remove_repeated_words(documents([(1, text), (1, text), (2, "a " * 10)]), 20).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, 0)]
    got = remove_repeated_words(documents([(1, text), (1, text + " x"), (None, text + " y")]), 20).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 30), (1, 30), (1, 30)]


def test_empty_table(documents):
    assert remove_repeated_words(documents([]), 20).count() == 0
