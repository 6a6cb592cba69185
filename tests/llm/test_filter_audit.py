from itertools import permutations

import numpy as np

from tideline.llm.filter_audit import FILTERS, audit_filters, audit_orders, survivors

LONG = " ".join(f"word{i}" for i in range(220))


def failures(row, rows):
    i, text, _ = row
    text = text or ""
    words = text.split()
    first = any(j is not None and (i is None or j < i) and (t or "") == text for j, t, _ in rows)
    checks = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), any(c in "#$%&*|" for c in text), first)
    return {f for f, failed in zip(FILTERS, checks, strict=True) if failed}


def brute_force(rows, labels):
    out = {}
    for part in {lang or "" for *_, lang in rows}:
        own = [(r[0], failures(r, rows)) for r in rows if (r[2] or "") == part]
        total = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = own
            for step, f in enumerate(order, 1):
                lost = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                total[f] += len(lost)
                flag = lambda k: sum(labels.get(i, (0, 0))[k] == 1 for i, _ in lost)
                out[part, "".join(order), step] = [len(left), len(lost), sum(f in r[1] for r in own) - len(lost), sum(r[1] == {f} for r in own), flag(0), flag(1)]
        for key in [k for k in out if k[0] == part]:
            out[key].append(total[key[1][key[2] - 1]])
    return out


def test_every_order_against_brute_force(spark):
    texts = [LONG, LONG, LONG + " #", "short", "SHORT", "same " * 300, "SAME " * 300, None, "", LONG.upper(), LONG + "|", "ÄÖ " * 250, "ends $"]
    rows = [(i, texts[i * 7 % len(texts)], ["en", "de", None, ""][i % 4]) for i in range(60)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)}
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, lang string, mask string").repartition(4)
    told = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in audit_filters(docs, told).collect()}
    assert found == brute_force(rows, labels)
    assert len(found) == 3 * 600


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "x", "en"), (None, "x", "en"), (1, "x", "en")], "doc_id bigint, text string, lang string")
    told = spark.createDataFrame([(1, None, 1), (1, 1, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    first = audit_filters(docs, told).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.removed, first.kept, first.good_lost) == (2, 1, 0)
    assert audit_filters(docs.limit(0), told.limit(0)).count() == 0


def test_walk_over_other_numbers_of_filters(spark):
    cells = np.random.default_rng(1).integers(0, 9, (8, 3))
    for on, left in enumerate(survivors(cells)):
        assert left.tolist() == sum((cells[m] for m in range(8) if not m & on), np.zeros(3, int)).tolist()
    rows = [("p", m, *map(int, cells[m])) for m in range(8)]
    assert audit_orders(spark.createDataFrame(rows, "part string, mask int, n bigint, good bigint, toxic bigint"), "XYZ").count() == 18
