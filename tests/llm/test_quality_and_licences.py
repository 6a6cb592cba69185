import os
import re
import textwrap
from collections import Counter

from tideline.llm import licences
from tideline.llm.quality import judge_quality

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PROSE = "The river rose in spring, and people moved their boats to higher ground before the first warm rain came down from the hills. "


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = Counter(x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(n - 1 for n in lines.values()), len(repeated)


def test_counts_and_verdicts(documents):
    rows = [
        (1, PROSE), (2, "a | b | c | " * 30), (3, None), (4, ""), (5, "x\n\n \nx\nx \n" * 3), (6, (PROSE + "\n") * 3), (7, "It It It It It It hast hast hast hast hast " * 2 + PROSE),
        (8, "é" * 30_000), (9, "漢字 " * 30), (None, PROSE), (1, PROSE), (10, " ".join(map(str, range(30_000)))), (11, "%%% ".join(PROSE.split())),
    ]
    found = judge_quality(documents(rows), MODEL).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(r.text), r.text and r.text[:50]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert {r.doc_id for r in found if r.kept} >= {1, None} and not {r.doc_id for r in found if r.kept} & {2, 3, 4, 6, 7, 11}
    assert judge_quality(documents([]), MODEL).count() == 0


def test_licences(documents):
    named = licences.SENTENCES
    rows = [
        (1, "Some text.\nReleased under the MIT License.\nMore text"), (2, named["bsd-grant"] + "\n" + named["bsd-source"].replace(", ", ",\n  ") + " " + named["bsd-binary"]), (3, named["bsd-grant"]),
        (4, None), (5, ""), (6, "licence " * 30_000), (7, "no mark here\nLICENSED UNDER CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3."), (7, "Permission denied."),
        (8, "Distributed under GPLv3 or later"), (9, "// SPDX-License-Identifier: Apache-2.0\nint x;"), (10, "This project is available under the terms of the Creative Commons Attribution-ShareAlike 4.0 International License."),
        (11, "The house was sold under the old licence. Permission is hereby granted to nobody."), (12, "x\n" * 30_000 + "license"),
    ]
    got = [(r.doc_id, r.licences) for r in licences.find_licences(documents(rows)).collect()]
    assert sorted(got) == [
        (1, ["MIT"]), (2, ["BSD-2-Clause"]), (3, []), (4, []), (5, []), (6, []), (7, []), (7, ["CC-BY-NC-4.0", "GPL-3.0"]),
        (8, ["GPL-3.0-or-later"]), (9, ["Apache-2.0"]), (10, ["CC-BY-SA-4.0"]), (11, []), (12, []),
    ]
    assert licences.find_licences(documents([])).count() == 0
    assert all(re.search("|".join(licences.HINTS), sentence.lower()) for sentence in named.values())


def test_every_rule_in_wrapped_comments_and_lists(documents):
    """Each licence's sentences below a line without a mark, wrapped at every width and behind usual comment marks."""
    rows, expected = [], {}
    for k, (licence, rule) in enumerate(licences.RULES):
        for width in (30, 57, 72, 500):
            for leader in ("", "# ", " * ", "// ", "-- "):
                numbered = [f"{n}. {licences.SENTENCES[s]}" if n and len(rule) > 2 else licences.SENTENCES[s] for n, s in enumerate(rule)]
                lines = ["Copyright (c) 2020 Some Body", *(line for s in numbered for line in textwrap.wrap(s, width, break_on_hyphens=False))]
                i = len(rows)
                rows.append((i, PROSE + "\n" + "\n".join(leader + line for line in lines) + "\n" + leader.rstrip() + "\n" + PROSE))
                expected[i] = [licence]
    got = {r.doc_id: r.licences for r in licences.find_licences(documents(rows)).collect()}
    assert {i: (got[i], rows[i][1]) for i in got if got[i] != expected[i]} == {}


def test_names_of_holders_differ(documents):
    text = " ".join(licences.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")).replace("the copyright holder", "the Example Institute, Inc.,")
    assert licences.find_licences(documents([(1, text)])).first().licences == ["BSD-3-Clause"]
