import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tideline.llm.conversation_repair import cheapest_edits, repair_conversations

PATTERN = re.compile("(s?(ua)+)?")


def every_repair(codes, inserts):
    """Cost and edits of all ways to edit the messages into the pattern, with at most so many inserted messages at each place."""
    options = []
    for code in codes:
        more = 5 * code.isupper()
        options.append([("D", 2, "")] + ([] if code == "d" else [("K", more, code.lower()), ("R", 1 + more, "u"), ("R", 1 + more, "a")]))
    added = [("I" * n, 5 * n, "".join(r)) for n in range(inserts + 1) for r in product("ua", repeat=n)]
    mixed = [added]
    for option in options:
        mixed += [option, added]
    for way in product(*mixed):
        if PATTERN.fullmatch("".join(w[2] for w in way)):
            yield sum(w[1] for w in way), "".join(w[0] for w in way)


@settings(max_examples=150, deadline=None)
@given(st.text("dsuaxSUAX", max_size=3))
def test_edits_against_brute_force(codes):
    assert cheapest_edits(codes) == min(every_repair(codes, 1))


@settings(max_examples=300, deadline=None)
@given(st.text("dsuaxSUAX", max_size=40))
def test_longer_conversations_against_a_forward_table(codes):
    """All least-cost edit sequences by place, kept as sets, so ties between prefixes of each other are settled at the end."""
    due = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}
    follows = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    infinite = (10**9, "")
    rest = [infinite] * 4  # least cost and then least edits from each place to the end
    rest[0] = rest[3] = (0, "")
    rest[1], rest[2] = (10, "II"), (5, "I")
    for code in reversed(codes):
        more, now = 5 * code.isupper(), []
        for place in range(4):
            ways = [(2 + rest[place][0], "D" + rest[place][1])]
            if code != "d":
                then = rest[due[place][1]]
                ways.append((1 + more + then[0], "R" + then[1]))
                if (place, code.lower()) in follows:
                    then = rest[follows[place, code.lower()]]
                    ways.append((more + then[0], "K" + then[1]))
            now.append(min(ways))
        for _ in range(3):
            now = [min(now[p], (5 + now[due[p][1]][0], "I" + now[due[p][1]][1])) for p in range(4)]
        rest = now
    assert cheapest_edits(codes) == rest[0]


@pytest.fixture(scope="module")
def turns():
    """Chat turns made up for this test, with faults of every kind."""
    return [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 3, "assistant", " \t"), (2, 7, "assistant", "Cut of"),
        (3, None, "user", "First."), (3, 5, "assistant", None), (3, 5, None, "Odd."),
        (None, 1, "user", "Whose?"),
    ]


def test_repaired_messages(spark, turns):
    rows = spark.createDataFrame([(*t, 0) for t in turns], "conv_id bigint, turn bigint, role string, text string, cost int").repartition(3)
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id int")
    found = {r.conv_id: r for r in repair_conversations(rows, ids).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    assert found[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2][1:8] == (4, 1, 1, 1, 2, 8, "DDDD") and found[2].messages == []
    assert found[3][1:8] == (0, 1, 0, 0, 2, 3, "KRD")
    assert [tuple(m) for m in found[3].messages] == [("user", "First."), ("assistant", "Odd.")]
    assert found[4][1:8] == (0, 0, 0, 0, 0, 0, "") and found[4].messages == []
    assert found[None].audit == "D"


def test_one_hot_conversation_and_no_rows(spark):
    rows = spark.range(20_000).selectExpr("if(id % 2 = 0, -7L, id) AS conv_id", "id AS turn", "if(id % 4 = 0, 'user', 'assistant') AS role", "concat('Message ', id, '.') AS text")
    hot = repair_conversations(rows).where("conv_id = -7").first()
    assert hot.cost == 0 and len(hot.messages) == 10_000
    assert repair_conversations(rows.limit(0)).count() == 0
