"""Repairing the turn structure of conversations with the cheapest edits.

A well-formed conversation may start with a system message and then alternates between user and assistant, ending with
the assistant.  Keeping, re-labelling and deleting messages and inserting empty ones are the edges of a lattice over (messages
read, place in the pattern).  Two searches in order of cost run from its start and from its ends until they meet.  All
crossings of least cost are finished, and of the edit sequences over them the alphabetically first one is taken.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

SPACE = " \t\n\v\f\r"
STOPS = (".", "!", "?")
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Places in the pattern: 0 nothing yet, 1 after the system message, 2 after a user's, 3 after the assistant's.
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
DUE = "uuau"  # the role that can always come next
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}


def _edits(code: str) -> list[tuple[str, int, int, int]]:
    """``(edit, cost, place before, place after)`` for one message.

    ``code`` is the initial of its role, in upper case if its text is cut off, or ``d`` if it must be deleted.
    """
    found = [("D", DELETE, place, place) for place in range(4)]
    if code != "d":
        more = CUT_OFF if code.isupper() else 0
        found += [("K", more, place, then) for (place, role), then in FOLLOWS.items() if role == code.lower()]
        found += [("R", RELABEL + more, place, FOLLOWS[place, DUE[place]]) for place in range(4)]
    return found


INSERTS = [("I", INSERT, place, FOLLOWS[place, DUE[place]]) for place in range(4)]
EDITS = {code: _edits(code) for code in "dsuaxSUAX"}


@lru_cache(maxsize=20_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and edits that bring messages with these codes into the pattern; of equally cheap edits the alphabetically first."""
    n = len(codes)

    def onward(i: int, place: int):
        edges = [(e, c, i, then) for e, c, here, then in INSERTS if here == place]
        return edges + [(e, c, i + 1, then) for e, c, here, then in (EDITS[codes[i]] if i < n else ()) if here == place]

    def back(i: int, place: int):
        edges = [(e, c, i, here) for e, c, here, then in INSERTS if then == place]
        return edges + [(e, c, i - 1, here) for e, c, here, then in (EDITS[codes[i - 1]] if i else ()) if then == place]

    heaps = [[(0, 0, 0)], [(0, n, end) for end in ENDS]]
    costs = [{(0, 0): 0}, {(n, end): 0 for end in ENDS}]
    settled: list[set] = [set(), set()]
    best = costs[1].get((0, 0), float("inf"))
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, i, place = heapq.heappop(heaps[side])
        if (i, place) in settled[side]:
            continue
        settled[side].add((i, place))
        for _, step, *node in (back if side else onward)(i, place):
            node = tuple(node)
            if cost + step < costs[side].get(node, float("inf")):
                costs[side][node] = cost + step
                heapq.heappush(heaps[side], (cost + step, *node))
                best = min(best, cost + step + costs[1 - side].get(node, float("inf")))

    there, rest = costs
    ahead = {node: there[node] for node in rest if there.get(node) == best - rest[node]}  # the cheapest crossings
    todo = list(ahead)
    while todo:  # places before a crossing that lie on a cheapest way to it
        node = todo.pop()
        for _, step, *before in back(*node):
            before = tuple(before)
            if before in settled[0] and before not in ahead and there[before] + step == there[node]:
                ahead[before] = there[before]
                todo.append(before)
    node, cost, edits = (0, 0), 0, []
    while not (cost == best and node[0] == n and node[1] in ENDS):
        ways = [(e, cost + step, (i, place)) for e, step, i, place in onward(*node)]
        edit, cost, node = min(w for w in ways if w[1] == ahead.get(w[2]) or w[1] + rest.get(w[2], best + 1) == best)
        edits.append(edit)
    return best, "".join(edits)


def repair(turns: list[int | None], roles: list[str], texts: list[str]) -> tuple:
    """The counts of ``COUNTS``, the edits, and the repaired ``(role, text)`` of one conversation in order."""
    numbers = [t for t in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    seen, codes, faults = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for role, text in zip(roles, texts, strict=True):
        said = text.rstrip(SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said.endswith(STOPS) else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        code = role[:1] if role[:1] in ("s", "u", "a") else "x"
        codes.append("d" if fault in ("blank", "duplicate") else code.upper() if fault else code)
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
    cost, edits = cheapest_edits("".join(codes))
    place, i, repaired = 0, 0, []
    for edit in edits:
        if edit != "D":
            due = DUE[place]
            role = roles[i] if edit == "K" else ROLES[due]
            place = FOLLOWS[place, role[0] if edit == "K" else due]
            repaired.append((role, "" if edit == "I" else texts[i]))
        i += edit != "I"
    return gaps, *faults.values(), illegal, cost, edits, repaired


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per ``conv_id`` the counts of ``COUNTS``, ``audit`` (the edits' initials) and ``messages`` (the repaired ones as ``(role, text)``).

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Messages go by turn, those without one first, equal
    turns by role and text.  A null role or text is empty; messages without a ``conv_id`` form one conversation.  ``gaps`` counts missing turn numbers.  A message's
    first fault counts: ``blank``, ``duplicate`` (role and text seen before) or ``truncated`` (no stop at its end).  ``illegal`` counts neighbours out of order.
    Ids of ``conversations`` without any message get a row of zeros.  A conversation is repaired by one task, which holds only that one.
    """
    key = messages.schema["conv_id"]
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = messages.select("conv_id", F.col("turn").cast("bigint").alias("turn"), text("role"), text("text"), F.lit(True).alias("real"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast(key.dataType).alias("conv_id")).distinct()
        rows = rows.unionByName(ids.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit(False).alias("real")))
    said = ArrayType(StructType([StructField("role", StringType()), StructField("text", StringType())]))
    schema = StructType([StructField("conv_id", key.dataType), *(StructField(c, LongType()) for c in COUNTS), StructField("audit", StringType()), StructField("messages", said)])
    arrow = to_arrow_schema(schema)

    def run(batches):
        current, held, out = None, [], []
        for batch in batches:
            for conv_id, *message, real in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current[0] != conv_id:
                    if current is not None:
                        out.append((*current, *repair(*map(list, zip(*held, strict=True)) if held else ([], [], []))))
                    current, held = (conv_id,), []
                if real:
                    held.append(message)
            if len(out) >= 1000:
                yield _batch(out, arrow)
                out = []
        if current is not None:
            out.append((*current, *repair(*map(list, zip(*held, strict=True)) if held else ([], [], []))))
            yield _batch(out, arrow)

    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return dealt.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    *plain, said = zip(*rows, strict=True)
    said = [[{"role": r, "text": t} for r, t in own] for own in said]
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip((*plain, said), schema, strict=True)], schema=schema)
