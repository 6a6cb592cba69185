"""Matches of a pattern with their positions, as column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = 1000  # characters that a text is cut into before spans are taken out of it


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running result of an associative ``combine`` over an array, the element itself included.

    Each pass combines every element with the one 1, 2, 4, ... places before it, so an array of n elements
    takes log2(n) passes instead of a growing copy for each element.
    """

    def one_pass(acc: Column, shift: Column) -> Column:
        wider = F.transform(acc, lambda x, i: F.when(i >= shift, combine(F.get(acc, i - shift), x)).otherwise(x))
        return F.when(shift < F.size(acc), wider).otherwise(acc)

    return F.aggregate(F.array(*(F.lit(1 << k) for k in range(31))), values, one_pass)


def find_spans(text: Column, pattern: str, hint: Column | None = None, ahead: int = 0) -> Column:
    """Array of ``(start, end, match)`` for the leftmost non-overlapping matches; code points, end exclusive.

    Splitting at the pattern gives what lies between the matches, so running lengths give the positions.
    ``hint`` is a cheap condition that every text with a match fulfils.  Null texts have no matches.
    With ``ahead``, spans also have the field ``ahead``: up to so many characters before the match, which reach
    back to the start of the previous match at most.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = lambda m: F.arrays_zip(F.split(text, pattern, -1).alias("gap"), m.alias("match"))
    length = lambda match: F.coalesce(F.length(match), F.lit(0))

    def place(p: Column) -> Column:
        def span(x: Column, i: Column, ends: Column) -> Column:
            fields = [(F.get(ends, i) - length(x["match"])).alias("start"), F.get(ends, i).alias("end"), x["match"].alias("match")]
            before = F.concat(F.coalesce(F.get(p, i - 1)["match"], F.lit("")), x["gap"])
            return F.struct(*fields, *([F.right(before, F.lit(ahead)).alias("ahead")] if ahead else []))

        ends = running(F.transform(p, lambda x: F.length(x["gap"]) + length(x["match"])), operator.add)
        return F.filter(bind(ends, lambda e: F.transform(p, lambda x, i: span(x, i, e))), lambda s: s["match"].isNotNull())

    # Most texts have no match, and are not split then.
    found = bind(matches, lambda m: F.when(F.size(m) > 0, bind(pairs(m), place)))
    some = text.isNotNull() if hint is None else text.isNotNull() & hint
    fields = "start:int,end:int,match:string" + (",ahead:string" if ahead else "")
    return F.coalesce(F.when(some, found), F.expr(f"cast(array() as array<struct<{fields}>>)"))


def clear_of(spans: Column, taken: Column) -> Column:
    """The ``spans`` that overlap none of ``taken``, by start.

    With both in one order, a span is clear if what was taken before it has ended and what is taken next starts after it.
    """
    never = F.lit((1 << 31) - 1)

    def clear(s: Column, t: Column) -> Column:
        edges = lambda a, free: F.transform(a, lambda x, i: F.struct(x["start"].alias("start"), F.lit(free).alias("free"), x["end"].alias("end"), i.alias("i")))

        def choose(both: Column) -> Column:
            reach = running(F.transform(both, lambda x: F.when(x["free"], 0).otherwise(x["end"])), F.greatest)
            following = F.reverse(running(F.reverse(F.transform(both, lambda x: F.when(x["free"], never).otherwise(x["start"]))), F.least))
            each = F.arrays_zip(both.alias("x"), reach.alias("reach"), following.alias("following"))
            left = F.filter(each, lambda e: e["x"]["free"] & (e["reach"] <= e["x"]["start"]) & (e["following"] >= e["x"]["end"]))
            return F.transform(left, lambda e: F.get(s, e["x"]["i"]))

        return F.when((F.size(s) == 0) | (F.size(t) == 0), s).otherwise(bind(F.array_sort(F.concat(edges(t, False), edges(s, True))), choose))

    return bind(spans, lambda s: bind(taken, lambda t: clear(s, t)))


def redact(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with every span (sorted by start) replaced by ``mark``; overlapping spans leave one mark."""
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))

    def cut(parts: Column, begin: Column, end: Column) -> Column:
        def part(n: Column) -> Column:
            first = F.greatest(begin - n * PIECE, F.lit(0))
            return F.substring(F.get(parts, n), first + 1, F.least(end - n * PIECE, F.lit(PIECE)) - first)

        number = lambda at: F.floor(at / PIECE).cast("int")
        return F.when(begin < end, F.array_join(F.transform(F.sequence(number(begin), number(end - 1)), part), "")).otherwise("")

    def replace(parts: Column, reach: Column) -> Column:
        done = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0))
        kept = F.transform(spans, lambda s, i: F.when(s["start"] >= done(i), F.concat(cut(parts, done(i), s["start"]), F.lit(mark))).otherwise(""))
        return F.concat(F.array_join(kept, ""), cut(parts, done(F.size(reach)), F.length(text)))

    reach = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) == 0, text).otherwise(bind(pieces, lambda p: bind(reach, lambda r: replace(p, r))))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def with_kind(spans: Column, kind: str, order: int) -> Column:
    """Spans as ``(order, start, end, kind, match)``, so that they sort by kind and then by start."""
    return F.transform(spans, lambda s: F.struct(F.lit(order).alias("order"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["match"].alias("match")))
