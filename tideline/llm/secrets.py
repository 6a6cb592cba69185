"""Finding credentials, also those that only count as a set.

A value assigned to a name like ``password``, a cloud access id and a long hexadecimal string are reported by
themselves.  A bare random-looking string is not: it is a weak candidate, reported only where an access
identifier or an endpoint stands within the same scope.  The parts of all documents are joined by
document and interval for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.spans import clear_of, find_spans, with_kind
from tideline.llm.storage import materialise, unused_prefix

KINDS = ("assign", "access", "hex", "linked")
ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?"""
VALUE = r"[A-Za-z0-9+/_.=-]+"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# An equals sign belongs to a candidate only as padding at its end; before it, it ends a name.
WEAK = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{32,}+(?:==?(?![A-Za-z0-9+/_=-]))?"
IDENTIFIER = r"AKIA[A-Z0-9]{12,}|(?i:(?:client|account|access|tenant)_?(?:id|key))[\"']?\x20{0,3}[:=]\x20{0,3}[\"']?[A-Za-z0-9-]{6,64}"
ENDPOINT = r"(?:https?|postgres|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9.:@_-]{4,200}"


def _keep(spans: Column, condition) -> Column:
    return F.filter(spans, condition)


def find_secrets(docs: DataFrame, scope: int = 400) -> DataFrame:
    """``docs`` with ``secrets``: spans ``(order, start, end, kind, match)`` by start, then kind.

    Takes ``text``; null and empty texts have no secrets, and all other columns and repeated rows stay as they are.
    A weak candidate counts as ``linked`` if it overlaps no other secret and an identifier or endpoint
    lies within ``scope`` characters.  A column named ``secrets`` is replaced.
    """
    text = F.col("text")
    lower = F.lower(text)
    names = lower.contains("passw") | lower.contains("secret") | lower.contains("token") | lower.contains("api")
    assign = _keep(find_spans(text, ASSIGN + VALUE, names), lambda s: F.length(F.regexp_replace(s["match"], "^" + ASSIGN, "")) >= 12)
    strong = F.array_sort(F.concat(*(with_kind(s, k, i) for i, (k, s) in enumerate(zip(KINDS, (assign, find_spans(text, ACCESS, text.contains("AKIA")), find_spans(text, HEX)), strict=False)))))
    strong = F.array_sort(strong, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["order"] - b["order"]))
    complement = F.concat(find_spans(text, IDENTIFIER, text.contains("AKIA") | lower.contains("id") | lower.contains("key")), find_spans(text, ENDPOINT, text.contains("://")))
    hinted = text.contains("AKIA") | text.contains("://") | text.rlike("(?i:id|key)[\"']?\x20{0,3}[:=]")
    key = F.xxhash64("text")

    parts = docs.where(hinted).select(key.alias("row"), F.length("text").alias("size"), complement.alias("near"), strong.alias("strong"), find_spans(text, WEAK).alias("weak")).where("size(near) > 0 AND size(weak) > 0")
    parts = materialise(parts.distinct(), "credential-parts")
    cell = lambda c: F.floor(F.col(c) / scope)
    weak = parts.select("row", "size", F.inline(clear_of(F.col("weak"), F.col("strong"))))
    weak = weak.select("row", "size", "start", "end", "match", F.explode(F.array_distinct(F.array(cell("start") - 1, cell("start"), cell("end"), cell("end") + 1))).alias("cell"))
    near = parts.select("row", "size", F.explode("near").alias("n")).select("row", "size", F.col("n.start").alias("from"), F.col("n.end").alias("to"))
    near = near.select("row", "size", "from", "to", F.explode(F.sequence(cell("from"), cell("to"))).alias("cell")).distinct()
    both = weak.join(near, ["row", "size", "cell"]).where(f"from < end + {scope} AND to > start - {scope} AND (to <= start OR from >= end)")
    linked = both.select("row", "size", F.struct(F.lit(3).alias("order"), "start", "end", F.lit("linked").alias("kind"), "match").alias("span")).distinct()
    linked = materialise(linked.groupBy("row", "size").agg(F.collect_list("span").alias("linked")), "linked-credentials")

    names, own = [c for c in docs.columns if c != "secrets"], unused_prefix(docs)
    row, size, some, more = (own + c for c in ("row", "size", "strong", "linked"))
    found = docs.select(*names, strong.alias(some), key.alias(row), F.length("text").alias(size))
    found = found.join(linked.select(F.col("row").alias(row), F.col("size").alias(size), F.col("linked").alias(more)), [row, size], "left")
    every = F.when(F.col(more).isNull(), F.col(some)).otherwise(F.array_sort(F.concat(some, more), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["order"] - b["order"])))
    return found.select(*names, every.alias("secrets"))
