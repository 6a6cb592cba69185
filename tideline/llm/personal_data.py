"""Finding personal data by rules and by learning which weaker signs to trust.

Well-formed e-mail addresses, IP addresses, payment card numbers and international phone numbers always
count.  Looser candidates (a card number with a wrong check digit, a national phone number, an address written
with "at" and "dot") are judged by three labelers, each of which may vote for, against or not at all: the
strict shape, a gazetteer of issuer, area and domain codes, and the words just before.  Expectation
maximisation over the counts of vote patterns estimates how far each labeler can be trusted; a logistic model fitted to
the resulting probabilities then decides about every candidate span.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.spans import clear_of, find_spans, with_kind
from tideline.llm.storage import materialise, unused_prefix

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOOSE_EMAIL = r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,64}\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9-]{2,64}\x20?(?:\.|[\[(]\x20?dot\x20?[\])])\x20?[A-Za-z]{2,12}"
LOOSE_PHONE = r"(?<![0-9A-Za-z+().,:/-])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,8}){1,4}+(?![0-9A-Za-z-])"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# What payment card numbers start with (networks by their first digits), common top-level domains,
# and words that announce personal data in English, German, French and Spanish.
ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
DOMAINS = "(?i)(?:com|org|net|edu|gov|io|de|fr|es|uk|eu)$"
ANNOUNCED = "(?i)(?:e-?mail|correo|courriel|mail|phone|tel|t[ée]l[ée]fono?|telefon|mobile|handy|call|fax|contact|kontakt|card|karte|carte|tarjeta|visa|mastercard)[^\\n]{0,12}$"
# How card numbers are usually grouped, how phone numbers are usually written within the United States, France, Germany
# and Spain, and which digits they begin with there.
CARD_GROUPS = r"^[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$|^3[47][0-9]{2}([\x20-])[0-9]{6}\2[0-9]{5}$"
PHONE_GROUPS = (
    r"^\([0-9]{3}\)\x20[0-9]{3}-[0-9]{4}$|^[0-9]{3}-[0-9]{3}-[0-9]{4}$"
    r"|^0[0-9](?:([\x20.])[0-9]{2})(?:\1[0-9]{2}){3}$"
    r"|^\(?0[0-9]{2,4}\)?[\x20/-][0-9]{5,8}$"
    r"|^[0-9]{3}\x20[0-9]{3}\x20[0-9]{3}$|^[0-9]{3}(?:\x20[0-9]{2}){3}$"
)
AREAS = "^(?:[2-9][0-9]{2}[2-9][0-9]{6}|0[1-79][0-9]{8}|0(?:1[5-7]|[2-9][0-9])[0-9]{6,8}|[67][0-9]{8}|[89][1-8][0-9]{7})$"
CONTEXT = 30
PRIOR = 0.2


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits of ``match`` end in the right check digit."""
    digits = F.reverse(_digits(match))
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, i: acc + _luhn_part(F.substring(digits, i, F.lit(1)).cast("int"), i))
    return total % 10 == 0


def _luhn_part(digit: Column, place: Column) -> Column:
    double = digit * 2
    return F.when(place % 2 == 1, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))


def _votes(spans: Column, kind: int, shape, listed) -> Column:
    """Candidates as ``(kind, start, end, match, votes)``; ``votes`` has 1, 0 or -1 for each labeler."""

    def one(s: Column) -> Column:
        context = F.when(s["ahead"].rlike(ANNOUNCED), 1).when(s["ahead"].rlike("[0-9]\\W*$"), -1).otherwise(0)
        return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"), F.array(shape(s["match"]), listed(s["match"]), context).alias("votes"))

    return F.transform(spans, one)


def fit_labelers(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span with each vote pattern is real, by expectation maximisation over pattern counts.

    Starts from labelers that are right in four of five votes.  One count is added to each estimate, so few or no patterns do no harm.
    """
    n = len(patterns[0][0]) if patterns else 0
    prior, rate = PRIOR, [{real: {v: (0.6 if v == (1 if real else -1) else 0.25 if v == 0 else 0.15) for v in (-1, 0, 1)} for real in (True, False)} for _ in range(n)]
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes, _count in patterns:
            real, other = prior, 1 - prior
            for labeler, vote in zip(rate, votes, strict=True):
                real, other = real * labeler[True][vote], other * labeler[False][vote]
            chance[votes] = real / (real + other)
        total = sum(c for _, c in patterns)
        prior = (PRIOR * 20 + sum(chance[v] * c for v, c in patterns)) / (20 + total) if total else prior
        for k, labeler in enumerate(rate):
            for real in (True, False):
                mass = {v: 10 * (0.6 if v == (1 if real else -1) else 0.25 if v == 0 else 0.15) for v in (-1, 0, 1)}
                for votes, count in patterns:
                    mass[votes[k]] += count * (chance[votes] if real else 1 - chance[votes])
                labeler[real] = {v: m / sum(mass.values()) for v, m in mass.items()}
    return chance


def fit_classifier(patterns: list[tuple[tuple[int, ...], int]], chance: dict[tuple[int, ...], float], rounds: int = 400) -> list[float]:
    """Intercept and one weight per labeler of a logistic model of the estimated probabilities."""
    weights = [0.0] * (1 + (len(patterns[0][0]) if patterns else 0))
    total = sum(c for _, c in patterns) or 1
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for votes, count in patterns:
            x = (1, *votes)
            error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x, strict=True)))) - chance[votes]
            slope = [s + error * v * count / total for s, v in zip(slope, x, strict=True)]
        weights = [w - 2 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``base`` and ``spans``: arrays of ``(order, start, end, kind, match)`` by kind and start.

    ``base`` has the well-formed spans, ``spans`` also the candidates that the fitted classifier accepts and that overlap
    no base span.  Null and empty texts have none.  Repeated rows stay and are judged alike.  Existing columns of
    these names are replaced.  The labelers are fitted to counts of at most 27 vote patterns over all documents.
    """
    text = F.col("text")
    cards = find_spans(text, CARD, ahead=CONTEXT)
    length = lambda s: F.length(_digits(s["match"]))
    card = F.filter(cards, lambda s: length(s).between(13, 19))
    base = (
        find_spans(text, EMAIL, text.contains("@")),
        F.filter(find_spans(text, IP, text.contains(".")), lambda s: s["match"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        F.filter(card, lambda s: passes_luhn(s["match"])),
        F.filter(find_spans(text, PHONE, text.contains("+")), lambda s: length(s).between(9, 15)),
    )
    yes_no = lambda condition: F.when(condition, 1).otherwise(-1)
    loose = (
        _votes(find_spans(text, LOOSE_EMAIL, text.contains("at"), CONTEXT), 0, lambda m: F.when(m.rlike(r"[\[(]\x20?dot"), 1).otherwise(0), lambda m: yes_no(m.rlike(DOMAINS))),
        _votes(F.filter(card, lambda s: ~passes_luhn(s["match"])), 2, lambda m: yes_no(m.rlike(CARD_GROUPS)), lambda m: yes_no(_digits(m).rlike(ISSUERS))),
        _votes(F.filter(find_spans(text, LOOSE_PHONE, text.rlike("[0-9][\\x20./-][0-9]"), CONTEXT), lambda s: length(s).between(9, 12)), 3, lambda m: yes_no(m.rlike(PHONE_GROUPS)), lambda m: yes_no(_digits(m).rlike(AREAS))),
    )
    names = [c for c in docs.columns if c not in ("text", "base", "spans")]
    weak = unused_prefix(docs) + "loose"
    found = materialise(docs.select(*names, F.concat(*(with_kind(s, k, i) for i, (k, s) in enumerate(zip(KINDS, base, strict=True)))).alias("base"), F.concat(*loose).alias(weak)), "personal-data")

    counts = found.select(F.explode(F.col(weak)["votes"]).alias("votes")).groupBy("votes").count().collect()
    patterns = sorted((tuple(r["votes"]), r["count"]) for r in counts)
    weights = fit_classifier(patterns, fit_labelers(patterns)) if patterns else [0.0] * 4
    score = lambda s: F.lit(weights[0]) + sum((s["votes"][k] * w for k, w in enumerate(weights[1:])), F.lit(0.0))
    more = clear_of(F.filter(weak, lambda s: score(s) > 0), F.col("base"))
    more = F.transform(more, lambda s: F.struct(s["kind"].alias("order"), s["start"].alias("start"), s["end"].alias("end"), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["match"].alias("match")))
    return found.select(*names, "base", F.array_sort(F.concat("base", more)).alias("spans"))
