"""Reading fields of a parsed event.

Each decoded event carries its JSON line parsed once into a VARIANT column
``v``.  Fields are read with ``try_variant_get``, which matches keys exactly
(``Timestamp`` and ``timestamp`` are different keys) and yields NULL for a
missing key or a value of another shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_COL = "v"


def path(*keys: str) -> str:
    """JSON path for nested keys, e.g. ``path("Stage Info", "Stage ID")``."""
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in keys)


def get(typ: str, *keys: str, col: str = EVENT_COL) -> Column:
    """Field at ``keys`` cast to ``typ``; NULL when absent or not castable.

    Built as one SQL expression: a single call from Python, where the
    equivalent chain of column functions costs several.
    """
    return F.expr(f"try_variant_get({col}, \"{path(*keys)}\", '{typ}')")


def raw(*keys: str, col: str = EVENT_COL) -> Column:
    """Field at ``keys`` as a VARIANT, without a cast."""
    return F.expr(f"try_variant_get({col}, \"{path(*keys)}\")")


def kind(value: Column) -> Column:
    """Type name of a VARIANT value: OBJECT, ARRAY, STRING, BIGINT, ... (NULL when absent)."""
    return F.when(value.isNotNull(), F.regexp_extract(F.schema_of_variant(value), r"^([A-Z]+)", 1))



def nonempty(c: Column) -> Column:
    """NULL for NULL or an empty string."""
    return F.when(c != "", c)


def first_nonempty_string(*keys: str) -> Column:
    """First of several top-level aliases that is present and not an empty string."""
    return F.coalesce(*[nonempty(get("string", k)) for k in keys])



def is_blank(c: Column) -> Column:
    """True for NULL or text made only of white space (newlines included)."""
    return c.isNull() | c.rlike(r"^\s*$")
