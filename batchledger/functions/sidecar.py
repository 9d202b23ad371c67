"""What the text of a JSON sidecar is, and its format type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(content: Column | str) -> Column:
    """True if ``content`` is exactly one JSON object.

    Parsing is the JVM JSON parser of ``json_object_keys``, which returns null
    for invalid text, arrays, scalars and a leading byte-order mark.  That
    parser stops after the first complete object, so the text must also end
    with that object and, wrapped in brackets, read as an array of exactly one
    value: a second object or other trailing text makes the file invalid.  It
    also accepts single quotes; a strict reading of the same text rules them and
    bare control characters out.
    """
    c = _col(content)
    single = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    strict = F.from_json(c, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull()
    found = F.json_object_keys(c).isNotNull() & strict & c.rlike(r"\}\s*$") & single
    return F.coalesce(found, F.lit(False))


def format_type(content: Column | str, key: Column | str) -> Column:
    """'new' if ``content`` is one JSON object with top-level ``key`` (any value,
    null included), 'old' if it is an object without it, else 'unknown'."""
    return (
        F.when(~is_json_object(content), F.lit("unknown"))
        .when(F.array_contains(F.json_object_keys(_col(content)), _col(key)), F.lit("new"))
        .otherwise(F.lit("old"))
    )
