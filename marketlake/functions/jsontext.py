"""JSON text checks that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A JSON string, matched without backtracking so that long strings are safe.
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def is_single_json_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object (repeated keys allowed).

    Spark's JSON functions stop after the first value and take single quotes. So the text must also parse inside
    brackets, as an array of one value, and inside braces: text after the object can satisfy one of them, not both.
    Only text with a closing bracket can go on after the object, so flat messages are parsed once. Outside strings, no
    quote may be left.
    """
    t = _col(text)
    object_first = F.ltrim(t, F.lit(" \t\r\n")).startswith("{")
    bracketed = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    braced = F.json_object_keys(F.concat(F.lit('{"a":'), t, F.lit("}"))).isNotNull()
    plain = ~F.contains(t, F.lit("'")) | ~F.contains(F.regexp_replace(t, JSON_STRING, ""), F.lit("'"))
    return F.coalesce(object_first & bracketed & (~F.contains(t, F.lit("]")) | braced) & plain, F.lit(False))
