"""Reading numbers out of text and JSON values without Python UDFs.

Feed messages send numbers both as JSON numbers and as text ("25.0"), so typed
columns are read from text with an explicit number pattern: 'nan', 'inf' and
other words give NULL instead of a special float. Integer columns accept a
value only if it is whole and fits the type, so '5.0' reads as 5 and '5.5' as
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Digits without a fraction other than zeros.
WHOLE_PATTERN = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"

DIGITS_PATTERN = r"^-?[0-9]+$"

# Variant type names that hold a JSON number.
_VARIANT_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_double(text: Column | str) -> Column:
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def text_to_whole(text: Column | str, type_name: str) -> Column:
    t = _col(text)
    digits = F.when(t.rlike(DIGITS_PATTERN), t.try_cast(type_name))  # most values, and quick to read
    plain = F.when(t.rlike(WHOLE_PATTERN), F.regexp_replace(F.btrim(t), r"\.0*$", "").try_cast("decimal(38,0)"))
    d = F.when(t.rlike(NUMBER_PATTERN) & t.rlike("[eE]"), t.try_cast("decimal(38,18)"))
    return F.coalesce(digits, F.coalesce(plain, F.when(d == F.floor(d), d)).try_cast(type_name))


def text_to_type(text: Column | str, type_name: str) -> Column:
    if type_name == "double":
        return text_to_double(text)
    return text_to_whole(text, type_name)


def variant_is_number(v: Column | str) -> Column:
    return F.coalesce(F.schema_of_variant(_col(v)).rlike(_VARIANT_NUMBER), F.lit(False))


def variant_to_double(v: Column | str) -> Column:
    v = _col(v)
    return F.when(variant_is_number(v), F.try_variant_get(v, "$", "double"))


def variant_to_whole(v: Column | str, type_name: str) -> Column:
    v = _col(v)
    d = F.when(variant_is_number(v), F.try_variant_get(v, "$", "decimal(38,18)"))
    return F.when(d == F.floor(d), d.try_cast(type_name))


def variant_to_string(v: Column | str) -> Column:
    """The value of a JSON string; NULL for any other JSON type."""
    v = _col(v)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
