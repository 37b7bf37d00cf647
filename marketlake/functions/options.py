"""Option symbol decoding.

Two readings are offered. The fixed-offset split reproduces what the option
backfill prints, which only fits five-letter underlyings. The general pattern
reads EXCH ':' UNDERLYING YY CODE STRIKE TYPE for any underlying length, where
CODE is a month name or a weekly code (month digit 1-9, O, N or D plus a day).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names used in monthly contract symbols.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

OPTION_PATTERN = (
    r"^([A-Z]+):(.+?)([23][0-9])("
    + "|".join(MONTHS)
    + r"|[1-9OND](?:0[1-9]|[12][0-9]|3[01]))([0-9]+(?:\.[0-9]+)?)(CE|PE)$"
)


def _after_first_colon(symbol: Column) -> Column:
    return F.regexp_extract(symbol, r"^[^:]*:(.*)$", 1)


def fixed_offset_parts(symbol: Column) -> dict[str, Column]:
    """instrument = letters of chars 1-5, expiry = chars 6-10, strike = 11 up to the last two, type = last two."""
    n = _after_first_colon(symbol)
    length = F.char_length(n)
    return {
        "instrument": F.regexp_replace(F.substring(n, 1, 5), "[^A-Za-z]", ""),
        "expiry": F.substring(n, 6, 5),
        "strike": F.substring(n, F.lit(11), F.greatest(length - F.lit(12), F.lit(0))),
        "option_type": F.right(n, F.lit(2)),
    }


def pattern_parts(symbol: Column) -> dict[str, Column]:
    """Exchange, underlying, year, expiry code, strike and type; all NULL when the pattern does not fit."""
    fits = symbol.rlike(OPTION_PATTERN)

    def part(i: int) -> Column:
        return F.when(fits, F.regexp_extract(symbol, OPTION_PATTERN, i))

    return {
        "exchange": part(1),
        "underlying": part(2),
        "year": part(3).cast("int"),
        "expiry_code": part(4),
        "strike": part(5).cast("double"),
        "option_type": part(6),
    }
