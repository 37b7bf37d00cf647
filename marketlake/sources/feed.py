"""The landed tick feed: one socket message per row as JSON text.

The envelope keeps every key except symbol and type in a map of text values.
A map, unlike a struct, keeps a key that is present with a null value apart
from an absent key, and the recorders' gates test key presence.

Each message is parsed once per shape it is read as. The parsed values are
produced by a one-row generator, so later filters on them cannot be pushed
beneath the parse and evaluate it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.jsontext import is_single_json_object
from marketlake.functions.numbers import variant_to_string

ENVELOPE_COLUMNS = ["seq", "recv_ts", "symbol", "type", "fields"]


def _parsed(feed: DataFrame, with_fields: bool) -> DataFrame:
    valid = is_single_json_object("message")
    parts = [valid.alias("valid"), F.from_json(F.col("message"), "struct<symbol: variant, type: variant>").alias("h")]
    if with_fields:
        parts.append(F.from_json(F.col("message"), "map<string,string>").alias("f"))
    once = F.explode(F.array(F.struct(*parts))).alias("_p")
    return feed.select("seq", "recv_ts", "message", once)


def feed_envelope(feed: DataFrame, keep_message: bool = False, with_fields: bool = True) -> DataFrame:
    """Envelope of every message that is a JSON object; safe on streams (no deduplication).

    keep_message also carries the original text. Without fields, the field map is not built.
    """
    p = _parsed(feed, with_fields).filter("_p.valid")
    cols = ["seq", "recv_ts",
            variant_to_string(F.col("_p.h.symbol")).alias("symbol"),
            variant_to_string(F.col("_p.h.type")).alias("type")]
    if with_fields:
        cols.append(F.map_filter("_p.f", lambda k, v: ~k.isin("symbol", "type")).alias("fields"))
    if keep_message:
        cols.append("message")
    return p.select(*cols)


def distinct_messages(feed: DataFrame) -> DataFrame:
    """Landed rows with replays counted once.

    Rows sharing a seq are identical copies, so a distinct over the whole row
    is exact; it runs as a hash aggregation, unlike a first-value pick.
    """
    return feed.select("seq", "recv_ts", "message").distinct()


def feed_scan(feed: DataFrame) -> DataFrame:
    """Envelope with replays (same seq, identical row) counted once."""
    return feed_envelope(distinct_messages(feed))


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Landed lines that are not JSON objects, kept for inspection instead of being parsed."""
    return feed.filter(~is_single_json_object("message")).select("seq", "recv_ts", "message")
