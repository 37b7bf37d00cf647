"""Landed broker history responses: envelope, triage and candle decoding.

Each response body is parsed once into a map of top-level keys to variant
values. Variants keep the JSON type, so a string "ok" is told apart from a
number, and one bad candle element becomes NULL instead of failing the whole
response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.ist import instant
from marketlake.functions.jsontext import is_single_json_object
from marketlake.functions.numbers import (
    variant_is_number, variant_to_double, variant_to_string, variant_to_whole)

REQUEST_COLUMNS = ["response_id", "symbol", "range_from", "range_to"]

# Variant schema of an array whose elements are all JSON numbers (nulls allowed).
ALL_NUMBERS = r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))>$"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses with their parsed envelope and the raw candle array.

    Rows sharing a response_id are identical copies, so a distinct over the
    whole row is exact and runs as a hash aggregation.
    """
    distinct = responses.distinct()
    top = F.when(is_single_json_object("body"), F.from_json(F.col("body"), "map<string,variant>"))
    parsed = distinct.select(
        *REQUEST_COLUMNS, "requested_at", "body", top.alias("_top"))
    candles = F.try_variant_get(F.col("_top")["candles"], "$", "array<variant>")
    return parsed.select(
        *REQUEST_COLUMNS, "requested_at", "body",
        F.col("_top").isNotNull().alias("is_object"),
        variant_to_string(F.col("_top")["s"]).alias("s"),
        variant_to_whole(F.col("_top")["code"], "int").alias("code"),
        F.col("_top")["message"].try_cast("string").alias("message"),
        F.size(candles).cast("int").alias("n_candles_raw"),
        candles.alias("candles"),
    ).withColumn("n_candles", F.when(F.col("n_candles_raw") >= 0, F.col("n_candles_raw")))


def response_scan(parsed: DataFrame) -> DataFrame:
    return parsed.select(*REQUEST_COLUMNS, "is_object", "s", "code", "message", "n_candles")


def triage_status(parsed: DataFrame) -> F.Column:
    """First rule that applies: malformed, ok, auth failure, else API error."""
    auth = (F.col("code") == -16) | F.coalesce(
        F.lower(F.col("message")).contains("authenticate"), F.lit(False))
    return (F.when(~F.col("is_object"), F.lit("malformed"))
            .when(F.coalesce(F.col("s") == "ok", F.lit(False)), F.lit("ok"))
            .when(F.coalesce(auth, F.lit(False)), F.lit("auth"))
            .otherwise(F.lit("api_error")))


def response_triage(parsed: DataFrame) -> DataFrame:
    """Classified responses; keeps request time and candles for the ledger and decoder."""
    status = triage_status(parsed)
    return parsed.select(
        *REQUEST_COLUMNS, status.alias("status"), "code", "message",
        (status == "auth").alias("retryable"),
        F.when(status == "ok", F.coalesce(F.col("n_candles"), F.lit(0))).cast("int").alias("n_candles"),
        "requested_at", "candles", "body",
    )


TRIAGE_COLUMNS = [*REQUEST_COLUMNS, "status", "code", "message", "retryable", "n_candles"]


def candle_decode(triaged: DataFrame) -> DataFrame:
    """One typed row per candle element of every successful response.

    Positions 0..5 are epoch seconds, open, high, low, close and volume; a
    missing position, JSON null or non-number gives NULL.
    """
    ok = triaged.filter((F.col("status") == "ok") & F.col("candles").isNotNull())
    elems = ok.select("response_id", "symbol", F.posexplode("candles").alias("pos", "_e"))
    # An element whose values are all numbers (or null) is read directly; any
    # other element is checked value by value.
    typed = elems.withColumn("_num", F.coalesce(F.schema_of_variant("_e").rlike(ALL_NUMBERS), F.lit(False)))

    def at(i: int) -> F.Column:
        return F.try_variant_get(F.col("_e"), f"$[{i}]", "variant")

    def number(i: int) -> F.Column:
        return F.when(F.col("_num"), F.try_variant_get(F.col("_e"), f"$[{i}]", "double")).otherwise(
            variant_to_double(at(i)))

    first = F.when(F.col("_num"), F.try_variant_get(F.col("_e"), "$[0]", "decimal(38,10)")).otherwise(
        F.when(variant_is_number(at(0)), F.try_variant_get(at(0), "$", "decimal(38,10)")))
    epoch = F.when(first == F.floor(first), first.try_cast("bigint"))
    return typed.select(
        "response_id", F.col("pos").cast("int").alias("pos"), "symbol",
        epoch.alias("epoch"), instant(epoch).alias("ts"),
        number(1).alias("open"),
        number(2).alias("high"),
        number(3).alias("low"),
        number(4).alias("close"),
        number(5).alias("volume"),
    )
