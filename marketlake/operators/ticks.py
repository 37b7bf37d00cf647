"""Routing, subscription, field checks and typed projection of feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import text_to_type
from marketlake.operators.universe import DEPTH_UPDATE, SYMBOL_UPDATE
from marketlake.schemas import (
    DEPTH_KEYS, FUTURES_KEYS, INDEX_KEYS, MARKET_KEYS, TICK_FIELDS)

# Message types that carry no market data (connection, mode and subscription notices).
CONTROL_TYPES = ["cn", "ful", "sub"]


def message_route(envelope: DataFrame) -> DataFrame:
    """Route to the equity, index or futures recorder and rename types as each does.

    Control messages and messages without a symbol are dropped first. Equity
    keeps sf and dp unchanged; index keeps every other type (NULL included)
    with sf renamed 'market' and if renamed 'index'; futures keeps sf as
    'market' and dp.
    """
    t = F.col("type")
    s = F.col("symbol")
    live = envelope.filter(
        s.isNotNull() & (s != "") & (t.isNull() | ~t.isin(*CONTROL_TYPES)))
    route = (F.when(s.endswith("-EQ"), F.lit("equity"))
             .when(s.endswith("-INDEX"), F.lit("index"))
             .otherwise(F.lit("futures")))
    keep = (F.when(F.col("route") == "equity", F.coalesce(t.isin("sf", "dp"), F.lit(False)))
            .when(F.col("route") == "index", F.lit(True))
            .otherwise(F.coalesce(t.isin("sf", "dp"), F.lit(False))))
    renamed = (F.when((F.col("route") != "equity") & (t == "sf"), F.lit("market"))
               .when((F.col("route") == "index") & (t == "if"), F.lit("index"))
               .otherwise(t))
    kind = F.when(F.coalesce(t == "dp", F.lit(False)), F.lit("depth")).otherwise(F.lit("market"))
    extra = [c for c in envelope.columns if c not in ("seq", "recv_ts", "symbol", "type")]
    return (live.withColumn("route", route).filter(keep)
            .select("seq", "recv_ts", "symbol", "route", renamed.alias("type"),
                    kind.alias("update_kind"), *extra))


def with_subscription_key(routed: DataFrame) -> DataFrame:
    """The rows with the recorder and data type under which their message would have been subscribed."""
    recorder = F.when(F.col("route") == "equity", F.lit("equity")).otherwise(F.lit("index_futures"))
    dtype = F.when(F.col("update_kind") == "depth", F.lit(DEPTH_UPDATE)).otherwise(F.lit(SYMBOL_UPDATE))
    return routed.withColumn("recorder", recorder).withColumn("data_type", dtype)


def subscription_history(routed: DataFrame, masters: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Messages per route, symbol, kind and the master file in force on arrival, and whether that file had them subscribed.

    masters (file_id, segment, fetched_at) are the usable files, subscriptions those of each file by itself. A file is in
    force from its download to the next one of its segment. Messages meet only the files in force on their day; all days
    after the last download count as one.
    """
    day = lambda at: F.floor(F.unix_seconds(at) / 86_400)
    last = masters.agg(F.max(day("fetched_at"))).first()[0]
    end = F.lit(0 if last is None else last + 1)
    segment = Window.partitionBy("segment").orderBy("since")
    periods = (
        masters.groupBy("segment", F.col("fetched_at").alias("since")).agg(F.max("file_id").alias("file_id"))
        .withColumn("until", F.lead("since").over(segment))
        .withColumn("day", F.explode(F.sequence(day("since"), F.coalesce(day("until"), end))))
    )
    dated = routed.select("route", "symbol", "update_kind", "recv_ts", F.when(F.col("route") == "futures", "FO").otherwise("CM").alias("segment"), F.least(day("recv_ts"), end).alias("day"))
    m, p = dated.alias("m"), periods.alias("p")
    in_force = (F.col("m.segment") == F.col("p.segment")) & (F.col("m.day") == F.col("p.day")) & (F.col("recv_ts") >= F.col("since")) & (F.col("until").isNull() | (F.col("recv_ts") < F.col("until")))
    judged = m.join(p, in_force, "left").groupBy("route", "symbol", "update_kind", "file_id").agg(
        F.count("*").alias("n_messages"), F.min("recv_ts").alias("first_ts"), F.max("recv_ts").alias("last_ts"))
    known = subscriptions.withColumn("subscribed", F.lit(True))
    return with_subscription_key(judged).join(known, ["file_id", "recorder", "symbol", "data_type"], "left").select(
        "route", "symbol", "update_kind", "file_id", F.coalesce("subscribed", F.lit(False)).alias("subscribed"), "n_messages", "first_ts", "last_ts")


def subscribed_messages(routed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Routed messages whose (recorder, symbol, data type) was subscribed.

    Spark broadcasts the subscriptions if they are small enough; otherwise both sides are shuffled.
    """
    keyed = with_subscription_key(routed)
    subs = subscriptions.select("recorder", "symbol", "data_type")
    kept = keyed.join(subs, ["recorder", "symbol", "data_type"], "left_semi")
    return kept.select(*routed.columns)


def field_completeness(subscribed: DataFrame) -> DataFrame:
    """Gate keys each message carries: any quote key, any depth key, and what the all-of gates miss."""
    keys = list(dict.fromkeys(MARKET_KEYS + DEPTH_KEYS + INDEX_KEYS + FUTURES_KEYS))
    s = F.col("_k")

    def missing(names: list[str]) -> F.Column:
        return F.filter(F.array(*[F.when(~present(s[k]), F.lit(k)) for k in names]), lambda k: k.isNotNull())

    def any_of(names: list[str]) -> F.Column:
        out = present(s[names[0]])
        for k in names[1:]:
            out = out | present(s[k])
        return out

    return subscribed.withColumn("_k", key_struct(F.col("message"), keys)).select(
        "seq", "symbol", "route",
        any_of(MARKET_KEYS).alias("has_market"), any_of(DEPTH_KEYS).alias("has_depth"),
        missing(INDEX_KEYS).alias("index_missing"), missing(FUTURES_KEYS).alias("futures_missing"))


def key_struct(text: F.Column, names: list[str]) -> F.Column:
    """Parse JSON text once into a struct of the named keys, each as a variant.

    An absent key is NULL while a key sent as JSON null is a variant null, so
    presence survives; a struct field is read in constant time, unlike a map
    lookup that scans every key of the message.
    """
    return F.from_json(text, "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">")


def present(value: F.Column) -> F.Column:
    return value.isNotNull()


def variant_typed(value: F.Column, type_name: str) -> F.Column:
    """A JSON number or numeric text as the tick column's type; anything else NULL."""
    return text_to_type(F.try_variant_get(value, "$", "string"), type_name)


def tick_columns_from_struct(s: F.Column, fields=TICK_FIELDS) -> list[F.Column]:
    return [variant_typed(s[n], t).alias(n) for n, t in fields]


def tick_project(subscribed: DataFrame) -> DataFrame:
    """The fifty typed tick columns of every delivered message (needs the message text)."""
    keyed = subscribed.select("seq", "symbol", "route", "type",
                              key_struct(F.col("message"), [n for n, _ in TICK_FIELDS]).alias("_k"))
    return keyed.select("seq", "symbol", "route", "type", *tick_columns_from_struct(F.col("_k")))


def lite_ticks(subscribed: DataFrame) -> DataFrame:
    """symbol, last price and type of every delivered quote carrying a last price (needs the message text)."""
    keyed = subscribed.filter(F.col("update_kind") == "market").select(
        "seq", "symbol", "type", key_struct(F.col("message"), ["ltp"]).alias("_k"))
    return keyed.filter(present(F.col("_k.ltp"))).select(
        "seq", "symbol", variant_typed(F.col("_k.ltp"), "double").alias("ltp"), "type")


def threshold_unsubscribe(subscribed: DataFrame, pct: float = 1.0) -> DataFrame:
    """Each symbol's messages up to and including its first crossing; nothing after.

    A message crosses when its own ltp exceeds prev_close_price * (1 + pct/100).
    The first crossing per symbol is a min aggregation (combined map-side) and
    is joined back on symbol, so no symbol is ever sorted in one task.
    """
    keyed = subscribed.select("seq", "symbol", "route",
                              key_struct(F.col("message"), ["ltp", "prev_close_price"]).alias("_k"))
    ltp = variant_typed(F.col("_k.ltp"), "double")
    prev = variant_typed(F.col("_k.prev_close_price"), "double")
    crosses = F.coalesce(ltp > prev * F.lit(1.0 + pct / 100.0), F.lit(False))
    msgs = keyed.select("seq", "symbol", "route", ltp.alias("ltp"), crosses.alias("_x"))
    first = msgs.filter("_x").groupBy("symbol").agg(F.min("seq").alias("_first"))
    joined = msgs.join(first, "symbol", "left")
    kept = joined.filter(F.col("_first").isNull() | (F.col("seq") <= F.col("_first")))
    return kept.select("seq", "symbol", "route", "ltp",
                       F.coalesce(F.col("seq") == F.col("_first"), F.lit(False)).alias("crossed"))
