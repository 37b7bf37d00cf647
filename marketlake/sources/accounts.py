"""The account event stream: order, trade, position and general notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.jsontext import is_single_json_object
from marketlake.functions.numbers import variant_to_double, variant_to_string, variant_to_whole

# Channels the account socket subscribes to (matched exactly, case-sensitive).
CHANNELS = ["OnOrders", "OnTrades", "OnPositions", "OnGeneral"]


def route_account_events(events: DataFrame) -> DataFrame:
    """Events of the subscribed channels with a validity flag; safe on streams (no deduplication)."""
    kept = events.filter(F.col("channel").isin(*CHANNELS))
    return kept.select("seq", "recv_ts", "channel", "payload",
                       is_single_json_object(F.col("payload")).alias("valid"))


def account_event_route(events: DataFrame) -> DataFrame:
    """Subscribed-channel events with replays (same seq, identical row) counted once.

    Replays are identical rows, so a distinct over the row is exact and runs as
    a hash aggregation.
    """
    return route_account_events(events.select("seq", "recv_ts", "channel", "payload").distinct())


def order_status(routed: DataFrame) -> DataFrame:
    """Latest reported state of each order id from the order channel.

    The latest event is found with max_by on seq, an aggregation Spark combines
    map-side, so an order with many status events is never gathered whole.
    """
    orders = routed.filter((F.col("channel") == "OnOrders") & F.col("valid"))
    o = F.from_json(F.col("payload"), "map<string,variant>")["orders"]
    parsed = orders.select("seq", o.alias("_o")).filter(
        F.coalesce(F.schema_of_variant(F.col("_o")).startswith("OBJECT"), F.lit(False)))

    def key(name: str) -> F.Column:
        return F.try_variant_get(F.col("_o"), f"$.{name}", "variant")

    events = parsed.select(
        "seq", variant_to_string(key("id")).alias("order_id"),
        F.struct(variant_to_string(key("symbol")).alias("symbol"),
                 variant_to_whole(key("status"), "int").alias("status"),
                 variant_to_whole(key("qty"), "bigint").alias("qty"),
                 variant_to_whole(key("filledQty"), "bigint").alias("filled_qty"),
                 variant_to_whole(key("remainingQuantity"), "bigint").alias("remaining_qty")).alias("_s"),
    ).filter(F.col("order_id").isNotNull())
    g = events.groupBy("order_id").agg(
        F.max_by("_s", "seq").alias("_last"), F.count(F.lit(1)).cast("int").alias("n_events"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    return g.select("order_id", "_last.symbol", "_last.status", "_last.qty", "_last.filled_qty",
                    "_last.remaining_qty", "n_events", "first_seq", "last_seq")


def order_fills(routed: DataFrame) -> DataFrame:
    """Fills per order from the trade channel: n_fills, traded_qty, avg_price (weighted by quantity) and last_fill_at.

    A trade counts if it names its order and itself, with a whole quantity above 0 and a price that is a number. A trade
    reported again is one fill; the latest report counts.
    """
    trade = F.from_json(F.col("payload"), "map<string,variant>")["trades"]
    key = lambda name: F.try_variant_get("_t", f"$.{name}", "variant")
    trades = routed.filter((F.col("channel") == "OnTrades") & F.col("valid")).select("seq", "recv_ts", trade.alias("_t")).filter(
        F.coalesce(F.schema_of_variant("_t").startswith("OBJECT"), F.lit(False)))
    fills = trades.select(
        "seq", variant_to_string(key("orderNumber")).alias("order_id"), variant_to_string(key("tradeNumber")).alias("trade_id"),
        F.struct("recv_ts", variant_to_whole(key("tradedQty"), "bigint").alias("qty"), variant_to_double(key("tradePrice")).alias("price")).alias("_f"))
    good = fills.filter("order_id is not null and trade_id is not null and _f.qty > 0 and _f.price is not null")
    last = good.groupBy("order_id", "trade_id").agg(F.max_by("_f", "seq").alias("_f"))
    return last.groupBy("order_id").agg(
        F.count("*").cast("int").alias("n_fills"), F.sum("_f.qty").alias("traded_qty"),
        (F.sum(F.col("_f.price") * F.col("_f.qty")) / F.sum("_f.qty")).alias("avg_price"), F.max("_f.recv_ts").alias("last_fill_at"))
