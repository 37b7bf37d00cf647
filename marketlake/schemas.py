"""Column lists and explicit schemas shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifty typed columns of an equity or futures tick, in table order:
# quote prices, quote totals, quote sizes, then five depth levels.
TICK_FIELDS: list[tuple[str, str]] = (
    [(c, "double") for c in (
        "ltp", "bid_price", "ask_price", "avg_trade_price", "low_price", "high_price",
        "lower_ckt", "upper_ckt", "open_price", "prev_close_price", "ch", "chp")]
    + [(c, "bigint") for c in (
        "vol_traded_today", "last_traded_time", "exch_feed_time", "tot_buy_qty", "tot_sell_qty")]
    + [(c, "int") for c in ("bid_size", "ask_size", "last_traded_qty")]
    + [(f"bid_price{i}", "double") for i in range(1, 6)]
    + [(f"ask_price{i}", "double") for i in range(1, 6)]
    + [(f"bid_size{i}", "int") for i in range(1, 6)]
    + [(f"ask_size{i}", "int") for i in range(1, 6)]
    + [(f"bid_order{i}", "int") for i in range(1, 6)]
    + [(f"ask_order{i}", "int") for i in range(1, 6)]
)
TICK_FIELD_NAMES = [n for n, _ in TICK_FIELDS]
TICK_FIELD_TYPES = dict(TICK_FIELDS)

# The eight columns of an index tick, in table order.
INDEX_FIELDS: list[tuple[str, str]] = [
    ("ltp", "double"), ("prev_close_price", "double"), ("ch", "double"), ("chp", "double"),
    ("high_price", "double"), ("low_price", "double"), ("open_price", "double"),
    ("exch_feed_time", "bigint"),
]
INDEX_FIELD_NAMES = [n for n, _ in INDEX_FIELDS]

# Gate key sets of the recorders.
# Equity: any quote key together with any depth key completes a tick.
MARKET_KEYS = ["ltp", "vol_traded_today", "last_traded_time"]
DEPTH_KEYS = ["bid_price1", "ask_price1", "bid_size1"]
# Index: all four of these keys complete a tick.
INDEX_KEYS = ["ltp", "prev_close_price", "ch", "chp"]
# Futures: all eight quote keys complete a tick (tested on quote messages only).
FUTURES_KEYS = [
    "ltp", "vol_traded_today", "last_traded_time", "bid_price", "ask_price",
    "bid_size", "ask_size", "last_traded_qty",
]

# Landed tables read as streams need their schema up front.
FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("message", T.StringType()),
])

ACCOUNT_EVENT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("payload", T.StringType()),
])

CANDLE_COLUMNS = ["open", "high", "low", "close", "volume"]

# Header line of every candle CSV, in archives and in plain exports.
CANDLE_CSV_HEADER = "timestamp,open,high,low,close,volume"
