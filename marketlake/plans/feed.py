"""Batch jobs over the landed tick feed: routing, projection, assembly and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.ist import ist_date, minute_floor
from marketlake.operators import ticks as T
from marketlake.operators.assembly import EQUITY_GATE, FUTURES_GATE, INDEX_GATE, Gate, assemble_routes, assemble_ticks
from marketlake.operators.failover import feed_failover
from marketlake.operators.rolling import continuous_futures, futures_days
from marketlake.operators.universe import subscription_list, universe_filter
from marketlake.plans.universe import classified_all
from marketlake.plans import universe
from marketlake.schemas import DEPTH_KEYS, FUTURES_KEYS, INDEX_KEYS, MARKET_KEYS, TICK_FIELD_TYPES, TICK_FIELDS
from marketlake.sources.feed import distinct_messages, feed_envelope, feed_quarantine, feed_scan
from marketlake.sources.masters import master_scan
from marketlake.sources.tables import read_table
from marketlake.workspace import written


def scanned_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed_scan(read_table(spark, folder, "feed_messages"))


def subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return subscription_list(classified_all(spark, folder))


DELIVERED_COLUMNS = ["seq", "recv_ts", "symbol", "route", "type", "update_kind", "fields"]


def delivered(spark: SparkSession, folder: str, with_fields: bool = False) -> DataFrame:
    """Subscribed messages, as the live socket would deliver them, with their original text.

    The field map is built only when asked for; tick jobs read the keys they
    need from the text in one parse.
    """
    feed = distinct_messages(read_table(spark, folder, "feed_messages"))
    routed = T.message_route(feed_envelope(feed, keep_message=True, with_fields=with_fields))
    return T.subscribed_messages(routed, subscriptions(spark, folder))


def feed_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope of every distinct JSON-object message."""
    return scanned_feed(spark, folder)


def feed_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed lines of both recordings that are not JSON objects (what the feed scan leaves out)."""
    both = read_table(spark, folder, "feed_messages").unionByName(read_table(spark, folder, "feed_backup"))
    return feed_quarantine(distinct_messages(both))


def feed_failover_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main recording with what only the standby receiver has caught."""
    return feed_failover(scanned_feed(spark, folder), feed_scan(read_table(spark, folder, "feed_backup")))


def message_route_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recorder route, renamed type and update kind of every kept message."""
    return T.message_route(scanned_feed(spark, folder)).drop("fields")


def subscribed_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivered(spark, folder, with_fields=True).select(*DELIVERED_COLUMNS)


def field_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    return T.field_completeness(delivered(spark, folder))


def tick_project_job(spark: SparkSession, folder: str) -> DataFrame:
    return T.tick_project(delivered(spark, folder))


def lite_ticks_job(spark: SparkSession, folder: str) -> DataFrame:
    return T.lite_ticks(delivered(spark, folder))


def threshold_unsubscribe_job(spark: SparkSession, folder: str, pct: float = 1.0) -> DataFrame:
    """Messages delivered until each symbol's first crossing of pct percent over previous close."""
    subs = subscriptions(spark, folder)
    feed = distinct_messages(read_table(spark, folder, "feed_messages"))
    msgs = T.subscribed_messages(T.message_route(feed_envelope(feed, keep_message=True, with_fields=False)), subs)
    return T.threshold_unsubscribe(msgs, pct)


def kept_messages(messages: DataFrame) -> DataFrame:
    """Delivered messages written once, for the passes of the tick assembly."""
    return written(messages.select("route", "symbol", "seq", "recv_ts", "type", "update_kind", "message"))


def route_ticks(messages: DataFrame, gate: Gate) -> DataFrame:
    return assemble_ticks(kept_messages(messages.filter(F.col("route") == gate.route)), gate)


def equity_tick_assembly_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_ticks(delivered(spark, folder), EQUITY_GATE)


def index_tick_assembly_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_ticks(delivered(spark, folder), INDEX_GATE)


def futures_tick_assembly_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_ticks(delivered(spark, folder), FUTURES_GATE)


def widen(ticks: DataFrame, route: str) -> DataFrame:
    """Ticks of any route with the full fifty columns (absent ones NULL) and the route."""
    cols = [F.col(n) if n in ticks.columns else F.lit(None).cast(t).alias(n) for n, t in TICK_FIELDS]
    return ticks.select(F.lit(route).alias("route"), "symbol", "id", "timestamp", "seq", "type", *cols)


def all_ticks(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Ticks of the three routes in one frame, with all tick columns or only those asked for."""
    return assemble_routes(kept_messages(delivered(spark, folder)), [EQUITY_GATE, INDEX_GATE, FUTURES_GATE], columns)


def continuous_futures_job(spark: SparkSession, folder: str) -> DataFrame:
    """One back-adjusted daily price series per underlying from the recorded futures ticks."""
    ticks = assemble_routes(kept_messages(delivered(spark, folder).filter("route = 'futures'")), [FUTURES_GATE], ["ltp"])
    return continuous_futures(futures_days(ticks).checkpoint(), universe.instrument_listings_job(spark, folder))


def subscription_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the subscriptions of the day covered, message by message."""
    parsed = universe.parsed_masters(spark, folder)
    masters = parsed.filter("valid and n_keys >= 1").select("file_id", "segment", "fetched_at")
    return T.subscription_history(message_route_job(spark, folder), masters, subscription_list(universe_filter(master_scan(parsed)), by=["file_id"]))


def tick_sequence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Serial id and completion time of every tick, per route and symbol."""
    return all_ticks(spark, folder, []).select("route", "symbol", "seq", "id", "timestamp")


QUOTE_COLUMNS = ["ltp", "open_price", "high_price", "low_price", "prev_close_price", "ch", "chp",
                 "vol_traded_today", "last_traded_time", "bid_price", "ask_price"]


def quote_snapshot(ticks: DataFrame) -> DataFrame:
    """Latest tick per (route, symbol), its quote values copied.

    seq is unique, so each (numeric) value is taken by its own max_by on seq,
    which keeps the aggregation hash-based and combined map-side.
    """
    return ticks.groupBy("route", "symbol").agg(
        F.max("seq").alias("seq"), F.max_by("timestamp", "seq").alias("timestamp"),
        *[F.max_by(c, "seq").alias(c) for c in QUOTE_COLUMNS])


def depth_snapshot(ticks: DataFrame) -> DataFrame:
    """Five book levels of the latest tick carrying depth, per (route, symbol)."""
    book = ticks.filter(F.col("route").isin("equity", "futures")
                        & (F.col("bid_price1").isNotNull() | F.col("ask_price1").isNotNull()))
    levels = F.array(*[
        F.struct(F.lit(i).alias("level"),
                 F.col(f"bid_price{i}").alias("bid_price"), F.col(f"bid_size{i}").alias("bid_size"),
                 F.col(f"bid_order{i}").alias("bid_orders"), F.col(f"ask_price{i}").alias("ask_price"),
                 F.col(f"ask_size{i}").alias("ask_size"), F.col(f"ask_order{i}").alias("ask_orders"))
        for i in range(1, 6)])
    snap = book.groupBy("route", "symbol").agg(F.max_by(F.struct("seq", levels.alias("levels")), "seq").alias("_t"))
    return snap.select("route", "symbol", F.col("_t.seq").alias("seq"), F.inline("_t.levels")).select(
        "route", "symbol", "level", "seq", "bid_price", "bid_size", "bid_orders",
        "ask_price", "ask_size", "ask_orders")


def quote_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return quote_snapshot(all_ticks(spark, folder, QUOTE_COLUMNS))


def depth_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return depth_snapshot(all_ticks(spark, folder, [f"{side}_{what}{i}" for side in ("bid", "ask") for what in ("price", "size", "order") for i in range(1, 6)]))


def market_depth(messages: DataFrame) -> DataFrame:
    """Order book, prices and volume per (route, symbol) on the symbol's latest day, each value the latest known one.

    Days are reduced first, map-side, and the latest one is kept; no symbol's messages are gathered or sorted.
    """
    totals = {"open": "open_price", "high": "high_price", "low": "low_price", "prev_close": "prev_close_price", "ltp": "ltp",
              "volume": "vol_traded_today", "tot_buy_qty": "tot_buy_qty", "tot_sell_qty": "tot_sell_qty"}
    book = [f"{side}_{what}{i}" for side in ("bid", "ask") for what in ("price", "size", "order") for i in range(1, 6)]
    fields = [(name, TICK_FIELD_TYPES[name]) for name in [*totals.values(), *book]]
    keyed = messages.filter(F.col("route").isin("equity", "futures")).select(
        "route", "symbol", "seq", ist_date("recv_ts").alias("trade_date"), T.key_struct(F.col("message"), [n for n, _ in fields]).alias("_k"))
    typed = keyed.select("route", "symbol", "seq", "trade_date", *T.tick_columns_from_struct(F.col("_k"), fields))
    days = typed.groupBy("route", "symbol", "trade_date").agg(
        F.max("seq").alias("seq"), *(F.max_by(n, F.when(F.col(n).isNotNull(), F.col("seq"))).alias(n) for n, _ in fields))
    latest = days.groupBy("route", "symbol").agg(F.max_by(F.struct("trade_date", *(n for n, _ in fields)), "seq").alias("_d")).select("route", "symbol", "_d.*")
    levels = lambda side: F.array(*(F.struct(
        F.col(f"{side}_price{i}").alias("price"), F.col(f"{side}_size{i}").alias("size"), F.col(f"{side}_order{i}").alias("orders")) for i in range(1, 6)))
    return latest.select("route", "symbol", "trade_date", *(F.col(c).alias(n) for n, c in totals.items()), levels("bid").alias("bids"), levels("ask").alias("asks"))


def market_depth_ohlcv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current five-level book of every equity and future with the day's prices and volume."""
    return market_depth(delivered(spark, folder))


def tick_minute_bars(ticks: DataFrame) -> DataFrame:
    """One-minute bars of last traded price from equity and futures ticks."""
    t = ticks.filter(F.col("route").isin("equity", "futures") & F.col("ltp").isNotNull())
    return (t.withColumn("minute", minute_floor("timestamp"))
            .groupBy("route", "symbol", "minute")
            .agg(F.min_by("ltp", "seq").alias("open"), F.max("ltp").alias("high"),
                 F.min("ltp").alias("low"), F.max_by("ltp", "seq").alias("close"),
                 F.sum("last_traded_qty").cast("bigint").alias("volume"),
                 F.count(F.lit(1)).cast("int").alias("n_ticks")))


def tick_minute_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    return tick_minute_bars(all_ticks(spark, folder, ["ltp", "last_traded_qty"]))


# Reference SQL (DuckDB, tables registered as views under their names).

ROUTED_SQL = """
WITH f AS (SELECT * FROM feed_messages QUALIFY row_number() OVER (PARTITION BY seq ORDER BY recv_ts) = 1),
v AS (SELECT seq, recv_ts, CASE WHEN coalesce(json_valid(message), false) THEN message END AS message FROM f),
o AS (SELECT seq, recv_ts, message FROM v WHERE json_type(message) = 'OBJECT'),
e AS (
  SELECT seq, recv_ts, message,
         CASE WHEN json_type(message, '$.symbol') = 'VARCHAR' THEN json_extract_string(message, '$.symbol') END AS symbol,
         CASE WHEN json_type(message, '$.type') = 'VARCHAR' THEN json_extract_string(message, '$.type') END AS t
  FROM o
),
r AS (
  SELECT *, CASE WHEN suffix(symbol, '-EQ') THEN 'equity' WHEN suffix(symbol, '-INDEX') THEN 'index'
                 ELSE 'futures' END AS route
  FROM e WHERE symbol IS NOT NULL AND symbol <> '' AND (t IS NULL OR t NOT IN ('cn', 'ful', 'sub'))
)
SELECT seq, recv_ts, symbol, route,
       CASE WHEN route <> 'equity' AND t = 'sf' THEN 'market' WHEN route = 'index' AND t = 'if' THEN 'index'
            ELSE t END AS type,
       CASE WHEN t = 'dp' THEN 'depth' ELSE 'market' END AS update_kind,
       message
FROM r
WHERE CASE WHEN route = 'index' THEN true ELSE coalesce(t IN ('sf', 'dp'), false) END
"""

MESSAGE_ROUTE_SQL = f"SELECT seq, recv_ts, symbol, route, type, update_kind FROM ({ROUTED_SQL})"

DELIVERED_SQL = f"""
WITH r AS ({ROUTED_SQL}), s AS ({universe.SUBSCRIPTION_LIST_SQL})
SELECT r.* FROM r JOIN s
  ON s.recorder = CASE WHEN r.route = 'equity' THEN 'equity' ELSE 'index_futures' END
 AND s.symbol = r.symbol
 AND s.data_type = CASE WHEN r.update_kind = 'depth' THEN 'DepthUpdate' ELSE 'SymbolUpdate' END
"""


def _has(key: str) -> str:
    return f"json_exists(message, '$.{key}')"


def _typed(key: str, type_name: str) -> str:
    text = f"json_extract_string(message, '$.{key}')"
    number = (f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
              f"THEN TRY_CAST(trim({text}) AS DOUBLE) END")
    if type_name == "double":
        return number
    sql_type = {"int": "INTEGER", "bigint": "BIGINT"}[type_name]
    return f"CASE WHEN {number} = floor({number}) THEN TRY_CAST({number} AS {sql_type}) END"


FIELD_COMPLETENESS_SQL = f"""
WITH d AS ({DELIVERED_SQL})
SELECT seq, symbol, route,
       {' OR '.join(_has(k) for k in MARKET_KEYS)} AS has_market,
       {' OR '.join(_has(k) for k in DEPTH_KEYS)} AS has_depth,
       list_filter({INDEX_KEYS!r}, lambda k: NOT json_exists(message, '$.' || k)) AS index_missing,
       list_filter({FUTURES_KEYS!r}, lambda k: NOT json_exists(message, '$.' || k)) AS futures_missing
FROM d
"""

TICK_PROJECT_SQL = f"""
WITH d AS ({DELIVERED_SQL})
SELECT seq, symbol, route, type, {', '.join(f'{_typed(n, t)} AS {n}' for n, t in TICK_FIELDS)}
FROM d
"""

LITE_TICKS_SQL = f"""
WITH d AS ({DELIVERED_SQL})
SELECT seq, symbol, {_typed('ltp', 'double')} AS ltp, type FROM d
WHERE update_kind = 'market' AND {_has('ltp')}
"""

THRESHOLD_UNSUBSCRIBE_SQL = f"""
WITH d AS ({DELIVERED_SQL}),
v AS (
  SELECT seq, symbol, route, {_typed('ltp', 'double')} AS ltp,
         coalesce({_typed('ltp', 'double')} > {_typed('prev_close_price', 'double')} * 1.01, false) AS x
  FROM d
),
fc AS (SELECT symbol, min(seq) AS first_seq FROM v WHERE x GROUP BY symbol)
SELECT v.seq, v.symbol, v.route, v.ltp, coalesce(v.seq = fc.first_seq, false) AS crossed
FROM v LEFT JOIN fc USING (symbol)
WHERE fc.first_seq IS NULL OR v.seq <= fc.first_seq
"""
