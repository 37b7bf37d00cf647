"""Jobs over the landed account event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.as_of import as_of
from marketlake.plans.feed import all_ticks
from marketlake.sources.accounts import account_event_route, order_fills, order_status
from marketlake.sources.tables import read_table


def account_event_route_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events of the four subscribed channels with a payload validity flag."""
    return account_event_route(read_table(spark, folder, "account_events"))


def order_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reported state of every order id."""
    return order_status(account_event_route(read_table(spark, folder, "account_events")))


def order_execution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its fills and the market price known when it was first reported."""
    routed = account_event_route(read_table(spark, folder, "account_events"))
    placed = routed.select(F.col("seq").alias("first_seq"), F.col("recv_ts").alias("at"))
    orders = order_status(routed).join(placed, "first_seq").select("order_id", "symbol", "status", "qty", "at")
    ticks = all_ticks(spark, folder, ["ltp"]).filter("ltp is not null")
    priced = as_of(orders, ticks.select("symbol", "timestamp", "seq", F.col("ltp").alias("market_price")), "market_price")
    return priced.join(order_fills(routed), "order_id", "left").select(
        "order_id", "symbol", "status", "qty", F.col("at").alias("placed_at"), F.coalesce("n_fills", F.lit(0)).alias("n_fills"),
        F.coalesce("traded_qty", F.lit(0)).cast("long").alias("traded_qty"), "avg_price", "last_fill_at", "market_price", F.col("market_price_at").alias("market_at"))


# Reference SQL (DuckDB, tables registered as views under their names).

ACCOUNT_EVENT_ROUTE_SQL = """
WITH e AS (SELECT * FROM account_events QUALIFY row_number() OVER (PARTITION BY seq ORDER BY recv_ts) = 1)
SELECT seq, recv_ts, channel, payload,
       coalesce(json_type(CASE WHEN coalesce(json_valid(payload), false) THEN payload END) = 'OBJECT', false) AS valid
FROM e WHERE channel IN ('OnOrders', 'OnTrades', 'OnPositions', 'OnGeneral')
"""


def _whole(path: str, type_name: str) -> str:
    num = f"TRY_CAST(json_extract(payload, '{path}') AS DOUBLE)"
    return (f"CASE WHEN json_type(payload, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND {num} = floor({num}) "
            f"THEN TRY_CAST({num} AS {type_name}) END")


ORDER_STATUS_SQL = f"""
WITH r AS ({ACCOUNT_EVENT_ROUTE_SQL}),
ov AS (SELECT seq, CASE WHEN valid THEN payload END AS payload FROM r WHERE channel = 'OnOrders' AND valid),
o AS (
  SELECT seq, payload FROM ov
  WHERE json_type(payload, '$.orders') = 'OBJECT' AND json_type(payload, '$.orders.id') = 'VARCHAR'
),
v AS (
  SELECT seq, json_extract_string(payload, '$.orders.id') AS order_id,
         CASE WHEN json_type(payload, '$.orders.symbol') = 'VARCHAR'
              THEN json_extract_string(payload, '$.orders.symbol') END AS symbol,
         {_whole('$.orders.status', 'INTEGER')} AS status,
         {_whole('$.orders.qty', 'BIGINT')} AS qty,
         {_whole('$.orders.filledQty', 'BIGINT')} AS filled_qty,
         {_whole('$.orders.remainingQuantity', 'BIGINT')} AS remaining_qty
  FROM o
),
latest AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
g AS (SELECT order_id, CAST(count(*) AS INTEGER) AS n_events, min(seq) AS first_seq, max(seq) AS last_seq
      FROM v GROUP BY order_id)
SELECT latest.order_id, symbol, status, qty, filled_qty, remaining_qty, n_events, first_seq, last_seq
FROM latest JOIN g USING (order_id)
"""
