"""Jobs over the stored candle table and new downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import candles
from marketlake.operators.positions import position_within
from marketlake.plans import history
from marketlake.plans.feed import tick_minute_bars_job
from marketlake.plans.history import decoded_candles
from marketlake.sources.tables import read_table
from marketlake.workspace import is_there, new_folder

CANDLE_OUT = ["symbol", "ts", "open", "high", "low", "close", "volume"]


def upserted_candles(spark: SparkSession, folder: str) -> DataFrame:
    """The candle table after applying every landed download (with source column)."""
    return candles.candle_upsert(read_table(spark, folder, "candle_store"), decoded_candles(spark, folder))


def candle_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new keys and replace all five values of existing ones; one row per (symbol, ts)."""
    return upserted_candles(spark, folder)


def daily_bars_after_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars of every symbol after applying today's overlapping download."""
    return candles.daily_bars(upserted_candles(spark, folder))


def candle_resample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars from the stored one-minute candles."""
    return candles.daily_bars(candles.stored_candles(read_table(spark, folder, "candle_store")))


def candle_resample_15min_job(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute bars per symbol from the stored one-minute candles, aligned to India-time midnight."""
    return candles.intraday_bars(candles.stored_candles(read_table(spark, folder, "candle_store")), 15)


def bar_refresh_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring the stored 5-minute, 15-minute and daily bars up to date after a download; returns exactly the bars it touches.

    The first run builds all bars of the candle table. Every run then adds only the touched ones, as a new generation;
    read_bars gives the latest of each. With the folder of an earlier run as out, the bars there are kept.
    """
    out = out or new_folder(spark, "bars")
    stored = candles.stored_candles(read_table(spark, folder, "candle_store"))
    if not is_there(spark, f"{out}/generation=0/_SUCCESS"):
        candles.all_bars(stored).write.mode("overwrite").parquet(f"{out}/generation=0")
    generation = spark.read.parquet(out).agg(F.max("generation")).first()[0] or 0
    path = f"{out}/generation={generation + 1}"
    candles.touched_bars(stored, candles.new_equity_candles(decoded_candles(spark, folder))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_bars(spark: SparkSession, out: str) -> DataFrame:
    """The stored bars of all widths, each as last refreshed."""
    values = ["open", "high", "low", "close", "volume", "n_bars"]
    newest = spark.read.parquet(out).groupBy("width", "symbol", "bar_start").agg(F.max_by(F.struct(*values), "generation").alias("_b"))
    return newest.select("width", "symbol", "bar_start", "_b.*")


def recording_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Traded minutes that the equity recorder missed, and where its prices and the candles disagree."""
    return candles.recording_audit(upserted_candles(spark, folder), tick_minute_bars_job(spark, folder).filter("route = 'equity'"))


def ordered_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every upserted bar in time order within its symbol."""
    up = upserted_candles(spark, folder).select("symbol", "ts")
    ranked = position_within(up, ["symbol"], ["ts"], "pos")
    return ranked.select("symbol", "ts", F.col("pos").cast("int").alias("pos"))


def history_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars inside every landed request's range, served per request."""
    responses = read_table(spark, folder, "history_responses")
    requests = responses.select("response_id", "symbol", "range_from", "range_to").dropDuplicates(["response_id"])
    requests = requests.filter(F.col("range_from") <= F.col("range_to"))
    bars = candles.stored_candles(read_table(spark, folder, "candle_store"))
    return candles.history_range(requests, bars)


# Reference SQL (DuckDB, tables registered as views under their names).

STORED_CANDLES_SQL = """
SELECT symbol, ts, open, high, low, close, volume FROM candle_store
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ingest_seq DESC) = 1
"""

CANDLE_UPSERT_SQL = f"""
WITH d AS ({history.CANDLE_DECODE_SQL}),
n AS (
  SELECT symbol, ts, open, high, low, close, volume FROM d
  WHERE ts IS NOT NULL AND suffix(symbol, '-EQ')
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY response_id DESC, pos DESC) = 1
),
s AS ({STORED_CANDLES_SQL})
SELECT symbol, ts, open, high, low, close, volume, 'new' AS source FROM n
UNION ALL
SELECT symbol, ts, open, high, low, close, volume, 'stored' AS source FROM s
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.symbol = s.symbol AND n.ts = s.ts)
"""


def daily_bars_sql(candles_sql: str) -> str:
    """Daily bars in India-time trade dates over the rows of candles_sql."""
    return f"""
WITH c AS ({candles_sql})
SELECT symbol, CAST(make_timestamp(epoch_us(ts) + 19800000000) AS DATE) AS trade_date,
       arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, ts) AS close, sum(volume) AS volume, CAST(count(*) AS INTEGER) AS n_bars
FROM c GROUP BY 1, 2
"""


DAILY_BARS_AFTER_UPSERT_SQL = daily_bars_sql(CANDLE_UPSERT_SQL)
CANDLE_RESAMPLE_SQL = daily_bars_sql(STORED_CANDLES_SQL)

ORDERED_SERIES_SQL = f"""
WITH u AS ({CANDLE_UPSERT_SQL})
SELECT symbol, ts, CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts) AS INTEGER) AS pos FROM u
"""

HISTORY_RANGE_SQL = f"""
WITH r AS (SELECT DISTINCT response_id, symbol, range_from, range_to FROM history_responses),
b AS ({STORED_CANDLES_SQL})
SELECT r.response_id, b.symbol, b.ts, b.open, b.high, b.low, b.close, b.volume
FROM r JOIN b ON b.symbol = r.symbol
 AND CAST(floor(epoch_us(b.ts) / 1000000) AS BIGINT) BETWEEN r.range_from AND r.range_to
"""

CANDLE_RESAMPLE_15MIN_SQL = f"""
WITH c AS ({STORED_CANDLES_SQL}),
b AS (
  SELECT *, epoch_us(ts) + 19800000000 AS m FROM c
)
SELECT symbol, make_timestamptz(m - (((m % 900000000) + 900000000) % 900000000) - 19800000000) AS bar_start,
       arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, ts) AS close, sum(volume) AS volume, CAST(count(*) AS INTEGER) AS n_bars
FROM b GROUP BY 1, 2
"""
