"""Backfill planning jobs: coverage, priority, windows, chunks and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import backfill as B
from marketlake.plans.archives import archive_coverage_frame
from marketlake.plans import universe
from marketlake.plans.universe import current_equities, current_options
from marketlake.sources.tables import read_table
from marketlake.workspace import written

# Run time of the landed history requests; plans default to it so that they
# describe the run whose responses are on disk. Pass as_of for any other run.
LANDED_RUN_AS_OF = dt.datetime(2025, 4, 1, 0, 30, tzinfo=dt.timezone.utc)


def candle_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Last stored bar per symbol of the candle table: the database backfill's resume point."""
    return B.candle_coverage(read_table(spark, folder, "candle_store"))


def priority_frame(spark: SparkSession, folder: str) -> DataFrame:
    return B.backfill_priority(
        current_equities(spark, folder), archive_coverage_frame(spark, folder),
        B.candle_coverage(read_table(spark, folder, "candle_store")))


def backfill_priority_job(spark: SparkSession, folder: str) -> DataFrame:
    """Equity universe per program, cold starts first, each group in master order."""
    return priority_frame(spark, folder)


def window_frame(spark: SparkSession, folder: str, as_of: dt.datetime = LANDED_RUN_AS_OF,
                 resume: str = "next_day") -> DataFrame:
    """Download windows; archives and candles are read once, their last bars serve both the order and the windows."""
    archived = written(archive_coverage_frame(spark, folder))
    stored = written(B.candle_coverage(read_table(spark, folder, "candle_store")))
    priority = B.backfill_priority(current_equities(spark, folder), archived, stored)
    return B.backfill_window(priority, current_options(spark, folder), archived, stored, as_of, resume)


def backfill_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """Download window of every (program, symbol) under the programs' resume rules."""
    return window_frame(spark, folder)


def chunk_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Broker requests of every live window, in epoch seconds."""
    return B.chunk_plan(window_frame(spark, folder))


def chunk_plan_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dated downloader's inclusive 100-day ranges for every current equity."""
    return B.chunk_plan_dates(current_equities(spark, folder), LANDED_RUN_AS_OF)


def plan_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every planned request against the landed requests: matched, planned only or landed only."""
    return B.plan_coverage(B.chunk_plan(window_frame(spark, folder)), read_table(spark, folder, "history_responses"))


def backfill_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per program: symbols with data, cold starts and the total, with five-symbol samples."""
    return B.backfill_summary(priority_frame(spark, folder))


# Reference SQL (DuckDB, tables registered as views under their names).

CANDLE_COVERAGE_SQL = """
SELECT symbol, count(*) AS n_rows, max(ts) AS last_ts,
       CAST(make_timestamp(epoch_us(max(ts)) + 19800000000) AS DATE) AS last_date
FROM candle_store GROUP BY symbol
"""

CHUNK_PLAN_DATES_SQL = f"""
WITH u AS (SELECT DISTINCT symbol FROM ({universe.CURRENT_CLASSIFIED_SQL}) WHERE segment = 'CM' AND asset_class = 'EQ'),
b AS (
  SELECT symbol, CAST(make_timestamp(epoch_us(TIMESTAMPTZ '{LANDED_RUN_AS_OF:%Y-%m-%d %H:%M:%S}+00') + 19800000000) AS DATE) - 1 AS e
  FROM u
),
c AS (SELECT symbol, e, CAST(e - INTERVAL 120 MONTH AS DATE) AS s FROM b),
k AS (SELECT symbol, e, s, unnest(generate_series(0, datediff('day', s, e) // 100)) AS chunk FROM c)
SELECT symbol, CAST(chunk AS INTEGER) AS chunk, CAST(s + CAST(100 * chunk AS INTEGER) AS DATE) AS from_date,
       CAST(least(s + CAST(100 * chunk + 99 AS INTEGER), e) AS DATE) AS to_date
FROM k
"""
