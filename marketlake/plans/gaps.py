"""Jobs that look for holes in what is stored, and for what could fill them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.ist import ist_midnight
from marketlake.operators import backfill, gaps
from marketlake.plans.archives import archive_coverage_frame
from marketlake.plans.backfill import LANDED_RUN_AS_OF
from marketlake.plans.history import dated_triaged_responses, decoded_candles, triaged_responses
from marketlake.sources.archives import archive_audit, archive_scan
from marketlake.sources.responses import candle_decode
from marketlake.sources.tables import read_table


def stored_series(spark: SparkSession, folder: str) -> DataFrame:
    """(store, symbol, ts) of every bar in the candle table and in the archives."""
    database = read_table(spark, folder, "candle_store").select(F.lit("database").alias("store"), "symbol", "ts")
    archive = archive_scan(read_table(spark, folder, "archive_files")).select(F.lit("archive").alias("store"), "symbol", "ts")
    return database.unionByName(archive).filter("ts is not null")


def series_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing session minutes per symbol and trading day, in the candle table and in the archives."""
    return gaps.series_completeness(stored_series(spark, folder))


def gap_fill_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest requests that fetch every minute missing inside the stored series."""
    return gaps.gap_fill_plan(gaps.session_days(stored_series(spark, folder)))


def resume_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each resume rule would never fetch, judged by the bars of all landed responses."""
    archive = archive_coverage_frame(spark, folder).filter("last_ts is not null").groupBy("symbol").agg(F.max("last_ts").alias("last_ts"))
    database = backfill.candle_coverage(read_table(spark, folder, "candle_store")).select("symbol", "last_ts")
    series = archive.withColumn("program", F.lit("archive")).unionByName(database.withColumn("program", F.lit("database")))
    known = decoded_candles(spark, folder).select("symbol", "ts").unionByName(
        candle_decode(dated_triaged_responses(spark, folder)).select("symbol", "ts"))
    return gaps.resume_gaps(series, known.filter("ts is not null"))


def archive_repair_plan_job(spark: SparkSession, folder: str, as_of: dt.datetime = LANDED_RUN_AS_OF) -> DataFrame:
    """Which dates of each damaged archive landed responses can rebuild; archives are only read."""
    dated = dated_triaged_responses(spark, folder).filter("status = 'ok'").select(
        "symbol", F.unix_seconds(ist_midnight(F.expr("try_to_date(range_from, 'yyyy-MM-dd')"))).alias("lo"),
        (F.unix_seconds(ist_midnight(F.date_add(F.expr("try_to_date(range_to, 'yyyy-MM-dd')"), 1))) - 1).alias("hi"))
    ranges = triaged_responses(spark, folder).filter("status = 'ok'").select(
        "symbol", F.col("range_from").alias("lo"), F.col("range_to").alias("hi")).unionByName(dated)
    today = (as_of + dt.timedelta(hours=5, minutes=30)).date()
    first = today - dt.timedelta(days=backfill.PROGRAMS["archive"]["cold_days"])
    audit = archive_audit(read_table(spark, folder, "archive_files"))
    return gaps.archive_repair_plan(audit, ranges, first, today - dt.timedelta(days=1))
