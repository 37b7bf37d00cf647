"""Recorder jobs: run the streaming recorders over a landing folder and read their tables back.

Each job processes what has landed and stops. Given the output folder of an earlier run, it resumes from the
checkpoints there; without one it starts afresh in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.handover import daily_handover
from marketlake.plans.feed import subscriptions
from marketlake.schemas import TICK_FIELD_NAMES
from marketlake.streaming import recorders as R
from marketlake.workspace import new_folder

FEED = "feed_messages.parquet"
ACCOUNT_EVENTS = "account_events.parquet"
ROUTES = ["equity", "index", "futures"]
TICK_OUT = ["symbol", "id", "timestamp", "seq", "type", *TICK_FIELD_NAMES]


def record_ticks(spark: SparkSession, landing: R.Landing, subs: DataFrame, out: str, routes: list[str]) -> DataFrame:
    """Record the ticks of the given routes from all that has landed, and return the whole table."""
    feed = R.read_feed_stream(spark, landing)
    R.run_to_end(R.start_tick_recorder(feed, subs, routes, out, f"{out}/checkpoint"))
    return R.read_ticks(spark, out, routes)


def record_journal(spark: SparkSession, landing: R.Landing, subs: DataFrame, out: str) -> DataFrame:
    """Journal the delivered messages of all that has landed, and return the whole journal."""
    R.run_to_end(R.start_journal(R.read_feed_stream(spark, landing), subs, f"{out}/journal", f"{out}/checkpoint"))
    return R.read_journal(spark, f"{out}/journal")


def equity_tick_recorder_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the feed into the equity tick table and return the table."""
    out = out or new_folder(spark, "equity-recorder")
    return record_ticks(spark, R.Landing(folder, FEED), subscriptions(spark, folder), out, ["equity"]).select(*TICK_OUT)


def index_futures_tick_recorder_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the feed into a table of index ticks and one of futures ticks, and return both."""
    out = out or new_folder(spark, "index-futures-recorder")
    ticks = record_ticks(spark, R.Landing(folder, FEED), subscriptions(spark, folder), out, ["index", "futures"])
    return ticks.select("route", *TICK_OUT)


def recorded_ticks(spark: SparkSession, folder: str, out: str | None, kind: str) -> DataFrame:
    return record_ticks(spark, R.Landing(folder, FEED), subscriptions(spark, folder), out or new_folder(spark, kind), ROUTES)


def tick_table_write_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Record the ticks of all routes and summarise the table read back per trade date."""
    return recorded_ticks(spark, folder, out, "tick-tables").groupBy("route", "trade_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def message_journal_write_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Journal every delivered raw message and return the journal read back."""
    return record_journal(spark, R.Landing(folder, FEED), subscriptions(spark, folder), out or new_folder(spark, "journal"))


def account_event_recorder_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream account events into one folder per channel and return the table."""
    out = out or new_folder(spark, "account-recorder")
    events = R.read_account_stream(spark, R.Landing(folder, ACCOUNT_EVENTS))
    R.run_to_end(R.start_account_recorder(events, f"{out}/events", f"{out}/checkpoint"))
    return R.read_account_events(spark, f"{out}/events")


def live_daily_bars_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily bars of last price per (route, symbol, trade date) from the streamed ticks as they stand.

    Late messages change ticks already recorded, so bars are summed from the tick table rather than kept in state.
    """
    ticks = recorded_ticks(spark, folder, out, "live-bars").filter(F.col("ltp").isNotNull())
    return ticks.groupBy("route", "symbol", "trade_date").agg(
        F.min_by("ltp", "seq").alias("open"), F.max("ltp").alias("high"), F.min("ltp").alias("low"),
        F.max_by("ltp", "seq").alias("close"), F.count(F.lit(1)).alias("n_ticks"))


def recorder_daily_runs_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Record what has landed since the last run, and report for every day what the recorders handed to the next.

    Called day after day with the same output folder, each run goes on from the fields, tick numbers and tables that the
    last one left; it reads its own messages, and older ones only of symbols with messages that landed late.
    """
    out = out or new_folder(spark, "daily-recorder")
    ticks = record_ticks(spark, R.Landing(folder, FEED), subscriptions(spark, folder), out, ROUTES)
    return daily_handover(R.read_messages(spark, out), ticks)
