"""Holes in stored series: per trading day, per resume rule, and in damaged archives."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.ist import DAY_SECONDS, IST_OFFSET_SECONDS, ist_date, ist_midnight

# The trading session in minutes of the India-time day: 09:15 to 15:29.
SESSION_START = 9 * 60 + 15
SESSION_MINUTES = 375


def session_minute(ts: str) -> F.Column:
    """Minutes from the session's start on the instant's India-time date; outside 0 to 374 there is no session."""
    second = F.pmod(F.floor(F.unix_micros(ts) / 1_000_000) + IST_OFFSET_SECONDS, F.lit(DAY_SECONDS))
    return (F.floor(second / 60) - SESSION_START).cast("int")


def session_days(stores: DataFrame) -> DataFrame:
    """(store, symbol, trade_date, held): the session minutes with a bar, in order, from rows (store, symbol, ts).

    Every symbol gets one row per trading day between its first and last date in the store; a date is a trading
    day if any symbol has a bar on it. At most 375 minutes are gathered per row, whatever the number of bars.
    """
    minute = F.col("minute")
    bars = stores.select("store", "symbol", ist_date("ts").alias("trade_date"), session_minute("ts").alias("minute"))
    days = bars.groupBy("store", "symbol", "trade_date").agg(
        F.collect_set(F.when(minute.between(0, SESSION_MINUTES - 1), minute)).alias("minutes"))
    trading = days.select("trade_date").distinct()
    spans = days.groupBy("store", "symbol").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    rows = (spans.select("store", "symbol", F.explode(F.sequence("first", "last")).alias("trade_date"))
            .join(trading, "trade_date", "left_semi").join(days, ["store", "symbol", "trade_date"], "left"))
    return rows.select("store", "symbol", "trade_date", F.array_sort(F.coalesce("minutes", F.array().cast("array<int>"))).alias("held"))


def gap_fill_plan(days: DataFrame, most_days: int = 100) -> DataFrame:
    """The fewest requests of so many days that cover every missing session minute of the session_days given.

    From the first minute not yet covered, each request reaches as far as it may: no plan needs fewer. A series is planned
    as one group; it holds at most one number per session minute of its span.
    """
    opening = F.unix_seconds(ist_midnight("trade_date")) + SESSION_START * 60
    missing = F.array_except(F.sequence(F.lit(0), F.lit(SESSION_MINUTES - 1)), F.col("held"))
    holes = days.select("store", "symbol", F.transform(missing, lambda m: opening + m * 60).alias("minutes")).filter(F.size("minutes") > 0)

    def cover(series: pd.DataFrame) -> pd.DataFrame:
        minutes = np.sort(np.concatenate(series["minutes"].tolist()))
        rows, first = [], 0
        while first < len(minutes):
            end = int(np.searchsorted(minutes, minutes[first] + most_days * DAY_SECONDS - 60, "right"))
            rows.append((series["store"].iloc[0], series["symbol"].iloc[0], len(rows), minutes[first], minutes[end - 1], end - first))
            first = end
        return pd.DataFrame(rows, columns=["store", "symbol", "chunk", "range_from", "range_to", "n_missing"])

    return holes.groupBy("store", "symbol").applyInPandas(cover, "store string, symbol string, chunk int, range_from long, range_to long, n_missing long")


def series_completeness(stores: DataFrame) -> DataFrame:
    """Session minutes with and without a bar, and the longest gap, of every one of the session_days."""
    rows, held = session_days(stores), F.col("held")
    before = F.concat(F.array(F.lit(-1)), held)
    after = F.concat(held, F.array(F.lit(SESSION_MINUTES)))
    # the greatest (length, -start) is the longest gap, and the earliest of equally long ones
    gap = F.array_max(F.zip_with(before, after, lambda a, b: F.struct((b - a - 1).alias("length"), (-a - 1).alias("start"))))
    found = rows.select("store", "symbol", "trade_date", F.size(held).alias("n_bars"), gap.alias("gap"))
    start = F.unix_seconds(ist_midnight("trade_date")) + (SESSION_START - F.col("gap.start")) * 60
    return found.select(
        "store", "symbol", "trade_date", "n_bars", (SESSION_MINUTES - F.col("n_bars")).alias("n_missing"),
        F.col("gap.length").alias("longest_gap"), F.when(F.col("gap.length") > 0, F.timestamp_seconds(start)).alias("gap_from"))


def resume_gaps(series: DataFrame, known: DataFrame) -> DataFrame:
    """Known bars that each resume rule would skip, from series (program, symbol, last_ts) and bars (symbol, ts).

    A rule loses the bars between the last stored one and its start. All starts lie within a day of it, so bars are
    joined on (symbol, date) and no symbol's history is gathered.
    """
    last = F.col("last_ts")
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), start.alias("start")) for name, start in (
        ("next_day", ist_midnight(F.date_add(ist_date(last), 1))),
        ("plus_24h", last + F.expr("INTERVAL 24 HOURS")),
        ("next_bar", last + F.expr("INTERVAL 1 MINUTE")))))
    starts = series.select("program", "symbol", "last_ts", F.inline(rules))
    dates = starts.withColumn("day", F.explode(F.array(ist_date(last), F.date_add(ist_date(last), 1))))
    bars = known.select("symbol", "ts").distinct().withColumn("day", ist_date("ts"))
    lost = (dates.join(bars, ["symbol", "day"]).filter((F.col("ts") > last) & (F.col("ts") < F.col("start")))
            .groupBy("program", "symbol", "rule")
            .agg(F.count("*").alias("n_lost"), F.min("ts").alias("first_lost"), F.max("ts").alias("last_lost")))
    return starts.join(lost, ["program", "symbol", "rule"], "left").select(
        "program", "symbol", "rule", "last_ts", "start", F.coalesce("n_lost", F.lit(0)).alias("n_lost"), "first_lost", "last_lost")


def covered_days(ranges: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(symbol, day) whose whole session lies in the union of ranges (symbol, lo, hi) in epoch seconds, ends included."""
    opening = F.unix_seconds(ist_midnight("day")) + SESSION_START * 60
    day = lambda second: F.least(F.greatest(ist_date(F.timestamp_seconds(second)), F.lit(first)), F.lit(last))
    cut = (ranges.filter("lo <= hi").select("symbol", "lo", "hi", F.explode(F.sequence(day("lo"), day("hi"))).alias("day"))
           .select("symbol", "day", F.greatest(F.ceil((F.col("lo") - opening) / 60), F.lit(0)).alias("a"),
                   F.least(F.floor((F.col("hi") - opening) / 60), F.lit(SESSION_MINUTES - 1)).alias("b"))
           .filter("a <= b").groupBy("symbol", "day", "a").agg(F.max("b").alias("b")))
    earlier = Window.partitionBy("symbol", "day").orderBy("a").rowsBetween(Window.unboundedPreceding, -1)
    joined = cut.withColumn("hole", F.col("a") > F.coalesce(F.max("b").over(earlier), F.lit(-1)) + 1)
    return (joined.groupBy("symbol", "day").agg(F.max("hole").alias("hole"), F.max("b").alias("b"))
            .filter(~F.col("hole") & (F.col("b") == SESSION_MINUTES - 1)).select("symbol", "day"))


def archive_repair_plan(audit: DataFrame, ranges: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Runs of dates that landed responses can rebuild, or that need a download, for every damaged archive.

    ranges (symbol, lo, hi) are those of successful responses. The runs of an archive tile first to last.
    """
    damaged = audit.filter("status <> 'ok'").select("path", "symbol", "status")
    covered = covered_days(ranges.join(damaged, "symbol", "left_semi"), first, last).withColumn("covered", F.lit(True))
    days = damaged.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last)))).join(covered, ["symbol", "day"], "left")
    days = days.withColumn("covered", F.coalesce("covered", F.lit(False)))
    place = F.row_number().over(Window.partitionBy("path", "covered").orderBy("day"))
    runs = (days.withColumn("run", F.unix_date("day") - place).groupBy("path", "symbol", "status", "covered", "run")
            .agg(F.min("day").alias("from_date"), F.max("day").alias("to_date")))
    return runs.select(
        "path", "symbol", "status", "from_date", "to_date", F.when(F.col("covered"), "rebuild").otherwise("download").alias("action"),
        F.min("covered").over(Window.partitionBy("path")).alias("rebuildable"))
