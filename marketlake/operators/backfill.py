"""Backfill planning: coverage, priority, download windows and request chunks.

The clock is always an argument (``as_of``), floored to the minute, so a plan
is reproducible and cold-start boundaries do not carry stray seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.ist import DAY_SECONDS, ist_date, ist_midnight

# Programs and their parameters: cold-start window and request chunk, in days.
PROGRAMS = {
    "archive": {"cold_days": 3650, "step_days": 100},
    "database": {"cold_days": 1095, "step_days": 100},
    "option": {"cold_days": 365, "step_days": 30},
}
# The dated downloader plans ten calendar years in inclusive 100-day date ranges.
DATED_YEARS = 10
DATED_RANGE_DAYS = 100


def floor_minute(as_of: dt.datetime) -> dt.datetime:
    return as_of.replace(second=0, microsecond=0)


def as_of_literal(as_of: dt.datetime) -> F.Column:
    """A timestamp literal of an aware or UTC-naive datetime, floored to the minute."""
    a = floor_minute(as_of)
    if a.tzinfo is not None:
        a = a.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.timestamp_seconds(F.lit(int((a - dt.datetime(1970, 1, 1)).total_seconds())))


def candle_coverage(candle_store: DataFrame) -> DataFrame:
    """Per stored symbol: all its rows, its last bar and that bar's India-time date."""
    g = candle_store.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("ts").alias("last_ts"))
    return g.select("symbol", "n_rows", "last_ts", ist_date("last_ts").alias("last_date"))


def archive_coverage(ends: DataFrame) -> DataFrame:
    """Per archive: the last bar of its symbol in any usable archive; bad archives count as no data."""
    of_symbol = F.max("last_ts").over(Window.partitionBy("symbol"))
    last_ts = F.when(F.col("status") == "ok", of_symbol)
    return ends.select("path", "symbol", "status", last_ts.alias("last_ts"), ist_date(last_ts).alias("last_date"))


def backfill_priority(universe: DataFrame, archive_cov: DataFrame, candle_cov: DataFrame) -> DataFrame:
    """Equity universe per program, symbols without stored data first, each group in master order."""
    arch_has = (archive_cov.filter(F.col("last_ts").isNotNull())
                .select("symbol").distinct().withColumn("_has", F.lit(True)))
    db_has = candle_cov.select("symbol").distinct().withColumn("_has", F.lit(True))
    u = universe.select("symbol", "ord")
    parts = []
    for program, has in (("archive", arch_has), ("database", db_has)):
        parts.append(u.join(has, "symbol", "left").select(
            F.lit(program).alias("program"), "symbol", F.col("ord").cast("int").alias("ord"),
            F.coalesce(F.col("_has"), F.lit(False)).alias("has_data")))
    both = parts[0].unionByName(parts[1])
    w = Window.partitionBy("program").orderBy(F.col("has_data").cast("int"), "ord", "symbol")
    return both.withColumn("rank", F.row_number().over(w).cast("int"))


def backfill_window(priority: DataFrame, options: DataFrame, archive_cov: DataFrame,
                    candle_cov: DataFrame, as_of: dt.datetime, resume: str = "next_day") -> DataFrame:
    """Download window per (program, symbol).

    Archive resume starts at 00:00 India time of the day after the last stored
    date (``resume="next_day"``); ``"next_bar"`` resumes one minute after the
    last bar instead, leaving no gap, and ``"plus_24h"`` a day after it. Database resume is the last bar plus 24
    hours. Without data a program starts its cold window before as_of, and
    options always reload their full year.
    """
    end = as_of_literal(as_of)
    arch_last = (archive_cov.filter(F.col("last_ts").isNotNull()).groupBy("symbol")
                 .agg(F.max("last_ts").alias("_last")))
    db_last = candle_cov.select("symbol", F.col("last_ts").alias("_last"))

    def cold(program: str) -> F.Column:
        return end - F.make_dt_interval(F.lit(PROGRAMS[program]["cold_days"]))

    if resume == "next_day":
        arch_resume = ist_midnight(F.date_add(ist_date("_last"), 1))
    elif resume == "next_bar":
        arch_resume = F.col("_last") + F.expr("INTERVAL 1 MINUTE")
    elif resume == "plus_24h":
        arch_resume = F.col("_last") + F.expr("INTERVAL 24 HOURS")
    else:
        raise ValueError(f"unknown resume rule {resume!r}")
    arch = priority.filter(F.col("program") == "archive").join(arch_last, "symbol", "left").select(
        "program", "symbol",
        F.when(F.col("has_data") & F.col("_last").isNotNull(), arch_resume).otherwise(cold("archive")).alias("start"))
    db = priority.filter(F.col("program") == "database").join(db_last, "symbol", "left").select(
        "program", "symbol",
        F.when(F.col("has_data") & F.col("_last").isNotNull(), F.col("_last") + F.expr("INTERVAL 24 HOURS"))
        .otherwise(cold("database")).alias("start"))
    opt = options.select(F.lit("option").alias("program"), "symbol", cold("option").alias("start"))
    allw = arch.unionByName(db).unionByName(opt)
    return allw.select("program", "symbol", "start", end.alias("end"), (F.col("start") >= end).alias("skipped"))


def chunk_plan(windows: DataFrame) -> DataFrame:
    """Broker requests per window: step-sized chunks, the last clipped, in epoch seconds.

    range_to is the chunk end minus 60 s, so consecutive requests do not share
    the boundary minute.
    """
    step = (F.when(F.col("program") == "option", F.lit(PROGRAMS["option"]["step_days"]))
            .otherwise(F.lit(PROGRAMS["archive"]["step_days"])) * F.lit(DAY_SECONDS * 1_000_000)).cast("bigint")
    live = windows.filter(~F.col("skipped") & (F.col("start") < F.col("end"))).select(
        "program", "symbol", F.unix_micros("start").alias("_s"), F.unix_micros("end").alias("_e"),
        step.alias("_step"))
    n = F.ceil((F.col("_e") - F.col("_s")) / F.col("_step")).cast("int")
    chunks = live.select("*", F.explode(F.sequence(F.lit(0), n - 1)).alias("chunk"))
    begin = F.col("_s") + F.col("chunk").cast("bigint") * F.col("_step")
    finish = F.least(begin + F.col("_step"), F.col("_e"))
    return chunks.select(
        "program", "symbol", F.col("chunk").cast("int").alias("chunk"),
        F.floor(begin / 1_000_000).cast("bigint").alias("range_from"),
        (F.floor(finish / 1_000_000).cast("bigint") - 60).alias("range_to"))


def chunk_plan_dates(universe: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Inclusive 100-day date ranges over ten calendar years ending yesterday (India time).

    A final range of a single day is kept.
    """
    end_date = F.date_sub(ist_date(as_of_literal(as_of)), 1)
    start_date = F.add_months(end_date, -12 * DATED_YEARS)
    base = universe.select("symbol").distinct().select(
        "symbol", start_date.alias("_s"), end_date.alias("_e"))
    n = (F.floor(F.datediff("_e", "_s") / DATED_RANGE_DAYS) + 1).cast("int")
    ranges = base.select("*", F.explode(F.sequence(F.lit(0), n - 1)).alias("chunk"))
    frm = F.date_add(F.col("_s"), F.col("chunk") * DATED_RANGE_DAYS)
    return ranges.select(
        "symbol", F.col("chunk").cast("int").alias("chunk"), frm.alias("from_date"),
        F.least(F.date_add(frm, DATED_RANGE_DAYS - 1), F.col("_e")).alias("to_date"))


def backfill_summary(priority: DataFrame) -> DataFrame:
    """Per program and has-data group, plus a total per program: counts and the first five by rank."""
    w = Window.partitionBy("program", "has_data").orderBy("rank")
    top = priority.withColumn("_rn", F.row_number().over(w)).filter("_rn <= 5")
    samples = top.groupBy("program", "has_data").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "symbol"))), lambda x: x["symbol"]).alias("sample"))
    counts = priority.groupBy("program", "has_data").agg(F.count(F.lit(1)).alias("n_symbols"))
    groups = counts.join(samples, ["program", "has_data"])
    wt = Window.partitionBy("program").orderBy("rank")
    ttop = priority.withColumn("_rn", F.row_number().over(wt)).filter("_rn <= 5")
    tsamples = ttop.groupBy("program").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "symbol"))), lambda x: x["symbol"]).alias("sample"))
    tcounts = priority.groupBy("program").agg(F.count(F.lit(1)).alias("n_symbols"))
    totals = tcounts.join(tsamples, "program").select(
        "program", F.lit(None).cast("boolean").alias("has_data"), "n_symbols", "sample")
    return groups.select("program", "has_data", "n_symbols", "sample").unionByName(totals)


def plan_coverage(plan: DataFrame, landed: DataFrame) -> DataFrame:
    """Planned requests matched to landed requests of the same symbol and range minutes.

    Cold starts of a live run carry the seconds of its clock, so requests are
    matched on the minute of range_from and range_to. A full outer join on
    (symbol, minutes) shows planned requests never sent ('planned_only') and
    landed requests no plan asked for ('landed_only').
    """
    p = plan.select("program", "symbol", "chunk", "range_from", "range_to",
                    F.floor(F.col("range_from") / 60).alias("_f"), F.floor(F.col("range_to") / 60).alias("_t"))
    lr = (landed.groupBy("symbol", "range_from", "range_to")
          .agg(F.count_distinct("response_id").alias("n_responses"))
          .select("symbol", F.col("range_from").alias("landed_from"), F.col("range_to").alias("landed_to"),
                  "n_responses", F.floor(F.col("range_from") / 60).alias("_f"),
                  F.floor(F.col("range_to") / 60).alias("_t")))
    j = p.join(lr, ["symbol", "_f", "_t"], "full_outer")
    status = (F.when(F.col("program").isNull(), F.lit("landed_only"))
              .when(F.col("landed_from").isNull(), F.lit("planned_only")).otherwise(F.lit("matched")))
    return j.select("program", "symbol", "chunk", "range_from", "range_to", "landed_from", "landed_to",
                    F.coalesce(F.col("n_responses"), F.lit(0)).alias("n_responses"), status.alias("status"))
