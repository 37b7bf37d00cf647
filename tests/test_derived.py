"""Whole programs and derived reports against the operators they are built from, or plain Python."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marketlake.functions.ist import minute_floor
from marketlake.plans import backfill, candles, feed, programs, universe

VALUES = ["symbol", "ts", "open", "high", "low", "close", "volume"]


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_database_backfill_is_the_upsert_of_the_universe(spark, sf001):
    eq = universe.current_equities(spark, sf001).select("symbol")
    want = candles.upserted_candles(spark, sf001).join(eq, "symbol", "left_semi").select(*VALUES)
    assert rows(programs.equity_db_backfill_job(spark, sf001).select(*VALUES)) == rows(want)


def test_minute_bars_match_plain_python(spark, sf001):
    ticks = feed.all_ticks(spark, sf001).filter(F.col("route").isin("equity", "futures") & F.col("ltp").isNotNull())
    data = ticks.select("route", "symbol", minute_floor("timestamp").alias("minute"), "seq", "ltp",
                        "last_traded_qty").collect()
    groups = defaultdict(list)
    for r in data:
        groups[(r["route"], r["symbol"], r["minute"])].append(r)
    want = Counter()
    for key, g in groups.items():
        g.sort(key=lambda r: r["seq"])
        qty = [r["last_traded_qty"] for r in g if r["last_traded_qty"] is not None]
        want[key + (g[0]["ltp"], max(r["ltp"] for r in g), min(r["ltp"] for r in g), g[-1]["ltp"],
                    sum(qty) if qty else None, len(g))] += 1
    assert rows(feed.tick_minute_bars(feed.all_ticks(spark, sf001))) == want


def test_backfill_summary_agrees_with_priority(spark, sf001):
    prio = backfill.priority_frame(spark, sf001).collect()
    summary = {(r["program"], r["has_data"]): (r["n_symbols"], r["sample"])
               for r in backfill.backfill_summary_job(spark, sf001).collect()}
    for program in ("archive", "database"):
        mine = sorted((r for r in prio if r["program"] == program), key=lambda r: r["rank"])
        assert summary[(program, None)] == (len(mine), [r["symbol"] for r in mine[:5]])
        for flag in (False, True):
            part = [r for r in mine if r["has_data"] == flag]
            if part:
                assert summary[(program, flag)] == (len(part), [r["symbol"] for r in part[:5]])
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        assert [r["has_data"] for r in mine] == sorted(r["has_data"] for r in mine)


def test_option_backfill_keeps_newest_bar_per_minute(spark, sf001):
    from marketlake.plans.history import decoded_candles
    contracts = {r["symbol"] for r in universe.current_options(spark, sf001).collect()}
    best = {}
    for r in decoded_candles(spark, sf001).collect():
        if r["ts"] is None or r["symbol"] not in contracts:
            continue
        key = (r["symbol"], r["ts"].replace(second=0, microsecond=0))
        rank = (r["response_id"], r["pos"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (r["open"], r["high"], r["low"], r["close"], r["volume"]))
    want = Counter(k + v for k, (_, v) in best.items())
    assert rows(programs.option_backfill_job(spark, sf001)) == want
