"""Reports built from the streaming recorders against the batch ticks."""

from collections import Counter

from pyspark.sql import functions as F

from marketlake.functions.ist import ist_date
from marketlake.plans import feed, streams


def test_live_daily_bars_equal_batch_bars(spark, sf001):
    ticks = feed.all_ticks(spark, sf001).filter(F.col("ltp").isNotNull())
    want = (ticks.withColumn("trade_date", ist_date("timestamp")).groupBy("route", "symbol", "trade_date")
            .agg(F.min_by("ltp", "seq").alias("open"), F.max("ltp").alias("high"), F.min("ltp").alias("low"),
                 F.max_by("ltp", "seq").alias("close"), F.count(F.lit(1)).alias("n_ticks")))
    got = streams.live_daily_bars_job(spark, sf001)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_tick_tables_hold_every_tick_once(spark, sf001):
    ticks = feed.all_ticks(spark, sf001).withColumn("trade_date", ist_date("timestamp"))
    want = ticks.groupBy("route", "trade_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    got = streams.tick_table_write_job(spark, sf001)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_depth_snapshot_is_the_latest_book(spark, sf001):
    ticks = feed.all_ticks(spark, sf001).filter(
        F.col("route").isin("equity", "futures") & (F.col("bid_price1").isNotNull() | F.col("ask_price1").isNotNull()))
    latest = {}
    for r in ticks.collect():
        k = (r["route"], r["symbol"])
        if k not in latest or r["seq"] > latest[k]["seq"]:
            latest[k] = r
    want = Counter()
    for (route, sym), r in latest.items():
        for i in range(1, 6):
            want[(route, sym, i, r["seq"], r[f"bid_price{i}"], r[f"bid_size{i}"], r[f"bid_order{i}"],
                  r[f"ask_price{i}"], r[f"ask_size{i}"], r[f"ask_order{i}"])] += 1
    got = feed.depth_snapshot(feed.all_ticks(spark, sf001))
    assert Counter(map(tuple, got.collect())) == want
