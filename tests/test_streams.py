"""Stream recorders equal the batch jobs, across a stop and restart."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from marketlake.plans import feed
from marketlake.plans.streams import TICK_OUT, account_event_recorder_job, record_journal, record_ticks
from marketlake.sources.accounts import account_event_route
from marketlake.sources.tables import read_table
from marketlake.streaming import recorders as R
from marketlake.streaming.unsubscribe import read_delivered, threshold_unsubscribe_stream


def land(table, landing: str, part: int) -> None:
    os.makedirs(f"{landing}/feed_messages.parquet", exist_ok=True)
    pq.write_table(table, f"{landing}/feed_messages.parquet/part-{part}.parquet")


def test_recorders_keep_late_rows_and_equal_batch(spark, sf001):
    """The feed lands in table order, which is not seq order, in three steps with a restart at each."""
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="recorders-")
    subs = feed.subscriptions(spark, sf001).cache()
    table = pq.read_table(f"{sf001}/feed_messages.parquet")
    step = -(-len(table) // 3)
    for part in range(3):
        land(table.slice(part * step, step), landing, part)
        ticks = record_ticks(spark, R.Landing(landing, "feed_messages.parquet"), subs, f"{out}/ticks", ["equity", "index", "futures"])
        journal = record_journal(spark, R.Landing(landing, "feed_messages.parquet"), subs, f"{out}/journal")
    got, want = (x.select("route", *TICK_OUT) for x in (ticks, feed.all_ticks(spark, sf001)))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    messages = feed.delivered(spark, sf001)
    assert Counter(r.seq for r in journal.collect()) == Counter(r.seq for r in messages.collect())


def test_recorders_write_one_file_for_a_small_day(spark):
    """Ten days of made-up messages, in as many tasks as there are shuffle partitions."""
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="recorders-")
    subs = spark.createDataFrame([("equity", "A-EQ", "SymbolUpdate"), ("equity", "A-EQ", "DepthUpdate")], "recorder string, symbol string, data_type string")
    kinds = ['"type": "sf", "ltp": 100', '"type": "dp", "bid_price1": 99']
    messages = [(day * 100 + i, day * 86_400 + i, f'{{"symbol": "A-EQ", {kinds[i % 2]}}}') for day in range(10) for i in range(100)]
    spark.createDataFrame(messages, "seq long, at long, message string").selectExpr("seq", "timestamp_seconds(at) recv_ts", "message").write.parquet(f"{landing}/feed.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ticks = record_ticks(spark, R.Landing(landing, "feed.parquet"), subs, out, ["equity"])
        assert ticks.count() == 500
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for table in ("messages", "ticks/equity"):
        files = Counter(folder for folder, _, names in os.walk(f"{out}/{table}") for name in names if name.endswith(".parquet"))
        assert len(files) == 10 and set(files.values()) == {1}


def test_account_recorder_equals_route(spark, sf001):
    out = tempfile.mkdtemp(prefix="accounts-")
    for _ in range(2):
        got = account_event_recorder_job(spark, sf001, out)
    want = account_event_route(read_table(spark, sf001, "account_events"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_stream_unsubscribe_equals_batch(spark, sf001):
    """The feed lands in table order, so that some messages come after later ones of their symbol."""
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="unsubscribe-")
    subs = feed.subscriptions(spark, sf001).cache()
    table = pq.read_table(f"{sf001}/feed_messages.parquet")
    step = -(-len(table) // 2)
    for part in range(2):
        pq.write_table(table.slice(part * step, step), f"{landing}/feed-{part}.parquet")
        stream = R.delivered_stream(R.read_feed_stream(spark, R.Landing(landing)), subs)
        q = (threshold_unsubscribe_stream(stream).writeStream.format("parquet")
             .option("checkpointLocation", f"{out}/ck").trigger(availableNow=True).start(f"{out}/t"))
        R.run_to_end(q)
    got = read_delivered(spark.read.parquet(f"{out}/t"))
    want = feed.threshold_unsubscribe_job(spark, sf001)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_an_earlier_crossing_that_lands_late_corrects_the_output(spark):
    """The crossing of message 5 is known before that of message 3, which lands last."""
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="unsubscribe-")
    subs = spark.createDataFrame([("equity", "A-EQ", "SymbolUpdate")], "recorder string, symbol string, data_type string")
    for part, rows in enumerate([[(1, 100), (4, 100), (5, 102), (6, 100)], [(2, 100), (7, 100), (3, 103)]]):
        messages = [(seq, f'{{"symbol": "A-EQ", "type": "sf", "ltp": {price}, "prev_close_price": 100}}') for seq, price in rows]
        spark.createDataFrame(messages, "seq long, message string").selectExpr("seq", "timestamp_seconds(seq) recv_ts", "message").write.parquet(f"{landing}/{part}.parquet")
        stream = R.delivered_stream(R.Landing(landing, "*.parquet/*.parquet").read(spark, R.FEED_SCHEMA), subs)
        R.run_to_end(threshold_unsubscribe_stream(stream).writeStream.format("parquet").option("checkpointLocation", f"{out}/ck").trigger(availableNow=True).start(f"{out}/t"))
    assert sorted((r.seq, r.crossed) for r in read_delivered(spark.read.parquet(f"{out}/t")).collect()) == [(1, False), (2, False), (3, True)]
