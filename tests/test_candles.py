"""Responses, triage, decoding, merge and upsert rules."""

import datetime as dt

from pyspark.sql import functions as F
from marketlake.operators.positions import position_within
from marketlake.sources.responses import candle_decode, parse_responses, response_triage

RESP = ("response_id long, symbol string, range_from long, range_to long, requested_at timestamp, body string")
T = dt.datetime(2025, 4, 1)


def triage(spark, bodies):
    rows = [(i, "NSE:A-EQ", 0, 60, T, b) for i, b in enumerate(bodies)]
    return response_triage(parse_responses(spark.createDataFrame(rows, RESP)))


def test_triage_rules(spark):
    # Made-up broker response bodies for the test, including damaged ones.
    bodies = ['{"s":"ok"}', '{"s":"error","code":-16}', '{"s":"error","code":-1600,"message":"please Authenticate"}',
              '{"s":"error","code":-353}', "[]", "not json", "{}", None, '{"s":"ok","candles":[[1,2,3,4,5,6]]}',
              '{"s":"no_data","candles":[]}', '{"s":"ok","candles":[[1,2',]
    got = [(r["status"], r["retryable"], r["n_candles"]) for r in triage(spark, bodies).orderBy("response_id").collect()]
    assert got == [("ok", False, 0), ("auth", True, None), ("auth", True, None), ("api_error", False, None),
                   ("malformed", False, None), ("malformed", False, None), ("api_error", False, None),
                   ("malformed", False, None), ("ok", False, 1), ("api_error", False, None),
                   ("malformed", False, None)]


def test_decode_positions_and_bad_elements(spark):
    body = '{"s":"ok","candles":[[1704080700,1,2,0.5,1.5,10],[1704080760,"x",null],null,[1704080700.0,1,1,1,1,1]]}'
    rows = candle_decode(triage(spark, [body])).orderBy("pos").collect()
    assert [(r["pos"], r["epoch"], r["open"], r["close"]) for r in rows] == [
        (0, 1704080700, 1.0, 1.5), (1, 1704080760, None, None), (2, None, None, None), (3, 1704080700, 1.0, 1.0)]


CANDLE = "symbol string, ts timestamp, open double, high double, low double, close double, volume double"


def store(spark, rows):
    return spark.createDataFrame(rows, "ingest_seq long, " + CANDLE)


def decoded(spark, rows):
    return spark.createDataFrame(rows, "response_id long, pos int, " + CANDLE)


def test_position_within_matches_row_number(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 17).cast("string")).alias("k"),
        ((F.col("id") * 7919) % 10007).alias("o"))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = position_within(df, ["k"], ["o"], "pos")
        from pyspark.sql import Window
        want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy("o")))
        assert got.select("k", "o", "pos").exceptAll(want.select("k", "o", "pos")).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
