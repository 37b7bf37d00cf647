"""Edge cases of reading: JSON text, cut archives, numbers, epochs and inverted ranges. All inputs are made up."""

import gzip
import io
import tarfile

import pytest
from pyspark.sql import functions as F

from marketlake.functions.ist import archive_time_text, instant
from marketlake.functions.jsontext import is_single_json_object
from marketlake.functions.numbers import text_to_whole
from marketlake.operators.ledger import uncovered_ranges
from marketlake.schemas import CANDLE_CSV_HEADER
from marketlake.sources.archives import read_archive
from marketlake.sources.feed import feed_quarantine, feed_scan
from marketlake.sources.responses import parse_responses, response_triage

GOOD = ['{}', ' {"a": 1} ', '{"a": "it\'s", "a": 2}', '{"a": {"b": [1, "]}"]}}', '{"a": "\\"\'"}']
BAD = ['{"a": 1} x', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', "{'a': 1}", '{"a": \'b\'}', '[]', '[{"a": 1}]', '{"a": 1', '"a": 1}', '', 'text', '7', '{}] x', '{}} {', '<html>', None]


def test_only_one_json_object_counts(spark):
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(GOOD + BAD)], "i int, t string")
    got = {r.i: r.ok for r in rows.select("i", is_single_json_object("t").alias("ok")).collect()}
    assert [got[i] for i in range(len(got))] == [True] * len(GOOD) + [False] * len(BAD)


def test_bad_lines_go_to_quarantine_and_bad_bodies_are_malformed(spark):
    feed = spark.createDataFrame([(i, x) for i, x in enumerate(GOOD + BAD)], "seq long, message string").withColumn("recv_ts", F.timestamp_seconds("seq"))
    assert {r.seq for r in feed_scan(feed).collect()} == set(range(len(GOOD)))
    assert {r.seq for r in feed_quarantine(feed).collect()} == set(range(len(GOOD), len(GOOD + BAD)))
    body = '{"s": "ok", "candles": []}'
    responses = spark.createDataFrame([(1, body), (2, body + " x"), (3, body.replace('"', "'"))], "response_id long, body string")
    responses = responses.selectExpr("*", "'NSE:A-EQ' symbol", "0L range_from", "1L range_to", "timestamp_seconds(0) requested_at")
    assert {r.response_id: r.status for r in response_triage(parse_responses(responses)).collect()} == {1: "ok", 2: "malformed", 3: "malformed"}


def test_an_archive_cut_anywhere_is_unreadable():
    data = f"{CANDLE_CSV_HEADER}\n2024-10-01T09:15:00.000000+0530,1,1,1,1,1\n".encode()
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as tar:
        member = tarfile.TarInfo("NSE_A-EQ.csv")
        member.size = len(data)
        tar.addfile(member, io.BytesIO(data))
    whole = out.getvalue()
    assert gzip.decompress(whole) and read_archive(whole, "NSE_A-EQ")[0] == "ok"
    assert {read_archive(whole[:n], "NSE_A-EQ")[0] for n in range(len(whole))} == {"unreadable"}


@pytest.mark.parametrize(("text", "value"), [("5", 5), ("5.0", 5), (" 5.000 ", 5), ("5.00000000001", None), ("5.0000000000000000000001", None), ("5e1", 50), ("5.5", None), ("nan", None), ("99999999999999999999", None)])
def test_whole_numbers_are_told_by_their_text(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(text_to_whole("t", "bigint")).first()[0] == value


def test_epochs_beyond_the_calendar_are_null(spark):
    rows = spark.createDataFrame([(1704080700,), (1704080700000,), (2**62,), (-(2**62),)], "e long")
    assert [r.t for r in rows.select(archive_time_text("e").alias("t")).collect()] == ["2024-01-01T09:15:00.000000+0530", None, None, None]
    assert [r.t is None for r in rows.select(instant("e").alias("t")).collect()] == [False, True, True, True]


def test_an_inverted_range_covers_nothing(spark):
    rows = spark.createDataFrame([("A", 0, 99, "error"), ("A", 60, 20, "ok")], "symbol string, range_from long, range_to long, final_status string")
    assert [tuple(r) for r in uncovered_ranges(rows).select("symbol", "hole_from", "hole_to").collect()] == [("A", 0, 99)]
