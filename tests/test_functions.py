"""Column functions: India time, numbers, storage names, option symbols, master repair."""

import datetime as dt

from pyspark.sql import functions as F

from marketlake.functions.ist import archive_time_text, ist_date, minute_floor, parse_archive_time
from marketlake.functions.numbers import text_to_double, text_to_whole
from marketlake.functions.options import fixed_offset_parts, pattern_parts
from marketlake.sources.masters import master_json_repair


def test_archive_time_text_and_minute(spark):
    df = spark.createDataFrame([(1704080700,), (1704080745,)], "e long")
    rows = df.select(archive_time_text("e").alias("t"),
                     minute_floor(F.timestamp_seconds("e")).alias("m"),
                     ist_date(F.timestamp_seconds("e")).alias("d")).collect()
    assert rows[0]["t"] == "2024-01-01T09:15:00.000000+0530"
    assert rows[1]["t"] == "2024-01-01T09:15:45.000000+0530"
    assert rows[1]["m"] == dt.datetime(2024, 1, 1, 3, 45)
    assert rows[0]["d"] == dt.date(2024, 1, 1)


def test_ist_date_crosses_midnight(spark):
    # 2024-01-01 18:30 UTC is 2024-01-02 00:00 India time.
    df = spark.createDataFrame([(1704133800,), (1704133799,)], "e long")
    got = [r[0] for r in df.select(ist_date(F.timestamp_seconds("e"))).collect()]
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 1)]


def test_parse_archive_time_round_trip(spark):
    df = spark.createDataFrame([("2024-01-01T09:15:00.000000+0530",), ("garbage",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_archive_time("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 3, 45), None, None]


def test_numbers_from_text(spark):
    df = spark.createDataFrame([("5",), ("5.0",), ("5.5",), ("nan",), ("",), (None,), ("25.0",), ("1e3",),
                                ("99999999999",)], "t string")
    rows = df.select(text_to_double("t").alias("d"), text_to_whole("t", "int").alias("i"),
                     text_to_whole("t", "bigint").alias("b")).collect()
    assert [r["d"] for r in rows] == [5.0, 5.0, 5.5, None, None, None, 25.0, 1000.0, 99999999999.0]
    assert [r["i"] for r in rows] == [5, 5, None, None, None, None, 25, 1000, None]
    assert rows[-1]["b"] == 99999999999


OPTION_CASES = [
    ("NSE:NIFTY2522028650CE", "NIFTY", 25, "220", 28650.0, "CE"),
    ("NSE:NIFTY2511123000CE", "NIFTY", 25, "111", 23000.0, "CE"),
    ("NSE:NIFTY25O0724000CE", "NIFTY", 25, "O07", 24000.0, "CE"),
    ("NSE:BANKNIFTY25FEB50000PE", "BANKNIFTY", 25, "FEB", 50000.0, "PE"),
    ("NSE:NIFTYNXT5025FEB60000CE", "NIFTYNXT50", 25, "FEB", 60000.0, "CE"),
    ("NSE:M&M25FEB3000CE", "M&M", 25, "FEB", 3000.0, "CE"),
    ("NSE:360ONE25JUL1200CE", "360ONE", 25, "JUL", 1200.0, "CE"),
    ("NSE:IDEA25FEB7.5PE", "IDEA", 25, "FEB", 7.5, "PE"),
    ("NSE:MKT502512325050CE", "MKT50", 25, "123", 25050.0, "CE"),
    ("NSE:YAF25FEB7.5PE", "YAF", 25, "FEB", 7.5, "PE"),
]


def test_option_pattern_decode(spark):
    df = spark.createDataFrame([(c[0],) for c in OPTION_CASES] + [("NSE:JUNK",)], "s string")
    p = pattern_parts(F.col("s"))
    rows = df.select("s", *[p[k] for k in ("underlying", "year", "expiry_code", "strike", "option_type",
                                           "exchange")]).collect()
    for case, row in zip(OPTION_CASES, rows):
        assert tuple(row)[1:6] == case[1:], case
        assert row[6] == "NSE"
    assert tuple(rows[-1])[1:] == (None,) * 6


def test_option_fixed_offsets(spark):
    df = spark.createDataFrame([("NSE:BANKNIFTY25FEB50000PE",), ("NSE:MKTBANK25FEB50000PE",), ("NSE:AB",)], "s string")
    p = fixed_offset_parts(F.col("s"))
    rows = [tuple(r) for r in df.select(*[p[k] for k in ("instrument", "expiry", "strike", "option_type")]).collect()]
    assert rows[0] == ("BANKN", "IFTY2", "5FEB50000", "PE")
    assert rows[1] == ("MKTBA", "NK25F", "EB50000", "PE")
    assert rows[2] == ("AB", "", "", "AB")


def test_master_repair(spark):
    # Made-up master downloads for the test, damaged in the ways downloads arrive.
    rows = [(1, "CM", dt.datetime(2024, 1, 1), ' "NSE:A-EQ":1,\n'),
            (2, "CM", dt.datetime(2024, 1, 1), '{"a":1,}'),
            (3, "CM", dt.datetime(2024, 1, 1), '"a":{"x":1}'),
            (4, "CM", dt.datetime(2024, 1, 1), ""),
            (5, "CM", dt.datetime(2024, 1, 1), None),
            (6, "FO", dt.datetime(2024, 1, 1), '{"b":1,"a":2,"b":3}'),
            (7, "FO", dt.datetime(2024, 1, 1), "[]"),
            (8, "FO", dt.datetime(2024, 1, 1), '{"a":1} {"b":2}')]
    df = spark.createDataFrame(rows, "file_id long, segment string, fetched_at timestamp, body string")
    got = {r["file_id"]: (r["repaired"], r["valid"], r["n_keys"])
           for r in master_json_repair(df).collect()}
    assert got[1] == ('{"NSE:A-EQ":1}', True, 1)
    assert got[2][1] is False and got[3][1] is False
    assert got[4] == ("{}", True, 0)
    assert got[5] == (None, False, None)
    assert got[6][1:] == (True, 2)
    assert got[7][1] is False and got[8][1] is False
