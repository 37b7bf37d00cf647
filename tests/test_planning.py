"""Backfill planning: resume rules, chunk counts and tiling, the dated ranges."""

import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators import backfill as B

AS_OF = dt.datetime(2025, 4, 1, 0, 30, 17, tzinfo=dt.timezone.utc)


def windows(spark, rows):
    return spark.createDataFrame(rows, "program string, symbol string, start timestamp, end timestamp, skipped boolean")


def test_chunk_counts(spark):
    end = dt.datetime(2025, 4, 1, 0, 30)
    rows = [("archive", "A", end - dt.timedelta(days=3650), end, False),
            ("database", "A", end - dt.timedelta(days=1095), end, False),
            ("option", "A", end - dt.timedelta(days=365), end, False),
            ("archive", "B", end, end, True)]
    plan = B.chunk_plan(windows(spark, rows))
    counts = {r["program"]: r["n"] for r in plan.groupBy("program").agg(F.count("*").alias("n")).collect()}
    assert counts == {"archive": 37, "database": 11, "option": 13}


def test_chunks_tile_the_window(spark):
    start = dt.datetime(2024, 1, 1, 3, 45)
    end = dt.datetime(2024, 12, 31, 9, 0)
    plan = B.chunk_plan(windows(spark, [("option", "A", start, end, False)])).orderBy("chunk").collect()
    s = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    e = int(end.replace(tzinfo=dt.timezone.utc).timestamp())
    assert plan[0]["range_from"] == s
    for a, b in zip(plan, plan[1:]):
        assert b["range_from"] == a["range_to"] + 60
    assert plan[-1]["range_to"] == e - 60


def test_resume_rules(spark):
    last = dt.datetime(2024, 1, 10, 5, 30)  # 11:00 India time
    prio = spark.createDataFrame([("archive", "S", 1, True, 1), ("database", "S", 1, True, 1)],
                                 "program string, symbol string, ord int, has_data boolean, rank int")
    arch = spark.createDataFrame([("p", "S", "ok", last)], "path string, symbol string, status string, last_ts timestamp")
    cand = spark.createDataFrame([("S", 1, last)], "symbol string, n_rows long, last_ts timestamp") \
        .withColumn("last_date", F.lit(None).cast("date"))
    opts = spark.createDataFrame([("O",)], "symbol string")
    as_of = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    got = {(r["program"], r["symbol"]): r["start"]
           for r in B.backfill_window(prio, opts, arch, cand, as_of).collect()}
    assert got[("archive", "S")] == dt.datetime(2024, 1, 10, 18, 30)  # 01-11 00:00 India time
    assert got[("database", "S")] == dt.datetime(2024, 1, 11, 5, 30)
    assert got[("option", "O")] == dt.datetime(2023, 2, 1)
    nb = {(r["program"], r["symbol"]): r["start"]
          for r in B.backfill_window(prio, opts, arch, cand, as_of, resume="next_bar").collect()}
    assert nb[("archive", "S")] == dt.datetime(2024, 1, 10, 5, 31)
    later = B.backfill_window(prio, opts, arch, cand, as_of, resume="plus_24h").filter("program = 'archive'").first()
    assert later["start"] == dt.datetime(2024, 1, 11, 5, 30)


def test_as_of_is_floored(spark):
    row = spark.range(1).select(B.as_of_literal(AS_OF).alias("t")).first()
    assert row["t"] == dt.datetime(2025, 4, 1, 0, 30)


def test_dated_ranges_keep_final_day(spark):
    u = spark.createDataFrame([("S",)], "symbol string")
    rows = B.chunk_plan_dates(u, AS_OF).orderBy("chunk").collect()
    assert rows[0]["from_date"] == dt.date(2015, 3, 31)
    assert rows[-1]["to_date"] == dt.date(2025, 3, 31)
    for a, b in zip(rows, rows[1:]):
        assert b["from_date"] == a["to_date"] + dt.timedelta(days=1)
        assert (a["to_date"] - a["from_date"]).days == 99


def test_dated_range_of_one_day(spark):
    # 2024-01-01 .. 2024-04-10 gives 01-01..04-09 and 04-10..04-10.
    from_ = dt.date(2024, 1, 1)
    to = dt.date(2024, 4, 10)
    n = (to - from_).days // 100 + 1
    ranges = [(from_ + dt.timedelta(days=100 * k), min(from_ + dt.timedelta(days=100 * k + 99), to)) for k in range(n)]
    assert ranges == [(dt.date(2024, 1, 1), dt.date(2024, 4, 9)), (dt.date(2024, 4, 10), dt.date(2024, 4, 10))]
