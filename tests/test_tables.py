"""The trade-date candle table: only touched dates are rewritten, then published."""

import datetime as dt
import os
import tempfile

from marketlake.sinks import tables as TB

CANDLE = "symbol string, ts timestamp, open double, high double, low double, close double, volume double"


def test_upsert_rewrites_only_touched_dates(spark):
    d1 = dt.datetime(2025, 1, 1, 4, 0)   # 2025-01-01 in India time
    d2 = dt.datetime(2025, 1, 2, 4, 0)   # 2025-01-02 in India time
    stored = spark.createDataFrame([("S", d1, 1.0, 1.0, 1.0, 1.0, 1.0), ("S", d2, 2.0, 2.0, 2.0, 2.0, 2.0)], CANDLE)
    new = spark.createDataFrame([("S", d2, 9.0, 9.0, 9.0, None, 9.0), ("S", d2 + dt.timedelta(minutes=1),
                                                                   3.0, 3.0, 3.0, 3.0, 3.0)], CANDLE)
    upserted = spark.createDataFrame([("S", d1, 1.0, 1.0, 1.0, 1.0, 1.0), ("S", d2, 9.0, 9.0, 9.0, None, 9.0),
                                      ("S", d2 + dt.timedelta(minutes=1), 3.0, 3.0, 3.0, 3.0, 3.0)], CANDLE)
    table = tempfile.mkdtemp(prefix="candle-table-") + "/t"
    TB.create_table(stored, table)
    first = {r["trade_date"]: r["location"] for r in TB.published_dates(spark, table).collect()}
    TB.upsert_dates(table, upserted, new)
    second = {r["trade_date"]: r["location"] for r in TB.published_dates(spark, table).collect()}
    assert second[dt.date(2025, 1, 1)] == first[dt.date(2025, 1, 1)]
    assert second[dt.date(2025, 1, 2)] != first[dt.date(2025, 1, 2)]
    assert os.path.isdir(first[dt.date(2025, 1, 2)])  # the old version is left in place, not overwritten
    rows = sorted((r["ts"], r["close"]) for r in TB.read_table(spark, table).collect())
    assert rows == [(d1, 1.0), (d2, None), (d2 + dt.timedelta(minutes=1), 3.0)]
