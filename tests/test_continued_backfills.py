"""Backfills that go on from their own last run, against plain replay of every load."""

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from marketlake.plans.history import triaged_responses
from marketlake.plans.programs import equity_db_backfill_job, nightly_backfill_runs_job
from marketlake.schemas import CANDLE_COLUMNS
from marketlake.sinks.tables import published_dates
from marketlake.sources.responses import candle_decode

TABLES = ["master_files", "candle_store", "history_responses"]


def india(time):
    return (time + dt.timedelta(hours=5, minutes=30)).date()


def landed(data_root, upto=None):
    """A folder with the tables, or with what had landed by these marks: the largest ingest_seq and response_id."""
    folder = tempfile.mkdtemp(prefix="landed-")
    for name in TABLES:
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", folder)
    for name, column, most in upto or ():
        table = pq.read_table(f"{folder}/{name}.parquet")
        os.makedirs(f"{folder}/part")
        pq.write_table(table.filter(pc.less_equal(table[column], most)), f"{folder}/part/{name}.parquet")
        os.replace(f"{folder}/part/{name}.parquet", f"{folder}/{name}.parquet")
        os.rmdir(f"{folder}/part")
    return folder


def replayed(table, runs):
    """What each run (date, bars in order) does to the table, bar by bar."""
    out = []
    for date, bars in runs:
        newest = {(r.symbol, r.ts): tuple(r[c] for c in CANDLE_COLUMNS) for r in bars}
        days = {}
        for key, values in newest.items():
            change = 0 if key not in table else 2 if table[key] == values else 1
            days.setdefault(india(key[1]), [0, 0, 0])[change] += 1
            table[key] = values
        sizes = Counter(india(ts) for _, ts in table)
        out += [(date, day, *counts, sizes[day]) for day, counts in days.items()]
    return out


def test_a_second_database_backfill_rewrites_only_new_dates(spark, data_root):
    whole = landed(data_root)
    bars = candle_decode(triaged_responses(spark, whole)).filter("symbol like '%-EQ' and ts is not null").select("response_id", "ts").collect()
    last = max(r.response_id for r in bars)
    out = tempfile.mkdtemp(prefix="continued-") + "/backfill"
    equity_db_backfill_job(spark, landed(data_root, [("history_responses", "response_id", last - 1)]), out=out)
    before = {r.trade_date: r.location for r in published_dates(spark, f"{out}/candles").collect()}
    got = equity_db_backfill_job(spark, whole, out=out)
    after = {r.trade_date: r.location for r in published_dates(spark, f"{out}/candles").collect()}
    assert {day for day in after if before.get(day) != after[day]} == {india(r.ts) for r in bars if r.response_id == last}
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, equity_db_backfill_job(spark, whole).collect()))
