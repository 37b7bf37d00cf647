"""What fills holes: requests for missing minutes, the standby feed, and files that appear only when complete."""

import datetime as dt
import itertools
import os
import random
import tempfile

import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F
from marketlake.operators.gaps import SESSION_MINUTES, gap_fill_plan
from marketlake.plans.feed import feed_quarantine_job
from marketlake.plans.gaps import gap_fill_plan_job, series_completeness_job

DAY = dt.date(2025, 1, 6)


def test_no_plan_needs_fewer_requests(spark):
    """Against every way to cut the missing minutes into runs of two days at most."""
    random.seed(2)
    rows, holes = [], {}
    for k in range(12):
        for day in range(6):
            missing = set(random.sample(range(SESSION_MINUTES), random.choice([0, 0, 1, 2])))
            rows.append(("database", f"S{k}", DAY + dt.timedelta(day), sorted(set(range(SESSION_MINUTES)) - missing)))
            opening = int(dt.datetime(2025, 1, 6, 3, 45, tzinfo=dt.timezone.utc).timestamp()) + 86_400 * day
            holes.setdefault(f"S{k}", []).extend(opening + 60 * m for m in sorted(missing))
    table = spark.createDataFrame(rows, "store string, symbol string, trade_date date, held array<int>")
    got = {}
    for r in gap_fill_plan(table, most_days=2).orderBy("symbol", "chunk").collect():
        got.setdefault(r.symbol, []).append((r.range_from, r.range_to, r.n_missing))
    for symbol, minutes in holes.items():
        plan = got.get(symbol, [])
        assert sum(n for *_, n in plan) == len(minutes) and all(any(a <= m <= b for a, b, _ in plan) for m in minutes)
        fewest = next(n for n in range(len(minutes) + 1) if any(
            all(run[-1] - run[0] <= 2 * 86_400 - 60 for run in runs)
            for cuts in itertools.combinations(range(1, len(minutes)), max(n - 1, 0))
            for runs in [[minutes[a:b] for a, b in itertools.pairwise([0, *cuts, len(minutes)])] if minutes else []] if len(runs) == n))
        assert len(plan) == fewest


def test_requests_hold_all_minutes_missing_in_storage(spark, data_root):
    folder = f"{data_root}/sf0.001"
    planned = {(r.store, r.symbol): r.n for r in gap_fill_plan_job(spark, folder).groupBy("store", "symbol").agg(F.sum("n_missing").alias("n")).collect()}
    missing = series_completeness_job(spark, folder).groupBy("store", "symbol").agg(F.sum("n_missing").alias("n")).filter("n > 0").collect()
    assert planned == {(r.store, r.symbol): r.n for r in missing}


def test_damaged_lines_of_both_recordings_are_kept(spark, sf001):
    assert feed_quarantine_job(spark, sf001).count() > 0
