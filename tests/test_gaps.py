"""Holes, repairs, downloads, registers and books on small rows made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from marketlake.operators import gaps, ledger
from marketlake.operators.universe import instrument_listings
from marketlake.plans.feed import market_depth
from marketlake.plans.programs import answered_ranges, option_chain, upsert_run
from marketlake.sinks import tables
from marketlake.sources.masters import master_json_repair
from marketlake.workspace import new_folder

OPEN = 1735789500  # 2025-01-02 09:15 India time
DAY = 86400


def timed(spark, rows, schema, *columns):
    df = spark.createDataFrame(rows, schema)
    return df.withColumns({c: F.timestamp_seconds(c) for c in columns})


def test_completeness_finds_the_earliest_longest_gap(spark):
    rows = [("s", "A", OPEN), ("s", "A", OPEN), ("s", "A", OPEN + 374 * 60), ("s", "A", OPEN + 187 * 60 + 5),
            ("s", "B", OPEN + DAY + 400 * 60), ("s", "A", OPEN + 3 * DAY)]
    out = gaps.series_completeness(timed(spark, rows, "store string, symbol string, ts long", "ts")).withColumn("gap_from", F.unix_seconds("gap_from"))
    found = {(r.symbol, r.trade_date.day): tuple(r)[3:] for r in out.collect()}
    assert found == {("A", 2): (3, 372, 186, OPEN + 60), ("A", 3): (0, 375, 375, OPEN + DAY),
                     ("A", 5): (1, 374, 374, OPEN + 3 * DAY + 60), ("B", 3): (0, 375, 375, OPEN + DAY)}


def test_resume_rules_lose_what_lies_before_their_start(spark):
    series = timed(spark, [("database", "A", OPEN)], "program string, symbol string, last_ts long", "last_ts")
    known = timed(spark, [("A", OPEN + x) for x in (0, 30, 60, 60, DAY - 60, DAY, 9 * DAY)] + [("B", OPEN + 60)], "symbol string, ts long", "ts")
    lost = {r.rule: r.n_lost for r in gaps.resume_gaps(series, known).collect()}
    assert lost == {"next_day": 2, "plus_24h": 3, "next_bar": 1}


def test_repair_needs_every_session_minute(spark):
    audit = spark.createDataFrame([("p", "A", "unreadable"), ("q", "B", "ok"), ("r", "C", "empty")], "path string, symbol string, status string")
    half = OPEN + 100 * 60
    ranges = [("A", OPEN, half), ("A", half + 60, OPEN + 374 * 60), ("A", OPEN + DAY, OPEN + DAY + 373 * 60), ("A", OPEN + 2 * DAY + 60, OPEN + 9 * DAY), ("B", 0, 2 * OPEN)]
    plan = gaps.archive_repair_plan(audit, spark.createDataFrame(ranges, "symbol string, lo long, hi long"), dt.date(2025, 1, 1), dt.date(2025, 1, 6))
    found = sorted((r.path, r.from_date.day, r.to_date.day, r.action, r.rebuildable) for r in plan.collect())
    assert found == [("p", 1, 1, "download", False), ("p", 2, 2, "rebuild", False), ("p", 3, 4, "download", False), ("p", 5, 6, "rebuild", False),
                     ("r", 1, 6, "download", False)]


def test_attempts_end_with_the_first_answer_that_is_no_auth_failure(spark):
    plan = spark.createDataFrame([("database", s, 0, 600, 1200) for s in "ABCD"], "program string, symbol string, chunk int, range_from long, range_to long")
    answers = [("A", 1, "auth", 541), ("A", 2, "ok", 659), ("A", 3, "auth", 600), ("B", 5, "auth", 600), ("B", 6, "auth", 600), ("B", 7, "auth", 600),
               ("B", 8, "ok", 600), ("C", 9, "ok", 660)]
    triaged = spark.createDataFrame([(s, i, x, lo, 1200, 4 if x == "ok" else None) for s, i, x, lo in answers],
                                    "symbol string, response_id long, status string, range_from long, range_to long, n_candles int")
    found = {r.symbol: tuple(r)[5:] for r in ledger.fetch_round(plan, triaged).collect()}
    assert found == {"A": (2, "ok", 2, 4), "B": (3, "auth", 7, None), "C": (0, "unanswered", None, None), "D": (0, "unanswered", None, None)}


def test_dated_ranges_take_the_newest_good_answer(spark):
    day = dt.date(2025, 1, 2)
    plan = spark.createDataFrame([(s, 0, day, day) for s in "ABC"], "symbol string, chunk int, from_date date, to_date date")
    rows = [("A", 1, "ok"), ("A", 2, "ok"), ("A", 3, "auth"), ("B", 4, "api_error")]
    triaged = spark.createDataFrame([(s, i, x, "2025-01-02", "2025-01-02", 0, "{}") for s, i, x in rows],
                                    "symbol string, response_id long, status string, range_from string, range_to string, n_candles int, body string")
    found = {r.symbol: (r.outcome, r.response_id) for r in answered_ranges(plan, triaged).collect()}
    assert found == {"A": ("saved", 2), "B": ("failed", None), "C": ("unanswered", None)}


def test_a_run_replaces_values_and_repeating_it_changes_nothing(spark):
    table = f"{new_folder(spark, 'test')}/candles"
    tables.create_empty(spark, table)
    load = lambda rows: timed(spark, [(s, t, v, v, v, v, None) for s, t, v in rows], "symbol string, ts long, open double, high double, low double, close double, volume double", "ts")
    report = lambda rows: {r.trade_date.day: tuple(r)[1:] for r in upsert_run(spark, table, load(rows)).collect()}
    assert report([("A", OPEN, 1.0), ("A", OPEN + 60, 1.0), ("A", OPEN + DAY, 1.0)]) == {2: (2, 0, 0, 2), 3: (1, 0, 0, 1)}
    second = [("A", OPEN, None), ("A", OPEN + 60, 1.0), ("B", OPEN, 2.0)]
    assert report(second) == {2: (1, 1, 1, 3)}
    assert report(second) == {2: (0, 0, 3, 3)}
    assert sorted((r.symbol, r.open or 0) for r in tables.read_table(spark, table).collect()) == [("A", 0), ("A", 1.0), ("A", 1.0), ("B", 2.0)]


def test_option_chain_joins_spellings_of_a_strike(spark):
    rows = [("NSE:ABC25JAN7.5CE", OPEN, 1.0, 10.0), ("NSE:ABC25JAN7.50CE", OPEN, 2.0, 5.0), ("NSE:ABC25JAN7.5CE", OPEN + 60, None, None),
            ("NSE:ABC25JAN7.5PE", OPEN, 3.0, None), ("odd", OPEN, 1.0, 1.0)]
    [row] = option_chain(timed(spark, rows, "symbol string, ts long, close double, volume double", "ts")).collect()
    assert (row.strike, *tuple(row)[6:]) == (7.5, 1.0, 15.0, 3.0, None)  # "7.5C" is greater than "7.50"


def test_register_takes_the_last_entry_of_the_latest_file(spark):
    old = '{"X":{"under":"X","lot":1,"expiry":"100"},"Y":{"under":5,"lot":1.5,"expiry":""}}'
    new = '{"X":{"under":"A","lot":2,"expiry":"200"},"X":{"under":"B","lot":3,"expiry":"300"}}'
    files = timed(spark, [(1, "CM", 10, old), (2, "CM", 20, new), (3, "CM", 30, "[broken")], "file_id long, segment string, fetched_at long, body string", "fetched_at")
    out = instrument_listings(master_json_repair(files)).withColumn("expiry", F.unix_seconds("expiry"))
    assert {r.symbol: tuple(r)[4:] for r in out.collect()} == {"X": (2, True, "B", 3, 300), "Y": (1, False, None, None, None)}


def test_depth_takes_the_latest_known_values_of_the_latest_day(spark):
    rows = [(1, OPEN, {"open_price": 9.0}), (3, OPEN + DAY, {"ltp": 5, "bid_price1": 4.5}), (4, OPEN + DAY, {"ltp": None, "bid_size1": 7}), (2, OPEN + DAY, {"ltp": 1, "high_price": 6})]
    messages = timed(spark, [("equity", "A", seq, at, json.dumps(x)) for seq, at, x in rows], "route string, symbol string, seq long, recv_ts long, message string", "recv_ts")
    [row] = market_depth(messages).collect()
    assert (row.trade_date.day, row.open, row.high, row.ltp, tuple(row.bids[0]), len(row.asks)) == (3, None, 6.0, 5.0, (4.5, 7, None), 5)
