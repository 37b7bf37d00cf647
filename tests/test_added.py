"""Queries added beyond the recorder and backfill jobs: feed quarantine and plan coverage."""

import datetime as dt

from marketlake.operators.backfill import plan_coverage
from marketlake.sources.feed import distinct_messages, feed_quarantine, feed_scan

T0 = dt.datetime(2024, 10, 1, 4, 0)


def test_quarantine_is_the_complement_of_the_scan(spark):
    # Made-up feed lines: objects, replays and damaged lines.
    rows = [(1, T0, '{"symbol": "NSE:A-EQ", "type": "sf", "ltp": 1}'),
            (2, T0, '[1, 2]'), (3, T0, 'not json'), (4, T0, '{"symbol": "NSE:A-EQ", "ltp": '),
            (5, T0, '{}'), (2, T0, '[1, 2]'), (1, T0, '{"symbol": "NSE:A-EQ", "type": "sf", "ltp": 1}')]
    feed = spark.createDataFrame(rows, "seq long, recv_ts timestamp, message string")
    scanned = {r["seq"] for r in feed_scan(feed).collect()}
    quarantined = sorted(r["seq"] for r in feed_quarantine(distinct_messages(feed)).collect())
    assert scanned == {1, 5}
    assert quarantined == [2, 3, 4]


def test_plan_coverage_matches_on_minutes(spark):
    plan = spark.createDataFrame(
        [("archive", "S", 0, 1428107400, 1436747340), ("archive", "S", 1, 1436747400, 1445387340)],
        "program string, symbol string, chunk int, range_from long, range_to long")
    landed = spark.createDataFrame(
        [(1, "S", 1428107417, 1436747357), (2, "S", 1428107417, 1436747357), (3, "S", 1700000000, 1700000060)],
        "response_id long, symbol string, range_from long, range_to long")
    got = {(r["chunk"], r["status"], r["n_responses"]) for r in plan_coverage(plan, landed).collect()}
    assert got == {(0, "matched", 2), (1, "planned_only", 0), (None, "landed_only", 1)}
