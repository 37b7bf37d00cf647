"""The broker as a data source, and plans sent with retries, against a made-up broker."""

import json
import os
import tempfile

import pytest

from marketlake.sources.broker import broker_history, fetch_plan, landed_answers
from marketlake.sources.responses import candle_decode, parse_responses, response_triage

DAY = 86_400
FIRST = 1_727_754_300


@pytest.fixture
def one_bar():
    # defined inside, so that it travels to the executors by value
    def answer(symbol, first, last):
        return json.dumps({"s": "ok", "candles": [[first, 1, 2, 0.5, 1.5, last - first]]})

    return answer


def test_filters_become_requests(spark, one_bar):
    asked = broker_history(spark, one_bar).filter(f"symbol in ('A', 'B') and range_from >= {FIRST} and range_to <= {FIRST + 250 * DAY}")
    assert asked.rdd.getNumPartitions() == 6
    rows = asked.collect()
    want = [(s, FIRST + k * 100 * DAY, min(FIRST + (k + 1) * 100 * DAY - 60, FIRST + 250 * DAY)) for s in "AB" for k in range(3)]
    assert sorted((r.symbol, r.range_from, r.range_to) for r in rows) == want
    assert len({r.response_id for r in rows}) == 6 and {r.response_id for r in rows} == {r.response_id for r in asked.collect()}
    assert candle_decode(response_triage(parse_responses(asked.filter("symbol = 'B'")))).count() == 3


def test_a_source_without_a_span_is_refused(spark, one_bar):
    with pytest.raises(Exception, match="needs filters"):
        broker_history(spark, one_bar).filter("symbol = 'A'").collect()


def test_plans_are_sent_retried_and_taken_up_again(spark, one_bar):
    calls = tempfile.mkdtemp(prefix="calls-")

    def moody(symbol, first, last):
        """B logs in at the second attempt, C never; D has no data; each call leaves a file."""
        attempt = sum(name.startswith(f"{symbol}-{first}-") for name in os.listdir(calls))
        open(f"{calls}/{symbol}-{first}-{attempt}", "x").close()
        if symbol == "D":
            return json.dumps({"s": "error", "code": -300, "message": "no data"})
        return one_bar(symbol, first, last) if symbol == "A" or symbol == "B" and attempt else json.dumps({"s": "error", "code": -16, "message": "please authenticate"})

    plan = spark.createDataFrame([("database", s, k, FIRST + k * DAY, FIRST + (k + 1) * DAY - 60) for s in "ABCD" for k in range(2)],
                                 "program string, symbol string, chunk int, range_from long, range_to long")
    landing = tempfile.mkdtemp(prefix="landing-")
    got = {(r.symbol, r.chunk): (r.status, r.attempts) for r in fetch_plan(spark, plan, moody, landing, max_attempts=3).collect()}
    ends = {"A": ("ok", 1), "B": ("ok", 2), "C": ("auth", 3), "D": ("api_error", 1)}
    assert got == {(s, k): ends[s] for s in "ABCD" for k in range(2)}
    sent, answers = len(os.listdir(calls)), landed_answers(spark, landing).count()
    assert sent == answers == 2 * (1 + 2 + 3 + 1)
    fetch_plan(spark, plan, moody, landing, max_attempts=3).collect()
    assert (len(os.listdir(calls)), landed_answers(spark, landing).count()) == (sent, answers)
