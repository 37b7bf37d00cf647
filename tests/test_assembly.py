"""Tick assembly: edge cases, a plain loop as oracle, and chunking across partitions."""

import datetime as dt
import json
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.operators.assembly import EQUITY_GATE, FUTURES_GATE, GATES, INDEX_GATE, assemble_ticks
from marketlake.plans import feed

from assembly_model import expected_ticks

SCHEMA = ("symbol string, seq long, recv_ts timestamp, type string, update_kind string, "
          "fields map<string,string>, message string")
T0 = dt.datetime(2024, 10, 1, 4, 0)

# Made-up quote and depth fields for the tests.
QUOTE = {"ltp": "10", "vol_traded_today": "5", "last_traded_time": "1", "bid_price": "9.9", "ask_price": "10.1",
         "bid_size": "3", "ask_size": "4", "last_traded_qty": "1"}
DEPTH = {"bid_price1": "9.9", "ask_price1": "10.1", "bid_size1": "7"}


def text(fields):
    """Message text as landed: numbers are sent as numbers when they parse, else as strings."""
    out = {}
    for k, v in fields.items():
        try:
            out[k] = json.loads(v) if v is not None else None
        except ValueError:
            out[k] = v
    return json.dumps(out)


def frame(spark, msgs):
    rows = [(m[0], m[1], T0 + dt.timedelta(seconds=m[1]), m[2], m[3], m[4], text(m[4])) for m in msgs]
    return spark.createDataFrame(rows, SCHEMA)


def run(spark, gate, msgs):
    return [tuple(r) for r in assemble_ticks(frame(spark, msgs), gate).orderBy("symbol", "id").collect()]


def q(seq, **kw):
    return ("S", seq, "sf", "market", {**QUOTE, **kw})


def d(seq):
    return ("S", seq, "dp", "depth", dict(DEPTH))


def test_equity_alternating(spark):
    rows = run(spark, EQUITY_GATE, [q(1), d(2), q(3), d(4)])
    assert [(r[1], r[3], r[4]) for r in rows] == [(1, 2, "dp"), (2, 4, "dp")]


def test_equity_second_quote_wins(spark):
    rows = run(spark, EQUITY_GATE, [q(1), q(2, ltp="11"), d(3)])
    assert [(r[3], r[5]) for r in rows] == [(3, 11.0)]


def test_equity_leftover_state_never_emits(spark):
    rows = run(spark, EQUITY_GATE, [q(1), d(2), d(3), q(4)])
    assert [(r[3], r[4]) for r in rows] == [(2, "dp"), (4, "sf")]
    assert len(run(spark, EQUITY_GATE, [q(1), d(2), q(3)])) == 1


def test_equity_null_value_overwrites(spark):
    msgs = [("S", 1, "sf", "market", {"ltp": "10"}), ("S", 2, "sf", "market", {"ltp": None}), d(3)]
    rows = run(spark, EQUITY_GATE, msgs)
    assert len(rows) == 1 and rows[0][5] is None


def test_equity_non_gate_key(spark):
    assert run(spark, EQUITY_GATE, [("S", 1, "sf", "market", {"ch": "1"}), d(2)]) == []


def test_index_gate(spark):
    msgs = [("S", 1, "index", "market", {"ltp": "1", "ch": "2"}), ("S", 2, "index", "market", {"chp": "3"}),
            ("S", 3, "index", "market", {"prev_close_price": "4"}), ("S", 4, "index", "market", {"ltp": "5"})]
    rows = run(spark, INDEX_GATE, msgs)
    assert [(r[3], r[4], r[5]) for r in rows] == [(3, "index", 1.0)]


def fq(seq):
    return ("S", seq, "market", "market", dict(QUOTE))


def fd(seq):
    return ("S", seq, "dp", "depth", dict(DEPTH))


def test_futures_depth_only_waits(spark):
    rows = run(spark, FUTURES_GATE, [fd(1), fq(2), fq(3)])
    cols = assemble_ticks(frame(spark, [fd(1)]), FUTURES_GATE).columns
    i = cols.index("bid_price1")
    assert [(r[3], r[i]) for r in rows] == [(2, 9.9), (3, None)]
    assert run(spark, FUTURES_GATE, [fd(1), fd(2)]) == []


KEYS = ["ltp", "vol_traded_today", "last_traded_time", "bid_price1", "ask_price1", "bid_size1", "ch",
        "prev_close_price", "chp", "bid_price", "ask_price", "bid_size", "ask_size", "last_traded_qty"]
message = st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.sampled_from(["market", "depth"]),
    st.dictionaries(st.sampled_from(KEYS), st.one_of(st.none(), st.sampled_from(["1", "2.5", "x", "7.0"])),
                    max_size=6))


def normalise(rows):
    out = []
    for r in rows:
        out.append(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=lambda r: (r[0], r[1]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, max_size=60), st.sampled_from(["equity", "index", "futures"]), st.integers(1, 9))
def test_matches_plain_loop(spark, draws, route, parts):
    msgs = [(sym, i + 1, "dp" if kind == "depth" else "sf", kind, fields)
            for i, (sym, kind, fields) in enumerate(draws)]
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = run(spark, GATES[route], msgs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    model = [(m[0], m[1], T0 + dt.timedelta(seconds=m[1]), m[2], m[3], m[4]) for m in msgs]
    assert normalise(got) == normalise(expected_ticks(model, route))


@pytest.mark.parametrize("which,partitions", [("sf001", 64), ("odd", 3)])
def test_landed_feed_matches_plain_loop(spark, sf001, odd, which, partitions):
    folder = sf001 if which == "sf001" else odd
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        msgs = feed.delivered(spark, folder, with_fields=True).collect()
        for g in (EQUITY_GATE, INDEX_GATE, FUTURES_GATE):
            mine = [(m["symbol"], m["seq"], m["recv_ts"], m["type"], m["update_kind"], m["fields"])
                    for m in msgs if m["route"] == g.route]
            got = [tuple(r) for r in feed.route_ticks(feed.delivered(spark, folder), g).collect()]
            assert normalise(got) == normalise(expected_ticks(mine, g.route))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_tick_ids_are_dense_per_symbol(spark, sf001):
    seq = feed.tick_sequence_job(spark, sf001)
    bad = seq.groupBy("route", "symbol").agg(F.count("*").alias("n"), F.max("id").alias("m"),
                                              F.min("id").alias("lo")).filter("n != m or lo != 1")
    assert bad.count() == 0


def test_empty_route_gives_no_ticks(spark):
    for gate in (EQUITY_GATE, INDEX_GATE, FUTURES_GATE):
        assert run(spark, gate, []) == []


def test_one_symbol_across_many_chunks(spark):
    msgs = []
    for i in range(0, 400, 2):
        msgs += [q(i + 1), d(i + 2)]
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        rows = run(spark, EQUITY_GATE, msgs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r[1] for r in rows] == list(range(1, 201))
    assert [r[3] for r in rows] == list(range(2, 401, 2))


def test_ticks_are_read_from_their_chunks_without_grouping_fields(spark):
    plan = assemble_ticks(frame(spark, [q(1), d(2)]), EQUITY_GATE)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Aggregate" not in plan


def test_only_real_keys_count(spark):
    """Made-up messages that name gate keys as values, inside other objects or with escapes, and a long wait for the quote."""
    texts = ['{"bid_price1": 1}', '{"note": "ltp"}', '{"inner": {"ltp": 5}}', *['{"ask_price1": 2}'] * 1200, '{"\\u006ctp" : 7}']
    rows = [("S", i + 1, T0 + dt.timedelta(seconds=i), "sf", "market", {}, text) for i, text in enumerate(texts)]
    (tick,) = assemble_ticks(spark.createDataFrame(rows, SCHEMA), EQUITY_GATE).collect()
    assert (tick.id, tick.seq, tick.ltp, tick.bid_price1, tick.ask_price1) == (1, len(texts), 7.0, 1.0, 2.0)


def test_a_zero_sent_as_a_number_has_no_sign(spark):
    (tick,) = assemble_ticks(frame(spark, [q(1, ch="-0.0", chp="-0.5"), d(2)]), EQUITY_GATE).collect()
    assert math.copysign(1, tick.ch) == 1 and tick.chp == -0.5


def test_quote_snapshot_is_the_last_tick(spark, sf001):
    from pyspark.sql import Window
    ticks = feed.all_ticks(spark, sf001)
    got = feed.quote_snapshot(ticks)
    w = Window.partitionBy("route", "symbol").orderBy(F.col("seq").desc())
    want = (ticks.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("route", "symbol", "seq", "timestamp", *feed.QUOTE_COLUMNS))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
