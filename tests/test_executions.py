"""Prices at requested times and execution reports against plain loops."""

import datetime as dt
import json
import random

import pytest

from marketlake.operators.as_of import as_of
from marketlake.plans.accounts import order_execution_job, order_status_job
from marketlake.plans.feed import all_ticks

START = dt.datetime(2025, 1, 6, 4)


def test_latest_quotes_are_found_across_partitions(spark):
    """One symbol has most rows and spans many partitions; times repeat."""
    random.seed(7)
    pick = lambda: random.choice(["HOT"] * 8 + ["A", "B"])
    quotes = [(pick(), START + dt.timedelta(seconds=random.randint(50, 300)), i, float(i)) for i in range(400)]
    asked = [(pick(), START + dt.timedelta(seconds=random.randint(0, 400)), i) for i in range(300)] + [("NONE", START, 900), (None, START, 901), ("A", None, 902)]
    got = as_of(spark.createDataFrame(asked, "symbol string, at timestamp, seq long"), spark.createDataFrame(quotes, "symbol string, timestamp timestamp, seq long, price double"), "price", partitions=16)
    for r in got.collect():
        past = [(t, seq, price) for s, t, seq, price in quotes if s == r.symbol and r.at and t <= r.at]
        assert (r.price_at, r.price) == ((max(past)[0], max(past)[2]) if past else (None, None))
    assert got.count() == len(asked) and got.filter("price is null").count() > 3


def test_orders_have_their_fills_and_market_price(spark, data_root):
    folder = f"{data_root}/sf0.001"
    fills = {}
    events = sorted(spark.read.parquet(f"{folder}/account_events.parquet").distinct().collect(), key=lambda r: r.seq)
    for r in events:
        try:
            trade = json.loads(r.payload or "")["trades"] if r.channel == "OnTrades" else {}
            if isinstance(trade["orderNumber"], str) and isinstance(trade["tradeNumber"], str) and trade["tradedQty"] > 0:
                fills.setdefault(trade["orderNumber"], {})[trade["tradeNumber"]] = (trade["tradedQty"], float(trade["tradePrice"]), r.recv_ts)
        except (ValueError, KeyError, TypeError):
            continue
    at = {r.seq: r.recv_ts for r in events}
    ticks = {}
    for t in all_ticks(spark, folder, ["ltp"]).filter("ltp is not null").select("symbol", "timestamp", "seq", "ltp").collect():
        ticks.setdefault(t.symbol, []).append((t.timestamp, t.seq, t.ltp))
    orders = {r.order_id: r for r in order_status_job(spark, folder).collect()}
    got = order_execution_job(spark, folder).collect()
    assert {r.order_id for r in got} == set(orders) and len(got) == len(orders)
    for r in got:
        own, order = list(fills.get(r.order_id, {}).values()), orders[r.order_id]
        assert (r.symbol, r.status, r.qty, r.placed_at) == (order.symbol, order.status, order.qty, at[order.first_seq])
        assert (r.n_fills, r.traded_qty, r.last_fill_at) == (len(own), sum(q for q, *_ in own), max((t for *_, t in own), default=None))
        assert r.avg_price == (pytest.approx(sum(q * p for q, p, _ in own) / sum(q for q, *_ in own)) if own else None)
        past = [t for t in ticks.get(r.symbol, []) if t[0] <= r.placed_at]
        assert (r.market_at, r.market_price) == ((max(past)[0], max(past)[2]) if past else (None, None))
    assert any(r.n_fills for r in got)
