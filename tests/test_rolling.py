"""Continuous futures and the subscriptions of the day against plain loops."""

import datetime as dt
import random
from collections import Counter

import pytest

from marketlake.operators.rolling import continuous_futures, futures_days
from marketlake.plans.feed import message_route_job, subscription_history_job
from marketlake.plans.universe import master_scan_job

INDIA = dt.timedelta(hours=5, minutes=30)
START = dt.datetime(2025, 1, 1, 4)


def chained(ticks, contracts):
    """contracts: symbol -> expiry date, one underlying; prices by day as the rule says, one day after the other."""
    days = {}
    for symbol, at, seq, price in sorted(ticks, key=lambda t: t[2]):
        if price and price > 0:
            days.setdefault((symbol, (at + INDIA).date()), []).append(price)
    chain = {}
    for symbol in sorted({s for s, _ in days if s in contracts}, reverse=True):
        chain[contracts[symbol]] = symbol
    order = [chain[expiry] for expiry in sorted(chain)]
    factors, factor = {}, 1.0
    for k in reversed(range(len(order))):
        own, following = order[k], order[k + 1] if k + 1 < len(order) else None
        both = [d for s, d in days if s == own and d <= contracts[own] and (following, d) in days]
        if both:
            factor *= days[following, max(both)][-1] / days[own, max(both)][-1]
        factors[own] = factor
    out = {}
    for (symbol, day), prices in days.items():
        if symbol == next((s for s in order if contracts[s] >= day), None):
            f = factors[symbol]
            out[day] = (symbol, *(x * f for x in (prices[0], max(prices), min(prices), prices[-1])), len(prices), f)
    return out


def test_contracts_are_chained_across_expiries(spark):
    random.seed(3)
    day = lambda k: (START + INDIA + dt.timedelta(days=k)).date()
    contracts = {"JAN": day(9), "FEB": day(19), "FEB2": day(19), "MAR": day(29), "NEVER": day(4)}
    ticks = [(s, START + dt.timedelta(days=d, seconds=random.randint(0, 20_000)), i, random.choice([None, -1.0, 100.0, 101.5, 99.25, 105.0]))
             for i, (s, d) in enumerate((random.choice(["JAN", "FEB", "FEB2", "MAR", "ODD"]), random.randint(0, 33)) for _ in range(500))]
    at = lambda d: dt.datetime.combine(d, dt.time(10))
    terms = [("FO", s, "X", at(d)) for s, d in contracts.items()] + [("FO", "ODD", None, at(day(3))), ("CM", "JAN", "Y", at(day(3)))]
    got = continuous_futures(
        futures_days(spark.createDataFrame(ticks, "symbol string, timestamp timestamp, seq long, ltp double")),
        spark.createDataFrame(terms, "segment string, symbol string, underlying string, expiry timestamp")).collect()
    want = chained(ticks, contracts)
    assert len({x[0] for x in want.values()}) == 3 and {r.trade_date for r in got} == set(want)
    for r in got:
        assert (r.underlying, r.symbol, r.n_ticks) == ("X", want[r.trade_date][0], want[r.trade_date][5])
        assert (r.open, r.high, r.low, r.close, r.factor) == pytest.approx((*want[r.trade_date][1:5], want[r.trade_date][6]))


def test_messages_are_judged_by_the_master_of_their_time(spark, data_root):
    folder = f"{data_root}/sf0.001"
    listed = {}
    for r in master_scan_job(spark, folder).collect():
        listed.setdefault(r.file_id, set()).add(r.symbol)
    files = [r for r in spark.read.parquet(f"{folder}/master_files.parquet").select("file_id", "segment", "fetched_at").collect() if r.file_id in listed]
    want = Counter()
    for r in message_route_job(spark, folder).collect():
        segment = "FO" if r.route == "futures" else "CM"
        past = [(f.fetched_at, f.file_id) for f in files if f.segment == segment and f.fetched_at <= r.recv_ts]
        file = max(past)[1] if past else None
        ending = {"equity": "-EQ", "index": "-INDEX", "futures": "FUT"}[r.route]
        held = file is not None and r.symbol in listed[file] and r.symbol.endswith(ending) and not (r.route == "index" and r.update_kind == "depth")
        want[r.route, r.symbol, r.update_kind, file, held] += 1
    got = subscription_history_job(spark, folder).collect()
    assert {(r.route, r.symbol, r.update_kind, r.file_id, r.subscribed): r.n_messages for r in got} == dict(want)
    assert {r.subscribed for r in got} == {True, False} and all(r.first_ts <= r.last_ts for r in got)
