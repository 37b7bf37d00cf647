"""Tick assembly: partial quote and depth messages into complete tick rows.

Per symbol, in seq order, each message overlays its keys on the open fields; when
the recorder's gate holds, they become one tick and are cleared. Gates test key
presence only, so whether a message completes a tick depends on a small bitmask
state (which gate key groups are present), not on the values. Spark can therefore
assemble even one symbol in parallel:

1. The feed is cut at quantiles of seq. A chunk is what a symbol has between two
   cuts, so a symbol with a large share of the feed has many chunks.
2. Every chunk is read for all states that it may be entered in: how many ticks it
   completes, and which fields it leaves open.
3. A per-symbol chain over the (few) chunk summaries gives each chunk the ticks
   before it and the fields it starts with.
4. Every chunk is read again from there and yields its ticks, one row each.

Chunks depend on the messages alone, not on how Spark lays them out, and no chunk
is held in memory.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import text_to_type
from marketlake.schemas import (
    DEPTH_KEYS, FUTURES_KEYS, INDEX_FIELDS, INDEX_KEYS, MARKET_KEYS, TICK_FIELDS)


@dataclass(frozen=True)
class Gate:
    """A completeness rule: one state bit per key group (any key of the group sets it).

    The gate holds when every bit is set; with market_only it is tested only
    after quote messages.
    """

    route: str
    groups: tuple[tuple[str, ...], ...]
    market_only: bool
    fields: tuple[tuple[str, str], ...]

    @property
    def full(self) -> int:
        return (1 << len(self.groups)) - 1

    def bits(self, keys: Iterable[str]) -> int:
        """Bitmask of the key groups of which at least one key is there."""
        return sum(1 << i for i, group in enumerate(self.groups) if not set(group).isdisjoint(keys))

    def tested(self, update_kind: str | None) -> bool:
        return not self.market_only or update_kind == "market"


EQUITY_GATE = Gate("equity", (tuple(MARKET_KEYS), tuple(DEPTH_KEYS)), False, tuple(TICK_FIELDS))
INDEX_GATE = Gate("index", tuple((k,) for k in INDEX_KEYS), False, tuple(INDEX_FIELDS))
FUTURES_GATE = Gate("futures", tuple((k,) for k in FUTURES_KEYS), True, tuple(TICK_FIELDS))
GATES = {g.route: g for g in (EQUITY_GATE, INDEX_GATE, FUTURES_GATE)}

KEY = ["route", "symbol"]
CHUNK = [*KEY, "piece"]
MESSAGE = ["seq", "recv_ts", "type", "update_kind", "message"]


def _unsigned_zero(number: str) -> str:
    """A decimal number as written, but a zero without its minus."""
    return number if number.strip("-.0") else number.lstrip("-")


def _field_reader() -> Callable[[str | None], dict]:
    """Reads a message's fields, numbers as they are written; symbol and type are not among them."""
    plain = json.JSONDecoder(parse_float=str, parse_int=str).decode
    signed = json.JSONDecoder(parse_float=_unsigned_zero, parse_int=_unsigned_zero).decode

    def read(text: str | None) -> dict:
        text = text or "{}"
        try:
            fields = signed(text) if "-0" in text else plain(text)
        except (ValueError, RecursionError):
            return {}
        if not isinstance(fields, dict):
            return {}
        fields.pop("symbol", None)
        fields.pop("type", None)
        return fields

    return read


def _text_bits(gates: Sequence[Gate], read: Callable[[str | None], dict]) -> Callable[[str, str], int]:
    """Gate bits of a route's message by its text.

    In an object without escapes and inner objects, a quoted name with a colon can only be a key, so most messages need
    not be parsed.
    """
    names = {g.route: [(1 << i, [f'"{k}"' for k in group], [f'"{k}":' for k in group]) for i, group in enumerate(g.groups)] for g in gates}
    by_route = {g.route: g for g in gates}

    def bits(route: str, text: str) -> int:
        if "\\" in text or text.count("{") != 1:
            return by_route[route].bits(read(text))
        total = 0
        for bit, quoted, keys in names[route]:
            for key in keys:
                if key in text:
                    total |= bit
                    break
            else:
                for name in quoted:
                    if name in text:
                        return by_route[route].bits(read(text))
        return total

    return bits


def _rows(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    return zip(*(batch.column(c).to_pylist() for c in columns), strict=True)


@dataclass
class _Run:
    """Entry states for which the same messages of a chunk are open, by the state they are in now.

    Each of them has the number of ticks completed since the chunk began.
    """

    open: list[str]
    ticked: bool
    states: dict[int, dict[int, int]]

    def add(self, message: str, read: Callable[[str | None], dict]) -> None:
        self.open.append(message)
        if len(self.open) == 1000:
            self.open = [json.dumps(self.fields(read))]

    def fields(self, read: Callable[[str | None], dict]) -> dict:
        """The open messages in one, each field with its last value."""
        return {name: value for message in self.open for name, value in read(message).items()}


def _advance(runs: list[_Run], message: str, read: Callable[[str | None], dict], bits: int, full: int, tested: bool) -> list[_Run]:
    """The runs after one more message."""
    done: dict[int, int] = {}
    for run in runs:
        run.add(message, read)
        states: dict[int, dict[int, int]] = {}
        for state, entries in run.states.items():
            if tested and state | bits == full:
                done.update((entry, ticks + 1) for entry, ticks in entries.items())
            else:
                states.setdefault(state | bits, {}).update(entries)
        run.states = states
    left = [run for run in runs if run.states]
    return [*left, _Run([], True, {0: done})] if done else left


SUMMARY = "route string, symbol string, piece int, entries array<int>, ticks array<long>, ticked boolean, open string"
SUMMARY_TYPES = {"route": pa.string(), "symbol": pa.string(), "piece": pa.int32(), "entries": pa.list_(pa.int32()),
                 "ticks": pa.list_(pa.int64()), "ticked": pa.bool_(), "open": pa.string()}


def _summaries(gates: Sequence[Gate]):
    """For each chunk and each set of entry states that leave the same fields open: ticks completed, and these fields."""
    by_route = {g.route: g for g in gates}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _field_reader()
        text_bits = _text_bits(gates, read)
        chunk, gate, runs, out = None, None, [], []
        # once all entry states agree, one state is followed; ahead has the ticks since then
        state, ahead = None, 0

        def close() -> None:
            for r in runs:
                entries = {e: n + ahead for at in r.states.values() for e, n in at.items()}
                out.append((*chunk, list(entries), list(entries.values()), r.ticked, json.dumps(r.fields(read))))

        for batch in batches:
            for route, symbol, piece, kind, message in _rows(batch, [*CHUNK, "update_kind", "message"]):
                if (route, symbol, piece) != chunk:
                    if chunk:
                        close()
                    chunk, gate = (route, symbol, piece), by_route[route]
                    runs = [_Run([], False, {e: {e: 0} for e in range(gate.full + gate.market_only)})]
                    state, ahead = None, 0
                message = message or "{}"
                bits, tested = text_bits(route, message), gate.tested(kind)
                if state is None:
                    runs = _advance(runs, message, read, bits, gate.full, tested)
                    if len(runs) == 1 and runs[0].ticked and len(runs[0].states) == 1:
                        (state,) = runs[0].states
                    continue
                state |= bits
                if tested and state == gate.full:
                    state, ahead, runs[0].open = 0, ahead + 1, []
                else:
                    runs[0].add(message, read)
            if out:
                yield _table(out, SUMMARY_TYPES)
                out = []
        if chunk:
            close()
            yield _table(out, SUMMARY_TYPES)

    return run


def _table(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))


def _chain(gates: Sequence[Gate]):
    """Ticks before each chunk of one (route, symbol) and the fields open there; the last row, without a piece, is the end."""
    by_route = {g.route: g for g in gates}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        route, symbol = pdf["route"].iloc[0], pdf["symbol"].iloc[0]
        ticks, fields, out = 0, {}, []
        for piece, runs in pdf.groupby("piece", sort=True):
            out.append((route, symbol, piece, ticks, json.dumps(fields)))
            entry = by_route[route].bits(fields)
            for entries, counts, ticked, left in zip(runs["entries"], runs["ticks"], runs["ticked"], runs["open"], strict=True):
                if entry in (entries := list(entries)):
                    ticks += int(counts[entries.index(entry)])
                    fields = json.loads(left) if ticked else fields | json.loads(left)
                    break
        out.append((route, symbol, None, ticks, json.dumps(fields)))
        return pd.DataFrame(out, columns=[*CHUNK, "ticks", "message"]).astype({"piece": "Int32"})

    return run


def _ticks(gates: Sequence[Gate], names: list[str]):
    """The ticks of each chunk, with the named fields as text. A chunk begins with the row that has its start."""
    by_route = {g.route: g for g in gates}
    types = {"route": pa.string(), "symbol": pa.string(), "id": pa.int64(), "timestamp": pa.timestamp("us", "UTC"),
             "seq": pa.int64(), "type": pa.string()} | {f"_{n}": pa.string() for n in names}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _field_reader()
        text_bits = _text_bits(gates, read)
        gate, fields, state, done = None, {}, 0, 0
        for batch in batches:
            places, out = [], []
            for place, (route, kind, message, ticks) in enumerate(_rows(batch, ["route", "update_kind", "message", "ticks"])):
                if ticks is not None:
                    gate, fields, done = by_route[route], read(message), ticks
                    state = gate.bits(fields)
                    continue
                fields.update(read(message))
                state |= text_bits(route, message or "{}")
                if state == gate.full and gate.tested(kind):
                    done += 1
                    places.append(place)
                    # only ASCII text can be a number
                    out.append((done, *[v if type(v) is str and v.isascii() else None for v in map(fields.get, names)]))
                    fields, state = {}, 0
            if out:
                last = batch.take(pa.array(places))
                ids, *values = zip(*out, strict=True)
                arrays = [last.column("route"), last.column("symbol"), pa.array(ids, pa.int64()), last.column("recv_ts"), last.column("seq"), last.column("type")]
                arrays += [pa.array(v, pa.string()) for v in values]
                yield pa.RecordBatch.from_arrays([a.cast(t) for a, t in zip(arrays, types.values(), strict=True)], list(types))

    return run


def route_fields(gates: Sequence[Gate], columns: Sequence[str] | None = None) -> list[tuple[str, str]]:
    """The tick columns of the given routes, or those of them that are asked for, in table order."""
    if columns is not None:
        return [f for f in route_fields(gates) if f[0] in columns]
    wanted = {n for g in gates for n, _ in g.fields}
    order = [f for f in TICK_FIELDS if f[0] in wanted]
    return order + [f for g in gates for f in g.fields if f not in order]


def feed_chunks(messages: DataFrame, gates: Sequence[Gate]) -> DataFrame:
    """The messages of the given routes with their piece: how many cuts of the feed lie before their seq.

    There are as many pieces as shuffle partitions.
    """
    own = messages.filter(F.col("route").isin(*[g.route for g in gates]))
    pieces = max(int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    cuts = own.agg(F.percentile_approx("seq", [i / pieces for i in range(1, pieces)] or [1.0], max(10_000, 10 * pieces))).first()[0]
    before = F.filter(F.lit(sorted(set(cuts or [0]))), lambda cut: cut < F.col("seq"))
    return own.select(*KEY, F.size(before).alias("piece"), *MESSAGE)


def chunk_starts(chunks: DataFrame, gates: Sequence[Gate]) -> DataFrame:
    """(route, symbol, piece, ticks, message): ticks before each chunk, and the fields open there as a message.

    The row without a piece has where the symbol stands after all its messages.
    """
    in_order = chunks.select(*CHUNK, "seq", "update_kind", "message").repartition(*CHUNK).sortWithinPartitions(*CHUNK, "seq")
    summaries = in_order.mapInArrow(_summaries(gates), SUMMARY)
    return summaries.groupBy(*KEY).applyInPandas(
        _chain(gates), "route string, symbol string, piece int, ticks long, message string").checkpoint()


def chunk_ticks(chunks: DataFrame, starts: DataFrame, gates: Sequence[Gate], columns: Sequence[str] | None = None) -> DataFrame:
    """The ticks of all chunks of the given routes, each chunk read from its start."""
    fields = route_fields(gates, columns)
    names = [n for n, _ in fields]
    rows = chunks.unionByName(starts.filter("piece is not null"), allowMissingColumns=True).filter(F.col("route").isin(*[g.route for g in gates]))
    in_order = rows.repartition(*CHUNK).sortWithinPartitions(*CHUNK, F.col("ticks").desc_nulls_last(), "seq")
    schema = "route string, symbol string, id long, timestamp timestamp, seq long, type string" + "".join(f", _{n} string" for n in names)
    ticks = in_order.mapInArrow(_ticks(gates, names), schema)
    typed = []
    for name, type_name in fields:
        owners = [g.route for g in gates if name in dict(g.fields)]
        value = text_to_type(F.col(f"_{name}"), type_name)
        if len(owners) < len(gates):
            value = F.when(F.col("route").isin(*owners), value)
        typed.append(value.alias(name))
    return ticks.select(*KEY, "id", "timestamp", "seq", "type", *typed)


def assemble_routes(messages: DataFrame, gates: Sequence[Gate], columns: Sequence[str] | None = None) -> DataFrame:
    """Ticks of several routes in one pass: route, symbol, id, timestamp, seq, type and tick columns.

    messages: subscribed messages (one row per seq) with their text and
    update_kind; they are read three times, so a stored table serves best. A
    tick's column takes the value of the last of its messages that carried the
    key, NULL values included; columns a route's table lacks are NULL for that
    route. Given columns, only these are returned.
    """
    chunks = feed_chunks(messages, gates)
    return chunk_ticks(chunks, chunk_starts(chunks, gates), gates, columns)


def assemble_ticks(messages: DataFrame, gate: Gate) -> DataFrame:
    """Ticks of one route: symbol, id, timestamp, seq, type and the route's typed columns.

    Messages without a route column are taken to be of the gate's route.
    """
    if "route" not in messages.columns:
        messages = messages.withColumn("route", F.lit(gate.route))
    ticks = assemble_routes(messages, [gate])
    return ticks.select("symbol", "id", "timestamp", "seq", "type", *[n for n, _ in gate.fields])
