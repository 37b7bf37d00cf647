"""A plain per-message loop of the recorders' emit-and-clear rule, used as the expected result."""

from decimal import Decimal, InvalidOperation

from marketlake.schemas import DEPTH_KEYS, FUTURES_KEYS, INDEX_FIELDS, INDEX_KEYS, MARKET_KEYS, TICK_FIELDS


def to_type(v, t):
    if v is None:
        return None
    try:
        d = Decimal(v.strip())
    except (InvalidOperation, AttributeError):
        return None
    if not d.is_finite():
        return None
    if t == "double":
        return float(v)
    if d != d.to_integral_value():
        return None
    i = int(d)
    lim = 2 ** 31 if t == "int" else 2 ** 63
    return i if -lim <= i < lim else None


def gate(route, keys, kind):
    if route == "equity":
        return any(k in keys for k in MARKET_KEYS) and any(k in keys for k in DEPTH_KEYS)
    if route == "index":
        return all(k in keys for k in INDEX_KEYS)
    return kind == "market" and all(k in keys for k in FUTURES_KEYS)


def expected_ticks(messages, route):
    """messages: iterable of (symbol, seq, recv_ts, type, update_kind, fields dict) of one route."""
    by_symbol = {}
    for m in messages:
        by_symbol.setdefault(m[0], []).append(m)
    out = []
    cols = INDEX_FIELDS if route == "index" else TICK_FIELDS
    for sym, msgs in by_symbol.items():
        state, typ, n = {}, None, 0
        for _, seq, ts, t, kind, fields in sorted(msgs, key=lambda m: m[1]):
            state.update(fields)
            typ = t
            if gate(route, state.keys(), kind):
                n += 1
                out.append((sym, n, ts, seq, typ) + tuple(to_type(state.get(k), ct) for k, ct in cols))
                state = {}
    return out
