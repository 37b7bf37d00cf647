"""Failure ledger checks: holes left by failed requests, against plain interval arithmetic."""

from marketlake.plans import history


def plain_holes(outcomes):
    """Maximal runs of seconds inside failed requests and outside every ok request, per symbol."""
    by_symbol = {}
    for r in outcomes:
        by_symbol.setdefault(r["symbol"], []).append(r)
    out = set()
    for sym, rows in by_symbol.items():
        failed = sorted((r["range_from"], r["range_to"]) for r in rows if r["final_status"] != "ok")
        ok = sorted((r["range_from"], r["range_to"]) for r in rows if r["final_status"] == "ok")
        for lo, hi in failed:
            pieces = [(lo, hi)]
            for a, b in ok:
                nxt = []
                for x, y in pieces:
                    if b < x or a > y:
                        nxt.append((x, y))
                        continue
                    if x < a:
                        nxt.append((x, a - 1))
                    if b < y:
                        nxt.append((b + 1, y))
                pieces = nxt
            for p in pieces:
                out.add((sym,) + p)
    merged = set()
    for sym in {s for s, _, _ in out}:
        spans = sorted((a, b) for s, a, b in out if s == sym)
        cur = list(spans[0])
        for a, b in spans[1:]:
            if a <= cur[1] + 1:
                cur[1] = max(cur[1], b)
            else:
                merged.add((sym, cur[0], cur[1]))
                cur = [a, b]
        merged.add((sym, cur[0], cur[1]))
    return merged


def test_uncovered_ranges_match_interval_arithmetic(spark, sf001, odd):
    for folder in (sf001, odd):
        outcomes = history.chunk_outcome_job(spark, folder).collect()
        got = {tuple(r) for r in history.uncovered_ranges_job(spark, folder).collect()}
        assert got == plain_holes(outcomes)


def test_uncovered_ranges_on_overlaps(spark):
    from marketlake.operators.ledger import uncovered_ranges
    rows = [("S", 0, 99, "auth"), ("S", 50, 149, "api_error"), ("S", 60, 69, "ok"), ("S", 140, 200, "ok"),
            ("T", 10, 10, "malformed")]
    df = spark.createDataFrame(rows, "symbol string, range_from long, range_to long, final_status string")
    got = sorted(tuple(r) for r in uncovered_ranges(df).collect())
    assert got == [("S", 0, 59), ("S", 70, 139), ("T", 10, 10)]
