"""Raw response files: one JSON document per file, equal to the landed body."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from marketlake.plans.history import triaged_responses
from marketlake.plans.programs import raw_response_files

IST = dt.timezone(dt.timedelta(hours=5, minutes=30))


def india_day(epoch: int) -> str:
    return dt.datetime.fromtimestamp(epoch, IST).strftime("%Y%m%d")


def file_name(symbol: str, lo: int, hi: int) -> str:
    name = symbol.split(":", 1)[1] if ":" in symbol else symbol
    if "-" in name:
        name = name.rsplit("-", 1)[0]
    return f"{name}_1min_{india_day(lo)}_to_{india_day(hi)}.json"


def test_files_hold_the_winning_body(spark, sf001):
    out = tempfile.mkdtemp(prefix="raw-") + "/files"
    triaged = triaged_responses(spark, sf001)
    manifest = raw_response_files(triaged, out).collect()
    ok = triaged.filter(F.col("status") == "ok").select("response_id", "symbol", "range_from", "range_to", "body")
    winners = {}
    bodies = {}
    for r in ok.collect():
        name = file_name(r["symbol"], r["range_from"], r["range_to"])
        winners[name] = max(winners.get(name, r["response_id"]), r["response_id"])
        bodies[r["response_id"]] = r["body"]
    assert {m["file_name"]: m["response_id"] for m in manifest} == winners
    for m in manifest:
        with open(os.path.join(out, f"range_from={m['range_from']}", m["file_name"])) as f:
            assert json.load(f) == json.loads(bodies[m["response_id"]])
