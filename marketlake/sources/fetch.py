"""Fetching history responses for a request plan on the executors.

The broker call is a caller-supplied function, so the library never holds
credentials or a client. Requests are spread over tasks; pacing and retries
belong to the caller's function. Landed responses have the same columns as
the history_responses table and go through the same triage and decoding.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

RESPONSE_SCHEMA = (
    "response_id bigint, symbol string, resolution string, date_format string, range_from bigint, "
    "range_to bigint, cont_flag string, requested_at timestamp, body string")

# fetch(symbol, range_from, range_to) -> response body text (or None)
Fetch = Callable[[str, int, int], "str | None"]


def fetch_history(requests: DataFrame, fetch: Fetch, partitions: int, after: int = -1) -> DataFrame:
    """Call fetch once per (symbol, range_from, range_to) request; one landed response row each.

    response_id counts on from after (task id in the high bits). Pass the largest
    landed response_id, so that the newest response keeps the largest one. Write
    the result before using it: each action on it calls fetch again.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        k = 0
        for pdf in batches:
            rows = []
            for sym, lo, hi in zip(pdf["symbol"], pdf["range_from"], pdf["range_to"]):
                at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                body = fetch(sym, int(lo), int(hi))
                rows.append((after + 1 + (part << 33) + k, sym, "1", "0", int(lo), int(hi), "1", at, body))
                k += 1
            yield pd.DataFrame(rows, columns=[
                "response_id", "symbol", "resolution", "date_format", "range_from", "range_to",
                "cont_flag", "requested_at", "body"])
    return (requests.select("symbol", "range_from", "range_to")
            .repartition(partitions, "symbol", "range_from")
            .mapInPandas(run, RESPONSE_SCHEMA))
