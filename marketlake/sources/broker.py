"""The broker's history service as a Spark data source, and whole request plans sent with bounded retries.

Both take the function that asks the broker from the caller, so the library never holds credentials or a client:

    history = broker_history(spark, fetch)
    history.filter("symbol in ('NSE:ABC-EQ') and range_from >= 1727754300 and range_to <= 1730432700")

asks for exactly these symbols and this span, in one partition per request. A plan of very many requests stays a table:
fetch_plan sends it from the executors, keeps every answer, and asks again where only the login had failed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, GreaterThanOrEqual, In, InputPartition, LessThanOrEqual

from marketlake.operators.ledger import MAX_ATTEMPTS, fetch_round
from marketlake.sources.fetch import RESPONSE_SCHEMA, Fetch, fetch_history
from marketlake.sources.responses import parse_responses, response_triage
from marketlake.workspace import is_there

DAY = 86_400


@dataclass
class Request(InputPartition):
    symbol: str
    range_from: int
    range_to: int


class HistoryReader(DataSourceReader):
    """Cuts the span asked for into requests of so many days, the last minute of each excluded from the next."""

    def __init__(self, fetch: Fetch, step_days: int):
        self.fetch, self.step = fetch, step_days * DAY
        self.symbols: set[str] | None = None
        self.first: int | None = None
        self.last: int | None = None

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for x in filters:
            if isinstance(x, (EqualTo, In)) and x.attribute == ("symbol",):
                wanted = set(x.value) if isinstance(x, In) else {x.value}
                self.symbols = wanted if self.symbols is None else self.symbols & wanted
            elif isinstance(x, GreaterThanOrEqual) and x.attribute == ("range_from",):
                self.first = x.value if self.first is None else max(self.first, x.value)
            elif isinstance(x, LessThanOrEqual) and x.attribute == ("range_to",):
                self.last = x.value if self.last is None else min(self.last, x.value)
            else:
                yield x

    def partitions(self) -> Sequence[Request]:
        if self.symbols is None or self.first is None or self.last is None:
            raise ValueError("broker_history needs filters on symbol, range_from >= and range_to <=")
        starts = range(self.first, self.last + 1, self.step)
        return [Request(s, a, min(a + self.step - 60, self.last)) for s in sorted(self.symbols) for a in starts]

    def read(self, partition: Request | None) -> Iterator[tuple]:
        if partition is None:  # nothing was asked for
            return
        at = dt.datetime.now(dt.timezone.utc)
        # the same request always has the same id, so a task that is repeated gives the same row
        number = crc32(partition.symbol.encode()) << 31 | partition.range_from & 0x7FFFFFFF
        body = self.fetch(partition.symbol, partition.range_from, partition.range_to)
        yield number, partition.symbol, "1", "0", partition.range_from, partition.range_to, "1", at, body


def history_source(fetch: Fetch) -> type[DataSource]:
    """The data source broker_history over this function; its option step_days is the longest span of a request."""

    class BrokerHistory(DataSource):
        @classmethod
        def name(cls) -> str:
            return "broker_history"

        def schema(self) -> str:
            return RESPONSE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return HistoryReader(fetch, int(self.options.get("step_days", "100")))

    return BrokerHistory


def broker_history(spark: SparkSession, fetch: Fetch, step_days: int = 100) -> DataFrame:
    """Responses for the symbols and the span that later filters name, with the columns of landed responses.

    Every action asks the broker again, so write the result before using it.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(history_source(fetch))
    return spark.read.format("broker_history").option("step_days", step_days).load()


def fetch_plan(spark: SparkSession, plan: DataFrame, fetch: Fetch, landing: str, partitions: int = 5, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Send every request of a plan, and say how each ended: the columns of fetch_round.

    plan is a chunk_plan. Answers land in a folder per round below landing; requests that failed only on the login are sent
    again, up to max_attempts times in all. partitions is how many requests run side by side. If a run breaks off, calling
    this again with the same folder sends only what has no final answer yet.
    """
    for attempt in range(max_attempts):
        place = f"{landing}/round={attempt}"
        if is_there(spark, f"{place}/_SUCCESS"):
            continue
        requests = plan
        if attempt:
            ended = fetch_round(plan, landed_answers(spark, landing), max_attempts)
            requests = ended.filter(F.col("status").isin("auth", "unanswered"))
        requests = requests.select("symbol", "range_from", "range_to").distinct()
        # the round is in the highest bits: later answers have greater ids
        fetch_history(requests, fetch, partitions, after=(attempt << 54) - 1).write.mode("overwrite").parquet(place)
    return fetch_round(plan, landed_answers(spark, landing), max_attempts)


def landed_answers(spark: SparkSession, landing: str) -> DataFrame:
    """The triaged answers of all finished rounds."""
    return response_triage(parse_responses(spark.read.schema(RESPONSE_SCHEMA).parquet(landing)))
