"""Structured Streaming recorders for the tick feed and the account event stream.

Each micro-batch first stores the rows that no earlier batch stored. Replays are identical rows, so they share an
arrival date and a seq: only the dates and the span of seqs at hand are compared. However late a row lands, it is kept.

Ticks are assembled with the batch operators. After every batch the recorder writes a snapshot of where each symbol
stands: how many ticks it has, and the fields that have arrived since the last one. The next batch goes on from there, so
it reads its own rows and the snapshot but no history. Only when a message lands after later ones of its symbol are that
symbol's messages read again, from its last tick before them. The ticks made from them replace the ones written before;
a small table says from where on.

A batch that is repeated after a failure writes over its own folder, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.ist import ist_date
from marketlake.operators import ticks as T
from marketlake.operators.assembly import GATES, chunk_starts, chunk_ticks, feed_chunks
from marketlake.schemas import ACCOUNT_EVENT_SCHEMA, FEED_SCHEMA
from marketlake.sources.accounts import route_account_events
from marketlake.sources.feed import feed_envelope

KEY = ["route", "symbol"]
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"  # of JSON lines: to the microsecond
STORED = "batch long, arrival_date date"
MESSAGES = f"route string, symbol string, seq long, recv_ts timestamp, type string, update_kind string, message string, {STORED}"
JOURNAL = f"seq long, recv_ts timestamp, message string, {STORED}"
EVENTS = f"seq long, recv_ts timestamp, channel string, payload string, valid boolean, {STORED}"
TICK_KEY = "symbol string, id long, timestamp timestamp, seq long, type string"
RESTARTS = "route string, symbol string, start long, batch long"
#: Where a symbol stands after a batch: its last message, its ticks so far, and the fields that wait for the next tick.
SNAPSHOT = "route string, symbol string, seq long, recv_ts timestamp, ticks long, message string, batch long"
MESSAGE_COLUMNS = ["route", "symbol", "seq", "recv_ts", "type", "update_kind", "message"]


@dataclass(frozen=True)
class Landing:
    """A landing folder and the pattern of one table in it: files, or folders of files.

    files_at_once limits the new files that one micro-batch takes, and with them the size of a first run.
    """

    folder: str
    pattern: str = "*.parquet"
    files_at_once: int = 100

    def read(self, spark: SparkSession, schema) -> DataFrame:
        # the star also makes a single file a valid source
        path = f"{self.folder.rstrip('/')}/{self.pattern.rstrip('*')}*"
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", self.files_at_once).parquet(path)


def read_feed_stream(spark: SparkSession, landing: Landing) -> DataFrame:
    return landing.read(spark, FEED_SCHEMA)


def read_account_stream(spark: SparkSession, landing: Landing) -> DataFrame:
    return landing.read(spark, ACCOUNT_EVENT_SCHEMA)


def delivered_stream(feed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Routed, subscribed messages of a feed stream with their text (stream-static semi join)."""
    env = feed_envelope(feed, keep_message=True, with_fields=False)
    return T.subscribed_messages(T.message_route(env), subscriptions)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def started(stream: DataFrame, each_batch, checkpoint: str, every: str | None) -> StreamingQuery:
    """The running query: over what has landed and then ended, or going on with a batch at each interval."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_stored(spark: SparkSession, table: str, schema: str, kind: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TIME_FORMAT).format(kind).load(table)


def gathered(rows: DataFrame, *partitions: str) -> DataFrame:
    """The rows dealt out by the folders they go to, so that not every task writes a file into each folder.

    Spark splits large folders among tasks and gives several small ones to one.
    """
    return rows.hint("rebalance", *partitions)


def store_new(rows: DataFrame, table: str, batch: int, schema: str, partitions: tuple[str, ...] = (), kind: str = "parquet") -> DataFrame:
    """Write the rows whose seq no earlier batch stored, and return them read back."""
    fresh = rows.distinct().withColumn("arrival_date", ist_date("recv_ts"))
    if batch:
        fresh = fresh.persist()
        held = fresh.agg(F.collect_set("arrival_date"), F.min("seq"), F.max("seq")).first()
        earlier = read_stored(rows.sparkSession, table, schema, kind).filter(
            (F.col("batch") < batch) & F.col("arrival_date").isin(held[0]) & F.col("seq").between(*held[1:]))
        new = fresh.join(earlier.select("arrival_date", "seq"), ["arrival_date", "seq"], "left_anti")
    else:
        new = fresh
    writer = gathered(new, *partitions, "arrival_date").write.mode("overwrite").partitionBy(*partitions, "arrival_date").option("timestampFormat", TIME_FORMAT)
    writer.format(kind).save(f"{table}/batch={batch}")
    fresh.unpersist()
    return read_stored(rows.sparkSession, table, schema, kind).filter(F.col("batch") == batch)


def read_route(spark: SparkSession, folder: str, route: str, before: int | None = None) -> DataFrame:
    """One route's tick table as it stands, or as it stood before a batch."""
    fields = ", ".join(f"{n} {t}" for n, t in GATES[route].fields)
    ticks = read_stored(spark, f"{folder}/ticks/{route}", f"{TICK_KEY}, {fields}, batch long, trade_date date")
    restarts = read_stored(spark, f"{folder}/restarts", RESTARTS).filter(F.col("route") == route)
    if before is not None:
        ticks, restarts = ticks.filter(F.col("batch") < before), restarts.filter(F.col("batch") < before)
    later = restarts.select("symbol", "start", F.col("batch").alias("_later"))
    replaced = (ticks["symbol"] == later["symbol"]) & (F.col("_later") > F.col("batch")) & (F.col("seq") > F.col("start"))
    return ticks.join(later, replaced, "left_anti").drop("batch")


def read_ticks(spark: SparkSession, folder: str, routes: list[str], before: int | None = None) -> DataFrame:
    """The tick tables of these routes as one; columns that a route's table lacks are NULL."""
    tables = [read_route(spark, folder, x, before).withColumn("route", F.lit(x)) for x in routes]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered messages that the recorder has stored."""
    return read_stored(spark, f"{folder}/messages", MESSAGES)


def late_messages(spark: SparkSession, folder: str, routes: list[str], late: DataFrame, batch: int) -> tuple[DataFrame, DataFrame]:
    """For symbols whose earliest new message (first) lands late: (restarts, messages to assemble again).

    restarts has the seq and number of the last tick before that message, or -1 and 0. Days before the earliest of these
    ticks are not read.
    """
    before = read_ticks(spark, folder, routes, before=batch).join(late, KEY).filter(F.col("seq") < F.col("first"))
    last = before.groupBy(*KEY).agg(F.max("seq").alias("start"), F.max("id").alias("ticks"), F.max("trade_date").alias("since"))
    restarts = late.select(*KEY).join(last, KEY, "left").select(
        *KEY, F.coalesce("start", F.lit(-1)).alias("start"), F.coalesce("ticks", F.lit(0)).alias("ticks"), "since").checkpoint()
    unbounded, since = restarts.agg(F.bool_or(F.col("since").isNull()), F.min("since")).first()
    messages = read_messages(spark, folder).filter(F.col("batch") <= batch)
    if not unbounded:
        messages = messages.filter(F.col("arrival_date") >= since)
    return restarts.drop("since"), messages.join(restarts, KEY).filter("seq > start").select(*MESSAGE_COLUMNS)


def start_tick_recorder(feed: DataFrame, subscriptions: DataFrame, routes: list[str], folder: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Record the ticks of the given routes, a table for each; read_ticks gives them. One recorder may serve all routes."""

    def record(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        fresh = store_new(batch.select(*MESSAGE_COLUMNS), f"{folder}/messages", number, MESSAGES)
        snapshot = spark.createDataFrame([], SNAPSHOT)
        if number:
            snapshot = read_stored(spark, f"{folder}/snapshots", SNAPSHOT).filter(F.col("batch") == number - 1)
        firsts = fresh.groupBy(*KEY).agg(F.min("seq").alias("first"))
        touched = firsts.join(snapshot, KEY, "left").checkpoint()
        on_time = touched.filter(F.col("seq").isNull() | (F.col("first") > F.col("seq")))
        late = touched.filter(F.col("first") < F.col("seq")).select(*KEY, "first")

        # the waiting fields go in as one message before the new ones; as depth, it never completes a tick by itself
        waiting = on_time.filter(F.col("message").isNotNull()).select(
            *KEY, "seq", "recv_ts", F.lit(None).cast("string").alias("type"), F.lit("depth").alias("update_kind"), "message")
        todo = fresh.select(*MESSAGE_COLUMNS)
        done = on_time.select(*KEY, F.coalesce("ticks", F.lit(0)).alias("ticks"))
        restarts = spark.createDataFrame([], RESTARTS).drop("batch")
        if not late.isEmpty():
            restarts, again = late_messages(spark, folder, routes, late, number)
            todo, done = todo.join(on_time.select(*KEY), KEY, "left_semi").unionByName(again), done.unionByName(restarts.drop("start"))
            restarts = restarts.drop("ticks")

        todo = todo.unionByName(waiting)
        chunks = feed_chunks(todo, [GATES[r] for r in routes])
        starts = chunk_starts(chunks, [GATES[r] for r in routes]).join(done.withColumnRenamed("ticks", "_done"), KEY).withColumn("ticks", F.col("ticks") + F.col("_done")).drop("_done")
        for route in routes:
            ticks = chunk_ticks(chunks, starts, [GATES[route]]).withColumn("trade_date", ist_date("timestamp"))
            own = ticks.select("symbol", "id", "timestamp", "seq", "type", *(n for n, _ in GATES[route].fields), "trade_date")
            gathered(own, "trade_date").write.mode("overwrite").partitionBy("trade_date").parquet(f"{folder}/ticks/{route}/batch={number}")

        ends = todo.groupBy(*KEY).agg(F.max("seq").alias("seq"), F.max_by("recv_ts", "seq").alias("recv_ts"))
        left = starts.filter("piece is null").select(*KEY, "ticks", F.nullif("message", F.lit("{}")).alias("message"))
        stands = ends.join(left, KEY)
        others = snapshot.drop("batch").join(touched.select(*KEY), KEY, "left_anti")
        others.unionByName(stands).write.mode("overwrite").parquet(f"{folder}/snapshots/batch={number}")
        restarts.write.mode("overwrite").parquet(f"{folder}/restarts/batch={number}")  # from here on the ticks count

    return started(delivered_stream(feed, subscriptions).filter(F.col("route").isin(*routes)), record, checkpoint, every)


def start_journal(feed: DataFrame, subscriptions: DataFrame, journal: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep every delivered raw message once, as JSON lines of (seq, recv_ts, message), by arrival date."""

    def record(batch: DataFrame, number: int) -> None:
        store_new(batch.select("seq", "recv_ts", "message"), journal, number, JOURNAL, kind="json")

    return started(delivered_stream(feed, subscriptions), record, checkpoint, every)


def read_journal(spark: SparkSession, journal: str) -> DataFrame:
    """Journalled messages as (seq, recv_ts, message); replayable through the feed jobs."""
    return read_stored(spark, journal, JOURNAL, "json").select("seq", "recv_ts", "message")


def start_account_recorder(events: DataFrame, table: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep each distinct subscribed-channel event once, in folders by channel and arrival date."""

    def record(batch: DataFrame, number: int) -> None:
        store_new(batch, table, number, EVENTS, ("channel",))

    return started(route_account_events(events), record, checkpoint, every)


def read_account_events(spark: SparkSession, table: str) -> DataFrame:
    return read_stored(spark, table, EVENTS).select("seq", "recv_ts", "channel", "payload", "valid")
