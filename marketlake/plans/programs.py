"""Whole programs: the archive, database and option backfills and the dated downloader.

Each program runs every step of its flow as Spark jobs over the landed inputs
(the triaged responses are persisted for the run, since several steps read them):
read and repair the masters, plan from stored coverage, triage the landed
responses, keep a failure ledger and a bounded retry plan, decode, merge or
upsert, and write its storage into a new folder. Reports (audit, plan, ledger,
retries) are written as tables next to the storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.ist import ist_date, minute_floor
from marketlake.functions.names import dated_file_prefix
from marketlake.functions.options import pattern_parts
from marketlake.operators import backfill as B
from marketlake.operators import candles as C
from marketlake.operators import ledger as L
from marketlake.operators import versions as V
from marketlake.plans.backfill import LANDED_RUN_AS_OF, window_frame
from marketlake.plans import history
from marketlake.plans.history import dated_triaged_responses, triaged_responses
from marketlake.plans.universe import current_equities, current_options
from marketlake.sinks import tables as TB
from marketlake.sinks.files import write_response_files, write_series_files
from marketlake.sources.archives import archive_audit, archive_ends, archive_scan
from marketlake.sources.responses import candle_decode, parse_responses, response_triage
from marketlake.sources.tables import read_table
from marketlake.workspace import is_there, new_folder, written

VALUE_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume"]


def _reports(out: str, **tables: DataFrame) -> None:
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out}/reports/{name}")


def _archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files written by a run, as (path, content) rows like the landed archive table."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.tar.gz").load(folder)
            .select("path", "content"))


def equity_archive_backfill_job(spark: SparkSession, folder: str,
                                as_of: dt.datetime = LANDED_RUN_AS_OF) -> DataFrame:
    """Archive backfill of the current equity universe; returns the archive contents after the run."""
    out = new_folder(spark, "archive-backfill")
    universe = current_equities(spark, folder)
    files = read_table(spark, folder, "archive_files")
    audit = archive_audit(files)
    archived = archive_scan(files)
    coverage = written(B.archive_coverage(archive_ends(files)))
    candle_cov = B.candle_coverage(read_table(spark, folder, "candle_store"))
    priority = B.backfill_priority(universe, coverage, candle_cov).filter(F.col("program") == "archive")
    windows = B.backfill_window(priority, spark.createDataFrame([], "symbol string"), coverage,
                                candle_cov, as_of).filter(F.col("program") == "archive")
    triaged = triaged_responses(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    _reports(out, audit=audit, priority=priority, plan=B.chunk_plan(windows),
             ledger=L.failed_chunks(triaged), retries=L.retry_plan(triaged))
    merged = C.candle_merge(archived, candle_decode(triaged))
    kept = merged.join(universe.select("symbol"), "symbol", "left_semi")
    write_series_files(kept, f"{out}/history", archive=True)
    triaged.unpersist()
    after = archive_scan(_archive_files(spark, f"{out}/history"))
    return after.select(*VALUE_COLUMNS)


def upsert_runs(spark: SparkSession, table: str, bars: DataFrame, reports: str) -> DataFrame:
    """Bring the bars of one or more runs, one per (run, symbol, ts), into the dated table of earlier runs.

    Runs are numbered from 1 and count in this order; a bar replaces all five values of the one before. The dates that they
    touch are read and rewritten once for all of them, so the cost follows the new bars and not the table or the number of
    runs. What each run changed per trade_date is added to the folder reports and returned. Repeating a run changes nothing.
    """
    new = TB.with_trade_date(bars).persist(StorageLevel.MEMORY_AND_DISK)
    dates = [r["trade_date"] for r in new.select("trade_date").distinct().collect()]
    old = TB.read_dates(spark, table, dates, new.drop("run").schema).withColumn("run", F.lit(V.STORED_RUN))
    chains = V.version_chains(old.unionByName(new)).persist(StorageLevel.MEMORY_AND_DISK)
    if dates:
        TB.replace_dates(table, chains.filter("latest").drop("run", "change", "latest"), new)
    V.run_report(chains).write.mode("append").parquet(reports)
    chains.unpersist()
    new.unpersist()
    return spark.read.parquet(reports)


def upsert_run(spark: SparkSession, table: str, incoming: DataFrame) -> DataFrame:
    """Bring one run's bars, one per (symbol, ts), into the dated table; says per trade_date what changed."""
    return upsert_runs(spark, table, incoming.withColumn("run", F.lit(1)), new_folder(spark, "candle-changes")).drop("run")


def equity_db_backfill_job(spark: SparkSession, folder: str, as_of: dt.datetime = LANDED_RUN_AS_OF, out: str | None = None) -> DataFrame:
    """Database backfill of the current equity universe; returns the candle table after the run.

    With the folder of an earlier run as out, it goes on from the table there: it plans from the last bars noted by that run,
    decodes only responses landed since, and reads and rewrites only the dates that these touch.
    """
    out = out or new_folder(spark, "db-backfill")
    run = new_folder(spark, "db-backfill-run")
    table, notes = f"{out}/candles", f"{out}/notes"
    first = not is_there(spark, notes)
    universe = current_equities(spark, folder)
    triaged = triaged_responses(spark, folder)
    if first:
        stored = C.stored_candles(read_table(spark, folder, "candle_store"))
        TB.create_table(stored, table)
        noted = stored.groupBy("symbol").agg(F.max("ts").alias("last_ts")).withColumn("response_id", F.lit(-1).cast("long"))
    else:
        noted = spark.read.parquet(notes).groupBy("symbol").agg(F.max("last_ts").alias("last_ts"), F.max("response_id").alias("response_id"))
        triaged = triaged.filter(F.col("response_id") > noted.agg(F.max("response_id")).first()[0])
    triaged = triaged.persist(StorageLevel.MEMORY_AND_DISK)
    candle_cov = noted.filter("symbol is not null").select("symbol", F.lit(0).cast("long").alias("n_rows"), "last_ts", ist_date("last_ts").alias("last_date"))
    no_archives = spark.createDataFrame([], "path string, symbol string, status string, last_ts timestamp")
    priority = B.backfill_priority(universe, no_archives, candle_cov).filter(F.col("program") == "database")
    windows = B.backfill_window(priority, spark.createDataFrame([], "symbol string"), no_archives, candle_cov, as_of).filter(F.col("program") == "database")
    _reports(run, priority=priority, plan=B.chunk_plan(windows), ledger=L.failed_chunks(triaged), retries=L.retry_plan(triaged))
    new = C.new_equity_candles(candle_decode(triaged))
    upsert_run(spark, table, new)
    if first:
        noted.write.parquet(notes)
    newest = triaged.agg(F.max("response_id").alias("response_id")).select(F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("timestamp").alias("last_ts"), "response_id")
    bars = new.groupBy("symbol").agg(F.max("ts").alias("last_ts")).withColumn("response_id", F.lit(-1).cast("long"))
    bars.unionByName(newest).write.mode("append").parquet(notes)
    triaged.unpersist()
    return TB.read_table(spark, table).join(universe.select("symbol"), "symbol", "left_semi").select(*VALUE_COLUMNS)


def nightly_backfill_runs_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every night's load into the candle table, and what it changed per trade_date.

    A run is the rows that the candle store received on one India-time date, in order; the last run of a call, without a
    date, is what new history responses bring. Within a run the largest ingest_seq counts. All runs that are due are brought
    in together. With the folder of an earlier call as out, only what has landed since makes new runs.
    """
    store = read_table(spark, folder, "candle_store")
    triaged = triaged_responses(spark, folder)
    out = out or new_folder(spark, "nightly-backfill")
    done = 0
    if is_there(spark, f"{out}/progress"):
        reached = [F.coalesce(F.max(x), F.lit(least)) for x, least in (("run", 0), ("ingest_seq", -1), ("response_id", -1))]
        done, seq, response = spark.read.parquet(f"{out}/progress").agg(*reached).first()
        store, triaged = store.filter(F.col("ingest_seq") > seq), triaged.filter(F.col("response_id") > response)
    else:
        TB.create_empty(spark, f"{out}/candles")
    loads = store.withColumn("run_date", ist_date("loaded_at"))
    numbers = loads.select("run_date").distinct().withColumn("run", F.row_number().over(Window.orderBy("run_date"))).checkpoint()
    last = numbers.count() + 1
    nightly = loads.groupBy("run_date", "symbol", "ts").agg(*(F.max_by(c, "ingest_seq").alias(c) for c in C.CANDLE_COLUMNS)).join(numbers, "run_date")
    download = C.new_equity_candles(candle_decode(triaged)).withColumn("run", F.lit(last))
    bars = nightly.select(*VALUE_COLUMNS, "run").unionByName(download.select(*VALUE_COLUMNS, "run"))
    part = new_folder(spark, "nightly-changes")
    changes = upsert_runs(spark, f"{out}/candles", bars, part).join(numbers, "run", "left").withColumn("run", F.col("run") + done)
    changes.select("run", "run_date", "trade_date", "n_inserted", "n_changed", "n_same", "n_rows").write.mode("append").parquet(f"{out}/runs")
    progress = store.agg(F.max("ingest_seq").alias("ingest_seq")).crossJoin(triaged.agg(F.max("response_id").alias("response_id")))
    runs = spark.read.parquet(f"{out}/runs")
    progress.withColumn("run", F.lit(runs.agg(F.max("run")).first()[0] or 0)).write.mode("append").parquet(f"{out}/progress")
    return runs


def option_candles(decoded: DataFrame, contracts: DataFrame) -> DataFrame:
    """Option bars cut to the minute; per (symbol, minute) the largest response_id, then pos."""
    bars = (decoded.filter(F.col("ts").isNotNull())
            .join(contracts.select("symbol"), "symbol", "left_semi")
            .withColumn("ts", minute_floor("ts")))
    win = bars.groupBy("symbol", "ts").agg(F.max_by(
        F.struct("open", "high", "low", "close", "volume"), F.struct("response_id", "pos")).alias("_v"))
    return win.select("symbol", "ts", "_v.open", "_v.high", "_v.low", "_v.close", "_v.volume")


def option_backfill_job(spark: SparkSession, folder: str, as_of: dt.datetime = LANDED_RUN_AS_OF) -> DataFrame:
    """Reload one year of bars for every current option contract and rewrite each series in full."""
    out = new_folder(spark, "option-backfill")
    contracts = current_options(spark, folder)
    empty_cov = spark.createDataFrame([], "path string, symbol string, status string, last_ts timestamp")
    empty_candles = spark.createDataFrame([], "symbol string, n_rows bigint, last_ts timestamp, last_date date")
    empty_priority = spark.createDataFrame([], "program string, symbol string, ord int, has_data boolean, rank int")
    windows = B.backfill_window(empty_priority, contracts, empty_cov, empty_candles, as_of)
    triaged = triaged_responses(spark, folder)
    opt_triaged = triaged.join(contracts, "symbol", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    _reports(out, plan=B.chunk_plan(windows), ledger=L.failed_chunks(opt_triaged),
             retries=L.retry_plan(opt_triaged))
    series = option_candles(candle_decode(opt_triaged), contracts)
    write_series_files(series, f"{out}/history", archive=True)
    opt_triaged.unpersist()
    return series


def raw_response_files(triaged: DataFrame, folder: str) -> DataFrame:
    """Save each successful response as <name>_1min_<from>_to_<to>.json; the largest response_id wins a name."""
    ok = triaged.filter(F.col("status") == "ok")
    named = ok.withColumn("file_name", F.concat(
        dated_file_prefix("symbol"), F.lit("_1min_"),
        F.date_format(ist_date(F.timestamp_seconds("range_from")), "yyyyMMdd"), F.lit("_to_"),
        F.date_format(ist_date(F.timestamp_seconds("range_to")), "yyyyMMdd"), F.lit(".json")))
    chosen = named.groupBy("file_name").agg(F.max_by(
        F.struct("response_id", "symbol", "range_from", "range_to", "n_candles", "body"), "response_id").alias("_r"))
    return write_response_files(chosen.select("file_name", "_r.*"), folder, F.concat(F.lit("range_from="), F.col("range_from")))


def raw_response_write_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every successful landed response as its own dated JSON file; returns the manifest."""
    return raw_response_files(triaged_responses(spark, folder), new_folder(spark, "raw-responses"))


def answered_ranges(plan: DataFrame, triaged: DataFrame) -> DataFrame:
    """The plan with outcome and, where an answer is good, the newest good one (response_id, n_candles, body).

    A response answers a planned range if its symbol and both dates are the same.
    """
    good = F.when(F.col("status") == "ok", F.col("response_id"))
    answers = triaged.groupBy("symbol", "range_from", "range_to").agg(
        F.max_by(F.struct("response_id", "n_candles", "body"), good).alias("answer"), F.count("*").alias("answers"))
    dates = [F.date_format(c, "yyyy-MM-dd").alias(t) for c, t in (("from_date", "range_from"), ("to_date", "range_to"))]
    outcome = F.when(F.col("answer").isNotNull(), "saved").when(F.col("answers") > 0, "failed").otherwise("unanswered")
    return plan.select("*", *dates).join(answers, ["symbol", "range_from", "range_to"], "left").select(
        *plan.columns, outcome.alias("outcome"), "answer.*")


def raw_chunk_download_job(spark: SparkSession, folder: str, as_of: dt.datetime = LANDED_RUN_AS_OF) -> DataFrame:
    """Dated downloader: plan ten years of 100-day date ranges per current equity and save every good answer.

    Each saved range has a JSON file in its symbol's folder; failed ranges are listed in a report and stop nothing.
    """
    out = new_folder(spark, "dated-download")
    plan = B.chunk_plan_dates(current_equities(spark, folder), as_of)
    ranges = answered_ranges(plan, dated_triaged_responses(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    _reports(out, failed=ranges.filter("outcome = 'failed'").drop("response_id", "n_candles", "body"))
    day = lambda c: F.date_format(c, "yyyyMMdd")
    name = F.concat(dated_file_prefix("symbol"), F.lit("_1min_"), day("from_date"), F.lit("_to_"), day("to_date"), F.lit(".json"))
    chosen = ranges.filter("outcome = 'saved'").select("symbol", "chunk", name.alias("file_name"), "body")
    files = write_response_files(chosen, f"{out}/responses", F.concat(F.lit("symbol="), F.url_encode("symbol")))
    result = TB.write_ledger(ranges.drop("body").join(files, ["symbol", "chunk"], "left"), f"{out}/ranges")
    ranges.unpersist()
    return result.select("symbol", "chunk", "from_date", "to_date", "outcome", "response_id", "n_candles", "file_name")


def backfill_fetch_round_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every planned backfill request with how it ended after bounded retries of authentication failures.

    The landed responses are the broker's answers. They are stored before use, and requests that did not end well
    are listed in a report.
    """
    out = new_folder(spark, "fetch-round")
    answers = TB.write_ledger(read_table(spark, folder, "history_responses").distinct(), f"{out}/answers")
    ended = L.fetch_round(B.chunk_plan(window_frame(spark, folder)), response_triage(parse_responses(answers)))
    result = TB.write_ledger(ended, f"{out}/requests")
    _reports(out, failed=result.filter("status <> 'ok'"))
    return result


def failed_chunks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger of every failed response, written as a table and read back."""
    ledger = L.failed_chunks(triaged_responses(spark, folder))
    return TB.write_ledger(ledger, new_folder(spark, "failed-chunks"))


def option_chain(bars: DataFrame) -> DataFrame:
    """Daily close and volume of call and put side by side, per contract terms and India-time date.

    Strikes are compared as numbers. If two spellings of a contract have a bar at the same time, the symbol greater
    by code point gives the close. Symbols that don't decode are left out.
    """
    parts = pattern_parts(F.col("symbol"))
    terms = ["exchange", "underlying", "year", "expiry_code", "strike"]
    rows = bars.select("symbol", "ts", "close", "volume", ist_date("ts").alias("trade_date"), *(parts[c].alias(c) for c in [*terms, "option_type"])).dropna(subset=terms)

    def side(kind: str, name: str) -> list[F.Column]:
        own = F.col("option_type") == kind
        priced = F.when(own & F.col("close").isNotNull(), F.struct("ts", "symbol"))
        return [F.max_by("close", priced).alias(f"{name}_close"), F.sum(F.when(own, F.col("volume"))).alias(f"{name}_volume")]

    return rows.groupBy(*terms, "trade_date").agg(*side("CE", "call"), *side("PE", "put"))


def option_chain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily option chain of every current contract from the landed option bars."""
    return option_chain(option_candles(candle_decode(triaged_responses(spark, folder)), current_options(spark, folder)))


def candle_table_write_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the upserted candles partitioned by trade date, rewriting only the touched dates."""
    table = new_folder(spark, "candle-table")
    store = read_table(spark, folder, "candle_store")
    decoded = candle_decode(triaged_responses(spark, folder))
    TB.create_table(C.stored_candles(store), table)
    upsert_run(spark, table, C.new_equity_candles(decoded))
    return TB.read_table(spark, table).select(
        "symbol", "ts", "trade_date", "open", "high", "low", "close", "volume")



# Reference SQL (DuckDB, tables registered as views under their names).

FAILED_CHUNKS_SQL = history.FAILED_CHUNKS_SQL
