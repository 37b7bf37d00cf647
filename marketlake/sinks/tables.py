"""Parquet tables partitioned by India-time trade date, updated by date.

Parquet has no MERGE, so an upsert rewrites only the trade dates that received
new bars, into a new version folder, and then publishes: a small published
list names, for every date, the version folder that holds it. Readers follow
that list, so a reader never sees a half-written date and no folder is ever
overwritten while it may be read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.ist import ist_date

PUBLISHED = "_published"


def with_trade_date(candles: DataFrame) -> DataFrame:
    return candles.withColumn("trade_date", ist_date("ts"))


def _write_version(rows: DataFrame, table: str) -> str:
    """Write rows into a new version folder, partitioned by trade_date.

    Rows are dealt by ranges of (trade_date, symbol): a busy date is written by
    many tasks, and quiet dates share one without a file from every task.
    """
    version = f"{table.rstrip('/')}/v-{uuid.uuid4().hex}"
    (rows.repartitionByRange("trade_date", "symbol").sortWithinPartitions("trade_date", "symbol", "ts")
     .write.partitionBy("trade_date").parquet(version))
    return version


def _publish(spark: SparkSession, table: str, dates: DataFrame, version: str, previous: DataFrame | None) -> None:
    """Write a new published list: touched dates point at the new version, others keep theirs."""
    touched = dates.select("trade_date").distinct().withColumn("location", F.lit(version))
    if previous is not None:
        kept = previous.join(touched.select("trade_date"), "trade_date", "left_anti")
        touched = kept.unionByName(touched)
    n = (spark.read.parquet(f"{table}/{PUBLISHED}").agg(F.max("generation")).first()[0] or 0) \
        if previous is not None else 0
    touched.withColumn("generation", F.lit(n + 1)).coalesce(1).write.mode("append").parquet(
        f"{table}/{PUBLISHED}")


def published_dates(spark: SparkSession, table: str) -> DataFrame:
    """(trade_date, location) of the latest published generation."""
    pub = spark.read.parquet(f"{table}/{PUBLISHED}")
    latest = pub.agg(F.max("generation").alias("g"))
    return pub.join(latest, pub["generation"] == latest["g"]).select("trade_date", "location")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Rows of every published date, each read from the version that holds it.

    Version folders are few (one per update run); each is read with partition
    pruning down to the dates it holds in the published list.
    """
    pub = published_dates(spark, table)
    locations = [r["location"] for r in pub.select("location").distinct().collect()]
    parts = []
    for loc in locations:
        dates = pub.filter(F.col("location") == loc).select("trade_date")
        parts.append(spark.read.parquet(loc).join(dates, "trade_date", "left_semi"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def create_table(rows: DataFrame, table: str) -> None:
    """First load of a table: every date goes into one version."""
    rows = with_trade_date(rows)
    version = _write_version(rows, table)
    _publish(rows.sparkSession, table, rows, version, None)


def create_empty(spark: SparkSession, table: str) -> None:
    """A table without any date yet."""
    spark.createDataFrame([], "trade_date date, location string, generation int").write.parquet(f"{table}/{PUBLISHED}")


def read_dates(spark: SparkSession, table: str, dates: list[dt.date], schema: T.StructType) -> DataFrame:
    """The table's rows of these trade dates; no other date's files are read."""
    held: dict[str, list[dt.date]] = {}
    for row in published_dates(spark, table).filter(F.col("trade_date").isin(dates)).collect():
        held.setdefault(row["location"], []).append(row["trade_date"])
    out = spark.createDataFrame([], schema)
    for location, own in held.items():
        out = out.unionByName(spark.read.schema(schema).parquet(location).filter(F.col("trade_date").isin(own)))
    return out


def replace_dates(table: str, rows: DataFrame, touched: DataFrame) -> DataFrame:
    """Publish rows as the whole content of the touched dates; returns the rows as written."""
    spark = rows.sparkSession
    version = _write_version(rows, table)
    _publish(spark, table, touched, version, published_dates(spark, table))
    return spark.read.schema(rows.schema).parquet(version)


def upsert_dates(table: str, upserted: DataFrame, new: DataFrame) -> None:
    """Rewrite the dates touched by new bars with their upserted rows, then publish them.

    upserted holds the full upserted series (or at least every row of the
    touched dates); new holds the incoming bars that decide which dates change.
    """
    spark = upserted.sparkSession
    touched = with_trade_date(new).select("trade_date").distinct()
    rows = with_trade_date(upserted).join(touched, "trade_date", "left_semi")
    version = _write_version(rows, table)
    _publish(spark, table, touched, version, published_dates(spark, table))


def write_ledger(rows: DataFrame, folder: str) -> DataFrame:
    """Write a ledger table and return it read back."""
    rows.write.mode("errorifexists").parquet(folder)
    return rows.sparkSession.read.parquet(folder)
