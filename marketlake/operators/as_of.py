"""The latest known value at a requested time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.positions import range_chunks


def as_of(requests: DataFrame, quotes: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """The requests (symbol, at, ...) with value and value_at: the symbol's latest quote at or before the time asked for.

    quotes has symbol, timestamp, seq and value, which is never null; of equal times the largest seq counts. Without an
    earlier quote both columns are null, and rows without a symbol or a time find none. Quotes and requests are dealt by
    ranges of (symbol, time), so a busy symbol spans many partitions. Each looks within its own range; the last quote of
    the ranges before is carried over from one row per symbol and range.
    """
    known = F.struct(F.col(value).alias("value"), F.col("timestamp").alias("at"))
    rows = quotes.select("symbol", F.col("timestamp").alias("_at"), F.lit(0).alias("_asks"), "seq", known.alias("_quote"), F.lit(None).cast(requests.schema).alias("_request"))
    asked = requests.select("symbol", F.col("at").alias("_at"), F.lit(1).alias("_asks"), F.lit(0).cast("long").alias("seq"), F.lit(None).cast(rows.schema["_quote"].dataType).alias("_quote"), F.struct("*").alias("_request"))
    chunks = range_chunks(rows.unionByName(asked), ["symbol"], ["_at", "_asks", "seq"], partitions)

    ends = chunks.groupBy("symbol", "_pid").agg(F.max_by("_quote", F.when(F.col("_quote").isNotNull(), F.col("_mid"))).alias("_end"))
    before = Window.partitionBy("symbol").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.last("_end", ignorenulls=True).over(before)).drop("_end")
    inside = Window.partitionBy("symbol", "_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    looked = chunks.withColumn("_found", F.last("_quote", ignorenulls=True).over(inside)).filter("_asks = 1")
    same = looked["symbol"].eqNullSafe(carried["symbol"]) & (looked["_pid"] == carried["_pid"])
    found = looked.join(carried, same).withColumn("_last", F.when(looked["symbol"].isNotNull() & F.col("_at").isNotNull(), F.coalesce("_found", "_carried")))
    return found.select("_request.*", F.col("_last.value").alias(value), F.col("_last.at").alias(f"{value}_at"))
