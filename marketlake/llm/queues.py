"""Running sums within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def queued(rows: DataFrame, group: str, size: str, id_column: str, per_block: int = 5_000) -> DataFrame:
    """The rows with before: the sum of sizes ahead of the row in its group, in a repeatable random order.

    A group is cut into blocks by the hash of the id, so that a large one is summed in many tasks; the sums of whole
    blocks are then added up. rows should be stored: it is read three times.
    """
    blocks = max(64, rows.count() // per_block)
    placed = rows.withColumn("_order", F.xxhash64(id_column)).withColumn("_block", F.pmod("_order", F.lit(blocks)))
    total = placed.groupBy(group, "_block").agg(F.sum(size).alias("_total"))
    ahead = F.sum("_total").over(Window.partitionBy(group).orderBy("_block")) - F.col("_total")
    total = total.select(F.col(group).alias("_group"), F.col("_block").alias("_number"), ahead.alias("_ahead"))
    inside = F.sum(size).over(Window.partitionBy(group, "_block").orderBy("_order", id_column, size).rowsBetween(Window.unboundedPreceding, 0)) - F.col(size)
    summed = placed.withColumn("_inside", inside)
    joined = summed.join(total, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_number")))
    return joined.withColumn("before", F.col("_ahead") + F.col("_inside")).drop("_order", "_block", "_total", "_group", "_number", "_ahead", "_inside")
