"""Positions within a key without gathering the key into one task.

row_number() over a window partitioned by symbol sorts each symbol inside a
single task, which a symbol holding a third of all rows cannot afford. Here the
rows are range-partitioned on (key, order), so a large key spans many
partitions. Each partition numbers its own rows, a small table of per
(partition, key) counts gives every chunk its offset, and the position is the
offset plus the local number.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.workspace import checkpoint_root


def range_chunks(df: DataFrame, key: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on (key, order), tagged with partition id and a running id.

    The result is checkpointed so partition ids and running ids stay fixed for
    every later pass and survive executor loss. The input is persisted while
    the range bounds are sampled, so it is computed once, not twice.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (source.repartitionByRange(n, *key, *order)
              .sortWithinPartitions(*key, *order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    out = ranged.checkpoint(eager=True)
    source.unpersist()
    return out


def position_within(df: DataFrame, key: list[str], order: list[str], name: str = "pos",
                    partitions: int | None = None) -> DataFrame:
    """df plus a 1-based position of each row within its key, ascending by order.

    Ties in order get distinct consecutive positions.
    """
    chunks = range_chunks(df, key, order, partitions)
    counts = chunks.groupBy("_pid", *key).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = chunks.join(offsets.drop("_n"), ["_pid", *key])
    pos = F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1)
    return joined.withColumn(name, pos).drop("_pid", "_mid", "_first", "_offset")
