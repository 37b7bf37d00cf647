"""Mixing sources to target weights over the course of a training run.

Each source has a weight schedule over training time. Its integral is the source's demand for words; documents
are queued per source in a random but repeatable order, and a document's place in the queue is turned into the
time at which the cumulative demand reaches it. Sorting by that time gives the order of training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.queues import queued
from marketlake.llm.stored import stored

#: (time, weight) knots with linear weights between them; times run from 0 to 1.
Schedule = Sequence[tuple[float, float]]
#: Areas of 1, 2 and 3: steady, rising, and falling weights.
SCHEDULES: tuple[Schedule, ...] = (((0.0, 1.0), (1.0, 1.0)), ((0.0, 1.0), (1.0, 3.0)), ((0.0, 4.0), (0.5, 3.0), (1.0, 2.0)))
WORDS = r"[^\x20\x09-\x0D]+"


def area(schedule: Schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def time_of(share: Column, schedule: Schedule) -> Column:
    """When the integral of the schedule reaches this share of its whole."""
    total, done, out = area(schedule), 0.0, F.lit(schedule[-1][0])
    steps = []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        steps.append((done, t0, w0, (w1 - w0) / (t1 - t0)))
        done += (t1 - t0) * (w0 + w1) / 2
    for before, start, weight, slope in steps:
        rest = F.greatest(share * total - before, F.lit(0.0))
        root = F.sqrt(F.greatest(weight * weight + 2 * slope * rest, F.lit(0.0)))
        reached = F.when(rest > 0, start + 2 * rest / (weight + root)).otherwise(F.lit(start))
        out = reached if before == 0 else F.when(share * total >= before, reached).otherwise(out)
    return out


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, most: float = 3.0) -> DataFrame:
    """(source, source_size, schedule, target) from rows (source, size).

    Sources in code point order, null last, take the schedules in turn; the schedule's area is the weight. Targets
    share the sum of all sizes by weight but stop at so many times the source's size. With sources ordered by the
    level at which they reach that limit, a source is limited if the level that the others would then have is
    higher, so one pass over the sums settles what resharing in rounds would. Sources are few: one row each.
    """
    weights = F.array(*(F.lit(area(x)) for x in schedules))
    turn = ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)).cast("int")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("schedule", turn).withColumn("weight", weights[F.col("schedule")])
    filling = Window.orderBy(most * F.col("source_size") / F.col("weight"), "schedule", F.col("source").asc_nulls_last())
    before, after, everything = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0))
    levels = sources.withColumn("level", left / F.sum("weight").over(after)).withColumn("full", most * F.col("source_size") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", "schedule", F.when(F.col("full"), most * F.col("source_size")).otherwise(level * F.col("weight")).alias("target"))


def mix(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", schedules: Sequence[Schedule] = SCHEDULES, most: int = 3) -> DataFrame:
    """One row per document: id, source, size, source_size, target, copies, taken and positions, ordered by first position.

    size counts words. Every document of a source is taken as often as the target holds the source whole, and those
    ahead in the queue once more, until the target is reached to within one document. positions holds a time between
    0 and 1 for each copy; documents not taken have none and come last. A null text has no words: it is taken with its
    neighbours and adds nothing. Reruns give the same rows; identical repeated rows are taken one by one.
    """
    rows = stored(documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
    ))
    targets = source_targets(rows, schedules, float(most)).withColumnRenamed("source", "_source")
    queue = queued(rows, "source", "size", "id").join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    extra = F.col("before") + F.col("size") / 2 < F.col("target") - F.col("rounds") * F.col("source_size")
    copies = F.least(F.col("rounds") + extra.cast("int"), F.lit(most)).cast("int")
    place = lambda turn: (F.col("before") + turn * F.col("source_size")) / F.greatest(F.col("target"), F.lit(1.0))
    time = lambda turn: F.coalesce(*(F.when(F.col("schedule") == k, time_of(F.least(place(turn), F.lit(1.0)), x)) for k, x in enumerate(schedules)))
    positions = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda turn: F.when(turn < F.col("copies"), time(turn))), lambda x: x.isNotNull())
    return (
        queue.withColumn("rounds", rounds).withColumn("copies", copies).withColumn("positions", positions)
        .select(F.col("id").alias(id_column), "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "positions")
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), id_column)
    )
