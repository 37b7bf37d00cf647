"""What a recorder hands from one trading day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.ist import ist_date

DAY = ["route", "symbol", "trade_date"]


def daily_handover(messages: DataFrame, ticks: DataFrame) -> DataFrame:
    """One row per route, symbol and India-time date with messages: how many there were, their ticks, and the state left.

    last_id is the number of the symbol's latest tick by then, 0 without one. open_keys counts the fields that wait for the
    next tick at the end of the day: those of the messages since the latest tick, which may lie days back. Only the fields
    after each day's last tick are gathered; days without a tick add theirs to what the days before left.
    """
    dated = messages.select("route", "symbol", "seq", ist_date("recv_ts").alias("trade_date"), "message")
    ticked = ticks.groupBy(*DAY).agg(F.count("*").alias("n_ticks"), F.max("id").alias("_id"), F.max("seq").alias("_last"))
    fields = dated.join(ticked.select(*DAY, "_last"), DAY, "left").filter(F.col("_last").isNull() | (F.col("seq") > F.col("_last")))
    fields = fields.select(*DAY, F.explode(F.json_object_keys("message")).alias("_field")).filter(~F.col("_field").isin("symbol", "type"))
    days = dated.groupBy(*DAY).agg(F.count("*").alias("n_messages")).join(ticked, DAY, "left")
    days = days.join(fields.groupBy(*DAY).agg(F.collect_set("_field").alias("_fields")), DAY, "left")

    so_far = Window.partitionBy("route", "symbol").orderBy("trade_date")
    days = days.withColumn("_since", F.count("_id").over(so_far))  # days with ticks so far: a new one begins a new state
    waiting = F.array_distinct(F.flatten(F.collect_list("_fields").over(Window.partitionBy("route", "symbol", "_since").orderBy("trade_date"))))
    return days.select(
        *DAY, "n_messages", F.coalesce("n_ticks", F.lit(0)).cast("long").alias("n_ticks"),
        F.coalesce(F.max("_id").over(so_far), F.lit(0)).cast("long").alias("last_id"), F.size(waiting).alias("open_keys"))
