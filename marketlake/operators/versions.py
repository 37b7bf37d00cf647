"""Version chains: every bar through all the runs that brought it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.schemas import CANDLE_COLUMNS

STORED_RUN = 0


def version_chains(bars: DataFrame) -> DataFrame:
    """The bars of several runs, one per (run, symbol, ts), with change and latest.

    change is what the run did to the key: kept (it was stored before any run), inserted, changed if one of the five values
    differs from the version before, nulls included, or same. latest marks the version that stays.
    """
    chain = Window.partitionBy("symbol", "ts").orderBy("run")
    values = F.struct(*CANDLE_COLUMNS)
    before = F.lag(values).over(chain)
    change = F.when(F.col("run") == STORED_RUN, "kept").when(F.lag("run").over(chain).isNull(), "inserted").when(before.eqNullSafe(values), "same").otherwise("changed")
    return bars.withColumn("change", change).withColumn("latest", F.lead("run").over(chain).isNull())


def run_report(chains: DataFrame) -> DataFrame:
    """What each run changed per trade_date, and how many rows the date has after it."""
    count = lambda kind: F.count(F.when(F.col("change") == kind, 1)).alias(f"n_{kind}")
    days = chains.groupBy("run", "trade_date").agg(*map(count, ("kept", "inserted", "changed", "same")))
    rows = F.sum(F.col("n_kept") + F.col("n_inserted")).over(Window.partitionBy("trade_date").orderBy("run"))
    return days.withColumn("n_rows", rows).filter(F.col("run") > STORED_RUN).drop("n_kept")
