"""Continuous futures: each underlying's contracts chained at expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.ist import ist_date


def futures_days(ticks: DataFrame) -> DataFrame:
    """Daily bars (symbol, trade_date, open, high, low, close, n_ticks) of the last price of futures ticks, where above 0."""
    return ticks.filter("ltp > 0").groupBy("symbol", ist_date("timestamp").alias("trade_date")).agg(
        F.min_by("ltp", "seq").alias("open"), F.max("ltp").alias("high"), F.min("ltp").alias("low"),
        F.max_by("ltp", "seq").alias("close"), F.count("*").alias("n_ticks"))


def continuous_futures(days: DataFrame, listings: DataFrame) -> DataFrame:
    """One price series per underlying from daily bars of its contracts, adjusted backwards at every expiry.

    listings gives each symbol's underlying and expiry. On every date the contract that expires next is in front; of
    contracts that expire together, the smallest symbol counts. At an expiry all earlier prices are multiplied by the ratio
    of the two closes on the last date on which both contracts traded, or stay as they are if there is none.
    """
    terms = listings.filter("segment = 'FO' and underlying is not null and expiry is not null").select("symbol", "underlying", ist_date("expiry").alias("expiry"))
    traded = days.select("symbol").distinct().join(terms, "symbol").groupBy("underlying", "expiry").agg(F.min("symbol").alias("symbol"))
    chain = Window.partitionBy("underlying").orderBy("expiry")
    contracts = traded.withColumn("after", F.lag("expiry").over(chain)).withColumn("successor", F.lead("symbol").over(chain))

    closes = days.select("symbol", "trade_date", "close")
    later = closes.select(F.col("symbol").alias("successor"), "trade_date", F.col("close").alias("next_close"))
    ratios = (
        contracts.join(closes, "symbol").filter("trade_date <= expiry").join(later, ["successor", "trade_date"])
        .groupBy("symbol").agg(F.max_by(F.col("next_close") / F.col("close"), "trade_date").alias("ratio"))
    )
    backwards = Window.partitionBy("underlying").orderBy(F.desc("expiry")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factors = contracts.join(ratios, "symbol", "left").withColumn("factor", F.product(F.coalesce("ratio", F.lit(1.0))).over(backwards))
    front = days.join(factors, "symbol").filter((F.col("trade_date") <= F.col("expiry")) & (F.col("after").isNull() | (F.col("trade_date") > F.col("after"))))
    adjusted = [(F.col(c) * F.col("factor")).alias(c) for c in ("open", "high", "low", "close")]
    return front.select("underlying", "trade_date", "symbol", *adjusted, "n_ticks", "factor")
