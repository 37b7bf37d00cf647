"""Threshold unsubscription on a stream.

Per symbol the state is the seq of its first crossing so far. Messages up to it are delivered, whenever they land; later
ones are not. A message that lands late may cross earlier than the one known until then. It is delivered as a crossing
too, and corrects what went out before: read_delivered leaves out what lies beyond a symbol's first crossing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlake.operators.ticks import key_struct, variant_typed

STATE = T.StructType([T.StructField("crossing", T.LongType())])
OUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("route", T.StringType()), T.StructField("ltp", T.DoubleType()),
    T.StructField("crossed", T.BooleanType()),
])


def _deliver(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    batch = pd.concat(list(pdfs), ignore_index=True).drop_duplicates("seq")
    crossings = batch.loc[batch["_x"], "seq"].tolist() + ([state.get[0]] if state.exists else [])
    if crossings:
        state.update((int(min(crossings)),))
        batch = batch[batch["seq"] <= min(crossings)]
    yield batch.assign(symbol=key[0]).rename(columns={"_x": "crossed"})[[f.name for f in OUT.fields]]


def read_delivered(delivered: DataFrame) -> DataFrame:
    """What the stream has delivered so far, replays counted once, up to and including each symbol's first crossing."""
    first = delivered.filter("crossed").groupBy("symbol").agg(F.min("seq").alias("_first"))
    return delivered.distinct().join(first, "symbol", "left").filter(F.col("_first").isNull() | (F.col("seq") <= F.col("_first"))).select(*(f.name for f in OUT.fields))


def threshold_unsubscribe_stream(delivered: DataFrame, pct: float = 1.0) -> DataFrame:
    """Messages of a delivered stream up to each symbol's first crossing; read_delivered applies later corrections."""
    keyed = delivered.select("seq", "symbol", "route",
                             key_struct(F.col("message"), ["ltp", "prev_close_price"]).alias("_k"))
    ltp = variant_typed(F.col("_k.ltp"), "double")
    prev = variant_typed(F.col("_k.prev_close_price"), "double")
    msgs = keyed.select("seq", "symbol", "route", ltp.alias("ltp"),
                        F.coalesce(ltp > prev * F.lit(1.0 + pct / 100.0), F.lit(False)).alias("_x"))
    return msgs.groupBy("symbol").applyInPandasWithState(
        _deliver, OUT, STATE, "append", GroupStateTimeout.NoTimeout)
