"""Connected components of links, inside a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.stored import stored


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after linking left[i] with right[i]; a label is the lowest position of its component."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(labels, below := labels[labels]):
            labels = below


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b); component is the smallest id that can be reached.

    Every round hangs the larger neighbours of each id on its smallest neighbour, then the smaller ones,
    until each id hangs on the smallest of its component. Rounds grow with the logarithm of the longest
    chain, a round shuffles only ids, and sums over a much linked id are combined before the shuffle.
    Null ids and links of an id with itself are left out.
    """
    pairs = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = stored(pairs)
    state = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        hung = larger.join(lowest, "a")
        kept = hung.select("a", F.col("low").alias("b"))
        moved = hung.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(kept.unionAll(moved).distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(pairs.select("b", "b").distinct())
