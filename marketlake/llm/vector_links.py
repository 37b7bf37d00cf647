"""Near-duplicate embeddings by tiled products of 8-bit vectors with exact error bounds.

Unit vectors are rounded to 8-bit steps, and the length of each rounding error is kept. The product of two rounded
vectors then bounds their cosine from above, and only pairs whose bound reaches the threshold are computed again in
double precision. Vectors of one label are dealt to tiles; each pair of tiles is one bounded piece of work that
returns sums and the links of a spanning forest, never pairs one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.graph import connected_components, merge_labels
from marketlake.llm.groups import blobs, group_bounds, whole_groups
from marketlake.llm.stored import stored

EXACT_COLUMNS = 1024  # sums of so many products of 8-bit numbers are exact in single precision


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit steps, the size of a step, and the length of the rounding error, for the unit vectors of the rows."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(1) / 127
    steps = np.rint(unit / scale[:, None])
    return steps.astype(np.int8), scale, np.linalg.norm(unit - steps * scale[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float, block: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of left and of right with a cosine of the threshold or more, block by block."""
    a, b = rounded(left), rounded(right)
    norms = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    for i in range(0, len(left), block):
        for j in range(0, len(right), block):
            x, y = a[0][i : i + block], b[0][j : j + block]
            product = sum(x[:, k : k + EXACT_COLUMNS].astype(np.float32) @ y[:, k : k + EXACT_COLUMNS].astype(np.float32).T.astype(np.float32) for k in range(0, x.shape[1], EXACT_COLUMNS))
            error, other = a[2][i : i + block, None], b[2][None, j : j + block]
            # a rounded vector is at most as long as the unit vector and its error together
            most = product * (a[1][i : i + block, None] * b[1][None, j : j + block]) + error * (1 + other) + (1 + error) * other + error * other
            rows, columns = np.nonzero(most >= threshold - 1e-9)
            for k in range(0, len(rows), 1 << 14):
                r, c = rows[k : k + (1 << 14)] + i, columns[k : k + (1 << 14)] + j
                near = np.einsum("ij,ij->i", left[r], right[c]) / (norms[0][r] * norms[1][c]) >= threshold
                yield r[near], c[near]


def _usable(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [None if x is None or None in x else np.array(x, np.float64) for x in batch.column("vector").to_pylist()]
        good = [i for i, x in enumerate(vectors) if x is not None and np.isfinite(x).all() and 0 < np.linalg.norm(x) < np.inf]
        rows = batch.take(pa.array(good, pa.int64()))
        values = pa.array([(vectors[i] + 0.0).tobytes() for i in good], pa.binary())  # adding 0 makes -0 equal to 0
        yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("label"), values], ["id", "label", "vector"])


def _tile_links(threshold: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            parts, ids, copies, tiles = (table.column(c).to_numpy() for c in ("part", "id", "copies", "tile"))
            values, starts = blobs(table.column("vector"), np.float64)
            for a, b in zip((bounds := group_bounds(parts))[:-1], bounds[1:], strict=True):
                vectors = values[starts[a] : starts[b]].reshape(b - a, -1)
                second = int(np.searchsorted(tiles[a:b], tiles[a], "right"))
                alone = second == b - a
                begin = 0 if alone else second
                labels, links = np.arange(b - a), np.zeros(b - a, np.int64)
                for left, right in linked_pairs(vectors[:second], vectors[begin:], threshold):
                    left, right = (x[left != right + begin] for x in (left, right + begin))
                    np.add.at(links, left, copies[a:b][right])
                    if not alone:
                        np.add.at(links, right, copies[a:b][left])
                    labels = merge_labels(labels, left, right)
                found = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][found]), pa.array(links[found]), pa.array(ids[a:b][labels[found]])], ["id", "links", "low"])

    return run


def vector_links(vectors: DataFrame, threshold: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", tile: int = 2048) -> DataFrame:
    """One row per vector: id, n_links (others linked directly), component_id (smallest id reachable), kept.

    Vectors are linked if their labels are equal and not null and their cosine reaches the threshold. Vectors that are
    null, zero, or hold null or infinite values link with nothing, nor do those of different lengths or without an id.
    Equal vectors are compared once and counted as many times as there are. Ids are expected to be unique.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    usable = rows.filter("id is not null and label is not null").mapInArrow(_usable, f"id long, label {rows.schema['label'].dataType.simpleString()}, vector binary")
    usable = stored(usable.withColumn("key", F.xxhash64("label", F.octet_length("vector"))).withColumn("same", F.sha2("vector", 256)))
    copies = stored(usable.groupBy("key", "same").agg(F.min("id").alias("first"), F.count_distinct("id").alias("copies")))
    tiles = copies.groupBy("key").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    firsts = (
        usable.join(copies.select(F.col("first").alias("id"), "copies", "same", "key"), ["id", "same", "key"]).dropDuplicates(["id", "same", "key"])
        .join(tiles, "key").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    )
    pairs = F.expr("transform(sequence(0, tiles - 1), t -> least(t, tile) * cast(tiles as long) + greatest(t, tile))")
    counted = stored(
        firsts.withColumn("pair", F.explode(pairs)).select("id", "copies", "tile", "vector", F.xxhash64("key", "pair").alias("part"))
        .repartition("part").sortWithinPartitions("part", "tile", "id")
        .mapInArrow(_tile_links(threshold), "id long, links long, low long")
    )
    sums = counted.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(counted.selectExpr("id a", "low b"))
    classes = (
        copies.join(sums.withColumnRenamed("id", "first"), "first", "left").join(components.withColumnRenamed("id", "first"), "first", "left")
        .select("key", "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("component"))
    )
    found = usable.join(classes, ["key", "same"]).select("id", "links", "component").dropDuplicates(["id"])
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )
