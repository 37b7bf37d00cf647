"""Shards of near equal bytes by histogram sort.

Documents are ordered by the hash of their text, so equal texts lie together. For each boundary between shards,
candidate keys are probed: all partitions count the exact bytes below every probe, and the next probes lie between
the two nearest, until a boundary is within tolerance. Only then is each document sent to its shard, once.
A group of equal texts too large for the tolerance is split in the same way by the hash of its ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.stored import stored
from marketlake.workspace import new_folder

LOWEST, HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Boundary:
    """Rows from (text_key, id_key) on belong to the next shard."""

    text_key: int
    id_key: int = LOWEST


def histogram(rows: DataFrame, key: str, probes: list[int]) -> list[tuple[int, int, int, int]]:
    """(bytes below, bytes, smallest key, largest key) of the rows between neighbouring probes, where there are any."""
    edges = np.array(probes, np.int64)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, first, last = np.zeros(len(edges) + 1, np.int64), np.full(len(edges) + 1, HIGHEST), np.full(len(edges) + 1, LOWEST)
        for batch in batches:
            keys = batch.column("key").to_numpy()
            steps = np.searchsorted(edges, keys, "right")
            np.add.at(sums, steps, batch.column("size").to_numpy())
            np.minimum.at(first, steps, keys)
            np.maximum.at(last, steps, keys)
        columns = [np.arange(len(sums)), sums, first, last]
        yield pa.RecordBatch.from_arrays([pa.array(x[sums > 0]) for x in columns], ["step", "size", "first", "last"])

    counted = rows.select(F.col(key).alias("key"), "size").mapInArrow(count, "step long, size long, first long, last long")
    out, below = [], 0
    for _, size, first, last in counted.groupBy("step").agg(F.sum("size"), F.min("first"), F.max("last")).orderBy("step").collect():
        out.append((below, size, first, last))
        below += size
    return out


def split_keys(rows: DataFrame, key: str, targets: list[float], tolerance: float, probes: int = 32) -> list[tuple[int, int, int]]:
    """For each target sum the key where to split, the bytes below it, and 0.

    If the rows of one key reach from below to above the target by more than the tolerance, their bytes are given
    instead of 0: a split has to fall among them.
    """
    found: dict[int, tuple[int, int, int]] = {}
    between = dict.fromkeys(range(len(targets)), (LOWEST, HIGHEST))
    while between:
        # the ends are probed too, so that each step lies within one range
        tried = {low + (high - low) * k // (probes + 1) for low, high in between.values() for k in range(probes + 2)}
        counted = histogram(rows, key, sorted(tried | {min(high + 1, HIGHEST) for _, high in between.values()}))
        for i in list(between):
            below, size, first, last = next(x for x in counted if targets[i] <= x[0] + x[1])
            edge = min((first, below, 0), (min(last + 1, HIGHEST), below + size, 0), key=lambda x: abs(x[1] - targets[i]))
            if abs(edge[1] - targets[i]) <= tolerance:
                found[i] = edge
            elif first == last:
                found[i] = (first, below, size)
            else:
                between[i] = (first, last)
                continue
            del between[i]
    return [found[i] for i in range(len(targets))]


def boundaries(rows: DataFrame, shards: int, tolerance: float = 0.005) -> list[Boundary]:
    """Boundaries between shards for rows (text_key, id_key, size); tolerance is a share of a shard's bytes."""
    total = rows.agg(F.sum("size")).first()[0]
    if not total:
        return []
    allowed = tolerance * total / shards
    targets = [total * k / shards for k in range(1, shards)]
    out = []
    for target, (key, below, size) in zip(targets, split_keys(rows, "text_key", targets, allowed), strict=True):
        if not size:
            out.append(Boundary(key))
            continue
        [(inner, inner_below, inner_size)] = split_keys(rows.filter(F.col("text_key") == key), "id_key", [target - below], allowed)
        # a single document can't be split: it goes to the side on which more of it would lie
        out.append(Boundary(key, inner if target - below - inner_below <= inner_size / 2 else inner + 1))
    return out


def shard_of(text_key: Column, id_key: Column, between: list[Boundary]) -> Column:
    past = [((text_key > x.text_key) | ((text_key == x.text_key) & (id_key >= x.id_key))).cast("int") for x in between]
    return sum(past, F.lit(0))


def document_keys(id_column: str, text_column: str) -> list[Column]:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return [F.xxhash64(text).alias("text_key"), F.xxhash64(id_column).alias("id_key"), (F.octet_length(text) + 1).cast("long").alias("size")]


def write_shards(
    documents: DataFrame, path: str, shards: int = 8, id_column: str = "doc_id", text_column: str = "text", tolerance: float = 0.005, file_bytes: int = 64 << 20,
) -> DataFrame:
    """Write whole documents, exchanged once, to a new folder with one subfolder per shard; returns them as read from there.

    The subfolders are named for a new column shard, or shard_ if documents have a column of that name. Files hold texts of about
    file_bytes. Their rows are in a repeatable random order. Rows with null ids or texts are placed like others.
    """
    keys = dict(zip(("text_key", "id_key", "size"), document_keys(id_column, text_column), strict=True))
    rows = stored(documents.select(*keys.values()))
    between = boundaries(rows, shards, tolerance)
    files = (rows.agg(F.sum("size")).first()[0] or 0) // (shards * file_bytes) + 1
    name = "shard"
    while name in map(str.lower, documents.columns):
        name += "_"
    order = F.xxhash64(id_column, text_column)
    placed = documents.withColumn(name, shard_of(keys["text_key"], keys["id_key"], between))
    exchanged = placed.repartitionById(shards * files, (F.col(name) * files + F.pmod(order, F.lit(files))).cast("int"))
    exchanged.sortWithinPartitions(name, order).write.partitionBy(name).parquet(path)
    return documents.sparkSession.read.schema(placed.schema).parquet(path)


def shard_documents(documents: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text", tolerance: float = 0.005) -> DataFrame:
    """Write documents to shards; one row per document written: id, size, text_crc32, shard, slot, file.

    size is the text's UTF-8 bytes and one more, slot the document's place in its shard from 0, through all its files in order
    of their names. A null text counts as empty. Rows equal in id and text go to one shard.
    """
    written = write_shards(documents, new_folder(documents.sparkSession, "shards"), shards, id_column, text_column, tolerance)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = written.select(
        F.col(id_column).cast("long").alias(id_column), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.col(written.columns[-1]).alias("shard"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
    )
    files = rows.groupBy("shard", "file").agg(F.count("*").alias("count"))
    ahead = F.sum("count").over(Window.partitionBy("shard").orderBy("file")) - F.col("count")
    return rows.join(files.select("file", ahead.alias("ahead")), "file").select(id_column, "size", "text_crc32", "shard", (F.col("ahead") + F.col("row")).alias("slot"), "file")
