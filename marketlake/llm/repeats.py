"""Passages that occur more than once, found as maximal repeats and removed from every place.

A string of the given width always contains an anchor: the half-width string with the lowest hash around it, chosen by
content alone, so that equal strings have the same anchor. Suffixes that start at equal anchors are sorted into a small
suffix array with the lengths of their common prefixes. A scan with a stack yields the tree of common-prefix intervals;
inside each interval the text before the anchors is treated the same way, and where the members go on differently on
both sides the repeat is maximal. Every repeat comes with all its occurrences.

Equal surroundings are compared once, whatever their number. The many surroundings of a very common anchor are counted by
the bytes next to it, in ever narrower ranges, so that no task holds all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import hash_sums, mix, text_slices
from marketlake.llm.groups import blobs, whole_groups
from marketlake.llm.stored import bounded_batches, stored

_FACTORS = np.random.default_rng(17).integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """np.minimum or np.maximum over every window of so many values."""
    fill = np.full(-len(values) % width, np.iinfo(np.uint64).max if pick is np.minimum else 0, np.uint64)
    blocks = np.concatenate([values, fill]).reshape(-1, width)
    ahead = pick.accumulate(blocks, 1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return pick(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchor_places(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places whose hash is the lowest of some window of places that holds them."""
    lowest = sliding(hashes, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    return np.flatnonzero(sliding(np.concatenate([edge, lowest, edge]), window, np.maximum) == hashes)


def _anchors(width: int):
    half = width // 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, data, offsets in text_slices(batch.column("text")):
                sums, inverses = hash_sums(data)
                hashes = mix((sums[half:] - sums[:-half]) * inverses[: max(len(data) - half + 1, 0)]) if len(data) >= half else np.zeros(0, np.uint64)
                for row in np.flatnonzero(np.diff(offsets) >= width):
                    a, b = offsets[row], offsets[row + 1]
                    at = anchor_places(hashes[a : b - half + 1], width - half + 1) + a
                    low, high = np.maximum(at - half, a), np.minimum(at + width, b)
                    around = mix((sums[high] - sums[low]) * inverses[low] + (at - low).astype(np.uint64))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), keys[first + row])), pa.array((at - a).astype(np.int32)), pa.array(hashes[at].view(np.int64)), pa.array(around.view(np.int64))], ["key", "place", "anchor", "around"])

    return run


def _surroundings(width: int):
    """The bytes before an anchor, backwards, and those after it."""
    half = width // 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            bounds, wanted = wanted.offsets.to_numpy(), wanted.values
            for first, data, offsets in text_slices(batch.column("text")):
                rows = np.arange(first, first + len(offsets) - 1)
                chosen = wanted.slice(bounds[first], bounds[first + len(rows)] - bounds[first])
                counts = np.diff(bounds[first : first + len(rows) + 1])
                begin, end = np.repeat(offsets[:-1], counts), np.repeat(offsets[1:], counts)
                at = begin + chosen.field("place").to_numpy()
                raw = data.tobytes()
                before = [raw[max(p - half, a) : p][::-1] for p, a in zip(at.tolist(), begin.tolist(), strict=True)]
                after = [raw[p + half : min(p + width, b)] for p, b in zip(at.tolist(), end.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([chosen.field("anchor"), chosen.field("around"), chosen.field("crowded"), pa.array(before, pa.binary()), pa.array(after, pa.binary())], ["anchor", "around", "crowded", "before", "after"])

    return run


def padded(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The values as rows of so many bytes, each one higher, and 0 after the end; UTF-8 has no byte 255."""
    data, starts = blobs(column, np.uint8)
    out = np.zeros((len(starts) - 1, width), np.uint8)
    out[np.arange(width) < np.diff(starts)[:, None]] = data + 1
    return out


def common(rows: np.ndarray) -> np.ndarray:
    """How many bytes each row has in common with the next one."""
    same = (rows[1:] == rows[:-1]) & (rows[1:] > 0)
    return np.where(same.all(1), rows.shape[1], (~same).argmax(1))


def sorted_order(rows: np.ndarray) -> np.ndarray:
    return np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")


def intervals(lengths: np.ndarray, least: int = 0) -> Iterator[tuple[int, int, int]]:
    """(depth, first, end) of the members with common prefixes of at least this length, for each node of their tree."""
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*lengths.tolist(), -1]):
        first = i
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            yield depth, first, i + 1
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def maximal_repeats(before: np.ndarray, after: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(bytes before, bytes after, members) of each repeat around one anchor that can't be extended to either side.

    Only repeats with as many bytes around the anchor as a row is wide, or more, are given.
    """
    width = after.shape[1]
    order = sorted_order(after)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    ahead = common(after[order])
    for right, a, b in intervals(ahead):
        members = order[a:b]
        members = members[sorted_order(before[members])] if b - a > 2 else members
        behind = common(before[members])
        for left, c, d in intervals(behind, width - right):
            found = members[c:d]
            places = rank[found]
            if d - c == b - a or ahead[places.min() : places.max()].min() == right:  # they differ after the repeat
                yield left, right, found


def common_of_pairs(numbers: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the rows a have in common with the rows b; numbers holds eight bytes of a row in each."""
    differ = numbers[a] ^ numbers[b]
    place = (differ != 0).argmax(1)
    value = differ[np.arange(len(a)), place]
    same = np.where(value == 0, numbers.shape[1] * 8, place * 8 + (np.bitwise_count(~value & (value - np.uint64(1))) >> 3))
    return np.minimum(same, np.minimum(sizes[a], sizes[b]))


def widest_repeats(parts: np.ndarray, before: np.ndarray, after: np.ndarray, most: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """How far the maximal repeats of each row's part reach before and after its anchor; -1 without any.

    A repeat has half of its surroundings or more on one side, so only rows that agree there are compared. The longest
    common extension of two such rows is a maximal repeat; beyond so many rows the tree of common prefixes finds them.
    """
    width = after.shape[1]
    left, right = np.full(len(before), -1, np.int64), np.full(len(before), -1, np.int64)

    def reached(rows: np.ndarray, x: np.ndarray | int, y: np.ndarray | int) -> None:
        left[rows], right[rows] = np.maximum(left[rows], x), np.maximum(right[rows], y)

    sides = [np.ascontiguousarray(np.pad(side, ((0, 0), (0, -width % 8)))).view("<u8") for side in (before, after)]
    sizes = [np.count_nonzero(side, 1) for side in (before, after)]
    for side in sides:
        near = mix((side[:, : (width + 1) // 2 // 8] * _FACTORS[: (width + 1) // 2 // 8]).sum(1, dtype=np.uint64))
        order = np.lexsort((near, parts))
        fresh = np.append(True, (near[order[1:]] != near[order[:-1]]) | (parts[order[1:]] != parts[order[:-1]]))
        bounds = np.append(np.flatnonzero(fresh), len(order))
        large = np.diff(bounds) > most
        for a, b in zip(bounds[:-1][large].tolist(), bounds[1:][large].tolist(), strict=True):
            for x, y, members in maximal_repeats(before[order[a:b]], after[order[a:b]]):
                reached(order[a + members], x, y)
        last = np.repeat(np.where(large, 0, bounds[1:]), np.diff(bounds))
        at, apart = np.arange(len(order)), 1
        while len(at := at[at + apart < last[at]]):
            for some in np.array_split(at, len(at) // 20_000 + 1):
                a, b = order[some], order[some + apart]
                x, y = (common_of_pairs(numbers, size, a, b) for numbers, size in zip(sides, sizes, strict=True))
                found = x + y >= width
                reached(a[found], x[found], y[found])
                reached(b[found], x[found], y[found])
            apart += 1
    return left, right


def _covers(width: int):
    half = width // 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            before, after = padded(table.column("before"), half), padded(table.column("after"), half)
            left, right = (x.astype(np.int32) for x in widest_repeats(table.column("anchor").to_numpy(), before, after))
            found = pa.array(np.flatnonzero(left >= 0))
            yield from table.select(["anchor", "around"]).take(found).append_column("left", pa.array(left).take(found)).append_column("right", pa.array(right).take(found)).combine_chunks().to_batches()

    return run


def crowded_anchors(rows: DataFrame, half: int) -> DataFrame:
    """How far repeated strings reach around very common anchors, without comparing all surroundings with all.

    A repeated string has so many bytes before its anchor and the rest after it. For a range of that number, rows share a
    string only if they agree in the fewest bytes of either side (their part), and they share every string if they agree
    in the most. Equal rows are thus settled together, and one of them stands for all when a part is told apart by
    narrower ranges. So the work grows with the rows and not with their pairs, however many share a passage.
    """
    open_rows = rows.select("anchor", "around", F.lit(True).alias("seeks"), F.col("anchor").alias("part"), F.lit(0).alias("low"), F.lit(half).alias("high"), "before", "after")
    found = []
    for size in (half // 8 + 1, half // 40 + 1, 1):
        narrowed = stored(
            open_rows.withColumn("first", F.explode(F.sequence("low", "high", F.lit(size)))).withColumn("last", F.least(F.col("first") + size - 1, "high"))
            .filter("octet_length(before) >= first - low and octet_length(after) >= high - last")
            .selectExpr(
                "anchor", "around", "seeks", "first as low", "last as high",
                "xxhash64(part, first, substring(before, 1, first - low), substring(after, 1, high - last)) as part",
                "substring(before, first - low + 1, last - first) as before", "substring(after, high - last + 1, last - first) as after")
        )
        same = ["part", "low", "high", "before", "after"]
        kinds = stored(narrowed.groupBy(*same).agg(F.count("*").alias("count"), F.min("anchor").alias("anchor"), F.min("around").alias("around"), F.max("seeks").alias("seeks")))
        repeated = kinds.filter("count > 1 and seeks").select(*same)
        found.append(narrowed.filter("seeks").join(repeated, same).select("anchor", "around", F.col("high").alias("left"), (half - F.col("low")).alias("right")))
        kinds = kinds.withColumn("seeks", F.expr("seeks and count = 1"))
        unsettled = kinds.groupBy("part").agg(F.count("*").alias("count"), F.max("seeks").alias("seeks")).filter("count > 1 and seeks").select("part")
        open_rows = kinds.drop("count").join(unsettled, "part")
    return reduce(DataFrame.unionByName, found)


def repeated_spans(texts: DataFrame, width: int, most: int = 1000) -> DataFrame:
    """(key, start, end) in bytes: spans that together cover every string of this width that occurs elsewhere too.

    texts has the columns key and text; rows with equal keys are copies of each other.
    """
    half = width // 2
    anchors = stored(texts.mapInArrow(_anchors(width), "key long, place int, anchor long, around long"))
    around = anchors.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min(F.struct("key", "place")).alias("first"))
    crowds = anchors.groupBy("anchor").agg(F.count("*").alias("copies")).filter("copies > 1").select("anchor")
    different = stored(around.join(crowds, "anchor"))
    sizes = different.groupBy("anchor").agg(F.count("*").alias("count")).filter("count > 1").select("anchor", (F.col("count") > most).alias("crowded"))
    wanted = (
        different.join(sizes, "anchor").groupBy(F.col("first.key").alias("key"))
        .agg(F.collect_list(F.struct("first.place", "anchor", "around", "crowded")).alias("wanted"))
    )
    compared = stored(texts.dropDuplicates(["key"]).join(wanted, "key").select("text", "wanted").mapInArrow(_surroundings(width), "anchor long, around long, crowded boolean, before binary, after binary"))
    covered = crowded_anchors(compared.filter("crowded"), half)
    covers = (
        compared.filter("not crowded").drop("crowded")
        .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_covers(width), "anchor long, around long, left int, right int")
    )
    copied = different.filter("copies > 1").select("anchor", "around", F.lit(half).alias("left"), F.lit(half).alias("right"))
    # stored, so that the join below exchanges both sides and Spark can split the rows of a very common anchor
    widest = stored(covers.unionByName(covered).unionByName(copied).groupBy("anchor", "around").agg(F.max("left").alias("left"), F.max("right").alias("right")))
    return anchors.join(widest, ["anchor", "around"]).select("key", F.greatest(F.col("place") - F.col("left"), F.lit(0)).alias("start"), (F.col("place") + half + F.col("right")).alias("end"))


def _removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("spans")
        for first, data, offsets in text_slices(batch.column("text")):
            rows = []
            for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                change = np.zeros(b - a + 1, np.int32)
                if len(found := spans[first + row].values or ()):
                    np.add.at(change, np.minimum(found.field("start").to_numpy(), b - a), 1)
                    np.add.at(change, np.minimum(found.field("end").to_numpy(), b - a), -1)
                inside = np.cumsum(change) > 0
                count = int(np.count_nonzero(inside[1:] & ~inside[:-1])) + int(inside[0])
                rows.append((int(b - a), int(inside.sum()), count, data[a:b][~inside[:-1]].tobytes()))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(rows)), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(documents: DataFrame, width: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans, kept (the remaining bytes).

    Each byte is removed that lies in a string of this width, in bytes, that also starts anywhere else, in the same or
    another document. Null and empty texts lose nothing. Repeated rows count as occurrences of each other, and rows
    without an id are treated like all others.
    """
    bounded_batches(documents)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    spans = repeated_spans(texts.filter(F.octet_length("text") >= width).select("key", "text"), width)
    removed = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return texts.join(removed, "key", "left").select("id", "text", "spans").mapInArrow(_removed, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)
