"""Token ids packed into rows of fixed length, for training without padding waste.

Texts longer than a row are cut into whole rows and a rest, so nothing is lost. The pieces of some million tokens at a
time are packed best-fit-decreasing: the longest piece first, each into the row with the least room that holds it. A
segment tree over the possible amounts of room finds that row. Tasks pack what they read; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.arrays import text_slices
from marketlake.llm.byte_pairs import SPLIT_PATTERN, binary_rows, ragged, worker_encoder
from marketlake.llm.stored import text_rows

PACKED = "ids binary, positions binary, cumulative array<int>, pieces array<struct<id: long, start: int, length: int>>"


class RoomTree:
    """Open rows by their room; a node of the tree tells whether any row has an amount of room below it."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _update(self, room: int) -> None:
        node = room + self.leaves
        self.any[node] = bool(self.rows[room])
        while node > 1:
            node >>= 1
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        if len(self.rows[room]) == 1:
            self._update(room)

    def take(self, length: int) -> tuple[int, int] | None:
        """(row, room) with the least room of at least this length, removed from the tree."""
        node = length + self.leaves
        while not self.any[node]:
            while node & 1:  # a right child: go on above it
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        room = node - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self._update(room)
        return row, room


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The row of each piece; no piece is longer than the capacity."""
    rows, tree, count = np.zeros(len(lengths), np.int64), RoomTree(capacity), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take(length)
        if found is None:
            found, count = (count, capacity), count + 1
        rows[piece] = found[0]
        if found[1] > length:
            tree.put(found[0], found[1] - length)
    return rows


def pack(ids: np.ndarray, bounds: np.ndarray, documents: np.ndarray, missing: np.ndarray, capacity: int, padding: int) -> pa.RecordBatch:
    """Packed rows of the texts whose ids lie between bounds; texts without tokens take no room."""
    sizes = np.diff(bounds)
    pieces = -(-sizes // capacity)
    text = np.repeat(np.arange(len(sizes)), pieces)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    length = np.minimum(sizes[text] - start, capacity)
    row = best_fit(length, capacity)
    order = np.argsort(row, kind="stable")
    text, start, length, row = text[order], start[order], length[order], row[order]
    count = int(row.max(initial=-1)) + 1
    first = np.searchsorted(row, np.arange(count + 1))
    ends = np.cumsum(length)
    within = ends - (ends - length)[first[:-1]][row]  # where each piece ends in its row
    place = np.repeat(row * capacity + within - ends, length) + np.arange(len(ids))
    tokens, positions = np.full(count * capacity, padding, np.int32), np.zeros(count * capacity, np.int32)
    tokens[place] = ragged(ids, bounds[text] + start, length)
    positions[place] = np.arange(len(ids)) - np.repeat(ends - length, length)
    whole = np.arange(count + 1) * capacity
    cumulative = np.insert(within, first[:-1], 0)
    parts = pa.StructArray.from_arrays([pa.array(documents[text], mask=missing[text]), pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32))], ["id", "start", "length"])
    return pa.RecordBatch.from_arrays([
        binary_rows(tokens, whole), binary_rows(positions.astype(np.uint16 if capacity <= 1 << 16 else np.int32), whole),
        pa.ListArray.from_arrays(pa.array((first + np.arange(count + 1)).astype(np.int32)), pa.array(cumulative.astype(np.int32))),
        pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), parts),
    ], ["ids", "positions", "cumulative", "pieces"])


def packed_tokens(documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text", capacity: int = 2048, padding: int = 0, at_once: int = 4_000_000, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """A row for each packed row of tokens.

    ids holds capacity 32-bit ids, padded at the end. positions holds each token's position, which starts again from 0
    with every piece (16 bits each up to a capacity of 65,536). cumulative holds 0 and the sums of the pieces' lengths.
    pieces names the document of each piece and where in the document's tokens it starts. Null and empty texts have no
    tokens and don't appear; a null id stays null. At most at_once tokens, or one text if longer, are packed together.
    """
    shared, call = documents.sparkSession.sparkContext.broadcast(ranks), uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(call, shared, pattern)
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def packed() -> pa.RecordBatch:
            ids, sizes = (np.concatenate([x[k] for x in held]) for k in (0, 1))
            names = pa.concat_arrays([x[2] for x in held])
            return pack(ids, np.concatenate([[0], np.cumsum(sizes)]), names.fill_null(0).to_numpy(), names.is_null().to_numpy(zero_copy_only=False), capacity, padding)

        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                ids, bounds = encoder.encode(data, offsets)
                held.append((ids, np.diff(bounds), batch.column("id").slice(first, len(bounds) - 1)))
                if sum(len(x[0]) for x in held) >= at_once:
                    yield packed()
                    held.clear()
        if held:
            yield packed()

    return text_rows(documents, id_column, text_column).mapInArrow(run, PACKED)
