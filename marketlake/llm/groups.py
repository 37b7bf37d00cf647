"""Groups of sorted Arrow rows inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold whole groups only; rows must arrive with equal keys (64-bit integers) together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        first = 0 if held and held[-1].column(key)[-1].as_py() != keys[0] else (int(edges[0]) if len(edges) else None)
        if held and first is not None:
            yield pa.Table.from_batches([*held, batch.slice(0, first)])
            held = []
        elif not held:
            first = 0
        if first is None:
            held.append(batch)
            continue
        last = int(edges[-1]) if len(edges) else 0
        if last > first:
            yield pa.Table.from_batches([batch.slice(first, last - first)])
        held.append(batch.slice(max(first, last)))
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each group begins, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def blobs(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column end to end as numbers, and the count of numbers before each row."""
    column = column.combine_chunks()
    column = (column.chunk(0) if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_binary())
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    width = np.dtype(kind).itemsize
    data = np.frombuffer(buffers[2], np.uint8)[offsets[0] : offsets[-1]] if buffers[2] else np.zeros(0, np.uint8)
    return np.frombuffer(data.tobytes(), kind), (offsets - offsets[0]) // width
