"""Text columns as byte arrays: words, lines and their 64-bit hashes, computed for many texts at once.

Used inside tasks (mapInArrow). A word is a run of bytes other than the blank and tab to carriage
return; these separators are ASCII, so UTF-8 texts can be cut bytewise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # texts are handled in slices of about this size, to bound memory
LONG_SPAN = 128  # bytes
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_random = np.random.default_rng(20240607)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_WINDOW_FACTORS = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of the rows in these bytes) for consecutive rows; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; a run never crosses one of the offsets."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    fresh = np.empty(len(inside) + 1, bool)
    fresh[0] = fresh[-1] = True
    np.logical_not(inside[:-1], out=fresh[1:-1])
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    np.logical_not(inside[1:], out=fresh[1:-1])
    fresh[offsets] = True
    return starts, np.flatnonzero(inside & fresh[1:]) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(count, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return series(_BASE), series(pow(_BASE, -1, 2**64))


def hash_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums s and factors f such that (s[b] - s[a]) * f[a] depends only on the bytes from a to b."""
    powers, inverses = _powers(max(2 * SLICE_BYTES, 1 << len(data).bit_length()) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    return sums, inverses


@lru_cache(1)
def _places(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every span of bytes; spans are in order and don't overlap.

    Sums of powers are quick, but long patterned spans (abbabaab...) can agree in them. Longer spans therefore also count
    each byte by a random factor of its place.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(int(np.searchsorted(ends, base + 2 * SLICE_BYTES, "right")), first + 1)
        sums, inverses = hash_sums(data[base : ends[last - 1]])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[b] - sums[a]) * inverses[a]
        if len(long := np.flatnonzero(b - a > LONG_SPAN)):
            sizes = (b - a)[long]
            begins = np.cumsum(sizes) - sizes
            place = np.arange(sizes.sum()) - np.repeat(begins, sizes)
            factors = _places(max(2 * SLICE_BYTES, 1 << int(sizes.max()).bit_length()))[place]
            out[first + long] += mix(np.add.reduceat(_BYTE_CODES[data[np.repeat(starts[first + long], sizes) + place]] * factors, begins))
        first = last
    return mix(out)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of so many consecutive words; of all words as one if there are fewer."""
    width = min(width, len(words))
    if not width:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k : len(words) - width + 1 + k] * _WINDOW_FACTORS[k]
    return mix(total)


def per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the ordered positions lie in each text."""
    return np.diff(np.searchsorted(positions, offsets))
