"""Byte-level BPE: encoding and decoding with a given table of ranks, over many pieces at once.

Texts are cut before white space, and equal words are split by the tokenizer's pattern and encoded once. The pieces still to encode are
padded to matrices of similar length. In each round every row merges its leftmost pair of lowest rank; merges
are found in a hash table over pairs, and finished rows and merged-away columns are removed as they add up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from marketlake.llm.arrays import SEPARATOR, span_hashes, text_slices
from marketlake.llm.groups import blobs
from marketlake.llm.stored import text_rows

#: How the tokenizers with .tiktoken rank files split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = np.int32(2**31 - 1)


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes and ids of a .tiktoken file's lines."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class TokenBytes:
    """Decoder: the bytes of every token end to end."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(x) for x in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids end to end, and the count of bytes before each text."""
        lengths = self.lengths[ids]
        return ragged(self.bytes, self.starts[ids], lengths), np.concatenate([[0], np.cumsum(lengths)])[bounds]


class BytePairs:
    """Encoder. held bounds the words whose ids are kept for later texts; it doesn't change results.

    Equal words are recognised by a 64-bit hash.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, held: int = 500_000):
        self.pattern, self.most = regex.compile(pattern), held
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = [(ranks[a] << 32 | ranks[b], rank) for token, rank in ranks.items() for i in range(1, len(token)) if (a := token[:i]) in ranks and (b := token[i:]) in ranks]
        self._fill(np.array(pairs, np.int64).reshape(-1, 2))
        self._forget()

    def _fill(self, pairs: np.ndarray) -> None:
        """Open addressing: a pair lies at its hash or at the first free place after it."""
        bits = int(8 * len(pairs) + 2).bit_length()
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.ranks = np.full(self.mask + 1, -1, np.int64), np.full(self.mask + 1, NEVER, np.int32)
        place = self._places(pairs[:, 0])
        while len(pairs):
            free = self.keys[place] == -1
            self.keys[place[free]] = pairs[free, 0]
            won = free & (self.keys[place] == pairs[:, 0])
            self.ranks[place[won]] = pairs[won, 1]
            pairs, place = pairs[~won], (place[~won] + 1) & self.mask

    def _places(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, NEVER if none; an id of -1 stands for no token."""
        wanted = left.astype(np.int64) << 32 | right.astype(np.int64)
        place = self._places(wanted)
        out = self.ranks[place]
        held = self.keys[place]
        out[held != wanted] = NEVER
        open_ = np.nonzero((held != wanted) & (held != -1) & (wanted >= 0))
        wanted, place = wanted[open_], place[open_]
        while len(wanted):
            place = (place + 1) & self.mask
            held = self.keys[place]
            hit = held == wanted
            out[tuple(x[hit] for x in open_)] = self.ranks[place[hit]]
            going = ~hit & (held != -1)
            wanted, place, open_ = wanted[going], place[going], tuple(x[going] for x in open_)
        out[(left < 0) | (right < 0)] = NEVER
        return out

    def _forget(self) -> None:
        self.known, self.counts, self.starts, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces end to end, and how many each has."""
        sizes = np.array([len(x) for x in pieces], np.int64)
        data, starts = self.single[np.frombuffer(b"".join(pieces), np.uint8)], np.cumsum(sizes) - sizes
        buckets = np.ceil(2 * np.log2(np.maximum(sizes, 1))).astype(int)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for bucket in np.unique(buckets):
            rows = np.flatnonzero(buckets == bucket)
            step = max(1, (1 << 18) // int(sizes[rows].max() + 1))
            for first in range(0, len(rows), step):
                part = rows[first : first + step]
                done += self._merge_rows(part, matrix(ragged(data, starts[part], sizes[part]), sizes[part]))
        order, counts, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        back = np.argsort(order)
        return ragged(ids, (np.cumsum(counts) - counts)[back], counts[back]), counts[back]

    def _merge_rows(self, rows: np.ndarray, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(rows, their counts of ids, the ids) as rows are done; the last column of tokens is empty."""
        while len(rows):
            count, width = tokens.shape
            columns = np.arange(width, dtype=np.int32)
            after, before = np.tile(np.minimum(columns + 1, width - 1), (count, 1)), np.tile(np.maximum(columns - 1, 0), (count, 1))
            best = np.full((count, width), NEVER, np.int32)
            best[:, :-1] = self.pair_ranks(tokens[:, :-1], tokens[:, 1:])
            r = np.arange(count)
            for _ in range(max(4, width // 4)):
                at = best[r].argmin(1) if len(r) < count else best.argmin(1)
                rank = best[r, at]
                going = rank != NEVER
                r, at, rank = r[going], at[going], rank[going]
                if not len(r):
                    break
                gone = after[r, at]
                right, left = after[r, gone], before[r, at]
                tokens[r, at], tokens[r, gone], best[r, gone] = rank, -1, NEVER
                after[r, at], before[r, right] = right, at
                here, last = tokens[r, at], tokens[r, left]
                both = self.pair_ranks(np.concatenate([here, last]), np.concatenate([tokens[r, right], here]))
                best[r, at] = both[: len(r)]
                has_left = left < at
                best[r[has_left], left[has_left]] = both[len(r) :][has_left]
            going = np.zeros(count, bool)
            going[r] = True
            live = tokens >= 0
            counts = live.sum(1)
            yield rows[~going], counts[~going], tokens[~going][live[~going]]
            rows, tokens = rows[going], matrix(tokens[going][live[going]], counts[going])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the UTF-8 texts end to end, and the count of ids before each text."""
        starts = words_with_space(data, offsets)
        hashes = span_hashes(data, starts, ends := np.append(starts[1:], len(data)))
        words, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(words) > self.most:
            self._forget()
        near = np.minimum(np.searchsorted(self.known, words), max(len(self.known) - 1, 0))
        fresh = first[self.known[near] != words] if len(self.known) else first
        self._learn(data, hashes[fresh], starts[fresh], ends[fresh])
        place = np.searchsorted(self.known, words)[inverse]
        counts = self.counts[place]
        before = np.concatenate([[0], np.cumsum(counts)])
        return ragged(self.ids, self.starts[place], counts), before[np.searchsorted(starts, offsets)]

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if not len(hashes):
            return
        split = [self.pattern.findall(data[a:b].tobytes().decode("utf-8", "replace")) for a, b in zip(starts, ends, strict=True)]
        pieces = {piece: i for i, piece in enumerate({piece for word in split for piece in word})}
        ids, counts = self.merge([piece.encode() for piece in pieces])
        place = np.array([pieces[piece] for word in split for piece in word], np.int64)
        ids = ragged(ids, (np.cumsum(counts) - counts)[place], counts[place])
        before = np.concatenate([[0], np.cumsum(counts[place])])
        counts = np.diff(before[np.concatenate([[0], np.cumsum([len(word) for word in split])])])
        at = np.searchsorted(self.known, hashes)  # hashes are in order
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(counts) - counts)
        self.known, self.counts, self.ids = np.insert(self.known, at, hashes), np.insert(self.counts, at, counts), np.concatenate([self.ids, ids])


def words_with_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the texts can be cut without changing how the pattern splits them: before white space after anything else."""
    blank = SEPARATOR[data]
    cut = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    wide = cut[data[cut - 1] >= 0x80]  # the character before may be white space beyond ASCII, which UTF-8 starts with C2 or E1 to E3
    unsafe = (data[wide - 2] == 0xC2) | np.isin(data[np.maximum(wide - 3, 0)], [0xE1, 0xE2, 0xE3])
    begins = np.zeros(len(data) + 1, bool)
    begins[cut] = True
    begins[wide[unsafe]] = False
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


def matrix(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of so many values each, padded with -1 and at least one column of it."""
    out = np.full((len(sizes), int(sizes.max(initial=0)) + 1), -1, np.int32)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[start : start + length] for each start, end to end."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


@lru_cache(1)
def _between_tasks(call: str) -> dict[str, BytePairs]:
    """What a Python worker keeps from task to task of one call."""
    return {}


def worker_encoder(call: str, ranks: Broadcast[dict[bytes, int]], pattern: str) -> BytePairs:
    """The encoder of this Python worker, with the words it has met in earlier tasks of the same call."""
    kept = _between_tasks(call)
    if "encoder" not in kept:
        kept["encoder"] = BytePairs(ranks.value, pattern)
    return kept["encoder"]


def encode_texts(
    documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text", pattern: str = SPLIT_PATTERN, carried: Sequence[str] = (),
) -> DataFrame:
    """The id, carried columns and ids (32-bit integers, little-endian, in one binary value) of every row; none for a null text."""
    call = uuid4().hex
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    rows = text_rows(documents, id_column, text_column, carried)
    schema = StructType([*rows.drop("text").schema]).add("ids", BinaryType())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(call, shared, pattern)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                ids = binary_rows(*encoder.encode(data, offsets))
                yield pa.RecordBatch.from_arrays([*(batch.column(x).slice(first, len(ids)) for x in ["id", *carried]), ids], schema.names)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def id_slices(rows: pa.RecordBatch, size: int = 256) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time, their ids end to end, and the count of ids before each row."""
    for first in range(0, rows.num_rows, size):
        part = rows.slice(first, size)
        yield part, *blobs(pa.chunked_array([part.column("ids")]), np.int32)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id") -> DataFrame:
    """The rows with ids as encode_texts gives them, and decoded: the bytes they stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TokenBytes(shared.value)
        for batch in batches:
            for rows, ids, bounds in id_slices(batch):
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("ids"), binary_rows(*decoder.decode(ids, bounds))], ["id", "ids", "decoded"])

    return encoded.select(F.col(id_column).alias("id"), "ids").mapInArrow(run, "id long, ids binary, decoded binary").withColumnRenamed("id", id_column)


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary value of values[bounds[i] : bounds[i + 1]] for each row."""
    offsets = (np.asarray(bounds) * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
