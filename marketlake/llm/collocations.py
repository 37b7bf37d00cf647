"""Phrases whose words occur together more often than their parts suggest.

Almost all phrases of a corpus are rare, so they are weeded out before anything is counted exactly:

1. Every phrase is hashed into one of many parts. Tasks add up what they read, and each part is merged into a Misra-Gries
   summary. With more counters than the part's occurrences divided by the threshold, it never loses a frequent phrase.
2. What survives is marked in a bitmap of fixed size. A second pass reads the texts again, skips unmarked phrases and
   counts the others exactly, by the hashes of their words.

A larger corpus fills the bitmap more, which lets more rare phrases through to the exact counts and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.arrays import LOWER, mix, span_hashes, spans, text_slices
from marketlake.llm.groups import blobs
from marketlake.llm.stored import bounded_batches, stored

BREAK = np.zeros(256, bool)
BREAK[list(b".,;:!?\x0a\x0b\x0c\x0d")] = True
GAP = BREAK.copy()
GAP[list(b" \t")] = True
_FACTORS = np.random.default_rng(31).integers(1, 2**63, (16, 16), dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class Collocations:
    """Phrases of 2 to longest words that occur at least so often are candidates.

    One inside a longer candidate is dropped if the longer one has this percentage of its occurrences. part_bytes is the
    text for which one part of the summaries is made, filter_bits the size of the bitmap, and block the number of phrases
    that a task adds up before it passes them on.
    """

    least: int = 10
    longest: int = 3
    percent: int = 50
    most: int = 2000
    part_bytes: int = 16 << 20
    filter_bits: int = 1 << 27
    block: int = 1_000_000


@dataclass
class Words:
    """The words of some texts: where they lie in data, their text, hash and piece of text, and a number per language."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray
    salts: np.ndarray

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every phrase of so many words; a phrase lies within one piece."""
        last = len(self.hashes) - length + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.pieces[:last] == self.pieces[length - 1 :])
        total = self.salts[first]
        for k in range(length):
            total = total + self.hashes[first + k] * _FACTORS[length, k]
        return first, mix(total)


def words_of(batch: pa.RecordBatch) -> Iterator[tuple[int, Words]]:
    """The words of some texts at a time, with the first row of these texts."""
    salts = batch.column("salt").to_numpy().view(np.uint64)
    for row, data, offsets in text_slices(batch.column("text")):
        data = LOWER[data]
        starts, ends = spans(~GAP[data], offsets)
        rows = np.searchsorted(offsets, starts, "right") - 1
        pieces = np.searchsorted(np.flatnonzero(BREAK[data]), starts) + rows
        yield row, Words(data, starts, ends, rows, span_hashes(data, starts, ends), pieces, salts[row + rows])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


class Summary:
    """Misra-Gries counters: a count is too low by missed at most."""

    def __init__(self, capacity: int):
        self.capacity, self.missed, self.waiting = capacity, 0, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > 1.5 * self.capacity + 100_000:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """All counters; beyond the capacity, the largest count that doesn't fit is taken off all of them."""
        keys, counts = _summed(*(np.concatenate(x) for x in zip(*self.parts, strict=True)))
        if len(keys) > self.capacity:
            off = -np.partition(-counts, self.capacity)[self.capacity]
            keys, counts = keys[counts > off], counts[counts > off] - off
            self.missed += int(off)
        self.parts, self.waiting = [(keys, counts)], len(keys)
        return keys, counts


def _part_sums(settings: Collocations, parts: int):
    """How often each phrase occurs in a block of texts, by part: short hashes in order and counts up to 255."""

    def rows(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(held)
        keys, counts = np.unique((keys % np.uint64(parts)) << np.uint64(32) | keys >> np.uint64(32), return_counts=True)
        times = (counts + 254) // 255
        keys, rest = np.repeat(keys, times), np.minimum(np.repeat(counts, times), 255)
        last = np.cumsum(times) - 1
        rest[last] = counts - 255 * (times - 1)
        part = (keys >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        bounds = np.append(first, len(part))
        shorts, small = keys.astype(np.uint32).tobytes(), rest.astype(np.uint8).tobytes()
        cuts = list(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(part[first]), pa.array(np.add.reduceat(rest, first)), pa.array([shorts[4 * a : 4 * b] for a, b in cuts], pa.binary()), pa.array([small[a:b] for a, b in cuts], pa.binary())],
            ["part", "mass", "keys", "counts"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, words in words_of(batch):
                for length in range(1, settings.longest + 1):
                    held.append(words.phrases(length)[1])
                    size += len(held[-1])
                if size >= settings.block:
                    yield rows(held)
                    held, size = [], 0
        if size:
            yield rows(held)

    return run


def _marks(settings: Collocations, segment: int):
    """The bits of each part's phrases that may be frequent; rows of a part arrive together."""

    def marked(part: int, summary: Summary) -> tuple[int, bytes]:
        keys, counts = summary.merge()
        bits = np.zeros(segment, bool)
        bits[keys[counts + summary.missed >= settings.least] % np.uint32(segment)] = True
        return part, np.packbits(bits, bitorder="little").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = -1, None
        for batch in batches:
            keys, bounds = blobs(pa.chunked_array([batch.column("keys")]), np.uint32)
            counts, _ = blobs(pa.chunked_array([batch.column("counts")]), np.uint8)
            for i, (new, total) in enumerate(zip(batch.column("part").to_pylist(), batch.column("total").to_pylist(), strict=True)):
                if new != part:
                    if summary:
                        yield pa.RecordBatch.from_pylist([dict(zip(("part", "bits"), marked(part, summary), strict=True))])
                    part, summary = new, Summary(total // settings.least + 1)
                summary.add(keys[bounds[i] : bounds[i + 1]], counts[bounds[i] : bounds[i + 1]].astype(np.int64))
        if summary:
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "bits"), marked(part, summary), strict=True))])

    return run


def _exact_counts(settings: Collocations, parts: int, segment: int, shared):
    """Occurrences of marked phrases in some texts, by language and the hashes of their words.

    The phrase without words stands for all words of the language; phrases of one word carry it as text.
    """
    schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.int64())), ("word", pa.string()), ("found", pa.int64())])

    def marked(keys: np.ndarray) -> np.ndarray:
        place = (keys % np.uint64(parts)) * np.uint64(segment) + (keys >> np.uint64(32)) % np.uint64(segment)
        return (shared.value[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in words_of(batch):
                for length in range(settings.longest + 1):
                    if length:
                        first, keys = words.phrases(length)
                        kept = marked(keys)
                        first, keys = first[kept], keys[kept]
                    else:
                        first, keys = np.arange(len(words.salts)), words.salts
                    _, once, counts = np.unique(keys, return_index=True, return_counts=True)
                    first = first[once]
                    hashes = np.stack([words.hashes[first + k] for k in range(length)], 1).ravel().view(np.int64) if length else np.zeros(0, np.int64)
                    lists = pa.ListArray.from_arrays(np.arange(len(first) + 1, dtype=np.int32) * length, pa.array(hashes))
                    texts = pa.nulls(len(first), pa.string())
                    if length == 1:
                        raw = words.data.tobytes()
                        texts = pa.array([raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)], pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(row + words.rows[first])), lists, texts, pa.array(counts)], schema=schema)

    return run


def phrase_counts(documents: DataFrame, lang_column: str, text_column: str, settings: Collocations) -> DataFrame:
    """(lang, words, word, found) of every phrase of up to longest words that occurs often enough, and of all words."""
    bounded_batches(documents)
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = size // settings.part_bytes + 1
    segment = max(settings.filter_bits // parts // 8, 1) * 8

    sums = stored(texts.mapInArrow(_part_sums(settings, parts), "part long, mass long, keys binary, counts binary"))
    totals = sums.groupBy("part").agg(F.sum("mass").alias("total"))
    marks = (
        sums.join(totals, "part").select("part", "total", "keys", "counts").repartition("part").sortWithinPartitions("part")
        .mapInArrow(_marks(settings, segment), "part long, bits binary")
    )
    bitmap = np.zeros(parts * segment // 8, np.uint8)
    for part, bits in marks.toLocalIterator():
        bitmap[part * segment // 8 : (part + 1) * segment // 8] = np.frombuffer(bits, np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(bitmap)
    found = texts.mapInArrow(_exact_counts(settings, parts, segment, shared), "lang string, words array<long>, word string, found long")
    counted = found.groupBy("lang", "words", "word").agg(F.sum("found").alias("found"))
    return stored(counted.filter((F.col("found") >= settings.least) | (F.size("words") == 0)))


def collocations(documents: DataFrame, lang_column: str = "lang", text_column: str = "text", settings: Collocations = Collocations()) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A-Z count as lower case. Line ends and .,;:!? end a piece of text, blanks and tabs a word, and phrases lie within a
    piece. a is how often the phrase occurs, overlaps included, and n the number of words of the language. Of all ways to
    cut a phrase in two, the one with the lowest score a * a / (l * r), in millionths, counts, l and r being how often the
    two parts occur; among equal ones the first. Equal scores are ranked by a, then by the bytes of the phrase. A null
    language is und; null and empty texts have no words; repeated rows count as often as they occur.
    """
    counts = phrase_counts(documents, lang_column, text_column, settings)
    known = counts.filter(F.size("words") > 0).select("lang", "words", "found")
    phrases = known.filter(F.size("words") > 1)

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))")
    around = phrases.filter(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), "found").groupBy("lang", "words").agg(F.max("found").alias("_longer"))
    free = phrases.join(around, ["lang", "words"], "left").filter(F.col("_longer").isNull() | (100 * F.col("_longer") < settings.percent * F.col("found")))

    cuts = free.select("lang", "words", F.col("found").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.withColumn("_left", F.expr("slice(words, 1, cut)")).withColumn("_right", F.expr("slice(words, cut + 1, size(words) - cut)"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(known.select("lang", F.col("words").alias(side), F.col("found").alias(name)), ["lang", side])
    score = F.expr("(1000000 * cast(a as decimal(14, 0)) * cast(a as decimal(14, 0))) div (cast(l as decimal(14, 0)) * cast(r as decimal(14, 0)))")
    scored = (
        cuts.withColumn("score", score).groupBy("lang", "words", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("_weakest")).select("lang", "words", "a", "_weakest.*")
    )
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    top = stored(scored.withColumn("rank", F.rank().over(strongest)).filter(F.col("rank") <= settings.most))

    spelled = counts.filter("word is not null").select("lang", F.get("words", F.lit(0)).alias("_hash"), "word")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_place", "word"))), lambda x: x["word"]), " ")
    texts = top.select("lang", "words", F.posexplode("words").alias("_place", "_hash")).join(spelled, ["lang", "_hash"]).groupBy("lang", "words").agg(phrase.alias("phrase"))
    total = counts.filter(F.size("words") == 0).select("lang", F.col("found").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = top.join(texts, ["lang", "words"]).join(total, "lang").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.filter(F.col("rank") <= settings.most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
