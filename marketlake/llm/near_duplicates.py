"""Near-duplicate documents by MinHash with sequential Bayesian pruning and exact confirmation.

Each document becomes the set of hashes of its word windows. Documents with equal sets are one class.
Class representatives that agree on a band of MinHash values are candidates. Their signatures are compared
batch by batch; a pair is dropped as soon as the posterior probability that it reaches the threshold falls
below the chosen miss probability. Surviving pairs join documents to families, and inside a family every
pair that could still connect two parts is confirmed or refuted on the full sets.

No task takes more than a bounded tile of a band or a family: a crowded band is linked through its smallest
member (which can only enlarge families, never lose a link), and a large family is dealt to pairs of tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from marketlake.llm.arrays import LOWER, SEPARATOR, mix, span_hashes, spans, text_slices, window_hashes
from marketlake.llm.graph import connected_components, merge_labels
from marketlake.llm.groups import blobs, group_bounds, whole_groups
from marketlake.llm.stored import stored, text_rows


@dataclass(frozen=True)
class NearDuplicates:
    """Settings: documents are linked when 100 * intersection >= percent * union of their word windows.

    A true pair at the threshold s is missed with probability (1 - s ** rows) ** bands, plus the miss
    probability of the pruning: below 1e-5 at 80 percent and 1e-7 at 85 percent.
    """

    percent: int = 80
    width: int = 5
    bands: int = 30
    rows: int = 5
    batch: int = 30
    miss: float = 1e-7
    tile_documents: int = 512
    tile_windows: int = 500_000


def _document_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted set of window hashes of each text."""
    for _, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends = spans(~SEPARATOR[data], offsets)
        words = span_hashes(data, starts, ends)
        bounds = np.searchsorted(starts, offsets)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(window_hashes(words[a:b], width))


def _signatures(settings: NearDuplicates, carried: Sequence[str] = ()):
    random = np.random.default_rng(11)
    size = settings.bands * settings.rows
    factor = random.integers(0, 2**32, size, dtype=np.uint32)[:, None] | np.uint32(1)
    shift = random.integers(0, 2**32, size, dtype=np.uint32)[:, None]
    band_factors = random.integers(1, 2**63, settings.rows, dtype=np.uint64) | np.uint64(1)

    def signature(members: np.ndarray) -> np.ndarray:
        lowest = np.full(size, 2**32 - 1, np.uint32)
        short = (members >> np.uint64(32)).astype(np.uint32)
        for first in range(0, len(short), 512):
            np.minimum(lowest, (short[first : first + 512] * factor + shift).min(1), out=lowest)
        return lowest

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high, lows = [], [], [], []
            for members in _document_sets(batch.column("text"), settings.width):
                sizes.append(len(members))
                low.append(np.add.reduce(members).view(np.int64))
                high.append(np.bitwise_xor.reduce(mix(members), initial=np.uint64(0)).view(np.int64))
                lows.append(signature(members))
            if not sizes:
                continue
            lows = np.array(lows, np.uint32)
            keys = mix((lows.reshape(-1, settings.rows).astype(np.uint64) * band_factors).sum(1, dtype=np.uint64)).view(np.int64)
            keys = pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, settings.bands, dtype=np.int32), pa.array(keys))
            marks = pa.array([x.tobytes() for x in lows.astype(np.uint8)], pa.binary())
            passed = [batch.column(name) for name in ("id", *carried)]
            yield pa.RecordBatch.from_arrays([*passed, pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), keys, marks], ["id", *carried, "n_shingles", "low", "high", "keys", "marks"])

    return run


def least_matches(settings: NearDuplicates) -> list[tuple[int, int]]:
    """(values compared, matches below which a pair is dropped), batch by batch.

    With a uniform prior, the chance that the match rate reaches p after k of n matches is that of at most k
    successes in n + 1 draws of probability p. Signatures keep one byte, which matches by chance once in 256.
    """
    rate = settings.percent / 100
    rate += (1 - rate) / 256
    out = []
    size = settings.bands * settings.rows
    for n in range(settings.batch, size + 1, settings.batch):
        tail, k = 0.0, 0
        while (tail := tail + comb(n + 1, k) * rate**k * (1 - rate) ** (n + 1 - k)) < settings.miss:
            k += 1
        out.append((n, k))
    return out


def _candidates(settings: NearDuplicates):
    steps = least_matches(settings)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            keys, ids, sizes = (table.column(c).to_numpy() for c in ("key", "id", "n_shingles"))
            marks = blobs(table.column("marks"), np.uint8)[0].reshape(len(keys), -1)
            labels = np.arange(len(keys))
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for apart in count(1):
                left = np.flatnonzero(keys[apart:] == keys[:-apart])
                if not len(left):
                    break
                left = left[labels[left] != labels[left + apart]]
                a, b = sizes[left], sizes[left + apart]
                left = left[100 * np.minimum(a, b) >= settings.percent * np.maximum(a, b)]
                matches, done = np.zeros(len(left), np.int64), 0
                for size, least in steps:
                    matches += (marks[left, done:size] == marks[left + apart, done:size]).sum(1)
                    left, matches, done = left[matches >= least], matches[matches >= least], size
                labels = merge_labels(labels, left, left + apart)
                found.append((ids[left], ids[left + apart]))
            if found:
                a, b = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _sets(settings: NearDuplicates):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pa.array([x.tobytes() for x in _document_sets(batch.column("text"), settings.width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("family"), batch.column("tiles"), members], ["id", "family", "tiles", "members"])

    return run


def _links(settings: NearDuplicates):
    def family_links(members: np.ndarray, starts: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        sizes = np.diff(starts)
        _, members = np.unique(members, return_inverse=True)
        labels = np.arange(len(sizes))
        left, right = [], []
        for i in range(len(sizes) - 1):
            if not labels.any():  # all are connected
                break
            present = np.zeros(members.max() + 1, bool)
            present[members[starts[i] : starts[i + 1]]] = True
            shared = np.add.reduceat(present[members[starts[i + 1] :]], starts[i + 1 : -1] - starts[i + 1], dtype=np.int64)
            linked = 100 * shared >= settings.percent * (sizes[i] + sizes[i + 1 :] - shared)
            other = np.flatnonzero(linked & (labels[i + 1 :] != labels[i])) + i + 1
            labels = merge_labels(labels, np.full(len(other), i), other)
            left.append(np.full(len(other), i))
            right.append(other)
        return left, right

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            ids = table.column("id").to_numpy()
            members, starts = blobs(table.column("members"), np.uint64)
            bounds = group_bounds(table.column("part").to_numpy())
            left, right = [], []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                one, two = family_links(members[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
                left += [ids[a + x] for x in one]
                right += [ids[a + x] for x in two]
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    return run


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", settings: NearDuplicates = NearDuplicates(), carried: Sequence[str] = ()) -> DataFrame:
    """One row per document: id, carried columns, n_shingles, component_id (smallest linked id, itself included), kept.

    Texts that are null, empty or without a word have no windows and link with nothing. A text with fewer
    words than a window is one window. Rows without an id link with nothing: their component is null and
    they are kept. Ids are expected to be unique; rows that repeat an id are each judged by their own text.
    """
    texts = text_rows(documents, id_column, text_column)
    marked = text_rows(documents, id_column, text_column, carried)
    schema = StructType([*marked.drop("text").schema])
    for name, kind in (("n_shingles", LongType()), ("low", LongType()), ("high", LongType()), ("keys", ArrayType(LongType())), ("marks", BinaryType())):
        schema = schema.add(name, kind)
    signed = stored(marked.mapInArrow(_signatures(settings, carried), schema))

    usable = signed.filter("id is not null and n_shingles > 0")
    classes = stored(usable.groupBy("low", "high", "n_shingles").agg(F.min("id").alias("first")))
    firsts = usable.join(classes.select(F.col("first").alias("id"), "low", "high", "n_shingles"), ["id", "low", "high", "n_shingles"], "left_semi")

    banded = firsts.select("id", F.posexplode("keys").alias("band", "key")).select("id", F.xxhash64("band", "key").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("hub")).filter("size > 1")
    members = stored(banded.join(shared, "key"))
    crowded = members.filter(F.col("size") > settings.tile_documents).selectExpr("id a", "hub b").filter("a != b")
    compared = (
        members.filter(F.col("size") <= settings.tile_documents).select("id", "key")
        .join(firsts.select("id", "n_shingles", "marks"), "id")
        .repartition("key").sortWithinPartitions("key", "id")
        .mapInArrow(_candidates(settings), "a long, b long")
    )
    families = stored(connected_components(compared.unionAll(crowded)))

    sizes = (
        families.join(firsts.select("id", "n_shingles"), "id").groupBy("component")
        .agg(F.ceil(F.greatest(F.count("*") / settings.tile_documents, F.sum("n_shingles") / settings.tile_windows)).cast("int").alias("tiles"))
    )
    dealt = families.join(sizes, "component").select("id", F.col("component").alias("family"), "tiles")
    sets = texts.join(dealt, "id").mapInArrow(_sets(settings), "id long, family long, tiles int, members binary")
    tile = F.pmod(F.xxhash64("id"), "tiles").cast("int")
    pairs = F.when(F.col("tiles") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.expr("transform(filter(sequence(0, tiles - 1), t -> t != tile), t -> least(t, tile) * cast(tiles as long) + greatest(t, tile))")
    )
    links = (
        sets.withColumn("tile", tile).withColumn("pair", F.explode(pairs))
        .select("id", "members", F.xxhash64("family", "pair").alias("part"))
        .repartition("part").sortWithinPartitions("part", "id")
        .mapInArrow(_links(settings), "a long, b long")
    )
    components = connected_components(links)

    found = classes.join(components.withColumnRenamed("id", "first"), "first", "left").select("low", "high", "n_shingles", F.coalesce("component", "first").alias("component"))
    return (
        signed.select("id", *carried, "n_shingles", "low", "high").join(found, ["low", "high", "n_shingles"], "left")
        .select(
            F.col("id").alias(id_column), *carried, "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )
