"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays where it is. In every step each partition multiplies its rows
with one vector (Xv) and their transpose with the result (X'u), so a step is one pass over the vectors and only sums as
long as a vector are exchanged. Both sides are orthogonalised against all earlier directions. The singular value
decomposition of the small bidiagonal matrix then gives the principal components and the deviation along each.

The long vectors u are never written: each is X times a short vector, which is all that later steps need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """What centring and scaling need: components holds a unit vector per row, by falling deviation.

    total is the sum of the variances of all dimensions; directions without any variance are no components.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less their mean. The whole part of the mean is taken off first, which is exact for whole numbers."""
        near = np.rint(self.sums / max(self.count, 1))
        return rows - near - (self.sums - self.count * near) / max(self.count, 1)

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components.T / self.deviations

    @property
    def explained(self) -> np.ndarray:
        """Share of the whole variance that lies along each component."""
        return self.deviations**2 / self.total if self.total else self.deviations


def complete(vector: Column) -> Column:
    """Whether a vector is there and has only finite entries."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x.cast("double")))


def of_one_length(vectors: DataFrame, vector_column: str) -> DataFrame:
    """The rows whose vector has the most common length, the greater one of equally common ones."""
    lengths = vectors.groupBy(F.size(vector_column).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length = lengths.first()
    return vectors.filter(F.size(vector_column) == (length["length"] if length else 0))


def blocks(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Some vectors at a time as the rows of a matrix."""
    for first in range(0, len(column), BLOCK_ROWS):
        part = column.slice(first, BLOCK_ROWS)
        yield part.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(part), width)


def summed(vectors: DataFrame, width: int, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of what measure gives for blocks of them, as an array of this size."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for rows in blocks(batch.column(0), width):
                total += measure(rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["place", "part"])

    out = np.zeros(size)
    for place, part in vectors.mapInArrow(run, "place int, part double").groupBy("place").agg(F.sum("part")).collect():
        out[place] = part
    return out


def principal(product: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (as rows) and singular values of X, given product(w) = (|Xw|^2, X'Xw).

    There are as many steps as dimensions, so equal singular values are all found. Where the directions reached so far
    are closed under X'X, the next step starts from a new random one.
    """
    random = np.random.default_rng(seed)
    right, short, back = np.zeros((3, width, width))  # v; w with u = Xw; X'u
    upper = np.zeros((width, width))
    scale = 0.0

    def apart(vector: np.ndarray, known: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
        return vector

    following = random.normal(size=width)
    for k in range(width):
        right[k] = following / np.linalg.norm(following)
        w = right[k] - short[:k].T @ (back[:k] @ right[k])
        square, z = product(w)
        length = np.sqrt(max(square, 0.0))
        scale = max(scale, length)
        if length > 1e-13 * scale:
            w, z = w / length, z / length
            overlap = short[:k] @ z
            short[k], back[k], upper[k, k] = w - short[:k].T @ overlap, z - back[:k].T @ overlap, length
        following = apart(back[k] - upper[k, k] * right[k], right[: k + 1])
        beta = np.linalg.norm(following)
        if k + 1 < width:
            if beta > 1e-13 * scale:
                upper[k, k + 1] = beta
            else:
                following = apart(random.normal(size=width), right[: k + 1])
    _, values, turned = np.linalg.svd(upper)
    return turned @ right, values


def fit_whitening(vectors: DataFrame, vector_column: str, components: int = 32) -> Whitening:
    """Mean, components and deviations of vectors of one length, all complete. vectors should be stored: it is read once per dimension.

    Without vectors, or if all are equal, there are no components.
    """
    column = vectors.select(vector_column)
    count, width = column.agg(F.count("*"), F.max(F.size(vector_column))).first()
    width = width or 0
    sums = summed(column, width, width, lambda rows: rows.sum(0)) if width else np.zeros(0)
    model = Whitening(count, sums, np.zeros((0, width)), np.zeros(0), 0.0)
    if not width:
        return model

    def product(w: np.ndarray) -> tuple[float, np.ndarray]:
        def both(rows: np.ndarray) -> np.ndarray:
            rows = model.centred(rows)
            u = rows @ w
            return np.append(u @ rows, u @ u)

        out = summed(column, width, width + 1, both)
        return float(out[-1]), out[:-1]

    directions, values = principal(product, width)
    kept = min(components, int(np.count_nonzero(values > 1e-10 * values[0])))
    return Whitening(count, sums, directions[:kept], values[:kept] / np.sqrt(count), float((values**2).sum() / count))


def whiten(vectors: DataFrame, vector_column: str, model: Whitening, carried: Sequence[str] = ()) -> DataFrame:
    """The carried columns and whitened: for each component the centred vector's share of it in deviations."""
    rows = vectors.select(*carried, F.col(vector_column).alias("_vector"))
    schema = StructType([*rows.drop("_vector").schema]).add("whitened", ArrayType(DoubleType()))
    width, size = len(model.sums), len(model.deviations)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [model.whitened(x).ravel() for x in blocks(batch.column("_vector"), width)] if batch.num_rows else []
            values = np.concatenate([np.zeros(0), *done])
            lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * size, pa.array(values))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(carried))), lists], schema.names)

    return rows.mapInArrow(run, schema)


def identity_error(vectors: DataFrame, vector_column: str, model: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance less the identity; 0 without components."""
    size = len(model.deviations)
    if not size:
        return 0.0

    def moments(rows: np.ndarray) -> np.ndarray:
        rows = model.whitened(rows)
        return np.concatenate([rows.sum(0), (rows.T @ rows).ravel()])

    out = summed(vectors.select(vector_column), len(model.sums), size + size * size, moments) / model.count
    return float(np.abs(out[size:].reshape(size, size) - np.outer(out[:size], out[:size]) - np.eye(size)).max())
