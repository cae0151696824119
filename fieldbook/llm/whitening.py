"""Whitening of embeddings: uncorrelated components of variance 1, the widest first.

The vectors are centred, and their products are summed over all rows as one matrix of the
vectors' size (the scatter). Its pivoted Cholesky factor is then turned by one-sided Jacobi
rotations until all of its columns are orthogonal. The squared norms of these columns are the
eigenvalues of the scatter and the columns themselves, scaled to length 1, its components.
Working on the factor instead of the scatter keeps small eigenvalues accurate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.corpus import read_corpus
from fieldbook.session import cut_lineage

COMPONENTS = 8
#: Vectors become whole numbers before they are whitened: this many steps to 1, from this offset.
STEPS, OFFSET = 1024, 100_000
#: Beyond this size an entry has no exact whole number.
LARGEST = 2.0**40
MAX_SWEEPS = 60


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def summed(vectors: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the ``size`` numbers that ``of`` gives for each batch of the column ``vector``.

    Every task sends one array of that size. They are added up in two steps, so the driver gets
    about the square root of the number of tasks.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for part in batch.column("part"):
                total += np.frombuffer(part.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += of(matrix(batch.column("vector"))).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    parts = vectors.select("vector").mapInArrow(start, "part binary")
    tasks = max(math.isqrt(parts.rdd.getNumPartitions()), 1)
    total = np.zeros(size)
    for row in parts.repartition(tasks).mapInArrow(add, "part binary").toLocalIterator():
        total += np.frombuffer(row.part)
    return total


def covariance(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows of the column ``vector``, the sums of their entries and their covariance,
    centred before multiplying."""
    count, *sums = summed(vectors, dims + 1, lambda rows: np.append(len(rows), rows.sum(axis=0)))
    sums = np.array(sums)

    def products(rows: np.ndarray) -> np.ndarray:
        rows = rows - sums / count
        return rows.T @ rows

    return int(count), sums, summed(vectors, dims * dims, products).reshape(dims, dims) / max(count, 1)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor with ``factor @ factor.T == scatter``, with as many columns as the rank.

    Each step takes the row with the most left on the diagonal. Rows stay where they are, so the
    factor is triangular up to their order."""
    rest, columns = scatter.copy(), []
    enough = np.finfo(float).eps * len(scatter) * max(scatter.diagonal().max(initial=0), 0)
    for _ in scatter:
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= enough:
            break
        column = rest[:, pivot] / math.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(scatter)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Turn pairs of columns against each other until all are orthogonal (one-sided Jacobi).

    In each round every column has one partner, so all pairs of a round turn at once."""
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    places = np.arange(columns.shape[1])
    half = len(places) // 2
    for _ in range(MAX_SWEEPS):
        worst = 0.0
        for _ in places[1:]:
            left, right = places[:half], places[half:][::-1]
            a, b = columns[:, left], columns[:, right]
            size_a, size_b, product = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            scale = np.sqrt(size_a * size_b)
            turn = np.abs(product) > np.finfo(float).eps * scale
            worst = max(worst, (np.abs(product[turn]) / scale[turn]).max(initial=0))
            slope = (size_b - size_a) / np.where(turn, 2 * product, 1)
            tangent = np.where(turn, np.copysign(1, slope) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, left], columns[:, right] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            places = np.concatenate([places[:1], places[-1:], places[1:-1]])
        if worst < np.finfo(float).eps * len(columns):
            break
    return columns[:, : factor.shape[1]]


@dataclass(frozen=True)
class Whitening:
    """``count`` vectors with entries that add up to ``sums``. ``components`` are the columns of
    a matrix, widest first, ``variances`` those along them and ``total`` that of all dimensions."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def fit(vectors: DataFrame, dims: int) -> Whitening:
    """Fit to all rows of the column ``vector``, which have ``dims`` entries each. There are no
    components for directions in which all vectors are equal."""
    count, sums, spread = covariance(vectors, dims)
    columns = orthogonal_columns(pivoted_cholesky(spread))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms)
    return Whitening(count, sums, columns[:, order] / norms[order], norms[order] ** 2, float(np.trace(spread)))


def whitened(vector: Column, model: Whitening, components: int = COMPONENTS) -> Column:
    """The first ``components`` whitened components of a column of vectors."""
    axes = model.components[:, :components] / np.sqrt(model.variances[:components])
    mean = model.sums / max(model.count, 1)

    @F.arrow_udf("array<double>")
    def turn(vectors: pa.Array) -> pa.Array:
        rows = (matrix(vectors) - mean) @ axes if len(vectors) else np.empty((0, axes.shape[1]))
        ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))

    return turn(vector)


def whole_numbers(embedding: Column) -> Column:
    """Entries as whole numbers in ``STEPS`` to 1; null for unusable vectors."""
    usable = F.forall(embedding, lambda v: F.coalesce(F.abs(v) < LARGEST, F.lit(False)))
    numbers = F.transform(embedding, lambda v: F.floor(v.cast("double") * STEPS) + OFFSET)
    return F.when(usable & (F.size(embedding) > 0), numbers)


def whitening_report(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten the embeddings of ``vectors`` (``vec_id``, ``embedding``), one row per vector and
    component.

    ``component`` counts from 1, ``whitened`` is the vector's value and ``explained`` the
    component's share of all variance. ``n`` is the number of vectors, ``deviation`` the squared
    distance of n times the vector, in whole numbers, from the sum of all (null beyond the range
    of a long), and ``identity_error`` how far the covariance of the whitened values is from the
    identity at most. Vectors that are null or empty, or hold null, non-finite or enormous
    entries (2**40 and more) are left out. Repeated rows count each. Vectors of different lengths
    are whitened apart. Where all vectors are equal there are no components, so no rows. Other
    columns are ignored.
    """
    rows = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")).where("vector IS NOT NULL")
    lengths = [dims for (dims,) in rows.select(F.size("vector")).distinct().orderBy(F.size("vector")).collect()]
    reports = [_report(rows.where(F.size("vector") == dims), dims, components) for dims in lengths or [1]]
    report = reports[0]
    for more in reports[1:]:
        report = report.union(more)
    return report


def _report(rows: DataFrame, dims: int, components: int) -> DataFrame:
    model = fit(rows, dims)
    found = min(components, len(model.variances))
    distances = F.zip_with("vector", F.lit([int(x) for x in model.sums]), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.count)), s))
    deviation = F.aggregate(distances, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    turned = cut_lineage(rows.select("vec_id", deviation.alias("deviation"), whitened(F.col("vector"), model, components).alias("vector")))
    error = np.abs(covariance(turned, found)[2] - np.eye(found)).max(initial=0)
    shares = F.lit([float(x) for x in model.variances[:found] / model.total]) if found else F.array().cast("array<double>")
    return turned.select("vec_id", "deviation", F.posexplode("vector").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading whitened components of all embeddings."""
    return whitening_report(read_corpus(spark, base_dir, "embeddings"))
