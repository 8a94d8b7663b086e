"""Whitens vectors: turns them to their leading components and scales these to variance 1.

The covariance is added up in parallel from centred vectors. Its eigenvectors come
from a Householder reduction to three diagonals, where bisection by Sturm counts
finds the leading eigenvalues and inverse iteration their vectors; vectors of close
eigenvalues are kept at right angles. Only that matrix, whose size is the vectors'
length, reaches Spark's driver; all vectors are projected in parallel.

Entries are whole numbers, so that sums are exact and equal vectors are told apart
from similar ones; `fixed_point` makes them from fractions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.session import run_dir
from cardflow.sinks.files import write_table

# Eigenvalues closer than this share of the largest count as one cluster.
CLUSTER = 1e-3
# Components with less than this share of the largest variance carry rounding errors only.
LEAST_VARIANCE = 1e-12


def fixed_point(vector: Column, per_unit: int = 64, offset: int = 0) -> Column:
    """Entries as whole numbers of 1/per_unit, rounded down, plus `offset`.

    Null for a null vector and for one with an entry that is null, infinite or no number.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * per_unit).cast("long") + offset))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _added_up(vectors: DataFrame, size: int, rows: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of `part`, a matrix with `rows` rows for a batch of vectors.

    Each task adds up its own vectors; the parts of each row are then added up by row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(_matrix(b.column("x"), size)) for b in batches if b.num_rows), start=np.zeros((rows, 1)))
        yield _by_row(dict(enumerate(total)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch.column("row").to_pylist(), batch.column("sums"), strict=True):
                sums[row] = sums.get(row, 0) + values.values.to_numpy()
        yield _by_row(sums)

    schema = "row int, sums array<double>"
    found = vectors.mapInArrow(count, schema).repartition("row").mapInArrow(add, schema).orderBy("row").collect()
    return np.array([r.sums for r in found])


def _by_row(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    sums = pa.array([v.astype(np.float64) for v in rows.values()], pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()), sums], ["row", "sums"])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A symmetric matrix as q @ t @ q.T, t having a diagonal and equal ones next to it: both, and q."""
    a, n = np.array(matrix, dtype=np.float64), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror[0] += np.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, number: int) -> np.ndarray:
    """The `number` largest eigenvalues, falling, by halving intervals after counting those below."""
    reach = np.abs(diagonal) + np.abs(np.append(beside, 0)) + np.abs(np.insert(beside, 0, 0))
    low, high = np.full(number, -reach.max(initial=0)), np.full(number, reach.max(initial=0))
    tiny = np.finfo(float).tiny ** 0.5
    wanted = len(diagonal) - np.arange(number)
    for _ in range(120):
        middle = (low + high) / 2
        below, pivot = np.zeros(number, dtype=np.int64), np.ones(number)
        for value, square in zip(diagonal, np.insert(beside, 0, 0) ** 2, strict=True):
            pivot = value - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        high = np.where(below >= wanted, middle, high)
        low = np.where(below >= wanted, low, middle)
        if np.all(high - low <= 2 * np.spacing(np.maximum(np.abs(low), np.abs(high)))):
            break
    return (low + high) / 2


def leading_eigenvectors(matrix: np.ndarray, number: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The `number` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    diagonal, beside, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, number)
    three = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale = np.abs(values).max(initial=0) or 1.0
    draw, vectors, first = np.random.default_rng(seed), np.zeros((len(matrix), number)), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * scale:
            first = i
        # Moved aside by a few rounding errors, so that the system can be solved.
        shifted = three - (value + (i - first + 1) * 4 * np.finfo(float).eps * scale) * np.eye(len(matrix))
        vector = draw.normal(size=len(matrix))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= vectors[:, first:i] @ (vectors[:, first:i].T @ vector)
        vectors[:, i] = vector / np.linalg.norm(vector)
    return values, q @ vectors


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = 16) -> DataFrame:
    """Each vector's leading components, scaled so that over all different vectors each has variance 1.

    `vector_col` holds arrays of whole numbers (see `fixed_point`). Mean and covariance
    count each different vector once and divide by their number n. Returns for each row
    and component, numbered from 1 by falling variance: the id, component, n, deviation
    (the sum of (n * x - S)^2 over the entries, S being the sums of all different
    vectors; null where it passes 64 bits), whitened, explained (the component's share of
    all variance) and identity_error (how far the whitened vectors' covariance is from
    the identity at most; one value).

    Left out: null vectors, vectors with null entries, those whose length is not the
    most frequent one (the greater of equally frequent ones), and components without
    variance. Repeated rows each give a result; other columns are ignored. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("x"))
    rows = rows.where((F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull()))
    kind = rows.schema["id"].dataType.simpleString()
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 1
    rows = rows.where(F.size("x") == size)
    fit = write_table(rows.select("x").distinct(), f"{run_dir(spark, 'whitening')}/different")
    exact = F.sum(F.col("c").cast("decimal(38,0)")).alias("s")
    sums = fit.select(F.posexplode("x").alias("place", "c")).groupBy("place").agg(exact, F.count("*").alias("n")).orderBy("place").collect()
    n = sums[0].n if sums else 0
    total = np.array([int(r.s) for r in sums], dtype=object)
    # n * x - S without leaving 64 bits: x is taken from the whole part of the mean first.
    whole = np.array([int(s) // n for s in total], dtype=np.int64)
    rest = np.array([int(s) % n for s in total], dtype=np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return ((x - whole) * n - rest) / n

    if n:
        covariance = _added_up(fit, size, size, lambda x: centred(x).T @ centred(x)) / n
        values, turn = leading_eigenvectors((covariance + covariance.T) / 2, min(components, size))
        kept = values > LEAST_VARIANCE * max(values[0], 0)
        values, turn = values[kept], turn[:, kept]
        share = values / np.trace(covariance) if len(values) else values
    else:
        values, turn, share = np.zeros(0), np.zeros((size, 0)), np.zeros(0)
    number = len(values)
    projection = spark.sparkContext.broadcast(turn / np.sqrt(values))
    error = 0.0
    if number:
        again = _added_up(fit, size, number, lambda x: (centred(x) @ projection.value).T @ (centred(x) @ projection.value)) / n
        error = float(np.abs(again - np.eye(number)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not number or not batch.num_rows:
                continue
            x = _matrix(batch.column("x"), size)
            apart = (x - whole) * n - rest
            fits = np.square(apart.astype(np.float64)).sum(axis=1) < 2.0**62
            deviation = pa.array(np.square(apart).sum(axis=1), pa.int64(), mask=~fits)
            out = pa.FixedSizeListArray.from_arrays(pa.array((centred(x) @ projection.value).ravel()), number)
            yield pa.RecordBatch.from_arrays([batch.column("id"), deviation, out.cast(pa.list_(pa.float64()))], ["id", "deviation", "values"])

    found = rows.mapInArrow(project, f"id {kind}, deviation long, values array<double>")
    shares = F.array(*[F.lit(float(s)) for s in share]).cast("array<double>")
    return found.select("id", "deviation", F.posexplode("values").alias("place", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "place").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
