"""Whitening embeddings with the principal components of their covariance.

Spark sums up the covariance, whose size depends on the vectors' length alone.
Its components come from spectral divide and conquer: the polar factor of the
covariance minus a shift tells the directions of larger variance from the
others, and each side is split again until single directions remain.  The
whitening matrix then goes to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.llm.texts import read_table

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000
# Components of a vector are cut to this size before they become whole numbers.
LARGEST = 2.0**40
EPS = np.finfo(float).eps
WHITENED = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley iterations on QR factors."""
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS / n
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        s = np.sqrt(1 + d)
        p = s + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * s)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0]
        after = q / r * x + (p - q / r) / np.sqrt(r) * both[:n] @ both[n:].T
        after = (after + after.T) / 2
        moved, x = np.linalg.norm(after - x), after
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if moved < 1e-14 * n:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the eigenvectors above a shift, and how many they are."""
    n = len(a)
    draw = np.random.default_rng(n)
    middle, spread = np.trace(a) / n, np.linalg.norm(a - np.trace(a) / n * np.eye(n)) / np.sqrt(n)
    for move in (0.0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37, 0.61, -0.61):
        above = (polar_factor(a - (middle + move * spread) * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(above))
        # An eigenvalue at the shift belongs to neither side; another shift will do.
        if 0 < k < n and np.linalg.norm(above @ above - above) < 1e-10 * n:
            basis = draw.normal(size=(n, n))
            for _ in range(3):
                basis = np.linalg.qr(np.hstack([above @ basis[:, :k], basis[:, k:] - above @ basis[:, k:]]))[0]
            if np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k]) < 1e-13 * n * np.linalg.norm(a):
                return basis, k
    return None


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = np.linalg.norm(covariance)
    todo, done = [(covariance, np.eye(len(covariance)))], []
    while todo:
        a, basis = todo.pop()
        rest = np.linalg.norm(a - np.trace(a) / len(a) * np.eye(len(a)))
        found = _split(a) if len(a) > 1 and rest > 4 * EPS * size else None
        if found is None:  # one direction, or several of equal variance
            if len(a) > 1 and rest > 1e-9 * size:
                raise ArithmeticError("the components of the covariance could not be told apart")
            done.append(basis)
        else:
            turn, k = found
            for side in (turn[:, :k], turn[:, k:]):
                part = side.T @ a @ side
                todo.append(((part + part.T) / 2, basis @ side))
    vectors = np.hstack(done)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def whole_numbers(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``x``, each component as a whole number, of the vectors without null or non-finite entries."""
    values = F.transform(F.col(vector), lambda c: c.cast("double"))
    usable = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    whole = lambda c: F.floor(F.least(F.greatest(c * SCALE, F.lit(-LARGEST)), F.lit(LARGEST))) + SHIFT
    return vectors.where(usable).select(F.col(vec_id).cast("long").alias("vec_id"), F.transform(values, whole).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


class Centre:
    """The exact mean of whole-number vectors, as their count and sums."""

    def __init__(self, count: int, sums: list[int]):
        self.count = count
        self.sums = np.array(sums, np.int64)
        self.near = np.array([round(s / count) for s in sums], np.int64)
        self.rest = np.array([(s - count * int(m)) / count for s, m in zip(sums, self.near)])

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean; whole numbers are taken off first, so no digits are lost."""
        return (x - self.near).astype(float) - self.rest

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of squares of ``count * x - sums``; null if it exceeds a 64-bit number."""
        far = self.count * self.centred(x)
        fits = (far**2).sum(axis=1) < 9.2e18
        exact = ((self.count * np.where(fits[:, None], x, 0) - self.sums) ** 2).sum(axis=1)
        return [v if ok else None for v, ok in zip(exact.tolist(), fits.tolist())]


def covariance(numbers: DataFrame, centre: Centre, project: np.ndarray) -> np.ndarray:
    """The covariance of the centred vectors times ``project``, with divisor n.

    Each task adds up its own products, and Spark adds the tasks' sums.
    """
    size = project.shape[1]
    row, column = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                y = centre.centred(_matrix(batch)) @ project
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(column, pa.int32()), pa.array(total[row, column])], names=["i", "j", "v"])

    out = np.zeros((size, size))
    for i, j, v in numbers.mapInArrow(run, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        out[i, j] = out[j, i] = v / centre.count
    return out


def whiten(vectors: DataFrame, count: int = COMPONENTS, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's projections on the ``count`` directions of largest variance, scaled to variance one.

    Returns a row for each vector and component (see WHITENED).  Vectors that are
    null or empty, hold null or non-finite entries or have another length than
    most take no part; repeated rows count each time.  Directions in which the
    vectors don't vary can't be scaled and give no rows, nor does an empty table.
    """
    numbers = whole_numbers(vectors, vec_id, vector)
    sums: dict[int, list[tuple[int, int, int]]] = {}
    entries = numbers.select(F.size("x").alias("size"), F.posexplode("x").alias("at", "v"))
    for size, at, total, n in entries.groupBy("size", "at").agg(F.sum("v"), F.count("v")).collect():
        sums.setdefault(size, []).append((at, total, n))
    if not sums:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    size, columns = max(sums.items(), key=lambda s: (s[1][0][2], s[0]))
    centre = Centre(columns[0][2], [total for _, total, _ in sorted(columns)])
    numbers = numbers.where(F.size("x") == size)

    spread = covariance(numbers, centre, np.eye(size))
    values, directions = components(spread) if spread.any() else (np.zeros(0), np.zeros((size, 0)))
    varied = values[:count] > size * EPS * np.abs(values).max(initial=0)
    values, directions = values[:count][varied], directions[:, :count][:, varied]
    scaled, explained, found = directions / np.sqrt(values), values / np.trace(spread) if len(values) else values, len(values)
    error = float(np.abs(covariance(numbers, centre, scaled) - np.eye(found)).max(initial=0)) if found else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and found:
                x, rows = _matrix(batch), batch.num_rows
                each = pa.array(np.repeat(np.arange(rows), found))
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * found, centre.count)), pa.array(centre.deviations(x), pa.int64()).take(each),
                    pa.array((centre.centred(x) @ scaled).ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * found, error)),
                ], names=[c.split()[0] for c in WHITENED.split(", ")])

    return numbers.mapInArrow(run, WHITENED)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 32 strongest components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
