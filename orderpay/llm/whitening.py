"""Whitened embeddings from a spectral divide and conquer of their covariance.

The polar factor of the covariance minus a shift is +1 on the eigenvectors above
the shift and -1 on those below it, so half of its sum with the identity projects
on the upper ones. Splitting both sides again, down to single vectors, gives the
principal components (Nakatsukasa and Higham, 2013). The polar factor comes from
the QDWH iteration, which needs six rounds at most and no inverse.

Vectors are only summed and projected in tasks. What reaches the driver is one
matrix of the vector length, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.llm.frames import cut_lineage, table

COMPONENTS = 8
# Entries are rounded down to this many steps a unit. Whole numbers have exact sums in any order.
STEPS = 1024
# Beyond this a double no longer tells neighbouring steps apart.
LARGEST = float(2**52) / STEPS
EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    least = EPS  # a lower bound of the singular values; smaller ones are caught by the caller
    for _ in range(12):
        square = least * least
        d = np.cbrt(4 * (1 - square) / (square * square))
        root = np.sqrt(1 + d)
        a = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _r = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        least = min(least * (a + b * square) / (1 + c * square), 1.0)
        if 1 - least < 8 * EPS and moved < 1e-10:
            break
    return x


def split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the eigenvectors above and below a shift, or None if all eigenvalues are equal."""
    size, mean = len(matrix), np.trace(matrix) / len(matrix)
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / np.sqrt(size)
    scale = np.linalg.norm(matrix)
    if spread <= 4 * EPS * scale:
        return None
    random = np.random.default_rng(size)
    best = None
    # The mean has eigenvalues on both sides. A shift that meets an eigenvalue is moved a little.
    for move in (0.0, 0.03, -0.03, 0.1, -0.1, 0.3, -0.3, 0.01, -0.01, 0.001, -0.001):
        upper = (polar_factor(matrix - (mean + move * spread) * np.eye(size)) + np.eye(size)) / 2
        count = int(round(np.trace(upper)))
        if not 0 < count < size:
            continue
        basis, _r = np.linalg.qr(upper @ random.normal(size=(size, count)))
        basis, _r = np.linalg.qr(upper @ basis, mode="complete")
        high, low = basis[:, :count], basis[:, count:]
        left = np.linalg.norm(low.T @ matrix @ high)
        if best is None or left < best[0]:
            best = left, high, low
        if left <= 10 * size * EPS * scale:
            break
    return best and best[1:]


def principal_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    found: list[np.ndarray] = []
    open_spaces = [np.eye(len(matrix))]
    while open_spaces and sum(v.shape[1] for v in found) < count:
        basis = open_spaces.pop()
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        halves = split(inner) if len(inner) > 1 else None
        if halves:
            open_spaces += [basis @ halves[1], basis @ halves[0]]  # the upper half comes next
        else:
            found.append(basis)
    vectors = np.hstack(found) if found else np.zeros((len(matrix), 0))
    vectors, values = vectors[:, :count], np.einsum("ij,ij->j", vectors[:, :count], matrix @ vectors[:, :count])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _steps(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat * STEPS).astype(np.int64).reshape(batch.num_rows, -1)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the sum of all matrices that arrive."""
    total = None
    for batch in batches:
        for raw in batch["total"]:
            own = np.frombuffer(raw.as_buffer(), float)
            total = own.copy() if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})


def _scatter(usable: DataFrame, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the outer products of all projected vectors."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = project(_steps(batch))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = usable.select("vector").mapInArrow(task, "total binary").withColumn("part", F.spark_partition_id())
    whole = parts.repartition("part").mapInArrow(_add_up, "total binary").coalesce(1).mapInArrow(_add_up, "total binary")
    total = np.frombuffer(whole.first()["total"], float)
    return total.reshape(int(np.sqrt(len(total))), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector length of a task: rows, and the sum of each entry."""
    held: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        sizes = np.diff(batch["vector"].offsets.to_numpy())
        for size in np.unique(sizes):
            rows = _steps(batch.filter(pa.array(sizes == size)))
            n, total = held.get(int(size), (0, 0))
            held[int(size)] = n + len(rows), total + rows.sum(axis=0)
    for size, (n, total) in held.items():
        yield pa.RecordBatch.from_pydict(
            {"size": np.full(size, size), "entry": np.arange(size), "n": np.full(size, n), "total": total}
        )


def _squares(rows: np.ndarray) -> list[int]:
    """The exact sum of squares of each row of 64-bit integers, from parts of 24 bits."""
    low, middle, high = rows & 0xFFFFFF, (rows >> 24) & 0xFFFFFF, rows >> 48
    of = lambda a, b: (a * b).sum(axis=1).tolist()
    parts = zip(of(low, low), of(low, middle), of(middle, middle), of(low, high), of(middle, high), of(high, high))
    return [a + (b << 25) + ((c + 2 * d) << 48) + (e << 73) + (f << 96) for a, b, c, d, e, f in parts]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    `vectors` needs vec_id and embedding. Entries are taken as whole steps of
    1/1024. Components are the unit eigenvectors of the covariance of all usable
    vectors, numbered from 1 by falling variance; `whitened` is a vector's
    distance from the mean along one, in standard deviations, and `explained` the
    component's share of all variance. `n` counts the usable vectors, `deviation`
    sums (n * entry - sum of the entry) ** 2 exactly over a vector's entries.
    `identity_error` is measured on the result: the largest difference between
    the covariance of `whitened` and the identity.

    Left out are vectors that are null or empty, or hold null, non-finite or
    astronomic entries (over 2**42), and vectors of another length than most
    (of equally common lengths the greater counts). Rows that repeat count each
    time and come back each time, as do rows without an id. Directions without
    any variance are no components, so equal vectors give no rows.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    )
    sums = usable.select("vector").mapInArrow(_sums, "size long, entry long, n long, total long")
    sums = cut_lineage(sums.groupBy("size", "entry").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    common = sums.orderBy(F.desc("n"), F.desc("size")).first()
    kind = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], kind)
    n, size = common["n"], common["size"]
    total = np.array([r["total"] for r in sums.where(F.col("size") == size).orderBy("entry").collect()], np.int64)
    usable = usable.where(F.size("vector") == size)
    mean = total / n

    covariance = _scatter(usable, lambda rows: rows - mean) / n
    values, axes = principal_components(covariance, min(components, size))
    varied = values > size * EPS * np.trace(covariance)
    scaled, explained = axes[:, varied] / np.sqrt(values[varied]), values[varied] / np.trace(covariance).clip(EPS)
    count = int(varied.sum())
    if not count:
        return vectors.sparkSession.createDataFrame([], kind)
    error = float(np.abs(_scatter(usable, lambda rows: (rows - mean) @ scaled) / n - np.eye(count)).max())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _steps(batch)
            each = pa.array(np.repeat(np.arange(len(rows)), count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].cast(pa.int64()).take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(each), n, np.int64)),
                    pa.array(_squares(n * rows - total), pa.decimal128(38, 0)).take(each),
                    pa.array(((rows - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(each), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return usable.mapInArrow(task, kind)


def whiten_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table along its eight principal components; a deviation beyond 64 bits is null."""
    result = whiten(table(spark, tables_dir, "embeddings"))
    return result.withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))
