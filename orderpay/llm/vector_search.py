"""Nearest neighbours by cosine from randomly rotated one-bit codes.

Each unit vector is rotated at random and kept as the signs of its components
plus one correction scalar, its inner product with the direction of those signs.
That gives an unbiased estimate of any inner product and a bound on its error
(Gao and Long, "RaBitQ", 2024). Only vectors whose upper bound reaches the k-th
best neighbour known so far are compared exactly.

The vectors stay where they are read. Queries come to them in rounds of bounded
size, and a task hands on k rows for each query, however many vectors it has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpay.llm.frames import cut_lineage, table, tidy

# Vectors and queries that are compared at once.
BLOCK, ASKED = 8192, 64
# Queries that go to every task in one round.
ROUND_BYTES = 64_000_000
# Deviations that the error bound allows for, a little more than the paper's 1.9.
DEVIATIONS = 2.0


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(20240).normal(size=(size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def codes_of(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs and correction scalars of rotated unit vectors."""
    return np.packbits(units > 0, axis=1), np.abs(units).sum(axis=1) / np.sqrt(units.shape[1])


def bounds(codes: np.ndarray, scalars: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of each rotated unit query (row) with each code, and their error."""
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    estimate = queries @ signs.T / (np.sqrt(size) * scalars)
    # The last term covers the rounding of single precision.
    error = DEVIATIONS * np.sqrt(np.maximum(1 - scalars**2, 0)) / scalars / np.sqrt(max(size - 1, 1)) + 1e-5
    return estimate, error


class Vectors:
    """Vectors of one length with their ids, norms and rotated directions."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.norms = np.sqrt((values * values).sum(axis=1))
        self.rotated = (values / self.norms[:, None]).astype(np.float32) @ rotation(values.shape[1])


def by_length(rows: pa.RecordBatch | pa.Table, most: int | None = None) -> Iterator[Vectors]:
    """The vectors of each length, `most` at a time."""
    sizes = pc.list_value_length(rows["vector"]).to_numpy()
    for size in np.unique(sizes):
        own = rows.filter(pa.array(sizes == size))
        for begin in range(0, own.num_rows, most or own.num_rows):
            part = own.slice(begin, most)
            yield Vectors(part["vec_id"].to_numpy(), pc.list_flatten(part["vector"]).to_numpy().reshape(-1, size))


class Best:
    """The k best neighbours of each query so far; equal rows count once."""

    def __init__(self, queries: Vectors, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)

    def offer(self, begin: int, query: np.ndarray, vectors: Vectors, row: np.ndarray) -> None:
        """Compare pairs of a query, counted from `begin`, and a vector exactly."""
        asked, own = self.queries, slice(begin, begin + ASKED)
        other = vectors.ids[row] != asked.ids[begin + query]
        query, row = query[other], row[other]
        product = np.einsum("ij,ij->i", vectors.values[row], asked.values[begin + query])
        score = product / (vectors.norms[row] * asked.norms[begin + query])
        good = score >= self.scores[begin + query, -1]
        held = self.scores[own]
        query = np.concatenate([np.repeat(np.arange(len(held)), self.k), query[good]])
        score = np.concatenate([held.ravel(), score[good]])
        ids = np.concatenate([self.ids[own].ravel(), vectors.ids[row[good]]])
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        fresh = np.append(True, (query[1:] != query[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1]))
        query, score, ids = query[fresh], score[fresh], ids[fresh]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < self.k
        held[:] = -np.inf
        held[query[top], rank[top]] = score[top]
        self.ids[own][query[top], rank[top]] = ids[top]

    def search(self, vectors: Vectors) -> None:
        codes, scalars = codes_of(vectors.rotated)
        for begin in range(0, len(self.queries.ids), ASKED):
            estimate, error = bounds(codes, scalars, self.queries.rotated[begin : begin + ASKED])
            if np.isinf(self.scores[begin : begin + ASKED, -1]).any():
                # The most promising vectors give a first bar for the others.
                few = min(4 * self.k, len(codes))
                first = np.argpartition(-estimate, few - 1, axis=1)[:, :few]
                self.offer(begin, np.repeat(np.arange(len(first)), few), vectors, first.ravel())
            bar = self.scores[begin : begin + ASKED, -1:]
            query, row = np.nonzero(estimate + error >= bar)
            self.offer(begin, query, vectors, row)


def _search(sent: Broadcast, k: int) -> "callable":
    @tidy
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q.values.shape[1]: Best(q, k) for q in by_length(sent.value)}
        for batch in batches:
            for vectors in by_length(batch, BLOCK):
                if vectors.values.shape[1] in best:
                    best[vectors.values.shape[1]].search(vectors)
        for found in best.values():
            query, rank = np.nonzero(found.scores > -np.inf)
            columns = [found.queries.ids[query], found.ids[query, rank], found.scores[query, rank]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return task


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector in double precision of the rows that can be compared."""
    value = F.transform("embedding", lambda x: x.cast("double"))
    return vectors.select(F.col("vec_id").cast("long"), value.alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest vectors of each query: query_id, rank, vec_id, score.

    Both tables need vec_id and embedding. `score` is the cosine of the original
    vectors in double precision; ties go to the smaller vec_id, a query never
    finds its own id, and rows that repeat count once. Vectors that are null,
    zero or hold a null or non-finite component take no part, nor do rows without
    vec_id. Vectors are compared with queries of the same length. Each round of
    queries reads the vectors once and leaves its k rows a query in the
    checkpoint folder.
    """
    spark, vectors, queries = vectors.sparkSession, usable(vectors), usable(queries)
    total = queries.agg(F.sum(8 * F.size("vector") + 8)).first()[0] or 0
    rounds = max(-(-total // ROUND_BYTES), 1)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    results = []
    for number in range(rounds):
        sent = spark.sparkContext.broadcast(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == number).toArrow())
        found = vectors.mapInArrow(_search(sent, k), "query_id long, vec_id long, score double").distinct()
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        results.append(cut_lineage(ranked.select("query_id", "rank", "vec_id", "score")))
        sent.destroy()
    return reduce(DataFrame.union, results)


def nearest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
