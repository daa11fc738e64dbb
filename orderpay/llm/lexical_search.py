"""The best documents for text queries by term weights, from blocks of an inverted index.

Documents are indexed in blocks of bounded size, each with a list of the
documents that hold a term. A query's short lists are first added up term by
term. Their sums then act as one more list with a known largest value, next to
the long lists, which are walked document by document. Lists whose largest values
together can't reach the k-th best score so far are only looked into for
documents that another list brings up (Turtle and Flood, 1995, for the skipping).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpay.llm.frames import cut_lineage, ranges, table

# Bytes of text in one block of the index.
BLOCK_BYTES = 16_000_000
# Queries travel to the tasks in groups of so many bytes.
QUERY_BYTES = 4_000_000
# A list is short if it holds less than this share of a block's documents.
SHORT = 1 / 16
# Documents that one step looks at.
STEP = 1024
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_BLOCK = "ids array<long>, n_terms binary, terms binary, holders binary, places binary, counts binary"


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII in a UTF-8 text, A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def _index(vocabulary: dict[bytes, int]) -> "callable":
    """Blocks of documents by ascending id: their numbers of terms, and who holds each known term how often."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in ranges(pc.binary_length(batch["text"]).fill_null(0).to_pylist(), BLOCK_BYTES):
                part = batch.slice(begin, end - begin)
                part = part.take(pc.sort_indices(part, [("doc_id", "ascending")], null_placement="at_end"))
                lengths, keys = [], []
                for text in part["text"]:
                    words = terms_of(text.as_py() or b"")
                    numbers = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                    keys.append((numbers[numbers >= 0] << 32) | len(lengths))
                    lengths.append(len(words))
                keys, counts = np.unique(np.concatenate(keys), return_counts=True)
                terms, holders = np.unique(keys >> 32, return_counts=True)
                binary = lambda values: pa.array([values.astype(np.int32).tobytes()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["doc_id"].to_pylist()], pa.list_(pa.int64()))]
                    + [binary(v) for v in (np.array(lengths), terms, holders, keys & 0xFFFFFFFF, counts)],
                    names=["ids", "n_terms", "terms", "holders", "places", "counts"],
                )

    return task


def _numbers(batch: pa.RecordBatch, row: int, name: str) -> np.ndarray:
    return np.frombuffer(batch[name][row].as_buffer(), np.int32).astype(np.int64)


def _totals(size: int) -> "callable":
    """Of a task's blocks: documents that hold each term, and under -1 and -2 those with any term, and all terms."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, words = np.zeros(size, np.int64), 0, 0
        for batch in batches:
            for row in range(batch.num_rows):
                n_terms = _numbers(batch, row, "n_terms")
                documents, words = documents + int((n_terms > 0).sum()), words + int(n_terms.sum())
                holders[_numbers(batch, row, "terms")] += _numbers(batch, row, "holders")
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict(
            {"term": np.concatenate([[-1, -2], held]), "total": np.concatenate([[documents, words], holders[held]])}
        )

    return task


class Block:
    """A block's lists with what each document gains from a term."""

    def __init__(self, batch: pa.RecordBatch, row: int, weights: np.ndarray, documents: int, words: int):
        self.ids = np.array([np.iinfo(np.int64).max if i is None else i for i in batch["ids"][row].as_py()], np.int64)
        self.unnamed = np.array([i is None for i in batch["ids"][row].as_py()], bool)
        self.terms, holders = _numbers(batch, row, "terms"), _numbers(batch, row, "holders")
        self.places, counts = _numbers(batch, row, "places"), _numbers(batch, row, "counts")
        self.ends = np.cumsum(holders)
        self.begins = self.ends - holders
        # In Python's integers, as a very long text among very many could pass 64 bits.
        norms = np.array([10 + 90 * n * documents // max(words, 1) for n in _numbers(batch, row, "n_terms").tolist()], np.int64)
        gains = 1_000_000_000 * counts // (1000 * counts + 8 * norms[self.places])
        self.gains = np.repeat(weights[self.terms], holders) * gains
        self.most = np.maximum.reduceat(self.gains, self.begins) if len(self.terms) else self.gains

    def lists(self, query: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(largest gain, places, gains) for each term of a query that adds anything here."""
        at = np.searchsorted(self.terms, query)
        query, at = query[at < len(self.terms)], at[at < len(self.terms)]
        at = at[(self.terms[at] == query) & (self.most[at] > 0)]
        return [(int(self.most[i]), self.places[b:e], self.gains[b:e]) for i, b, e in zip(at, self.begins[at], self.ends[at])]


def add_up(lists: list[tuple[int, np.ndarray, np.ndarray]], size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Several lists as one: each document with its sum, and the largest sum."""
    # Sums stay far below 2**53, where doubles are exact.
    sums = np.bincount(np.concatenate([p for _, p, _ in lists]), np.concatenate([g for *_, g in lists]), size)
    places = np.flatnonzero(sums)
    return int(sums.max()), places, sums[places].astype(np.int64)


def best_of(block: Block, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of documents that may be among the k best; those below `least` are left out."""
    size = len(block.ids)
    lists = block.lists(query)
    short = [x for x in lists if len(x[1]) < SHORT * size]
    lists = [x for x in lists if len(x[1]) >= SHORT * size] + ([add_up(short, size)] if short else [])
    lists.sort(key=lambda x: x[0])
    below = np.cumsum([0, *(most for most, *_ in lists)])  # what the lists before each one can add at most
    found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for begin in range(0, size, STEP):
        # Lists before this one can't lift a document to the k-th best score by themselves.
        driving = int(np.searchsorted(below[1:], max(least, 1)))
        if driving == len(lists):
            break
        inside = [(p, g, np.searchsorted(p, (begin, begin + STEP))) for _, p, g in lists[driving:]]
        sums = np.zeros(min(STEP, size - begin), np.int64)
        for places, gains, (low, high) in inside:
            sums[places[low:high] - begin] += gains[low:high]
        at = np.flatnonzero(sums)
        for i in range(driving - 1, -1, -1):
            at = at[sums[at] + below[i + 1] >= least]
            if not len(at):
                break
            _, places, gains = lists[i]
            where = np.minimum(np.searchsorted(places, at + begin), len(places) - 1)
            sums[at] += np.where(places[where] == at + begin, gains[where], 0)
        at = at[sums[at] >= max(least, 1)]
        if len(at):
            found, scores = np.append(found, at + begin), np.append(scores, sums[at])
            if len(scores) > k:
                # Ties with the k-th stay, as ids decide between them later.
                least = max(least, int(np.partition(scores, -k)[-k]))
                found, scores = found[scores >= least], scores[scores >= least]
    return found, scores


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, words: int, k: int) -> "callable":
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing, nothing.astype(bool))] * len(queries)
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(batch, row, weights, documents, words)
                for i, query in enumerate(queries):
                    scores, ids, unnamed = best[i]
                    places, more = best_of(block, query, k, int(scores[-1]) if len(scores) == k else 0)
                    if len(places):
                        scores, ids = np.append(scores, more), np.append(ids, block.ids[places])
                        unnamed = np.append(unnamed, block.unnamed[places])
                        order = np.lexsort((unnamed, ids, -scores))[:k]
                        best[i] = scores[order], ids[order], unnamed[order]
        sizes = [len(scores) for scores, *_ in best]
        if sum(sizes):
            scores, ids, unnamed = (np.concatenate(c) for c in zip(*best))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(ids, mask=unnamed), pa.array(scores)],
                names=["query", "doc_id", "score"],
            )

    return task


def _ranked(documents: DataFrame, rows: list[tuple[int | None, str]], k: int) -> DataFrame:
    """The k best documents for each query row."""
    spark = documents.sparkSession
    vocabulary: dict[bytes, int] = {}
    queries = [
        np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text.encode())}), np.int64) for _, text in rows
    ]
    text = F.col("text").cast("binary").alias("text")
    index = cut_lineage(documents.select(F.col("doc_id").cast("long"), text).mapInArrow(_index(vocabulary), _BLOCK))
    totals = index.mapInArrow(_totals(len(vocabulary)), "term long, total long").groupBy("term").agg(F.sum("total").alias("total"))
    held = {r["term"]: r["total"] for r in totals.collect()}  # one row for each term of the queries at most
    n, words = held.get(-1, 0), held.get(-2, 0)
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in held.items():
        if term >= 0:
            weights[term] = floor(1000 * log((2 * n + 2) / (2 * holders + 1)))
    found = index.mapInArrow(_search(queries, weights, n, words, k), "query long, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(rows)], "query long, item_id long")
    return found.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest score for each query: item_id, rank, doc_id, score.

    `documents` needs doc_id and text, `queries` item_id and text. Terms are runs
    of letters, digits and characters beyond ASCII; only A-Z are lower-cased. A
    term counts more the fewer documents hold it, the more often the document
    holds it, and the shorter the document is. Scores are whole numbers, so they
    don't depend on how the work is split; equal ones rank by ascending doc_id,
    null last. Documents without any term of a query are not ranked, so a query
    may get fewer than k rows or none.

    Null and empty texts hold no term and count for nothing. Each row of
    `documents` is a document of its own, repeated or not. Repeated query rows
    count once; rows that share an item_id but not the text are ranked apart.
    Queries are handled in groups of bounded size, with one index each.
    """
    rows = queries.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    total = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    groups = -(-total // QUERY_BYTES)
    found = []
    for group in range(groups):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        found.append(_ranked(documents, sorted((tuple(r) for r in own), key=lambda r: (r[0] is None, r)), k))
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)


def rank_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
