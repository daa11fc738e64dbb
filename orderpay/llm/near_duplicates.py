"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; the result names each document's component.

1. One permutation places each shingle on a ring, a second one labels the ring;
   coordinate k of a signature is the least label over the set after the labels
   are shifted by k (Li and Li, "C-MinHash", 2022). The lowest byte of each is
   stored, and signatures are cut into bands.
2. Texts with equal sets are one node, so copies never meet as pairs.
3. In each bucket of equal bands, every node is checked against one pivot.
4. Buckets that still hold several components compare nodes from different
   components block by block, first by signature, and only links leave a task.
Every link is confirmed on the two full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.llm.components import components
from orderpay.llm.frames import cut_lineage, pieces, runs, table, tidy
from orderpay.llm.shingles import WordNumbers, mix, shingle_sets

# At a similarity of exactly 0.75, 40 bands of 6 miss a pair with probability
# 0.0004, at 0.8 with 0.000005.
BANDS, ROWS = 40, 6
RING = 1 << 20
PERCENT = 75
# Of 240 coordinates, pairs at 0.75 agree on 0.75 with a deviation below 0.028.
PROMISING = 0.65
BLOCK = 512


@lru_cache(maxsize=1)
def _ring(coordinates: int) -> np.ndarray:
    """Row p holds the labels that a shingle at place p has in each shifted permutation."""
    labels = np.random.default_rng(20220).permutation(RING).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([labels, labels[:coordinates]]), coordinates)


def signature(shingles: np.ndarray, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """The circulant MinHash signature of one non-empty set of shingle hashes."""
    places = (mix(shingles + np.uint64(99)) >> np.uint64(44)).astype(np.int64)
    ring, least = _ring(coordinates), None
    for k in range(0, len(places), 64):
        part = ring[places[k : k + 64]].min(axis=0)
        least = part if least is None else np.minimum(least, part)
    return least


@tidy
def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = WordNumbers()
    for batch in batches:
        texts = batch["text"].to_pylist()
        for begin, end in pieces(texts):
            values, counts = shingle_sets(texts[begin:end], numbers)
            ends = np.cumsum(counts)
            some = np.flatnonzero(counts)
            signs = np.empty((len(some), BANDS * ROWS), np.int32)
            nodes = np.zeros(end - begin, np.uint64)
            for row, i in enumerate(some):
                own = values[ends[i] - counts[i] : ends[i]]
                signs[row] = signature(own)
                nodes[i] = np.add.reduce(mix(own ^ np.uint64(0xA5A5A5A5A5A5A5A5))) + np.uint64(counts[i])
            low = (signs & 0xFF).astype(np.uint8)
            at = iter(range(len(some)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(begin, end - begin),
                    batch["text_key"].slice(begin, end - begin),
                    pa.array(counts, pa.int64()),
                    pa.array(mix(nodes).view(np.int64), mask=counts == 0),
                    pa.array([low[next(at)].tobytes() if n else None for n in counts], pa.binary()),
                ],
                names=["doc_id", "text_key", "n_shingles", "node", "signature"],
            )


def _bands(signature: Column) -> Column:
    """A bucket for each band: the hash of its bytes in a stored signature."""
    band = lambda k: F.xxhash64(k, F.substring(signature, k * ROWS + 1, F.lit(ROWS)))
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)


@tidy
def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = WordNumbers()
    for batch in batches:
        texts = batch["text"].to_pylist()
        for begin, end in pieces(texts):
            values, counts = shingle_sets(texts[begin:end], numbers)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["node"].slice(begin, end - begin), pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))],
                names=["node", "shingles"],
            )


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    both = np.concatenate([x, y])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= PERCENT * (len(both) - common)


@tidy
def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between nodes of different components in one cell of a bucket.

    A cell holds the nodes of one block (side 0) or of two (sides 0 and 1). A
    pair that shares several bands is looked at only in the first of them.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    for whole in runs(batches, "cell", 2000):
        cell, node, component = (whole[c].to_numpy() for c in ("cell", "node", "component"))
        band, side, size = (whole[c].to_numpy() for c in ("band", "side", "n_shingles"))
        signs = np.frombuffer(b"".join(whole["signature"].to_pylist()), np.uint8).reshape(len(cell), -1)
        values = whole["shingles"].combine_chunks()
        edges = values.offsets.to_numpy()
        values = values.values.to_numpy()
        found = []
        cuts = np.flatnonzero(np.diff(cell)) + 1
        for begin, end in zip(np.concatenate([[0], cuts]), np.concatenate([cuts, [len(cell)]])):
            two = side[begin:end].any()
            for i in range(begin, end):
                if two and side[i]:
                    continue
                others = np.arange(begin if two else i + 1, end)
                keep = component[others] != component[i]
                if two:
                    keep &= side[others] == 1
                keep &= 100 * np.minimum(size[others], size[i]) >= PERCENT * np.maximum(size[others], size[i])
                others = others[keep]
                same = signs[others] == signs[i]
                near = same.mean(axis=1) >= PROMISING
                others, same = others[near], same[near]
                first = same.reshape(len(others), BANDS, ROWS).all(axis=2).argmax(axis=1)
                own = values[edges[i] : edges[i + 1]]
                found += [(node[i], node[j]) for j in others[first == band[i]] if _similar(own, values[edges[j] : edges[j + 1]])]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=schema)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    one = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    two = one.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return two.where(100 * common >= PERCENT * (F.size("x") + F.size("y") - common)).select("a", "b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    `documents` needs doc_id and text; other columns are ignored. component_id
    is the smallest doc_id reachable over links, the document's own included,
    and `kept` marks the document with that id. Texts that are null or without
    words are linked with nothing. A row without doc_id gets the component of
    its text, null if no such row has an id, and is not kept.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = cut_lineage(
        documents.mapInArrow(
            _sketches,
            "doc_id long, text_key long, n_shingles long, node long, signature binary",
        )
    )
    with_words = sketches.where("n_shingles > 0")
    # One row for each distinct set: that of its smallest doc_id. Null sorts before any id, so rows without one come last.
    ranked = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    least = with_words.groupBy("node").agg(F.min(ranked).alias("least"))
    nodes = cut_lineage(
        with_words.join(least, "node")
        .where(F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("text_key") == F.col("least.text_key")))
        .select("node", "doc_id", "text_key", "n_shingles", "signature")
        .dropDuplicates(["node"])
    )
    rows = nodes.select("node", "n_shingles", F.posexplode(_bands(F.col("signature"))).alias("band", "bucket"))
    buckets = rows.groupBy("band", "bucket").agg(F.min("node").alias("pivot"), F.count("*").alias("members")).where("members > 1")
    buckets = buckets.drop("members")
    members = cut_lineage(rows.join(buckets, ["band", "bucket"]))
    # Full sets of the nodes that share a bucket with another one.
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi")
    wanted = wanted.select("node", F.col("text_key").alias("key"), F.col("doc_id").alias("id"))
    texts = documents.join(wanted, F.col("text_key").eqNullSafe(F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
    sets = cut_lineage(
        texts.dropDuplicates(["node"]).select("node", "text").mapInArrow(_sets, "node long, shingles array<long>")
    )

    close = members.join(nodes.select(F.col("node").alias("pivot"), F.col("n_shingles").alias("m")), "pivot").where(
        f"node > pivot and 100 * least(n_shingles, m) >= {PERCENT} * greatest(n_shingles, m)"
    )
    links = cut_lineage(_confirmed(close.select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct(), sets))

    found = components(links)
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_buckets = (
        placed.groupBy("band", "bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        .where("low < high and n > 2")
        .select("band", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = (
        placed.select("band", "bucket", "node", "component", "n_shingles")
        .join(open_buckets, ["band", "bucket"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("side", (F.col("block") > F.col("other")).cast("int"))
        .withColumn("cell", F.xxhash64("band", "bucket", F.least("block", "other"), F.greatest("block", "other")))
        .join(nodes.select("node", "signature"), "node")
    )
    more = (
        cells.select("cell", "band", "node", "component", "n_shingles", "side", "signature")
        .join(sets, "node")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_links, "a long, b long")
    )
    found = components(links.union(more))

    ids = least.select("node", F.col("least.doc_id").alias("doc")).join(found, "node", "left")
    ids = ids.withColumn("component", F.coalesce("component", "node"))
    names = ids.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = ids.join(names, "component").select("node", "component_id")
    result = sketches.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return near_duplicates(table(spark, tables_dir, "documents"))
