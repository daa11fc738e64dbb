"""Shards of nearly equal size that keep equal texts together, by minimax contiguous partition.

Texts are ordered by a 63-bit hash, so equal texts are neighbours and form one
atomic group. The shards are 16 (or any number of) consecutive stretches of that
order whose largest is as small as possible. The least capacity is found by
binary search over the group sizes with a greedy check. The search sees sums of
hash ranges and splits only the ranges at which a cut falls, so what it holds
does not grow with the data.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpay.llm.frames import cut_lineage, table

SHARDS = 16
PLACE_BITS = 63
STEP_BITS = 11
ROWS_PER_CELL = 100_000


class Range(NamedTuple):
    """The groups whose place starts with `prefix` in its first `bits` bits."""

    first: int
    bits: int
    prefix: int
    size: int
    atomic: bool


def cuts(sizes: list[int], capacity: int) -> list[int]:
    """Where greedy shards of at most `capacity` end: the index of each first item left out."""
    sums, ends, begin = [0, *accumulate(sizes)], [], 0
    while begin < len(sizes):
        end = bisect_right(sums, sums[begin] + capacity) - 1
        if end == begin:
            return [*ends, *[begin] * len(sizes)]  # an item larger than the capacity
        ends.append(end)
        begin = end
    return ends


def least_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity with which `shards` consecutive shards hold all items."""
    low, high = max([0, *sizes, -(-sum(sizes) // shards)]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(cuts(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def _ranges(rows: DataFrame, within: list[Range]) -> list[Range]:
    """The next finer ranges, with the size of each and whether one group fills it."""
    found = []
    for bits in sorted({r.bits for r in within}):
        finer = min(bits + STEP_BITS, PLACE_BITS)
        coarse = [r.prefix for r in within if r.bits == bits]
        inside = rows if not bits else rows.where(F.shiftright("place", PLACE_BITS - bits).isin(coarse))
        sums = inside.groupBy(F.shiftright("place", PLACE_BITS - finer).alias("prefix")).agg(
            F.sum("size").alias("size"), F.min("place").alias("low"), F.max("place").alias("high")
        )
        found += [Range(r["low"], finer, r["prefix"], r["size"], r["low"] == r["high"]) for r in sums.collect()]
    return found


def shard_starts(rows: DataFrame, shards: int) -> list[int]:
    """The first place of every shard but the first. `rows` has `place` and `size`."""
    ranges = sorted(_ranges(rows, [Range(0, 0, 0, 0, False)]))
    while True:
        sizes = [r.size for r in ranges]
        best = least_capacity(sizes, shards)
        ends = [e for e in cuts(sizes, best) if e < len(sizes)]
        # The capacity is the least for the groups, too, if the next smaller one
        # fails at ranges that hold a single group each.
        blocking = {e for e in cuts(sizes, best - 1)[:shards] if e < len(sizes)} if best else set()
        ideal = -(-sum(sizes) // shards)
        split = [ranges[i] for i in sorted(blocking) if not ranges[i].atomic] if best > ideal else []
        if not split:
            return [ranges[e].first for e in ends]
        kept = [r for r in ranges if r not in set(split)]
        ranges = sorted(kept + _ranges(rows, split))


def _slots(rows: DataFrame, cells: int) -> DataFrame:
    """Number the rows of each shard from 0, counting in cells that no large group fills."""
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id", "place"), F.lit(cells)))
    counts = rows.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inner = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("place", "doc_id"))
    return rows.withColumn("inner", inner).join(before, ["shard", "cell"]).withColumn("slot", F.col("before") + F.col("inner") - 1)


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    `documents` needs doc_id and text. A document's size is its text's UTF-8
    bytes plus one, a null text having none. The law is always `bytes`, so
    grown_shard is null. Equal texts share a shard. Slots count a shard's rows
    from 0 without gaps; rows that repeat have slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    place: Column = F.shiftrightunsigned(F.xxhash64("text"), 1)
    rows = cut_lineage(
        documents.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
            F.crc32(text).alias("text_crc32"),
            place.alias("place"),
        )
    )
    starts = shard_starts(rows, shards)
    shard = sum(((F.col("place") >= s).cast("int") for s in starts), F.lit(0))
    cells = max(shards, -(-rows.count() // (shards * ROWS_PER_CELL)))
    numbered = _slots(rows.withColumn("shard", shard), cells)
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def shard_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table in 16 shards of nearly equal bytes."""
    return shard_documents(table(spark, tables_dir, "documents"))
