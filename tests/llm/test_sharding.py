"""Sharding against the definition of a minimax partition, and its slots."""

import collections
import random
import zlib

import pytest

from orderpay.llm import sharding
from orderpay.llm.sharding import least_capacity, shard_documents
from tests.llm.made_up import clashing, frame, odd_rows, sentence


def smallest(sizes, shards):
    """The least largest sum over all ways to cut, by dynamic programming."""
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [min([best[e], *(max(best[b], sum(sizes[b:e])) for b in range(e))]) for e in range(len(sizes) + 1)]
    return best[-1]


def test_least_capacity():
    rng = random.Random(4)
    for _ in range(60):
        sizes = [rng.choice([1, 5, 40, rng.randint(1, 99)]) for _ in range(rng.randint(1, 14))]
        shards = rng.randint(1, 5)
        assert least_capacity(sizes, shards) == smallest(sizes, shards)


@pytest.mark.parametrize("bits", [11, 2])
def test_shards(spark, monkeypatch, bits):
    monkeypatch.setattr(sharding, "STEP_BITS", bits)
    rng = random.Random(8)
    rows = [(i, sentence(rng, rng.randint(1, 60)), None, None, None) for i in range(150)]
    rows += [(200 + i, "the same text", None, None, None) for i in range(60)] + odd_rows(500)
    got = shard_documents(clashing(spark, rows).repartition(3), 4).collect()
    size = lambda t: len((t or "").encode()) + 1
    assert collections.Counter((r.doc_id, r.size, r.text_crc32) for r in got) == collections.Counter(
        (r[0], size(r[1]), zlib.crc32((r[1] or "").encode())) for r in rows
    )
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    shards_of = collections.defaultdict(set)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        shards_of[texts.get(r.doc_id) if r.doc_id is not None else r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in shards_of.values())
    # No cut of the same order has a smaller largest shard.
    hashed = spark.createDataFrame([(r[1],) for r in rows], "text string").selectExpr("shiftrightunsigned(xxhash64(text), 1) p", "text")
    groups = collections.Counter()
    for p, text in hashed.collect():
        groups[p] += size(text)
    largest = max(collections.Counter({s: sum(r.size for r in got if r.shard == s) for s in range(4)}).values())
    assert largest == smallest([groups[p] for p in sorted(groups)], 4)


def test_empty_table(spark):
    assert shard_documents(frame(spark, [])).collect() == []
