"""Nearest neighbours against brute force."""

import numpy as np

from orderpay.llm import vector_search
from orderpay.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, size string, ids string"


def brute(rows, queries, k):
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v, *_ in rows if i is not None and v and None not in v]
    usable = [(i, v) for i, v in usable if np.isfinite(v).all() and v.any()]
    for q, a in usable:
        if q in queries:
            scores = [(-(a * b).sum() / np.sqrt((a * a).sum()) / np.sqrt((b * b).sum()), i) for i, b in usable if i != q and len(a) == len(b)]
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
                yield q, rank, i, -score


def test_exact_neighbours_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 70)
    monkeypatch.setattr(vector_search, "ROUND_BYTES", 3000)  # several rounds of queries
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 24))
    made = (centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 24)) * 0.7).astype(np.float32)
    made[50:80] = made[50]  # copies, so that ties are decided by id
    rows = [(i, v.tolist(), "s", "i") for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [(None, [1.0] * 24, None, None)]
    vectors = spark.createDataFrame(rows + rows[:60], SCHEMA).repartition(3)  # repeated rows count once
    got = nearest(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()
    want = list(brute(rows, {i for i in range(0, 2000, 10)}, 5))
    found = {(r.query_id, r.vec_id) for r in got}
    assert len(got) == len(want)
    assert len(found & {(q, i) for q, _, i, _ in want}) >= 0.99 * len(want)
    ranks = {(r.query_id, r.rank): r.score for r in got}
    assert all(abs(ranks[q, rank] - score) < 1e-9 for q, rank, _, score in want if (q, rank) in ranks)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest(few, few.where("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert nearest(few.limit(0), few.limit(0)).collect() == []
