"""Ranked documents against a plain evaluation of every document."""

import math
import random
import re
from collections import Counter

import pytest

from orderpay.llm import lexical_search
from orderpay.llm.lexical_search import rank_documents
from tests.llm.made_up import clashing, frame, odd_rows, sentence

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute(documents, queries, k):
    held = [(i, Counter(TERM.findall(lowered(text)))) for i, text in documents]
    n, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    for item, text in queries:
        scores = []
        for i, counts in held:
            m = 10 + 90 * sum(counts.values()) * n // max(total, 1)
            score = 0
            for t in set(TERM.findall(lowered(text))) & set(counts):
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1)))
                score += w * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
            if score > 0:
                scores.append((-score, i is None, i))
        for rank, (score, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1):
            yield item, rank, i, -score


@pytest.mark.parametrize("block, step, short", [(16_000_000, 1024, 1 / 16), (4000, 7, 0.2), (900, 3, 1.1), (900, 5, 0.0)])
def test_same_ranking_as_every_document_scored(spark, monkeypatch, block, step, short):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "STEP", step)
    monkeypatch.setattr(lexical_search, "SHORT", short)
    rng = random.Random(5)
    # One-letter words are in most texts, longer ones in few.
    texts = [sentence(rng, rng.choice([1, 3, 20, 60]), "abcde") for _ in range(300)]
    texts += texts[:40] + ["ÀÉ x1-X1_x1 naïve", "àé"]
    rows = [(i * 7 % 1000, t, None, None, None) for i, t in enumerate(texts)] + odd_rows(2000)
    queries = [(i, sentence(rng, 12, "abcde")) for i in range(25)]
    queries += [(90, "X1, ÀÉ!"), (91, "nowhere"), (92, ""), (93, None), (94, "a a A"), (94, "a a A"), (None, "one two")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = sorted(map(str, (tuple(r) for r in rank_documents(frame(spark, rows).repartition(3), asked, 6).collect())))
    want = brute([r[:2] for r in rows], dict.fromkeys(q for q in queries if q[1]), 6)
    assert got == sorted(map(str, want))


def test_empty_tables_other_columns_and_groups_of_queries(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 20)
    documents = clashing(spark, [(3, "red apple"), (1, "apple Red"), (2, "pear"), (4, "plum")])
    queries = spark.createDataFrame([(1, "apple", 5), (2, "PEAR", 6), (3, "red", 7)], "item_id long, text string, rank int")
    got = {(r.item_id, r["rank"], r.doc_id) for r in rank_documents(documents, queries).collect()}
    assert got == {(1, 1, 1), (1, 2, 3), (2, 1, 2), (3, 1, 1), (3, 2, 3)}
    assert rank_documents(documents.limit(0), queries).collect() == []
    assert rank_documents(documents, queries.limit(0)).collect() == []
