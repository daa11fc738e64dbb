"""Repeated passages against a count of every window."""

import collections
import random

import pyarrow as pa
import pytest

from corpus_pipeline import cut_repeated_spans
from orderpay.llm import repeated_spans
from orderpay.llm.frames import runs
from orderpay.llm.repeated_spans import remove_repeated_spans
from tests.llm.made_up import clashing, frame, odd_rows, sentence


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)


@pytest.fixture()
def rows():
    rng = random.Random(5)
    passages = [sentence(rng, 40) for _ in range(4)] + ["é" * 90, "ab" * 70]
    rows = []
    for i in range(60):
        parts = [sentence(rng, rng.randint(0, 50))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            parts += [p[rng.randint(0, 60) :], sentence(rng, rng.randint(0, 20))]
        rows.append((i, "".join(parts), "en", None, 1))
    return rows + rows[:5] + odd_rows(100)


@pytest.mark.parametrize("most_units", [3000, 3])
def test_every_repeated_window_goes(spark, rows, monkeypatch, most_units):
    monkeypatch.setattr(repeated_spans, "MOST_UNITS", most_units)
    got = remove_repeated_spans(clashing(spark, rows).repartition(3), 100).collect()
    want = [(r[0], *e) for r, e in zip(rows, expected([r[1] for r in rows], 100))]
    assert collections.Counter((*r[:4], bytes(r[4])) for r in got) == collections.Counter(want)


def test_large_batches_are_compared_in_small_tables():
    keys = [k for k in range(300) for _ in range(k % 7 + 1)] + [300] * 250 + [301] * 3
    batches = [pa.RecordBatch.from_pydict({"key": part}) for part in (keys[:1000], [], keys[1000:])]
    tables = [t["key"].to_pylist() for t in runs(batches, "key", 100)]
    assert sum(tables, []) == keys
    assert all(a[-1] < b[0] for a, b in zip(tables, tables[1:]))
    assert all(len(t) <= 125 for t in tables if 300 not in t) and max(map(len, tables)) <= 375


def test_empty_table(spark):
    assert remove_repeated_spans(frame(spark, [])).collect() == []


def test_pipeline_cuts_passages_of_51_words(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 7)))
    own = [" ".join(word() for _ in range(80)) for _ in range(4)]
    passage = " ".join(word() for _ in range(51))
    assert 250 <= len(passage) < 400
    rows = [(i, f"{text} {passage}" if i < 2 else text, None, None, None) for i, text in enumerate(own)]
    got = {r.doc_id: r.text.strip() for r in cut_repeated_spans(spark, frame(spark, rows), "").collect()}
    assert got == dict(enumerate(own))
