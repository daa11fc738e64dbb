"""Near-duplicate components against all pairs of full shingle sets."""

import collections
import random
import re

import pytest

from orderpay.llm import near_duplicates as module
from orderpay.llm.components import components
from orderpay.llm.near_duplicates import near_duplicates
from tests.llm.made_up import clashing, frame, odd_rows, sentence


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for row, g in zip(rows, group):
        if row[0] is not None:
            least[g] = min(row[0], least.get(g, row[0]))
    return {(r[0], len(s), least.get(g), r[0] is not None and r[0] == least.get(g)) for r, s, g in zip(rows, sets, group)}


@pytest.fixture()
def rows():
    rng = random.Random(11)
    rows = []
    for group in range(12):
        base = sentence(rng, rng.choice([3, 30, 120])).split()
        for _ in range(rng.randint(1, 14)):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                words[rng.randrange(len(words))] = sentence(rng, 1)
            text = rng.choice([" ", "\n", "\t "]).join(words)
            rows.append((len(rows) * 7 % 501, text.upper() if rng.random() < 0.2 else text, None, None, None))
    return rows + odd_rows(1000)


@pytest.mark.parametrize("block", [512, 3])
def test_components_equal_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    got = near_duplicates(clashing(spark, rows).repartition(3)).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == expected(rows)


def test_copies_with_and_without_an_id(spark):
    rng = random.Random(3)
    alone, base = sentence(rng, 40), sentence(rng, 60)
    texts = [(None, alone), (8, alone), (5, alone), (None, base), (9, base), (2, base + " end")]
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    got = {tuple(r) for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == expected(rows)
    assert {r[0] for r in got if r[3]} == {5, 2}


def test_empty_table(spark):
    assert near_duplicates(frame(spark, [])).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = collections.defaultdict(set)
    for node, component in found:
        groups[component].add(node)
    assert groups == {1: set(range(1, 41)), 100: set(range(100, 130))}
