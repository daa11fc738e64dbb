"""Tokenising, packing and token files, against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderpay.llm import grammar, token_files
from orderpay.llm.packing import pack
from orderpay.llm.token_files import read_documents, read_token_files, write_token_files
from orderpay.llm.tokens import Encoder, default_tokenizer
from tests.llm.made_up import clashing, frame, odd_rows, sentence

ODD = [
    "word, Word,. don't x's a' (b) É, ÀÉÎ. ǅ ŉ ſ İx a_b a-b", "a<|endoftext|>b c", "é ́x", "\xa0a\x85b\x1cc",
    "Σας ΣΑΣ x", "İ I ı", "", " ", "it's 's 123 ab12", "​ ﻿a", "日本 語。x", "ﬁ ａ",
]


def plain_ids(text, end):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [end]


@pytest.fixture()
def rows():
    rng = random.Random(3)
    return [(i, sentence(rng, rng.randint(0, 90)), "en", None, 1) for i in range(40)] + odd_rows(100) + odd_rows(100)[:2]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_whole_text(name):
    path = os.path.join(os.path.dirname(default_tokenizer()), name)
    encoder, whole = Encoder(path, limit=5), Tokenizer.from_file(path)
    for _ in range(2):
        ids, counts = encoder.encode(ODD)
        parts = np.split(ids, np.cumsum(counts)[:-1])
        assert [p.tolist() for p in parts] == [whole.encode(t, add_special_tokens=False).ids for t in ODD]


def test_pieces_fill_sequences_without_gaps(spark, rows):
    pieces = sorted(pack(clashing(spark, rows).repartition(3), default_tokenizer(), 64, 1).collect(), key=lambda r: (r.sequence_id, r.offset))
    position, documents, current = 0, [], []
    for p in pieces:
        assert (p.sequence_id * 64 + p.offset, p.start, len(p.ids)) == (position, len(current), 4 * p.length)
        assert p.offset + p.length <= 64
        position += p.length
        current += np.frombuffer(p.ids, "<u4").tolist()
        if len(current) == p.doc_tokens:
            documents.append((p.doc_id, current))
            current = []
    key = lambda d: (d[0] is None, d[0] or 0, d[1])
    assert sorted(documents, key=key) == sorted(((r[0], plain_ids(r[1], 1)) for r in rows), key=key)


def test_token_files_round_trip(spark, rows, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_CHARS", 400)
    write_token_files(clashing(spark, rows).repartition(3), default_tokenizer(), f"{scratch}/files")
    got = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    start = 0
    for r in got:
        assert (r.start, len(r.ids)) == (start, 4 * r.n_tokens)
        start += r.n_tokens
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    checksums = lambda pairs: sorted((i is None, i or 0, zlib.crc32(b)) for i, b in pairs)
    assert checksums((r.doc_id, bytes(r.ids)) for r in got) == checksums(
        (r[0], np.array(plain_ids(r[1], 2), "<u4").tobytes()) for r in rows
    )
    asked = {3, 17, 100, 101, 108, None, 5000}
    chosen = spark.createDataFrame([(i, "x") for i in asked] * 2, "doc_id long, ids string")
    some = read_documents(spark, f"{scratch}/files", chosen).collect()
    want = [(r[0], plain_ids(r[1], 2)) for r in rows if r[0] is not None and r[0] in asked]
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in some) == sorted(want)
    assert all(len(r.ids) == 4 * r.n_tokens for r in some)


def test_empty_tables(spark, scratch):
    assert pack(frame(spark, []), default_tokenizer()).collect() == []
    write_token_files(frame(spark, []), default_tokenizer(), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").collect() == []


@pytest.mark.parametrize("alphabet", [1, 2, 9, 4000])
def test_grammar_gives_back_the_ids_and_any_part(alphabet):
    rng = np.random.default_rng(alphabet)
    ids = rng.integers(0, alphabet, 3000).astype(np.uint32)
    ids[1000:2000] = ids[:1000]
    made = grammar.compress(ids, least_uses=2)
    assert np.array_equal(grammar.expand(made), ids)
    assert len(made.symbols) < len(ids)
    lengths = grammar.expansion_lengths(made)
    for begin, end in ((0, 1), (0, 3000), (999, 1500), (2999, 3000)):
        assert np.array_equal(grammar.expand_part(made, lengths, begin, end), ids[begin:end])
    assert not len(grammar.expand(grammar.compress(ids[:0])))
