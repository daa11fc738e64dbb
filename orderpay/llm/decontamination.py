"""Benchmark items inside documents, found by word edit distance.

Candidate windows have the length of an item. The CGK random walk (Chakraborty,
Goldenberg and Koucky, 2016) copies a window's words in order, each once or
several times by coin flips that depend on step and word. Windows a few edits
apart then agree in most places, so hashes of a few sampled places meet often.
Several walks with several samples each reach the recall wanted, and an exact
edit distance decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.llm.frames import pieces, table, tidy
from orderpay.llm.shingles import mix, words_of

# An item leaks if a passage is within this share of its words by edit distance.
MOST_EDITS = 0.1
# Items with fewer words must occur exactly, as a passage a word apart is often chance.
LEAST_WORDS = 8
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Han. Each character counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3001-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
WALKS, SAMPLES, PLACES = 6, 6, 4
TEXT_CHARS = 6_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
ITEM_BYTES = 4_000_000
_PAIR_BITS = 22
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class Vocabulary(dict):
    """The number of each word of the items, 0 for any other word; punctuation around a word is ignored."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 600_000:
            for other in [w for w, n in self.items() if not n]:
                del self[other]
        number = self[word] = self.get(word.strip(MARKS), 0)
        return number


def item_words(text: str) -> list[bytes]:
    """The words of a text, and each character of scripts without spaces."""
    if not text.isascii() and UNSPACED.search(text):
        text = UNSPACED.sub(r" \g<0> ", text)
    return words_of(text)


def _sequences(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` words from each place."""
    count = max(len(words) - length + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for k in range(length):
        hashes = mix(hashes * _ODD + words[k : k + count].astype(np.uint64))
    return hashes


def edit_distance(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int]:
    """The least number of word edits from `item` to a beginning of `text`, and its length."""
    row = np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        change = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        new = np.concatenate([[i], change])
        row = np.minimum.accumulate(new - np.arange(len(new))) + np.arange(len(new))
        if row.min() > most:
            return most + 1, 0
    return int(row.min()), int(row.argmin())


def _pairs(words: np.ndarray) -> np.ndarray:
    """A slot for each pair of neighbouring words."""
    both = (words[:-1].astype(np.uint64) << np.uint64(32)) | words[1:].astype(np.uint64)
    return (mix(both) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)


def _coded(words: np.ndarray, padding: int = 0) -> np.ndarray:
    """Word numbers from 1, as a walk takes them, with `padding` unknown words after them."""
    coded = np.ones(len(words) + padding, np.uint64)
    coded[: len(words)] += words.astype(np.uint64)
    return coded


@lru_cache(maxsize=None)
def _walks(length: int) -> list[tuple[np.ndarray, list[list[int]]]]:
    """For each walk over a window, every step's coin and the samples that take its word.

    The last fifth of a walk is left out, as edits shift it most.
    """
    random, walks = np.random.default_rng(length), []
    for _ in range(WALKS):
        places = random.integers(0, int(1.6 * length), (SAMPLES, PLACES))
        steps = int(places.max()) + 1
        taken = [[int(s) for s, p in zip(*np.nonzero(places == step))] for step in range(steps)]
        walks.append((random.integers(1 << 62, 1 << 63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1), taken))
    return walks


def _meetings(hashes: np.ndarray, owners: np.ndarray, asked: np.ndarray) -> Iterator[tuple[int, int]]:
    """(owner, place in `asked`) of every equal pair; `hashes` ascend."""
    low, high = (np.searchsorted(hashes, asked, side) for side in ("left", "right"))
    meet = high - low
    at = np.repeat(low - (np.cumsum(meet) - meet), meet) + np.arange(meet.sum())
    return zip(owners[at].tolist(), np.repeat(np.arange(len(asked)), meet).tolist())


class Items:
    """Benchmark items with their walks' hashes, by length."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        self.vocabulary = Vocabulary()
        self.ids, self.words = [], []
        for item_id, text in items:
            words = [w.strip(MARKS) for w in item_words(text)]
            if any(words):
                for w in words:
                    if not self.vocabulary.get(w):
                        self.vocabulary[w] = len(self.vocabulary) + 1
                self.ids.append(item_id)
                self.words.append(np.array([self.vocabulary[w] for w in words]))
        self.neighbours = np.zeros(1 << _PAIR_BITS, bool)
        for words in self.words:
            self.neighbours[_pairs(words)] = True
        lengths = np.array([len(w) for w in self.words], np.int64)
        self.most = np.where(lengths < LEAST_WORDS, 0, np.maximum((lengths * MOST_EDITS).astype(int), 1))
        self.short, self.groups, self.seen = [], [], np.zeros(1 << _PAIR_BITS, bool)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            if length < LEAST_WORDS:
                hashes = np.concatenate([_sequences(self.words[i], length) for i in own])
                order = np.argsort(hashes)
                self.short.append((int(length), hashes[order], own[order]))
                continue
            flat = np.concatenate([np.append(self.words[i], np.zeros(length, int)) for i in own])
            hashes = self.hashes(_coded(flat), np.arange(len(own)) * 2 * length, int(length))
            self.seen[(hashes >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)] = True
            order = np.argsort(hashes.ravel(), kind="stable")
            self.groups.append((int(length), int(self.most[own[0]]), hashes.ravel()[order], np.repeat(own, hashes.shape[1])[order]))

    def hashes(self, words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """A hash for each start (row), walk and sample (columns) of the window from there, over `_coded` words."""
        out = np.zeros((WALKS * SAMPLES, len(starts)), np.uint64)
        for walk, (coins, taken) in enumerate(_walks(length)):
            at = starts.copy()
            for coin, samples in zip(coins, taken):
                word = words[at]
                for sample in samples:
                    value = out[walk * SAMPLES + sample]
                    value += word
                    value *= _ODD
                at += ((word * coin) >> np.uint64(63)).astype(np.int64)
        return mix(out + np.arange(len(out), dtype=np.uint64)[:, None]).T

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, start) of windows that share a hash with an item. Texts end with a 0."""
        for length, hashes, owners in self.short:
            yield from _meetings(hashes, owners, _sequences(words, length))
        longest = max((length for length, *_ in self.groups), default=0)
        known = np.zeros(len(words) + longest, np.int32)
        np.cumsum(self.neighbours[_pairs(words)] & (words[:-1] > 0) & (words[1:] > 0), out=known[1 : len(words)])
        known[len(words) :] = known[len(words) - 1]
        coded = _coded(words, 2 * longest)
        for length, most, hashes, owners in self.groups:
            # An edit breaks up to two pairs of neighbours, and each added word
            # moves one more pair beyond the window.
            within = known[length - 1 : length - 1 + len(words)] - known[: len(words)]
            starts = np.flatnonzero(within >= length - 1 - 3 * most)
            if not len(starts):
                continue
            own = self.hashes(coded, starts, length)
            row, column = np.nonzero(self.seen[(own >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)])
            yield from {(item, int(starts[row[k]])) for item, k in _meetings(hashes, owners, own[row, column])}

    def find(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(start, words, item, edits) of every passage close enough to an item."""
        exact: dict[int, list[int]] = {}
        rest = []
        for item, start in self.candidates(words):
            if np.array_equal(words[start : start + len(self.words[item])], self.words[item]):
                exact.setdefault(item, []).append(start)
                yield start, len(self.words[item]), item, 0
            else:
                rest.append((item, start))
        for item, start in rest:
            own, most = self.words[item], int(self.most[item])
            if any(abs(start - other) <= most for other in exact.get(item, ())):
                continue  # the same passage, a few words off
            text = words[start : start + len(own) + most]
            edits, size = edit_distance(own, text, most)
            if edits <= most:
                yield start, size, item, edits


@lru_cache(maxsize=1)
def _prepared(items: tuple[tuple[int, str], ...]) -> Items:
    return Items(items)


def _leaks(documents: DataFrame, items: tuple[tuple[int, str], ...]) -> DataFrame:
    @tidy
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _prepared(items)
        for batch in batches:
            texts, ids = batch["text"].to_pylist(), batch["doc_id"].to_pylist()
            rows = []
            for begin, end in pieces(texts, TEXT_CHARS):
                words = [item_words(t or "") for t in texts[begin:end]]
                # A 0 after each text keeps passages from running on into the next.
                numbers = np.array([n for ws in words for n in (*map(known.vocabulary.__getitem__, ws), 0)], np.int64)
                first = np.cumsum([0, *(len(ws) + 1 for ws in words)])
                closest: dict[tuple[int, int], tuple[int, int, int]] = {}
                for start, size, item, edits in known.find(numbers):
                    text = int(np.searchsorted(first, start, "right")) - 1
                    found = (edits, start - int(first[text]), size)
                    closest[text, item] = min(found, closest.get((text, item), found))
                rows += [(ids[begin + t], known.ids[i], at, size, edits) for (t, i), (edits, at, size) in closest.items()]
            names = ["doc_id", "item_id", "start_word", "n_words", "edits"]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return documents.select("doc_id", "text").mapInArrow(
        task, "doc_id long, item_id long, start_word long, n_words long, edits long"
    )


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, start_word, n_words, edits.

    `documents` needs doc_id and text, `benchmark` item_id and text. Words are
    compared without case of A-Z and without punctuation around them. The row
    tells the closest passage, which is within a tenth of the item's words
    (one word at least); items of fewer than eight words must occur exactly. In
    scripts without spaces each character counts as a word. Null texts and items
    without words take no part. Items travel to the tasks in blocks of bounded size; a benchmark of
    several blocks costs as many passes over the documents.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-total // ITEM_BYTES)
    found = _leaks(documents, ()) if not blocks else None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        more = _leaks(documents, tuple(sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r))))
        found = more if found is None else found.union(more)
    return found


def benchmark_leaks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that the documents table contains."""
    return benchmark_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
