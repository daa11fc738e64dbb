"""Word shingles of whole texts as 64-bit hashes, in numpy, for many texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

SHINGLE_WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z (and no other letter) lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class WordNumbers(dict):
    """Numbers the words met so far and keeps a 64-bit hash of each, up to a bound.

    The hashes are the same in every worker (Python's own `hash` is seeded).
    """

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit
        self.hashes = np.zeros(1024, np.uint64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        if number >= len(self.hashes):
            self.hashes = np.concatenate([self.hashes, np.zeros_like(self.hashes)])
        self.hashes[number] = xxhash.xxh3_64_intdigest(word)
        return number

    def hashes_of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.hashes[found]


def shingle_sets(
    texts: Sequence[str | None], numbers: WordNumbers, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, and how many each text has.

    The hashes lie one text after another, ascending within a text. A text with
    fewer than `width` words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    words = [words_of(t) for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = numbers.hashes_of([w for ws in words for w in ws])
    short = (counts > 0) & (counts < width)
    made = np.where(short, 1, np.maximum(counts - width + 1, 0))
    # A window of `width` words starts at each position; windows that run into
    # the next text are cut away, and short texts are hashed by themselves.
    padded = np.concatenate([flat, np.zeros(width, np.uint64)])
    value = np.full(len(flat), width, np.uint64)
    for k in range(width):
        value = mix(value + padded[k : k + len(flat)])
    first = np.cumsum(counts) - counts
    for i in np.flatnonzero(short):
        alone = np.full(1, counts[i], np.uint64)
        for k in range(counts[i]):
            alone = mix(alone + flat[first[i] + k])
        value[first[i]] = alone[0]
    owner = np.repeat(np.arange(len(counts)), made)
    start = np.repeat(first - (np.cumsum(made) - made), made) + np.arange(len(owner))
    value = value[start]
    ends = np.cumsum(made)
    for begin, end in zip(ends - made, ends):
        value[begin:end].sort()
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[fresh], np.bincount(owner[fresh], minlength=len(counts))
