"""Token ids of whole texts by a tokenizer file, for many texts at once."""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

VOCABULARY = "word_bpe_49k.json"
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
LATIN_END = "\u0250"
# Latin letters with punctuation after them; the dotted capital I has two characters in lower case.
_SIMPLE = re.compile(f"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+)([{re.escape(MARKS)}]*)")


def _spelled() -> list[str]:
    """The visible character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    points = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}
    return [chr(points[b]) for b in range(256)]


SPELLED = _spelled()


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Numbers(dict):
    """Numbers words in the order they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class Encoder:
    """Encodes texts without special tokens.

    Where a tokenizer drops white space and never joins words across it, each
    distinct word is encoded once and remembered, up to `limit` words; the ids
    are the same as for the whole text. Other tokenizers get whole texts.
    """

    def __init__(self, path: str, limit: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        plain = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        apart = plain("The") + plain("word,") + plain("1a") + plain("é")
        self.by_word = all(plain(gap + gap.join(("The", "word,", "1a", "é")) + gap) == apart for gap in (" ", "\n", "\t \n ", "\r\n"))
        self.model, self.marks = self.tokenizer.model, {"": []}
        letters = [f"{c}a{c}" for c in map(chr, range(ord("A"), ord(LATIN_END))) if c.isalpha() and c != "\u0130"]
        words = letters + ["ending,", "Ending.", "a-", "b)!"]
        self.plain = True
        expected = self._full(words)
        self.plain = self.by_word and [list(i) for i in self._ids_of([w.encode() for w in words])] == expected
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 12, np.int64)
        self.used = 0

    def _full(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _plain(self, word: str) -> list[int]:
        """The ids of a lower-case word of Latin letters, straight from the merge rules."""
        spelled = word if word.isascii() else "".join(map(SPELLED.__getitem__, word.encode()))
        return [t.id for t in self.model.tokenize(spelled)]

    def _ids_of(self, words: list[bytes]) -> Iterator[list[int]]:
        """The ids of each word. Most are Latin letters, perhaps with punctuation
        after them, which takes a quarter of the time of a full encoding."""
        texts = [w.decode("utf-8", "replace") for w in words]
        simple = [_SIMPLE.fullmatch(t) for t in texts] if self.plain else [None] * len(texts)
        rest = iter(self._full([t for t, s in zip(texts, simple) if not s]))
        known: dict[str, list[int]] = {}
        for found in simple:
            if not found:
                yield next(rest)
                continue
            core, marks = found.groups()
            core = core.lower()
            ids = known.get(core)
            if ids is None:
                ids = known[core] = self._plain(core)
            if marks:
                if marks not in self.marks:
                    self.marks[marks] = self._full([marks])[0]
                ids = ids + self.marks[marks]
            yield ids

    def _learn(self, words: list[bytes]) -> None:
        known = len(self.numbers) - len(words)
        # So many new lists, none of them in a cycle, would set off garbage
        # collection again and again, for a sixth of the time.
        collects = gc.isenabled()
        gc.disable()
        try:
            made = list(self._ids_of(words))
        finally:
            if collects:
                gc.enable()
        starts = self.used + np.concatenate([[0], np.cumsum(np.fromiter(map(len, made), np.int64, len(made)))])
        while starts[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while known + len(starts) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.ids[self.used : starts[-1]] = np.fromiter(chain.from_iterable(made), np.uint32, starts[-1] - self.used)
        self.starts[known : known + len(starts)] = starts
        self.used = int(starts[-1])

    def encode(self, texts: Sequence[str | None], end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each has.

        A null text is an empty one. With `end`, that id closes each text.
        """
        if not self.by_word:
            made = [e.ids for e in self.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
            counts = np.fromiter(map(len, made), np.int64, len(made))
            ids = np.concatenate([np.asarray(m, np.uint32) for m in made] or [np.empty(0, np.uint32)])
        else:
            words = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
            flat = [w for ws in words for w in ws]
            if len(self.numbers) > self.limit:
                self._forget()
            found = np.fromiter(map(self.numbers.__getitem__, flat), np.int64, len(flat))
            if self.numbers.new:
                self._learn(self.numbers.new)
                self.numbers.new = []
            begin = self.starts[found]
            each = self.starts[found + 1] - begin
            ends = np.cumsum(each)
            total = int(ends[-1]) if len(ends) else 0
            ids = self.ids[np.repeat(begin - (ends - each), each) + np.arange(total)]
            last = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
            until = np.concatenate([[0], ends])[last]
            counts = np.diff(until, prepend=0)
        if end is not None:
            ids = np.insert(ids, np.cumsum(counts), np.uint32(end))
            counts = counts + 1
        return ids, counts


@lru_cache(maxsize=1)
def encoder_of(path: str, limit: int = 400_000) -> Encoder:
    """The encoder of a tokenizer file. A worker process keeps it, with the words it has learned, for its next tasks."""
    return Encoder(path, limit)
