"""Language identification by cross-parsing entropy.

A text is cut greedily into the longest phrases that occur anywhere in a
language's sample (Ziv and Merhav, 1993). The fewer phrases it needs for its
length, the closer the text is to that language. The longest matches come from
a suffix automaton of each sample, stored as a table so that many stretches of
text take their next step at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.llm.frames import pieces, table, tidy

# Bounds of the training sample: documents drawn and characters kept per language.
SAMPLE_DOCUMENTS = 64
SAMPLE_CHARS = 24_000
STRETCH = 256
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter of each code point below 65536, a space for all else."""
    out = np.full(1 << 16, ord(" "), np.uint16)
    for point in range(1 << 16):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            out[point] = ord(low) if len(low) == 1 else point
    return out


def normalised(text: str | None) -> np.ndarray:
    """A text's letters as lower-case code points, other characters as single spaces."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(points) and points.max() >= 1 << 16:
        rare = [p for p in np.unique(points[points >= 1 << 16]) if not chr(p).isalpha()]
        points = np.where(np.isin(points, rare), ord(" "), np.minimum(points, 0xFFFD))
        low = np.where(points == 0xFFFD, 0xFFFD, _letters()[points])
    else:
        low = _letters()[points]
    gap = low == ord(" ")
    return low[~(gap & np.concatenate([[True], gap[:-1]]))]


class Parser:
    """Counts the phrases that stretches of text need against one sample."""

    def __init__(self, sample: np.ndarray, codes: np.ndarray, width: int):
        steps, link, length, last = [{}], [-1], [0], 0
        for c in codes[sample].tolist():
            state = len(steps)
            steps.append({})
            link.append(0)
            length.append(length[last] + 1)
            p = last
            while p >= 0 and c not in steps[p]:
                steps[p][c] = state
                p = link[p]
            if p >= 0:
                q = steps[p][c]
                if length[p] + 1 == length[q]:
                    link[state] = q
                else:
                    twin = len(steps)
                    steps.append(dict(steps[q]))
                    link.append(link[q])
                    length.append(length[p] + 1)
                    while p >= 0 and steps[p].get(c) == q:
                        steps[p][c] = twin
                        p = link[p]
                    link[q] = link[state] = twin
            last = state
        # A missing step ends the phrase (lowest bit) and starts the next one.
        start = np.ones(width, np.int32)
        for c, state in steps[0].items():
            start[c] = state * width * 2 + 1
        start[0] = 0
        self.next = np.tile(start, (len(steps), 1))
        for state, own in enumerate(steps):
            if own:
                self.next[state, list(own)] = np.fromiter(own.values(), np.int32) * width * 2
        self.next = self.next.ravel()
        self.bits = math.log2(max(len(sample), 2))

    def phrases(self, stretches: np.ndarray) -> np.ndarray:
        """`stretches` has a column for each stretch, filled up with code 0."""
        at = np.zeros(stretches.shape[1], np.int32)
        count = np.ones(stretches.shape[1], np.int32)
        for codes in stretches:
            step = self.next[at + codes]
            count += step & 1
            at = step >> 1
        return count


@lru_cache(maxsize=1)
def _parsers(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[Parser]]:
    texts = [normalised(text) for _, text in samples]
    known = np.unique(np.concatenate(texts)) if texts else np.empty(0, np.uint16)
    codes = np.ones(1 << 16, np.uint16)  # 0 fills up, 1 is any letter that no sample has
    codes[known] = np.arange(2, len(known) + 2)
    return codes, [Parser(text, codes, len(known) + 2) for text in texts]


def phrase_entropies(texts: list[str | None], samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Bits a character for each text (row) and language (column), and whether a text has letters."""
    codes, parsers = _parsers(samples)
    plain = [normalised(t) for t in texts]
    lengths = np.fromiter(map(len, plain), np.int64, len(plain))
    stretches = -(-lengths // STRETCH)
    grid = np.zeros((int(stretches.sum()), STRETCH), np.uint16)
    first = np.cumsum(stretches) - stretches
    flat = grid.reshape(-1)
    for text, begin in zip(plain, first):
        flat[begin * STRETCH : begin * STRETCH + len(text)] = codes[text]
    owner = np.repeat(np.arange(len(texts)), stretches)
    columns = np.ascontiguousarray(grid.T)
    bits = [
        np.bincount(owner, parser.phrases(columns), minlength=len(texts)) * parser.bits / np.maximum(lengths, 1)
        for parser in parsers
    ]
    return np.array(bits).reshape(len(parsers), len(texts)).T, np.array([bool((t != ord(" ")).any()) for t in plain])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def equal_parts(texts: list[str], chars: int) -> list[str]:
    """Beginnings of all texts with `chars` characters in total: what short texts leave over goes to longer ones."""
    parts = []
    for rest, text in zip(range(len(texts), 0, -1), sorted(texts, key=lambda t: (len(t), t))):
        parts.append(text[: chars // rest])
        chars -= len(parts[-1])
    return parts


def language_samples(
    documents: DataFrame, documents_per_language: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS
) -> tuple[tuple[str, str], ...]:
    """A bounded sample of labelled text for each value of `lang`.

    Texts are drawn by their hash, about `documents_per_language` different ones
    of each language and one at least, however often each occurs. Equal parts of
    them fill up to twice `chars` characters.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    labelled = labelled.select("lang", "text", F.xxhash64("text", F.lit("sample")).alias("key"))
    draw = F.pmod("key", F.lit(1 << 30)) / (1 << 30)
    different = labelled.select("lang", "key").distinct().groupBy("lang").agg(F.count("*").alias("texts"), F.min(draw).alias("least"))
    drawn = labelled.join(F.broadcast(different), "lang").where(draw <= F.greatest("least", documents_per_language / F.col("texts")))
    # Twice an equal part, as short texts leave room.
    most = F.ceil(4 * chars / F.least("texts", F.lit(documents_per_language))).cast("int")
    rows = drawn.select("lang", F.substring("text", F.lit(1), most).alias("text")).distinct().collect()
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"])
    samples = ((lang, " ".join(equal_parts(texts[lang], 2 * chars))) for lang in sorted(texts))
    return tuple((lang, text) for lang, text in samples if normalised(text).size)


def identify_languages(documents: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score, bits_per_char.

    Only the text decides. `lang_pred` is the language with the lowest
    cross-parsing entropy (ties: the first in the alphabet) and `score` how far
    the runner-up lies behind, from 0 to 1. A text that is null or has no
    letters, and any text if there are no samples, gives `und` with score 0.
    """

    @tidy
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [lang for lang, _ in samples]
        for batch in batches:
            texts = batch["text"].to_pylist()
            for begin, end in pieces(texts):
                bits, letters = phrase_entropies(texts[begin:end], samples)
                known = letters & (len(names) > 0)
                if names:
                    best = bits.argmin(axis=1)
                    ranked = np.sort(bits, axis=1)
                    low, after = ranked[:, 0], ranked[:, 1] if len(names) > 1 else np.full(len(bits), np.inf)
                    score = np.where(known, 1 - low / np.maximum(after, 1e-9), 0.0)
                else:
                    best, low, score = np.zeros(end - begin, int), np.zeros(end - begin), np.zeros(end - begin)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(begin, end - begin),
                        batch["held_out"].slice(begin, end - begin),
                        pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                        pa.array(score, pa.float64()),
                        pa.array(low, pa.float64(), mask=~known),
                    ],
                    names=["doc_id", "held_out", "lang_pred", "score", "bits_per_char"],
                )

    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(task, "doc_id long, held_out boolean, lang_pred string, score double, bits_per_char double")


def identify_languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    documents = table(spark, tables_dir, "documents")
    return identify_languages(documents, language_samples(documents))
