"""Small made-up documents with the odd rows that every operator must bear."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns whose names the operators use themselves.
CLASHING = "doc_id long, text string, key string, node string, part string, size string, ids string"


def sentence(rng: random.Random, words: int, alphabet: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(words))


def odd_rows(first_id: int) -> list[tuple]:
    texts = [None, "", " \n", "one", "One", "two words", "é́ ß 日本 \U0001f600", "...", "a" * 5000, "a" * 5000]
    rows = [(first_id + i, t, None, None, None) for i, t in enumerate(texts)]
    return rows + [(None, "without an id", "en", None, 3), (None, None, None, None, None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def clashing(spark, rows):
    return spark.createDataFrame([(r[0], r[1], "k", "n", "p", "s", "i") for r in rows], CLASHING)
