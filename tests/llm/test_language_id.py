"""Language identification on made-up languages that differ in their letters' order."""

import random

from orderpay.llm.language_id import equal_parts, identify_languages, language_samples, phrase_entropies
from tests.llm.made_up import clashing, frame, odd_rows

# Made-up languages: each builds its words from syllables of its own.
SYLLABLES = {"xa": ["the", "tion", "ing", "wh"], "xb": ["eau", "çon", "oi", "ment"], "xc": ["sch", "ung", "über", "ei"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_documents_are_recognised(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, lang := rng.choice(list(SYLLABLES)), rng.randint(4, 80)), lang, None, 1) for i in range(400)]
    documents = frame(spark, rows)
    got = {r.doc_id: r for r in identify_languages(documents, language_samples(documents)).collect()}
    held_out = [r for r in rows if got[r[0]].held_out]
    assert 60 < len(held_out) < 140
    assert all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[r[0]].lang_pred == r[2] for r in held_out) >= 0.98 * len(held_out)


def test_copies_do_not_crowd_out_a_language(spark):
    rng = random.Random(4)
    copy, others = text(rng, "xa", 30), [text(rng, "xa", 30) for _ in range(100)]
    rows = [(i, t, "xa", None, 1) for i, t in enumerate([copy] * 9900 + others)]
    ((lang, sample),) = language_samples(frame(spark, rows))
    assert lang == "xa" and sum(t in sample for t in others) > 30


def test_every_drawn_text_has_an_equal_part(spark):
    rows = [(4 * i, letter * 5000, "xa", None, 1) for i, letter in enumerate("abcdefghijklmnopqrstuvwxyz")]
    ((_, sample),) = language_samples(frame(spark, rows), 64, 1300)
    counts = [sample.count(letter) for letter in set(sample) - {" "}]
    assert len(counts) > 12 and max(counts) - min(counts) <= 1
    assert 2 * 1300 - len(counts) <= sum(counts) <= 2 * 1300
    assert sorted(equal_parts(["a" * 9, "b", "c" * 9], 11)) == ["a" * 5, "b", "c" * 5]


def test_odd_rows_and_no_samples(spark):
    samples = (("xa", "the tion " * 50), ("xb", "eau oi ment " * 50))
    rows = odd_rows(0)
    got = identify_languages(clashing(spark, rows), samples).collect()
    assert len(got) == len(rows)
    letters = {r[0]: any(c.isalpha() for c in r[1] or "") for r in rows if r[0] is not None}
    for r in got:
        if r.doc_id is not None:
            assert (r.lang_pred != "und") == letters[r.doc_id]
            assert r.lang_pred != "und" or r.score == 0
    assert {r.lang_pred for r in identify_languages(frame(spark, rows), ()).collect()} == {"und"}
    assert language_samples(frame(spark, [])) == ()
    assert identify_languages(frame(spark, []), samples).collect() == []


def test_phrases_are_the_longest_matches():
    sample = "abcabdabx cab"
    bits, _ = phrase_entropies(["abcab dab", "abdabx"], (("s", sample),))
    per_phrase = bits[1, 0] * 6  # the text occurs whole, so it is one phrase
    phrases, rest = 0, "abcab dab"
    while rest:
        size = max(k for k in range(1, len(rest) + 1) if k == 1 or rest[:k] in sample)
        phrases, rest = phrases + 1, rest[size:]
    assert round(bits[0, 0] * 9 / per_phrase, 6) == phrases
