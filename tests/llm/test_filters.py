"""URL filter, licence texts and benchmark leaks on small made-up rows."""

import random

from pyspark.sql import functions as F

from orderpay.llm.decontamination import benchmark_leaks, edit_distance, item_words
from orderpay.llm.host_reputation import domain_of, filter_urls, host_reputation, suffix_of
from orderpay.llm.licenses import KNOWN, known_licenses, license_matches, published
from tests.llm.made_up import clashing, frame, odd_rows, sentence

PAGE = "page_id long, url string, bad boolean, host string, n string"


def test_rules_and_url_parts(spark):
    cases = [
        ("http://A.Example.NET/en/x?y#z", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("http://example.net/fr/", "example.net", "/fr/", "net/", "block"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("https://www.example.com/de/1", "www.example.com", "/de/1", "example.com/de/", "block"),
        ("ftp://x.org/fr/://y/", "x.org", "/fr/://y/", "org/fr/", "allow"),
        ("http://net?a=/", "net", "", None, "allow"),
        ("http://É.org#/fr/", "É.org", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("://", "", "", None, "allow"),
    ]
    rows = [(i, c[0], None, "h", "n") for i, c in enumerate(cases)] + [(None, "http://net/", False, None, None)] * 2
    got = filter_urls(spark.createDataFrame(rows, PAGE)).collect()
    assert len(got) == len(rows)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert found == {i: c[1:] for i, c in enumerate(cases)} | {None: ("net", "/", "net/", "block")}
    assert filter_urls(spark.createDataFrame([], PAGE)).collect() == []


def test_reputation_shrinks_with_few_labels(spark):
    outcomes = [("bad.a.org", True)] * 90 + [("bad.a.org", False)] * 10 + [("one.a.org", True)]
    outcomes += [(f"good{i}.b.com", j == 0) for i in range(10) for j in range(20)] + [("new.b.com", None), ("one.b.com", True)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()}
    assert 0.8 < got["bad.a.org"].share < 0.95 and got["bad.a.org"].bound > 0.5
    assert got["one.b.com"].share < 0.5 and got["one.b.com"].bound < 0.5
    assert got["good3.b.com"].share < got["new.b.com"].share + 0.1 < 0.4
    assert got["one.a.org"].share > got["one.b.com"].share
    assert all(0 <= r.bound <= r.share <= 1 for r in got.values())


def test_registered_domains(spark):
    cases = {
        "a.b.example.com": ("com", "example.com"),
        "www.shop.co.uk": ("co.uk", "shop.co.uk"),
        "x.loja.com.br": ("com.br", "loja.com.br"),
        "me.github.io": ("github.io", "me.github.io"),
        "a.b.city.kobe.jp": ("city.kobe.jp", "b.city.kobe.jp"),
        "co.uk": ("co.uk", "co.uk"),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    host = F.col("host")
    suffix = suffix_of(host, ("github.io", "city.kobe.jp"))
    rows = spark.createDataFrame([(h,) for h in cases], "host string").select(host, suffix.alias("suffix"), domain_of(host, suffix).alias("domain"))
    assert {r.host: (r.suffix, r.domain) for r in rows.collect()} == cases


def test_license_texts(spark):
    mit = KNOWN[0][1]
    rows = [
        (1, "Copyright (c) 2001 Someone\n\n" + mit.upper().replace("SUBLICENSE", "sub-license"), None, None, None),
        (2, "Some prose.\n\n  released under the M.I.T License\nMore.\nReleased under the MIT licence!\n", None, None, None),
        (3, mit + " And more.", None, None, None),
    ]
    got = license_matches(clashing(spark, rows + odd_rows(10)), known_licenses(spark)).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in got) == [(1, 0, "MIT"), (2, 4, "MIT")]
    assert license_matches(frame(spark, []), known_licenses(spark)).collect() == []


def test_whole_licenses_as_published(spark):
    texts = dict(reversed(published()))
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "Unlicense"} <= set(texts)
    # Made-up owners; titles and list marks as the files of real projects have them.
    owner = "Copyright (c) 2019, Some Owner. All rights reserved.\n\n"
    bsd = texts["BSD-3-Clause"].split("\n", 2)[2].replace("the copyright holder nor", "Some Owner nor")
    files = [
        ("MIT", "MIT License\n\n" + owner + KNOWN[0][1]),
        ("MIT", "The MIT License (MIT)\n\n" + owner + KNOWN[0][1]),
        ("ISC", "ISC License\n\n" + owner + KNOWN[1][1]),
        ("BSD-3-Clause", "BSD 3-Clause License\n\n" + owner + bsd),
        ("BSD-3-Clause", owner + bsd.replace("1. R", "* R").replace("2. R", "* R").replace("3. N", "* N")),
        ("Apache-2.0", texts["Apache-2.0"].split("   APPENDIX")[0]),
        ("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2019 Some Owner")),
        *texts.items(),
    ]
    rows = [(i, text, None, None, None) for i, (_, text) in enumerate(files)]
    got = license_matches(frame(spark, rows), known_licenses(spark)).where("line = 0").collect()
    assert {r.doc_id: r.license for r in got} == {i: name for i, (name, _) in enumerate(files)}


def test_benchmark_leaks(spark):
    rng = random.Random(6)
    items = [(i, sentence(rng, 10 + 4 * i, "ijklmnop").capitalize() + ".") for i in range(12)]
    items += [(90, None), (91, ""), (92, "too short"), (None, sentence(rng, 12, "qrst")), *items[:1]]
    rows, want = [], set()
    for i, (item, text) in enumerate(items[:12] * 3):
        words = text.split()
        if i >= 12:
            for _ in range(max(len(words) // 10, 1) if i < 24 else 6 + len(words) // 3):
                words[rng.randrange(len(words))] = sentence(rng, 1)
        if i < 24:
            want.add((i, item))
        rows.append((i, f"{sentence(rng, 30)} {' '.join(words)} {sentence(rng, 9)}", None, None, None))
    rows.append((50, items[15][1], None, None, None))
    want.add((50, None))
    got = benchmark_leaks(clashing(spark, rows + odd_rows(100)), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert all(r.edits == 0 and r.start_word == 30 for r in got if r.doc_id < 12)
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(frame(spark, rows), none).collect() == []


def least_edits(item, text):
    """The least number of word edits from an item to any passage of a text."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_equal_brute_force_with_short_items_and_scripts_without_spaces(spark):
    rng = random.Random(9)
    han = lambda n: "".join(chr(rng.randrange(0x4E00, 0x4E40)) for _ in range(n))
    items = [(i, sentence(rng, n, "abc")) for i, n in enumerate((1, 2, 3, 5, 7, 8, 9, 20, 31))]
    items += [(20 + i, han(n)) for i, n in enumerate((2, 6, 12, 40))]
    rows = []
    for i, (_, text) in enumerate(items * 3):
        if i >= len(items):  # an edit or two
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", " ", "d", "\u4e8c"]) + text[at + 1 :]
        rows.append((i, f"{sentence(rng, 12, 'abc')} {text}{han(3)} {sentence(rng, 5, 'abc')}", None, None, None))
    want = set()
    for doc_id, text, *_ in rows:
        for item_id, item in items:
            words = item_words(item)
            most = max(len(words) // 10, 1) if len(words) >= 8 else 0
            if least_edits(words, item_words(text)) <= most:
                want.add((doc_id, item_id))
    got = benchmark_leaks(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert {i for _, i in want} == {i for i, _ in items}


def test_edit_distance():
    import numpy as np

    assert edit_distance(np.array([1, 2, 3, 4]), np.array([1, 2, 3, 4, 9]), 2) == (0, 4)
    assert edit_distance(np.array([1, 2, 3, 4]), np.array([1, 3, 4, 9]), 2) == (1, 3)
    assert edit_distance(np.array([1, 2, 3, 4]), np.array([7, 8, 9, 6]), 2)[0] > 2
