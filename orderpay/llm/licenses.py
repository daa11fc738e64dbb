"""Licence texts found by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, title, copyright
line and a few spellings. All of these are normalised away, so one SHA-256 digest
stands for every copy, and a hash join with the known digests names the licence.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.llm.frames import table

# Spellings that licence texts use for one another.
EQUIVALENTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "merchantibility": "merchantability",
    "https": "http",
}

# Up to so many known digests (about 10 MB) go to every task; more are joined by a shuffle.
MOST_SENT = 100_000

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

# Title lines of licences, as `plain` leaves them at the top of a text.
_BSD = r"(?:(?:new|modified|revised|simplified|[023] clause|zero clause) )*bsd(?: (?:[023]|zero) clause)?(?: new or revised| simplified)?"
_NAMES = rf"mit|expat|isc|zlib|{_BSD}|apache|mozilla public|gnu (?:lesser )?general public|boost software"
TITLES = rf"\A\s*(?:(?:(?:the )?(?:{_NAMES})(?: license)?(?: mit| isc| expat)?(?: version \d.*)?|(?:the )?unlicense|version \d.*|http www apache org licenses) ?\n\s*)+"

# Many copies leave out the advice on how to apply the licence, which follows this line.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def published() -> tuple[tuple[str, str], ...]:
    """The texts in `license_texts`, each named by its SPDX identifier, with and without what follows the terms."""
    found = []
    for path in sorted(files("orderpay.llm").joinpath("license_texts").iterdir(), key=lambda p: p.name):
        text = path.read_text("utf-8")
        found.append((path.name.removesuffix(".txt"), text))
        if END_OF_TERMS in text:
            found.append((found[-1][0], text[: text.index(END_OF_TERMS)] + END_OF_TERMS))
    return tuple(found)


# Licence texts and the usual one-line notices, with their SPDX identifiers.
KNOWN = (
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.\n"""
        + _WARRANTY,
    ),
    (
        "0BSD",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted.\n"""
        + _WARRANTY,
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    *published(),
)


def plain(text: Column) -> Column:
    """Lower-case words with single spaces, line by line, in one spelling."""
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n\r]+", " ")
    for other, usual in EQUIVALENTS.items():
        words = F.regexp_replace(words, rf"\b{other}\b", usual)
    return F.regexp_replace(words, r" *[\n\r]+ *", "\n")


def canonical(words: Column) -> Column:
    """The form whose digest names a licence: `plain` words on one line, without title, copyright lines and BSD's list numbers and owner."""
    body = F.regexp_replace(words, r"(?m)^ ?(?:copyright\b.*(?:\d{4}|\byear\b|\byyyy\b).*|c \d{4}.*|all rights reserved ?)$", "")
    line = F.trim(F.regexp_replace(F.regexp_replace(body, TITLES, ""), r"\s+", " "))
    line = F.regexp_replace(line, r"\b[1-4] (redistributions (?:of source|in binary)|neither the name) ", "$1 ")
    return F.regexp_replace(line, r"\bneither the names? .{1,120}? nor the names of ", "neither the name nor the names of ")


def known_licenses(spark: SparkSession, texts: tuple[tuple[str, str], ...] = KNOWN) -> DataFrame:
    """(license, digest) of known texts."""
    known = spark.createDataFrame(list(texts), "license string, text string")
    return known.select("license", F.sha2(canonical(plain(F.col("text"))), 256).alias("digest")).dropDuplicates(["digest"])


def license_matches(documents: DataFrame, known: DataFrame) -> DataFrame:
    """One row per licence text found: doc_id, line, license, digest.

    `documents` needs doc_id and text, `known` license and digest. Line 0 is a
    whole document that is a licence text; numbers from 1 are single lines that
    are one by themselves, such as a notice, counting lines that are not empty.
    Null and empty texts match nothing.
    """
    texts = documents.where("text is not null").select("doc_id", plain(F.col("text")).alias("words"))
    texts = texts.select(
        "doc_id",
        canonical(F.col("words")).alias("whole"),
        F.split(F.trim(F.regexp_replace("words", r"^\n+|\n+$", "")), "\n").alias("lines"),
    )
    single = F.when(F.size("lines") > 1, F.col("lines")).otherwise(F.array())
    parts = texts.select("doc_id", F.posexplode(F.concat(F.array("whole"), single)).alias("line", "words"))
    digests = parts.where("words <> ''").select("doc_id", "line", F.sha2(F.trim("words"), 256).alias("digest"))
    known = known.select("license", "digest")
    if known.limit(MOST_SENT + 1).count() <= MOST_SENT:
        known = F.broadcast(known)
    return digests.join(known, "digest").select("doc_id", "line", "license", "digest")


def license_matches_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in the documents table."""
    return license_matches(table(spark, tables_dir, "documents"), known_licenses(spark))
