"""Byte passages that occur more than once in a corpus, found on suffix arrays.

A suffix array of the whole corpus would be one structure for all tasks. Instead
each window of 400 bytes names an anchor, the 128 bytes in it with the least
hash; equal windows name equal anchors. Windows next to each other that share an
anchor form a unit. Units are then compared only with units of the same anchor:
a task lines them up in one text, and the intervals of its Burrows-Wheeler
transform tell which windows repeat. Equal units travel as one with a count,
which alone tells that all their windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.llm.frames import cut_lineage, pieces, ranges, runs, table, tidy
from orderpay.llm.shingles import mix
from orderpay.llm.suffixes import repeated_starts

LENGTH = 400
ANCHOR = 128
# Windows of one slice of a long text, so that memory stays bounded.
SLICE = 100_000
# Text that one step cuts.
CUT_BYTES = 4_000_000
# Units lined up in one text, and the most of one anchor that a task compares so.
UNITS = 1000
MOST_UNITS = 3000
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_SEPARATOR = np.full(1, 254, np.uint8)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Hasher:
    """Hashes of all stretches of one length in a byte text, from sums modulo 2**64."""

    def __init__(self) -> None:
        self.values = mix(np.arange(1, 257, dtype=np.uint64))
        self.up, self.down = _powers(_ODD, 1), _powers(_INVERSE, 1)

    def sums(self, text: np.ndarray) -> np.ndarray:
        if len(text) + 1 > len(self.up):
            size = max(len(text) + 1, 2 * len(self.up))
            self.up, self.down = _powers(_ODD, size), _powers(_INVERSE, size)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.values[text] * self.up[: len(text)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, begin: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((sums[end] - sums[begin]) * self.down[: len(sums)][begin])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    count = len(values) - width + 1
    filled = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    filled[: len(values)] = values
    grid = filled.reshape(-1, width)
    left = np.minimum.accumulate(grid, axis=1).ravel()
    right = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:count], left[width - 1 : width - 1 + count])


def units(text: np.ndarray, starts: np.ndarray, hasher: Hasher, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor hash and unit hash of each unit.

    `starts` marks the windows to look at. The hashes do not depend on what
    stands around a unit.
    """
    sums = hasher.sums(text)
    hashes = hasher.between(sums, slice(0, len(text) - anchor + 1), slice(anchor, len(text) + 1))
    low = np.uint64(0xFFFFFFFF)
    # The place in the lower half breaks ties in favour of the first.
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (_least(ranked, length - anchor + 1) & low).astype(np.int64)
    chosen[~starts[: len(chosen)]] = -1
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    first = first[chosen[first] >= 0] if len(first) else first
    change = np.append(np.flatnonzero(np.diff(chosen)) + 1, len(chosen))
    count = change[np.searchsorted(change, first, "right")] - first
    return first, count, hashes[chosen[first]], hasher.between(sums, first, first + count + length - 1)


def _units_task(length: int, anchor: int) -> "callable":
    names = ["doc_id", "key", "first", "count", "anchor", "unit"]

    @tidy
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            texts = [t.encode("utf-8", "replace") for t in batch["text"].to_pylist()]
            for begin, end in pieces(texts, SLICE):
                sizes = np.array([len(t) for t in texts[begin:end]])
                ends = np.cumsum(sizes)
                joined = np.frombuffer(b"".join(texts[begin:end]), np.uint8)
                for at in range(0, len(joined) - length + 1, SLICE):
                    part = joined[at : at + SLICE + length - 1]
                    window = at + np.arange(len(part) - length + 1)
                    owner = np.searchsorted(ends, window, "right")
                    inside = window + length <= ends[owner]
                    # Units end where a text ends, as the windows across it are left out.
                    first, count, anchors, hashes = units(part, inside, hasher, length, anchor)
                    row = owner[first]
                    yield pa.RecordBatch.from_arrays(
                        [batch[c].take(pa.array(begin + row)) for c in names[:2]]
                        + [
                            pa.array(at + first - (ends - sizes)[row]),
                            pa.array(count.astype(np.int32)),
                            pa.array(anchors.view(np.int64)),
                            pa.array(hashes.view(np.int64)),
                        ],
                        names=names,
                    )

    return task


def _stretches(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"from": int(a), "to": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _cut_units(length: int) -> "callable":
    """Take the bytes of the units asked for from each text."""

    @tidy
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, asked in zip(batch["text"], batch["asked"]):
                raw = text.as_py().encode("utf-8", "replace")
                rows = asked.as_py()
                for row in rows:
                    row["bytes"] = raw[row["first"] : row.pop("first") + row["count"] + length - 1]
                yield pa.RecordBatch.from_pylist(rows, schema=_UNIT_BYTES)

    return task


_UNIT_BYTES = pa.schema(
    [("anchor", pa.int64()), ("unit", pa.int64()), ("count", pa.int32()), ("copies", pa.int32()), ("units", pa.int64()), ("bytes", pa.binary())]
)
_REPEATS = "anchor long, unit long, count int, repeats array<struct<from:long,to:long>>"


def _compare(length: int) -> "callable":
    """Which windows of each unit repeat among the units of its anchor."""

    @tidy
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in runs(batches, "anchor", UNITS):
            parts, first, at = [], [], 0
            for raw in whole["bytes"].to_pylist():
                first.append(at)
                parts += [np.frombuffer(raw, np.uint8), _SEPARATOR]
                at += len(raw) + 1
            flags = repeated_starts(np.concatenate(parts), length)
            found = [_stretches(flags[a : a + n]) for a, n in zip(first, whole["count"].to_pylist())]
            result = whole.select(["anchor", "unit", "count"]).append_column(
                "repeats", pa.array(found, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))
            )
            yield from result.filter(pa.array([bool(f) for f in found])).combine_chunks().to_batches()

    return task


def _windows(length: int) -> "callable":
    """A hash for each window of a unit."""

    @tidy
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for row in batch.to_pylist():
                text = np.frombuffer(row.pop("bytes"), np.uint8)
                sums = hasher.sums(text)
                hashes = hasher.between(sums, slice(0, row["count"]), slice(length, len(text) + 1))
                size = row["count"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, row[c])) for c in ("anchor", "unit")]
                    + [pa.array(np.full(size, row[c], np.int32)) for c in ("count", "copies")]
                    + [pa.array(np.arange(size)), pa.array(hashes.view(np.int64))],
                    names=["anchor", "unit", "count", "copies", "at", "window"],
                )

    return task


def _repeats_of_large_groups(parts: DataFrame, length: int) -> DataFrame:
    """The same answer for anchors with too many units for one text: count each window.

    Counting combines within each task first, so a passage in very many
    documents is not gathered anywhere.
    """
    windows = parts.mapInArrow(_windows(length), "anchor long, unit long, count int, copies int, at long, window long")
    windows = cut_lineage(windows)
    often = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor", "window")
    one = F.array_agg(F.struct(F.col("at").alias("from"), (F.col("at") + 1).alias("to")))
    return windows.join(often, ["anchor", "window"]).groupBy("anchor", "unit", "count").agg(one.alias("repeats"))


def _keep_rest(length: int) -> "callable":
    """Cut the repeated windows out of each text."""

    @tidy
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (begin, stop) in ((b, r) for b in batches for r in ranges(pc.binary_length(b["text"]).fill_null(0).to_pylist(), CUT_BYTES)):
            batch, out = part.slice(begin, stop - begin), []
            for text, spans in zip(batch["text"], batch["spans"]):
                raw = (text.as_py() or "").encode("utf-8", "replace")
                kept, at, removed, count = [], 0, 0, 0
                end = -1
                for span in sorted((s["from"], s["to"] + length - 1) for s in spans.as_py() or ()):
                    if span[0] > end:
                        count += 1
                        kept.append(raw[at : span[0]])
                    removed += max(span[1] - max(span[0], end), 0)
                    at = end = max(end, span[1])
                out.append((len(raw), removed, count, b"".join([*kept, raw[at:]])))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            others = [n for n in batch.schema.names if n not in ("text", "spans")]
            yield pa.RecordBatch.from_arrays(
                [batch[n] for n in others] + columns, names=[*others, "n_bytes", "n_removed", "n_spans", "kept"]
            )

    return task


def remove_repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept.

    `documents` needs doc_id and text. Every byte goes that lies in a string of
    `length` bytes which starts at another place, too, in the same or another
    document. Matches never cross documents, overlaps count, and all strings are
    judged on the input. `kept` holds the other bytes in order. A null text is an
    empty one; rows that repeat are copies of each other like any equal texts.
    """
    anchor = min(ANCHOR, length // 2 + 1)
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("key"))
    long_enough = documents.where(F.octet_length("text") >= length)
    found = cut_lineage(
        long_enough.mapInArrow(
            _units_task(length, anchor), "doc_id long, key long, first long, count int, anchor long, unit long"
        )
    )
    twice = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = cut_lineage(found.join(twice, "anchor"))
    distinct = cut_lineage(
        shared.groupBy("anchor", "unit", "count").agg(
            F.least(F.count("*"), F.lit(2)).cast("int").alias("copies"), F.min(F.struct("doc_id", "key", "first")).alias("source")
        )
    )
    span = lambda begin, end: F.struct(begin.cast("long").alias("from"), end.cast("long").alias("to"))
    copied = distinct.where("copies > 1").select("anchor", "unit", "count", F.array(span(F.lit(0), F.col("count"))).alias("repeats"))

    groups = distinct.groupBy("anchor").agg(F.count("*").alias("units")).where("units > 1")
    asked = (
        distinct.join(groups, "anchor")
        .groupBy(F.col("source.doc_id").alias("id"), F.col("source.key").alias("text_key"))
        .agg(F.array_agg(F.struct("anchor", "unit", "count", "copies", "units", F.col("source.first").alias("first"))).alias("asked"))
    )
    texts = long_enough.join(asked, (F.col("key") == F.col("text_key")) & F.col("doc_id").eqNullSafe(F.col("id")))
    parts = cut_lineage(
        texts.select("text", "asked").mapInArrow(
            _cut_units(length), "anchor long, unit long, count int, copies int, units long, bytes binary"
        )
    )
    lined_up = parts.where(F.col("units") <= MOST_UNITS).repartition("anchor").sortWithinPartitions("anchor")
    partly = lined_up.mapInArrow(_compare(length), _REPEATS).union(
        _repeats_of_large_groups(parts.where(F.col("units") > MOST_UNITS), length).select("anchor", "unit", "count", "repeats")
    )
    repeats = copied.union(partly.join(copied, ["anchor", "unit", "count"], "left_anti"))
    spans = shared.join(repeats, ["anchor", "unit", "count"]).select(
        "key", "doc_id", F.transform("repeats", lambda r: span(r["from"] + F.col("first"), r["to"] + F.col("first"))).alias("spans")
    )
    by_text = spans.groupBy(F.col("key").alias("text_key"), F.col("doc_id").alias("id")).agg(F.flatten(F.array_agg("spans")).alias("spans"))
    same_row = (F.col("key") == F.col("text_key")) & F.col("doc_id").eqNullSafe(F.col("id"))
    return documents.join(by_text, same_row, "left").select("doc_id", "text", "spans").mapInArrow(
        _keep_rest(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def remove_repeated_spans_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table without passages of 400 bytes that repeat: what is left as text, and a digest of its bytes.

    Where a cut falls inside a character, the text shows a replacement character for its remains.
    """
    result = remove_repeated_spans(table(spark, tables_dir, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return result.withColumns({"kept_sha256": F.sha2("kept", 256), "text": text}).drop("kept")
