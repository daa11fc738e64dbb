"""Packing tokenised documents into sequences of one length, by concatenating and cutting.

The first pass tokenises each partition and numbers its tokens from 0. Prefix
sums over the partitions' totals turn these into positions in one long run of
tokens, which the second pass cuts into fixed windows. Only the last window can
have room left; a document that crosses a window's end becomes several pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.llm.frames import binaries, cut_lineage, pieces, ranges, table, tidy, with_offsets
from orderpay.llm.tokens import default_tokenizer, encoder_of

LENGTH = 2048
END = 1
MOST_TOKENS = 4_000_000


def pack(documents: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    `documents` needs doc_id and text; a null text is an empty one, so each
    document has at least its end token. `start` counts the document's tokens
    before the piece, `offset` the sequence's; `ids` holds the piece's token ids
    as little-endian unsigned 32-bit integers. Rows that repeat are packed as
    often as they occur.
    """

    @tidy
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = encoder_of(tokenizer), TaskContext.get().partitionId(), 0
        # Most vocabularies fit two bytes, which halves what is stored.
        stored = "<u2" if max(encoder.tokenizer.get_vocab_size() - 1, end) < 1 << 16 else "<u4"
        for batch in batches:
            texts = batch["text"].to_pylist()
            for begin, stop in pieces(texts):
                ids, counts = encoder.encode(texts[begin:stop], end)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(begin, stop - begin),
                        pa.array(np.full(len(counts), part), pa.int32()),
                        pa.array(before + ends - counts, pa.int64()),
                        pa.array(counts, pa.int64()),
                        binaries(ids.astype(stored), ends),
                    ],
                    names=["doc_id", "part", "position", "n_tokens", "ids"],
                )
                before += int(ends[-1])

    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in ranges(batch["n_tokens"].to_pylist(), MOST_TOKENS):
                rows = batch.slice(begin, stop - begin)
                position, count = rows["position"].to_numpy(), rows["n_tokens"].to_numpy()
                raw = b"".join(rows["ids"].to_pylist())
                ids = np.frombuffer(raw, f"<u{len(raw) // count.sum()}").astype("<u4")
                first = position // length
                windows = (position + count - 1) // length - first + 1
                row = np.repeat(np.arange(len(count)), windows)
                window = first[row] + np.arange(len(row)) - (np.cumsum(windows) - windows)[row]
                left = np.maximum(window * length, position[row])
                right = np.minimum((window + 1) * length, (position + count)[row])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"].take(pa.array(row)),
                        pa.array(left - position[row]),
                        pa.array(right - left),
                        binaries(ids, np.cumsum(right - left)),
                        pa.array(count[row]),
                        pa.array(window),
                        pa.array(left % length),
                    ],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    rows = documents.select("doc_id", "text").mapInArrow(
        tokenise, "doc_id long, part int, position long, n_tokens long, ids binary"
    )
    placed = with_offsets(cut_lineage(rows)).withColumn("position", F.col("position") + F.col("before"))
    return placed.select("doc_id", "position", "n_tokens", "ids").mapInArrow(
        cut,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def pack_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table packed into sequences of 2048 tokens, with a checksum of each piece."""
    packed = pack(table(spark, tables_dir, "documents"), default_tokenizer())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
