"""Token ids of a corpus in grammar-compressed files, in document order.

Each Parquet row is a block of about a million ids: a Re-Pair grammar (rules,
the number of ids that each rule stands for, symbols) and the documents whose
ids it holds. The lengths let a reader find and expand one document alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.llm.frames import binaries, cut_lineage, pieces, table, tidy, with_offsets
from orderpay.llm.grammar import Grammar, compress, expand, expand_part, expansion_lengths
from orderpay.llm.tokens import default_tokenizer, encoder_of
from orderpay.session import remove_work_dir, work_dir

END = 2
BLOCK_CHARS = 3_000_000
# Words that a worker remembers, about 150 bytes each.
KNOWN_WORDS = 1_000_000
BLOCK_SCHEMA = (
    "part long, position long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "base long, rules binary, lengths binary, symbols binary"
)


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end: int = END) -> None:
    """Write the ids of all documents, ascending by doc_id, to a new folder.

    `documents` needs doc_id and text. A null text is an empty one, and `end`
    closes each document. Rows without doc_id come first; rows that repeat are
    written as often as they occur.
    """

    @tidy
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, position = encoder_of(tokenizer, KNOWN_WORDS), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch["text"].to_pylist()
            for begin, stop in pieces(texts, BLOCK_CHARS):
                ids, counts = encoder.encode(texts[begin:stop], end)
                grammar = compress(ids)
                block = {
                    "part": part,
                    "position": position,
                    "n_tokens": len(ids),
                    "doc_ids": batch["doc_id"].slice(begin, stop - begin).to_pylist(),
                    "doc_tokens": counts.tolist(),
                    "base": grammar.base,
                    "rules": grammar.rules.astype("<u4").tobytes(),
                    "lengths": expansion_lengths(grammar).astype("<u4").tobytes(),
                    "symbols": grammar.symbols.astype("<u4").tobytes(),
                }
                position += len(ids)
                yield pa.RecordBatch.from_pylist([block])

    rows = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def grammar_of(base: int, rules: bytes, symbols: bytes) -> Grammar:
    return Grammar(base, np.frombuffer(rules, "<u4").reshape(-1, 2), np.frombuffer(symbols, "<u4"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: doc_id, start, n_tokens, ids.

    `start` counts the ids of all documents before it and `ids` holds
    little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = expand(grammar_of(row["base"], row["rules"], row["symbols"])).astype("<u4")
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["before"] + row["position"] + ends - counts),
                        pa.array(counts),
                        binaries(ids, ends),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = with_offsets(spark.read.schema(BLOCK_SCHEMA).parquet(path))
    needed = blocks.select("before", "position", "doc_ids", "doc_tokens", "base", "rules", "symbols")
    return needed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def read_documents(spark: SparkSession, path: str, doc_ids: DataFrame) -> DataFrame:
    """The ids of chosen documents: doc_id, n_tokens, ids.

    `doc_ids` has a column doc_id; repeated and null values count for nothing. Only
    blocks that hold one of the documents are read, and of these only the symbols
    that stand for it are expanded.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grammar = grammar_of(row["base"], row["rules"], row["symbols"])
                lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
                ends = np.cumsum(row["doc_tokens"])
                for at in row["asked"]:
                    begin, end = int(ends[at]) - row["doc_tokens"][at], int(ends[at])
                    ids = expand_part(grammar, lengths, begin, end).astype("<u4") if end > begin else np.empty(0, "<u4")
                    found = {"doc_id": [row["doc_ids"][at]], "n_tokens": [end - begin], "ids": [ids.tobytes()]}
                    yield pa.RecordBatch.from_pydict(found)

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    places = blocks.select("part", "position", F.posexplode("doc_ids").alias("at", "doc_id"))
    places = places.join(doc_ids.select("doc_id").distinct(), "doc_id").groupBy("part", "position").agg(F.array_agg("at").alias("asked"))
    asked = blocks.drop("n_tokens").join(places, ["part", "position"]).drop("part", "position")
    return asked.mapInArrow(decode, "doc_id long, n_tokens long, ids binary")


def token_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' token files, read them back and return a checksum of each document."""
    path = work_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), default_tokenizer(), path)
    read = read_token_files(spark, path)
    result = cut_lineage(read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
    remove_work_dir(spark, path)
    return result
