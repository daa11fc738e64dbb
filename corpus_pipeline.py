"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of the documents table; the last one returns packed pieces.
Documents are told apart by doc_id, so rows without one go in the first stage.
`run` writes every stage's result to the shared checkpoint folder and reads it
again as the next one's input, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.llm.decontamination import LEAST_WORDS, benchmark_leaks
from orderpay.llm.frames import table
from orderpay.llm.language_id import UNKNOWN, identify_languages, language_samples
from orderpay.llm.near_duplicates import near_duplicates
from orderpay.llm.packing import pack
from orderpay.llm.repeated_spans import remove_repeated_spans
from orderpay.llm.tokens import default_tokenizer
from orderpay.session import remove_work_dir, work_dir

# Passages of over 50 words are to go. In prose, 99 of 100 stretches of 51 words take 250 bytes or more.
PASSAGE_BYTES = 250


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: texts that are null or have no letters.

    Documents that keep their place get the language that their text shows.
    """
    found = identify_languages(docs, language_samples(docs)).where(F.col("lang_pred") != UNKNOWN)
    found = found.select("doc_id", "lang_pred").dropDuplicates(["doc_id"])
    return docs.join(found, "doc_id").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of `PASSAGE_BYTES` that occur elsewhere, too; a document with nothing left goes."""
    cut = remove_repeated_spans(docs, PASSAGE_BYTES).where("n_removed > 0").select("doc_id", F.col("kept").alias("rest")).dropDuplicates(["doc_id"])
    # A cut may fall inside a character, whose remains are no text.
    rest = F.regexp_replace(F.make_valid_utf8(F.col("rest").cast("string")), "�", "")
    text = F.when(F.col("rest").isNull(), F.col("text")).otherwise(rest)
    joined = docs.join(cut, "doc_id", "left").withColumn("text", text)
    return joined.where("text <> ''").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of eight words or more; shorter ones occur in clean text, too."""
    leaks = benchmark_leaks(docs, table(spark, tables_dir, "benchmark")).where(F.col("n_words") + F.col("edits") >= LEAST_WORDS)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut all documents into sequences of 2048 tokens."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_spans", cut_repeated_spans),
    ("benchmark_leaks", drop_leaks),
    ("pack", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs, before = table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        if before:
            remove_work_dir(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
