"""Duplicate handling: exact-row deduplication and repeated-key inspection.

Both are hash aggregations with a map-side partial step, so copies collapse
inside each task before the shuffle; a block of copies that holds a large share
of the table costs one row per task, not one task for the whole block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of every distinct row; nulls count as equal, structs compare
    field by field, and values are not trimmed or case-folded."""
    return df.distinct()


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's JSON text: equal exactly for rows equal in every
    column (nulls included), 32 bytes whatever the row's width. Times enter as
    microseconds, which JSON text would cut. Doubles compare by their text, so
    -0.0 and 0.0 count as two values."""
    values = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def _plain_zeros(value: Column, kind: DataType) -> Column:
    """Doubles with 0.0 for the -0.0 that equals it, also within structs."""
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*[_plain_zeros(value[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    return value + F.lit(0.0) if isinstance(kind, DoubleType) else value


def add_new_rows(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """`stored`, whose rows are distinct, and one copy of each row of `landed` that it lacks.

    These are the rows of a distinct over both, but stored rows stay where they are:
    only half a digest of each is shuffled (16 bytes, collisions infeasible).
    """

    def keyed(df: DataFrame) -> DataFrame:
        plain = df.select(*[_plain_zeros(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
        return plain.withColumn("_row", F.substring(row_digest(plain), 1, 16))

    new = keyed(landed).dropDuplicates(["_row"]).join(keyed(stored).select("_row"), "_row", "left_anti")
    return stored.unionByName(new.drop("_row"))


def duplicate_keys(df: DataFrame, key: str = "id_pedido") -> DataFrame:
    """Keys on two or more rows: `linhas` rows, `versoes` distinct rows.

    `versoes = 1` means pure repeats; more means the rows disagree somewhere.
    Null keys are ignored. Two aggregations: distinct (key, row digest) pairs
    first, then per key, each with a partial step, so a hot key never lands
    whole in one task's memory and the shuffle carries digests, not rows.
    """
    versions = (
        df.where(F.col(key).isNotNull())
        .select(key, row_digest(df).alias("_row"))
        .groupBy(key, "_row")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        versions.groupBy(key)
        .agg(F.sum("_n").alias("linhas"), F.count(F.lit(1)).alias("versoes"))
        .where(F.col("linhas") >= 2)
    )
