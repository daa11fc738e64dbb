"""Column profiles: rows, nulls, exact distinct count and extremes as text.

Rows, nulls and extremes come from one single-row aggregation. Exact distinct
counts come from one unpivot of every row into (column, value key) pairs,
deduplicated inside each task before the shuffle and counted per column after
it; a hot value (one large customer, one large state) collapses map-side, so
memory per task stays bounded whatever the skew. This is several times cheaper
than one distinct aggregate per column, which Spark plans as a row expansion
per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    TimestampType,
)

from orderpay.functions.text import double_text
from orderpay.functions.time import utc_text

PROFILE_COLUMNS = ["coluna", "linhas", "nulos", "distintos", "minimo", "maximo"]


def value_text(value: Column, dtype: DataType) -> Column:
    """Text of a value: decimals with their scale, instants in UTC, doubles in
    shortest decimal form, booleans as false/true, integers plain."""
    if isinstance(dtype, TimestampType):
        return utc_text(value)
    if isinstance(dtype, (DoubleType, FloatType)):
        # -0.0 and 0.0 are one value to Spark's grouping and comparisons.
        return F.when(value == 0, F.lit("0.0")).otherwise(double_text(value))
    if isinstance(dtype, (StringType, DecimalType, BooleanType)):
        return value.cast("string")
    return value.cast("string")


def distinct_key(value: Column, dtype: DataType) -> Column:
    """Bytes that are equal for two values exactly when Spark groups them
    together: instants by microsecond, doubles with -0.0 as 0.0, and text by
    its SHA-256 digest, so long free text is not shuffled to be counted."""
    if isinstance(dtype, StringType):
        return F.unhex(F.sha2(value, 256))
    if isinstance(dtype, TimestampType):
        key = F.unix_micros(value).cast("string")
    elif isinstance(dtype, (DoubleType, FloatType)):
        key = F.when(value == 0, F.lit(0.0)).otherwise(value).cast("string")
    else:
        key = value.cast("string")
    return key.cast("binary")


def column_profile(df: DataFrame, leaves: Sequence[tuple[str, Column, DataType]]) -> DataFrame:
    """One row per (name, column expression, type) in `leaves`."""
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, value, dtype) in enumerate(leaves):
        aggs += [
            F.count(value).alias(f"_nn{i}"),
            F.min(value).alias(f"_min{i}"),
            F.max(value).alias(f"_max{i}"),
        ]
    one = df.agg(*aggs)
    summary = one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_k"),
                        F.lit(name).alias("coluna"),
                        F.col("_rows").alias("linhas"),
                        (F.col("_rows") - F.col(f"_nn{i}")).alias("nulos"),
                        value_text(F.col(f"_min{i}"), dtype).alias("minimo"),
                        value_text(F.col(f"_max{i}"), dtype).alias("maximo"),
                    )
                    for i, (name, _, dtype) in enumerate(leaves)
                ]
            )
        )
    )
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_k"), distinct_key(value, dtype).alias("_v"))
                    for i, (_, value, dtype) in enumerate(leaves)
                ]
            )
        )
    ).where(F.col("_v").isNotNull())
    distinct = pairs.distinct().groupBy("_k").agg(F.count(F.lit(1)).alias("distintos"))
    # Columns without any value have no pairs; they count zero distinct values.
    keys = spark.range(len(leaves)).select(F.col("id").cast("int").alias("_k"))
    distinct = keys.join(distinct, "_k", "left").select("_k", F.coalesce("distintos", F.lit(0)).alias("distintos"))
    return (
        summary.join(distinct, "_k")
        .orderBy("_k")
        .select("coluna", "linhas", "nulos", "distintos", "minimo", "maximo")
    )


def leaf_columns(df: DataFrame) -> list[tuple[str, Column, DataType]]:
    """Top-level columns, with one level of struct fields as `struct.field`."""
    from pyspark.sql.types import StructType

    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType):
            for sub in field.dataType.fields:
                out.append((f"{field.name}.{sub.name}", F.col(field.name).getField(sub.name), sub.dataType))
        else:
            out.append((field.name, F.col(field.name), field.dataType))
    return out
