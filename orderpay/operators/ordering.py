"""Global sorts and repeatable previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpay.schemas import REPORT_SORT_KEYS

TIEBREAK = "_tiebreak"


def _asc(key) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    return col.asc_nulls_first()


def sort_rows(
    df: DataFrame,
    keys: Sequence = tuple(REPORT_SORT_KEYS),
    *,
    tiebreak: Column | None = None,
) -> DataFrame:
    """Global ascending sort, nulls first; strings compare by UTF-8 bytes.

    Spark range-partitions on the keys, so the order holds across the whole
    result. `tiebreak` is an optional extra key that only orders rows tied on
    `keys`: it lets the range partitioner split a block of tied rows (one hot
    order's many attempts) over several tasks instead of one. It is dropped
    from the output.
    """
    if not keys:
        return df
    if tiebreak is None:
        return df.orderBy(*[_asc(k) for k in keys])
    columns = df.columns
    return (
        df.withColumn(TIEBREAK, tiebreak)
        .orderBy(*[_asc(k) for k in keys], F.col(TIEBREAK).asc())
        .select(*columns)
    )


def preview(df: DataFrame, n: int = 20, order_by: Sequence = ()) -> DataFrame:
    """The first `n` rows, after an optional sort that makes them repeatable.

    With a sort this is a top-k (each task keeps only its best `n` rows), not a
    full sort of the table.
    """
    if order_by:
        df = df.orderBy(*[_asc(k) for k in order_by])
    return df.limit(n)
