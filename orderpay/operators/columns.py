"""Projections: the order total, the report's columns, struct flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpay.schemas import REPORT_COLUMNS


def with_order_total(
    df: DataFrame,
    *,
    price_col: str = "valor_unitario",
    quantity_col: str = "quantidade",
    name: str = "valor_total_pedido",
) -> DataFrame:
    """Append unit price times quantity as an exact decimal.

    decimal(10,2) times int is decimal(21,2): never rounded, null when either
    factor is null, zero or negative when the quantity is. The quantity must
    stay an int; a bigint would widen the result to decimal(31,2).
    """
    return df.withColumn(name, F.col(price_col) * F.col(quantity_col))


def report_columns(df: DataFrame, columns=None) -> DataFrame:
    """Keep only the report's columns, in the report's order."""
    return df.select(*(columns or REPORT_COLUMNS))


def flatten_struct(df: DataFrame, column: str = "avaliacao_fraude") -> DataFrame:
    """Replace one struct column by its fields, appended last without prefix.

    Only one level is flattened; a null struct keeps its row with null fields.
    """
    others = [F.col(c) for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")
