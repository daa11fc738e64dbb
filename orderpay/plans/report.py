"""The payment report: 2025 orders paired with declined-but-legitimate attempts.

One lazy plan: both filters, the join, the total, the projection and the sort.
Catalyst pushes the year range and the status predicate into the scans, prunes
the columns the report does not use, and plans the join from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.operators.columns import report_columns, with_order_total
from orderpay.operators.filters import filter_order_year
from orderpay.operators.joins import join_orders_payments
from orderpay.operators.ordering import sort_rows
from orderpay.schemas import (
    DEFAULT_APPROVED,
    DEFAULT_FRAUD,
    DEFAULT_TIME_ZONE,
    DEFAULT_YEAR,
    REPORT_COLUMNS,
    REPORT_SORT_KEYS,
)
from orderpay.sources.tables import read_orders, read_payments


def report_tiebreak():
    """Orders rows tied on the report keys (attempts of one order) by their
    processing text, so that a burst of attempts spreads over sort tasks."""
    return F.xxhash64(F.col("data_processamento"))


def paired_rows(
    orders: DataFrame,
    payments: DataFrame,
    *,
    year: int | None = DEFAULT_YEAR,
    approved: bool | None = DEFAULT_APPROVED,
    fraud: bool | None = DEFAULT_FRAUD,
    zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """Order and payment pairs with the total, before projection and sort.

    `year=None` keeps every year, `approved=None` every approval status and
    `fraud=None` every fraud verdict, each by itself.
    """
    if year is not None:
        orders = filter_order_year(orders, year, zone)
    if approved is not None:
        payments = payments.where(F.col("status") == F.lit(approved))
    if fraud is not None:
        payments = payments.where(F.col("avaliacao_fraude").getField("fraude") == F.lit(fraud))
    return with_order_total(join_orders_payments(orders, payments))


def payment_report(
    orders: DataFrame,
    payments: DataFrame,
    *,
    year: int = DEFAULT_YEAR,
    approved: bool = DEFAULT_APPROVED,
    fraud: bool = DEFAULT_FRAUD,
    zone: str = DEFAULT_TIME_ZONE,
    sort_by: Sequence[str] = tuple(REPORT_SORT_KEYS),
) -> DataFrame:
    """Orders of local `year` paired with attempts of the given outcome.

    One row per pair (repeats multiply; an order still appears when another
    attempt was approved), with the five report columns, sorted by `sort_by`
    ascending with nulls first. `sort_by=()` leaves the rows unsorted, which
    saves the sampling pass and the range shuffle when order is not needed.
    """
    pairs = paired_rows(orders, payments, year=year, approved=approved, fraud=fraud, zone=zone)
    projected = report_columns(pairs.withColumn("_tb", report_tiebreak()), [*REPORT_COLUMNS, "_tb"])
    return report_columns(sort_rows(projected, sort_by, tiebreak=F.col("_tb")))


def declined_legitimate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with its defaults over the stored order and payment tables."""
    return payment_report(read_orders(spark, tables_dir), read_payments(spark, tables_dir))


def approved_fraud_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The other outcome setting: approved attempts the fraud check flagged."""
    return payment_report(
        read_orders(spark, tables_dir), read_payments(spark, tables_dir), approved=True, fraud=True
    )


# Equivalent SQL of the default report (DuckDB), over views `pedidos` and
# `pagamentos`. Ties on the three sort keys may come in any order.
DECLINED_LEGITIMATE_REPORT_SQL = """
SELECT o.id_pedido, o.uf, p.forma_pagamento,
       CAST(o.valor_unitario * o.quantidade AS DECIMAL(21,2)) AS valor_total_pedido,
       o.data_criacao
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE year(timezone('America/Sao_Paulo', o.data_criacao)) = 2025
  AND p.status = false AND p.avaliacao_fraude.fraude = false
ORDER BY o.uf NULLS FIRST, p.forma_pagamento NULLS FIRST, o.data_criacao NULLS FIRST
"""

APPROVED_FRAUD_REPORT_SQL = DECLINED_LEGITIMATE_REPORT_SQL.replace(
    "p.status = false AND p.avaliacao_fraude.fraude = false",
    "p.status = true AND p.avaliacao_fraude.fraude = true",
)
