"""Writing the report and reading it back: Parquet overwrite, other formats,
yearly backfill partitioned by year, and the read-back preview.

Output folders are supplied by the caller; the `*_query` functions take a new
folder under the session's shared checkpoint folder for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.functions.time import local_year
from orderpay.operators.ordering import preview
from orderpay.plans.report import paired_rows, payment_report
from orderpay.schemas import (
    DEFAULT_APPROVED,
    DEFAULT_FRAUD,
    DEFAULT_TIME_ZONE,
    REPORT_COLUMNS,
    REPORT_DDL,
    REPORT_SORT_KEYS,
)
from orderpay.session import work_dir
from orderpay.sources.files import read_report
from orderpay.sources.sinks import REPORT_FORMATS, read_back, text_format_options, write_table
from orderpay.sources.tables import read_orders, read_payments


def sink_parquet_overwrite_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments table written over a folder as Parquet, read back."""
    out = work_dir(spark, "payments-copy")
    write_table(read_payments(spark, tables_dir), out)
    return read_back(spark, out)


def write_in_format(df: DataFrame, spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Write any table in `format`, replacing the folder, and read it back with
    the table's own schema (text formats keep times to milliseconds only)."""
    if format not in REPORT_FORMATS:
        raise ValueError(f"format must be one of {REPORT_FORMATS}, not {format!r}")
    write_table(df, path, format=format, **text_format_options(format))
    return read_back(spark, path, format=format, schema=df.schema)


def sink_configurable_format_query(spark: SparkSession, tables_dir: str, format: str = "orc") -> DataFrame:
    """The payments table written in the format named by the setting (ORC
    here), read back."""
    return write_in_format(read_payments(spark, tables_dir), spark, work_dir(spark, f"payments-{format}"), format)


def _written_report(spark: SparkSession, tables_dir: str, label: str) -> str:
    out = work_dir(spark, label)
    # Reading the folder back does not keep an order, so the rows are not sorted.
    write_table(payment_report(read_orders(spark, tables_dir), read_payments(spark, tables_dir), sort_by=()), out)
    return out


def scan_report_parquet_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written report read with the schema stored in its files."""
    return read_report(spark, _written_report(spark, tables_dir, "report"))


def report_preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The report's first `n` rows in report order. Reading a folder of several
    files does not restore the order, so it is applied again as a top-k."""
    return preview(report, n, order_by=REPORT_SORT_KEYS)


def report_read_back_preview_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report written as Parquet, read back and its first 20 rows in report order."""
    return report_preview(read_report(spark, _written_report(spark, tables_dir, "report-preview")))


def write_report_format(report: DataFrame, spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Write the report in `format`, replacing the folder; return what reads back
    with the report's schema. JSON and CSV keep times to milliseconds only."""
    if format not in REPORT_FORMATS:
        raise ValueError(f"format must be one of {REPORT_FORMATS}, not {format!r}")
    options = text_format_options(format)
    write_table(report, path, format=format, **options)
    return read_back(spark, path, format=format, schema=REPORT_DDL)


def report_write_configurable_format_query(spark: SparkSession, tables_dir: str, format: str = "parquet") -> DataFrame:
    """The report written in the format a setting names (Parquet by default) and read back."""
    report = payment_report(read_orders(spark, tables_dir), read_payments(spark, tables_dir), sort_by=())
    return write_report_format(report, spark, work_dir(spark, f"report-{format}"), format)


def report_by_year(
    orders: DataFrame,
    payments: DataFrame,
    *,
    approved: bool = DEFAULT_APPROVED,
    fraud: bool = DEFAULT_FRAUD,
    zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """The report's rows for every local creation year, with the year as `ano`."""
    pairs = paired_rows(
        orders.where(F.col("data_criacao").isNotNull()), payments, year=None, approved=approved, fraud=fraud, zone=zone
    )
    return pairs.select(*REPORT_COLUMNS, local_year(F.col("data_criacao"), zone).alias("ano"))


def write_report_by_year(report_rows: DataFrame, path: str) -> None:
    """Replace `path` with one Parquet sub-folder per year (`ano=YYYY`).

    Rows are rebalanced by year before the write so each task writes few year
    folders; adaptive execution splits a large year over several tasks and
    merges small ones, so no year becomes a single writer.
    """
    write_table(report_rows.hint("rebalance", "ano"), path, partition_by=["ano"])


def declined_legitimate_report_by_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report for every creation year, written partitioned by year and read back."""
    out = work_dir(spark, "report-by-year")
    write_report_by_year(report_by_year(read_orders(spark, tables_dir), read_payments(spark, tables_dir)), out)
    return read_back(spark, out, schema=f"{REPORT_DDL}, ano int").select(*REPORT_COLUMNS, "ano")


DECLINED_LEGITIMATE_REPORT_BY_YEAR_SQL = """
SELECT o.id_pedido, o.uf, p.forma_pagamento,
       CAST(o.valor_unitario * o.quantidade AS DECIMAL(21,2)) AS valor_total_pedido, o.data_criacao,
       CAST(year(timezone('America/Sao_Paulo', o.data_criacao)) AS INTEGER) AS ano
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE o.data_criacao IS NOT NULL AND p.status = false AND p.avaliacao_fraude.fraude = false
"""
