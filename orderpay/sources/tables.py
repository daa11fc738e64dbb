"""Typed tables stored as Parquet under one folder, one file or folder per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table; its schema comes from the Parquet files."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pedidos")


def read_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pagamentos")


def read_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing order files as (arquivo, linha, texto) lines."""
    return read_table(spark, tables_dir, "pedidos_csv")


def read_payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing payment files as (arquivo, linha, texto) lines."""
    return read_table(spark, tables_dir, "pagamentos_json")
