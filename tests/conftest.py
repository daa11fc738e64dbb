"""Shared fixtures: one local Spark session, the test table folders, DuckDB views."""

from __future__ import annotations

import datetime
import decimal
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("orderpay-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderpay-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="orderpay-test-")


TABLES = ("pedidos", "pagamentos", "pedidos_csv", "pagamentos_json")


def duckdb_views(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(value):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(value, datetime.datetime):
        # Spark hands naive local datetimes to Python, DuckDB aware ones; both
        # map back to the same instant.
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(df):
    return [norm(tuple(r)) for r in df.collect()]


def byte_key(value):
    """Sort key with nulls first and strings by UTF-8 bytes, like Spark."""
    if value is None:
        return (0, b"")
    if isinstance(value, str):
        return (1, value.encode("utf-8"))
    return (1, value)
