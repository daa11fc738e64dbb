"""Readers of the monthly export files and of written reports.

Schemas are always given, so no inference pass reads the data twice. Gzip
files cannot be split, so each file is read by one task: the number of files
caps the scan's parallelism, and a large backlog is best converted to Parquet
once (see `orderpay.sources.sinks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderpay.schemas import (
    DEFAULT_TIME_ZONE,
    ORDERS_DDL_UPPER,
    ORDERS_SCHEMA,
    PAYMENTS_DECIMAL_SCHEMA,
    PAYMENTS_SCHEMA,
)
from orderpay.sources.lines import csv_options, parse_payment_texts

ORDER_FILE_PATTERN = "pedidos-*.csv.gz"
PAYMENT_FILE_PATTERN = "pagamentos-*.json.gz"


def read_orders_csv(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | str = ORDERS_SCHEMA,
    zone: str = DEFAULT_TIME_ZONE,
    **options,
) -> DataFrame:
    """Order files: ';'-separated, one header line per file, fixed schema.

    Fields bind by position and the header's names are ignored. Zone-less
    times are read in `zone`. Extra options (mode, locale, ...) pass through.
    """
    return (
        spark.read.schema(schema)
        .options(header=True, **csv_options(zone))
        .options(**options)
        .csv(path)
    )


def read_orders_csv_glob(
    spark: SparkSession,
    folder: str,
    pattern: str = ORDER_FILE_PATTERN,
    *,
    zone: str = DEFAULT_TIME_ZONE,
    **options,
) -> DataFrame:
    """Order files whose names match `pattern`, with the upper-case text schema.

    A pattern that matches nothing raises an error rather than giving no rows.
    """
    return read_orders_csv(spark, f"{folder.rstrip('/')}/{pattern}", schema=ORDERS_DDL_UPPER, zone=zone, **options)


def read_payments_json(spark: SparkSession, path: str, *, schema: StructType = PAYMENTS_SCHEMA, **options) -> DataFrame:
    """Payment files: JSON Lines with the fixed nested schema, amount as double.

    Read as text and parsed by `parse_payment_texts`, as Spark's JSON reader takes
    numbers and objects for strings and overlooks text after an object. Extra
    options (lineSep, pathGlobFilter, ...) are those of the text reader.
    """
    return parse_payment_texts(spark.read.options(**options).text(path).toDF("texto"), schema=schema)


def read_payments_json_glob(
    spark: SparkSession, folder: str, pattern: str = PAYMENT_FILE_PATTERN, **options
) -> DataFrame:
    """Payment files matching `pattern`, with the amount as decimal(10,2)."""
    return read_payments_json(spark, f"{folder.rstrip('/')}/{pattern}", schema=PAYMENTS_DECIMAL_SCHEMA, **options)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report folder, with the schema stored in its Parquet files."""
    return spark.read.parquet(path)
