"""Jobs over the monthly export files: the file-to-file report and previews.

The report job reads the order CSV and payment JSON folders with fixed
schemas, builds the report as one lazy plan, writes it (Parquet by default,
replacing the folder) and returns what reads back.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.operators.columns import flatten_struct
from orderpay.operators.ordering import sort_rows
from orderpay.plans.report import payment_report
from orderpay.schemas import (
    DEFAULT_APPROVED,
    DEFAULT_FRAUD,
    DEFAULT_TIME_ZONE,
    DEFAULT_YEAR,
    REPORT_DDL,
    REPORT_SORT_KEYS,
)
from orderpay.sources.files import (
    ORDER_FILE_PATTERN,
    PAYMENT_FILE_PATTERN,
    read_orders_csv,
    read_orders_csv_glob,
    read_payments_json,
    read_payments_json_glob,
)
from orderpay.sources.sinks import read_back, text_format_options, write_table


def _full_path(spark: SparkSession, path: str) -> str:
    """A path with its scheme and from the root, up to the first glob."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(re.split(r"[*?\[{]", path)[0] or ".")
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(hadoop_path).toString().rstrip("/") + "/"


def _overlap(spark: SparkSession, path: str, other: str) -> bool:
    a, b = _full_path(spark, path), _full_path(spark, other)
    return a.startswith(b) or b.startswith(a)


def run_report_job(
    spark: SparkSession,
    orders_path: str,
    payments_path: str,
    output_path: str,
    *,
    format: str = "parquet",
    year: int = DEFAULT_YEAR,
    approved: bool = DEFAULT_APPROVED,
    fraud: bool = DEFAULT_FRAUD,
    zone: str = DEFAULT_TIME_ZONE,
    sort_by: Sequence[str] = tuple(REPORT_SORT_KEYS),
) -> DataFrame:
    """Read both export folders, write the report to `output_path`, read it back.

    The write replaces the folder, so an output folder that overlaps an input
    folder is refused. Running the job twice on the same files leaves the same
    rows. The returned rows are sorted again, since reading a folder of several
    files does not keep their order.
    """
    for source in (orders_path, payments_path):
        if _overlap(spark, output_path, source):
            raise ValueError(f"output folder {output_path!r} overlaps input {source!r}")
    orders = read_orders_csv(spark, orders_path, zone=zone)
    payments = read_payments_json(spark, payments_path)
    report = payment_report(orders, payments, year=year, approved=approved, fraud=fraud, zone=zone, sort_by=sort_by)
    options = text_format_options(format)
    write_table(report, output_path, format=format, **options)
    written = read_back(spark, output_path, format=format, schema=None if format == "parquet" else REPORT_DDL)
    return sort_rows(written, sort_by, tiebreak=F.xxhash64(*written.columns, F.monotonically_increasing_id()))


def explore_order_files(spark: SparkSession, folder: str, pattern: str = ORDER_FILE_PATTERN, n: int = 20) -> DataFrame:
    """Up to `n` rows of the order files matching `pattern` (upper-case schema).

    The schema shown to the user is `df.schema`; the preview is a limit, so it
    reads only as many files as it needs.
    """
    return read_orders_csv_glob(spark, folder, pattern).limit(n)


def explore_payment_files(
    spark: SparkSession, folder: str, pattern: str = PAYMENT_FILE_PATTERN, n: int = 20
) -> DataFrame:
    """Up to `n` payment rows (decimal amount) with the fraud check flattened."""
    return flatten_struct(read_payments_json_glob(spark, folder, pattern)).limit(n)
