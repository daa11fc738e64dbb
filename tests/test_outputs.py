"""Writing the report: formats, the yearly backfill and the year filter."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from orderpay.functions.time import local_year
from orderpay.operators.filters import filter_order_year
from orderpay.plans.outputs import report_by_year, write_report_by_year, write_report_format
from orderpay.plans.report import payment_report
from orderpay.session import checkpoint_root, work_dir
from orderpay.sources.sinks import read_back
from orderpay.sources.tables import read_orders, read_payments


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _ms(ts):
    return None if ts is None else ts.replace(microsecond=ts.microsecond // 1000 * 1000)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_report_round_trip_per_format(spark, sf, scratch, fmt):
    report = payment_report(read_orders(spark, sf), read_payments(spark, sf))
    back = write_report_format(report, spark, os.path.join(scratch, fmt), fmt)
    assert [t for _, t in back.dtypes] == ["string", "string", "string", "decimal(21,2)", "timestamp"]
    want = [tuple(r) for r in report.collect()]
    if fmt in ("json", "csv"):
        want = [(a, b if b != "" or fmt != "csv" else None, c if c != "" or fmt != "csv" else None, d, _ms(e)) for a, b, c, d, e in want]
    assert sorted(map(str, (tuple(r) for r in back.collect()))) == sorted(map(str, want))


def test_unknown_format_is_refused(spark, sf, scratch):
    report = payment_report(read_orders(spark, sf), read_payments(spark, sf))
    with pytest.raises(ValueError):
        write_report_format(report, spark, os.path.join(scratch, "x"), "avro")


def test_backfill_by_year_equals_each_year(spark, sf, scratch):
    orders, payments = read_orders(spark, sf), read_payments(spark, sf)
    out = os.path.join(scratch, "by-year")
    write_report_by_year(report_by_year(orders, payments), out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("ano="))
    assert folders == ["ano=2024", "ano=2025", "ano=2026"]
    back = read_back(spark, out)
    for year in (2024, 2025, 2026):
        got = sorted(map(str, back.where(F.col("ano") == year).drop("ano").collect()))
        want = sorted(map(str, payment_report(orders, payments, year=year, sort_by=()).collect()))
        assert got == want
    write_report_by_year(report_by_year(orders, payments).where(F.col("ano") == 2025), out)
    assert sorted(d for d in os.listdir(out) if d.startswith("ano=")) == ["ano=2025"]


def test_year_range_equals_local_year(spark, sf):
    orders = read_orders(spark, sf)
    for year in (2024, 2025, 2026):
        by_range = filter_order_year(orders, year).count()
        by_year = orders.where(local_year(F.col("data_criacao")) == year).count()
        assert by_range == by_year > 0


def test_year_boundaries_in_other_zones(spark):
    # Made-up instants around local New Year in two zones.
    rows = [(datetime.datetime(2025, 1, 1, 2, 59, 59, tzinfo=datetime.timezone.utc),),
            (datetime.datetime(2025, 1, 1, 3, 0, 0, tzinfo=datetime.timezone.utc),)]
    df = spark.createDataFrame(rows, "data_criacao timestamp")
    assert filter_order_year(df, 2025).count() == 1
    assert filter_order_year(df, 2025, "UTC").count() == 2
    assert filter_order_year(df, 2024, "America/Sao_Paulo").count() == 1


def test_work_dirs_are_new_and_shared(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))


def test_work_dir_removal_is_limited_to_work_folders(spark, scratch):
    from orderpay.session import remove_work_dir

    path = work_dir(spark, "tmp")
    spark.range(3).write.parquet(path)
    remove_work_dir(spark, path)
    assert not os.path.exists(path.removeprefix("file:"))
    with pytest.raises(ValueError):
        remove_work_dir(spark, scratch)
    assert os.path.isdir(scratch)
