"""Every job accepts empty tables and returns empty (or all-zero) results."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderpay.operators.dedup import duplicate_keys
from orderpay.operators.profile import column_profile, leaf_columns
from orderpay.operators.ranking import number_within_groups
from orderpay.plans import analytics, landing
from orderpay.plans.report import payment_report
from orderpay.schemas import LANDING_LINES_DDL, ORDERS_SCHEMA, PAYMENTS_SCHEMA


def _empty(spark):
    return (
        spark.createDataFrame([], ORDERS_SCHEMA),
        spark.createDataFrame([], PAYMENTS_SCHEMA),
        spark.createDataFrame([], LANDING_LINES_DDL),
    )


def test_reports_on_empty_tables(spark):
    orders, payments, _ = _empty(spark)
    assert payment_report(orders, payments).count() == 0
    assert analytics.lost_value_by_state_method(analytics.paired_rows(orders, payments)).count() == 0
    assert analytics.top_customers(analytics.paired_rows(orders, payments)).count() == 0
    assert analytics.declined_legitimate_recovered(orders, payments).count() == 0
    assert duplicate_keys(orders).count() == 0


def test_profile_of_empty_table(spark):
    orders, _, _ = _empty(spark)
    rows = column_profile(orders, leaf_columns(orders)).collect()
    assert [r.coluna for r in rows] == [f.name for f in ORDERS_SCHEMA.fields]
    assert all(r.linhas == 0 and r.nulos == 0 and r.distintos == 0 and r.minimo is None for r in rows)


def test_numbering_of_empty_and_null_groups(spark):
    _, payments, _ = _empty(spark)
    assert number_within_groups(payments, ["id_pedido"], [F.col("status").asc()]).count() == 0
    # Made-up rows whose group key is null form one group of their own.
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, v int")
    got = {(r.g, r.v, r.numero, r.tamanho) for r in number_within_groups(df, ["g"], [F.col("v").asc()]).collect()}
    assert got == {(None, 1, 1, 2), (None, 2, 2, 2), ("a", 3, 1, 1)}


def test_landing_jobs_on_empty_lines(spark, scratch):
    orders, _, lines = _empty(spark)
    assert landing.landing_file_manifest(lines, lines).count() == 0
    assert landing.late_order_lines(lines).count() == 0
    assert landing.merge_orders(orders, lines).count() == 0
    landing.quarantine_orders(lines, f"{scratch}/q")
    assert landing.read_quarantined(spark, f"{scratch}/q").count() == 0
