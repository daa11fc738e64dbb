"""The report's steps on a few made-up orders and attempts, with nulls and local year boundaries."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderpay.operators.columns import flatten_struct, report_columns, with_order_total
from orderpay.operators.filters import filter_order_year, filter_payment_outcome
from orderpay.operators.joins import join_orders_payments, orders_without_payment, orphan_payments
from orderpay.plans.report import payment_report
from orderpay.schemas import ORDERS_SCHEMA, PAYMENTS_SCHEMA, REPORT_COLUMNS


def ts(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


@pytest.fixture()
def orders(spark):
    # In Sao Paulo, A2 was created in the last second of 2024 and A3 in that of 2025.
    rows = [
        ("A1", "Chaleira", Decimal("89.90"), 3, ts("2025-06-14 15:30:00"), "BA", 11),
        ("A2", "Luminária", Decimal("45.50"), 2, ts("2025-01-01 02:59:59"), "PR", 12),
        ("A3", None, Decimal("12.00"), None, ts("2026-01-01 02:59:59"), None, 13),
        ("A4", "Tapete", None, 1, None, "CE", None),
    ]
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


@pytest.fixture()
def payments(spark):
    rows = [
        ("A1", "PIX", 269.7, False, "2025-06-14T12:31:00", (False, 0.05)),
        ("A1", "CARTAO", 269.7, False, "2025-06-14T12:35:00", (True, 0.97)),
        ("A2", "BOLETO", 91.0, False, "2025-01-02", (False, 0.25)),
        ("A3", "PIX", 12.0, True, "2026-01-01T00:00:10", (False, 0.15)),
        ("A3", None, None, False, None, (False, None)),
        ("A4", "PIX", 1.0, None, "", (False, 0.35)),
    ]
    return spark.createDataFrame(rows, PAYMENTS_SCHEMA)


def ids(df):
    return sorted(r.id_pedido for r in df.collect())


def test_declined_and_legitimate(payments):
    assert ids(filter_payment_outcome(payments)) == ["A1", "A2", "A3"]


def test_year_filter(orders):
    assert ids(filter_order_year(orders, 2025)) == ["A1", "A3"]
    assert ids(filter_order_year(orders, 2024)) == ["A2"]


def test_join_of_filtered_inputs(orders, payments):
    joined = join_orders_payments(filter_order_year(orders), filter_payment_outcome(payments))
    assert ids(joined) == ["A1", "A3"]


def test_total_uses_quantity(orders):
    totals = {r.id_pedido: r.valor_total_pedido for r in with_order_total(orders).collect()}
    assert totals == {"A1": Decimal("269.70"), "A2": Decimal("91.00"), "A3": None, "A4": None}
    assert dict(with_order_total(orders).dtypes)["valor_total_pedido"] == "decimal(21,2)"


def test_report_columns_order_and_types(orders, payments):
    report = payment_report(orders, payments)
    assert report.columns == REPORT_COLUMNS
    assert [t for _, t in report.dtypes] == ["string", "string", "string", "decimal(21,2)", "timestamp"]
    assert [(r.id_pedido, r.uf, r.forma_pagamento) for r in report.collect()] == [("A3", None, None), ("A1", "BA", "PIX")]
    projected = report_columns(with_order_total(join_orders_payments(orders, payments)))
    assert projected.columns == REPORT_COLUMNS


def test_join_columns(orders, payments):
    joined = join_orders_payments(orders, payments)
    assert joined.columns == [
        "id_pedido", "produto", "valor_unitario", "quantidade", "data_criacao", "uf", "id_cliente",
        "forma_pagamento", "valor_pagamento", "status", "data_processamento", "avaliacao_fraude",
    ]


def test_four_outcome_settings_split_known_flags(spark, payments):
    extra = spark.createDataFrame(
        [("A5", "PIX", 1.0, True, "", None), ("A6", "PIX", 1.0, True, "", (None, 0.5))],
        PAYMENTS_SCHEMA,
    )
    allp = payments.unionByName(extra)
    counts = [filter_payment_outcome(allp, a, f).count() for a in (False, True) for f in (False, True)]
    assert counts == [3, 1, 1, 0]


def test_flatten_keeps_null_struct(spark):
    df = spark.createDataFrame([("a", "PIX", 1.0, True, "x", None), ("b", "PIX", 1.0, True, "x", (True, None))], PAYMENTS_SCHEMA)
    flat = flatten_struct(df)
    assert flat.columns == ["id_pedido", "forma_pagamento", "valor_pagamento", "status", "data_processamento", "fraude", "score"]
    assert sorted((r.id_pedido, r.fraude, r.score) for r in flat.collect()) == [("a", None, None), ("b", True, None)]


def test_anti_joins_keep_null_ids(spark):
    # Made-up ids for the test, including a lower-case copy and nulls.
    orders = spark.createDataFrame(
        [("A1", None, None, None, None, None, None), (None, None, None, None, None, None, None)], ORDERS_SCHEMA
    )
    payments = spark.createDataFrame(
        [("A1", "PIX", 1.0, True, "", None), ("a1", "PIX", 1.0, True, "", None), (None, "PIX", 1.0, True, "", None)],
        PAYMENTS_SCHEMA,
    )
    assert [r.id_pedido for r in orders_without_payment(orders, payments).collect()] == [None]
    assert sorted(map(str, (r.id_pedido for r in orphan_payments(orders, payments).collect()))) == ["None", "a1"]


def test_report_sorted_with_nulls_first_and_bytes(spark):
    orders = spark.createDataFrame(
        [
            ("o1", "x", Decimal("1.00"), 1, ts("2025-05-01 12:00:00"), "SP", 1),
            ("o2", "x", Decimal("1.00"), 1, ts("2025-05-01 12:00:00"), None, 1),
            ("o3", "x", Decimal("1.00"), 1, ts("2025-05-01 12:00:00"), " SP", 1),
            ("o4", "x", Decimal("1.00"), 1, ts("2025-05-01 12:00:00"), "sp", 1),
        ],
        ORDERS_SCHEMA,
    )
    pays = spark.createDataFrame(
        [(o, m, 1.0, False, "", (False, 0.1)) for o in ("o1", "o2", "o3", "o4") for m in ("Pix", "PIX", None)],
        PAYMENTS_SCHEMA,
    )
    got = [(r.uf, r.forma_pagamento) for r in payment_report(orders, pays).collect()]
    states = [None, " SP", "SP", "sp"]
    methods = [None, "PIX", "Pix"]
    assert got == [(s, m) for s in states for m in methods]


def test_repeats_multiply(spark, orders, payments):
    doubled = payment_report(orders.unionByName(orders), payments.unionByName(payments))
    assert doubled.where(F.col("id_pedido") == "A1").count() == 4
