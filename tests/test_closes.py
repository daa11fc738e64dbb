"""Monthly close, reconciliation, table changes and customer measures on made-up rows worked out by hand."""

from __future__ import annotations

import datetime
import decimal

import pytest

from orderpay.operators.dedup import add_new_rows
from orderpay.plans import customers, monthly_close, reconciliation
from orderpay.plans.table_changes import table_changes
from orderpay.schemas import ORDERS_SCHEMA, PAYMENTS_SCHEMA
from orderpay.sources.lines import parse_order_lines

LINES = "arquivo string, linha long, texto string"


def day(text):
    return datetime.datetime.fromisoformat(f"{text}T15:00:00+00:00") if text else None


def orders(spark, rows):
    """Rows of (id, product, price, quantity, day, customer)."""
    full = [(i, p, None if v is None else decimal.Decimal(v), q, day(d), "SP", c) for i, p, v, q, d, c in rows]
    return spark.createDataFrame(full, ORDERS_SCHEMA)


def payments(spark, rows):
    """Rows of (order, approved, amount, day, fraud)."""
    return spark.createDataFrame([(i, "PIX", v, s, d, (f, 0.5)) for i, s, v, d, f in rows], PAYMENTS_SCHEMA)


def test_months_of_orders_and_payments(spark, scratch):
    stored = [("A", "x", "10.00", 1, "2025-01-05", 1)] * 2 + [("A", "x", "10.00", 2, "2025-01-05", 1), ("B", "x", "5.00", 1, "2025-01-06", 1)]
    stored += [("C", "x", None, 1, "2025-02-01", 1), ("D", "x", "1.00", 1, None, 1)] + [(None, "x", "7.00", 1, "2025-02-02", 1)] * 2
    paid = [("A", True, 12.0, "2025-01-31", False)] * 2 + [("A", True, 8.0, "2025-03-01", False), ("B", True, 5.01, "2025-01-07", None)]
    paid += [("C", True, None, "bad", False), ("B", False, 9.0, "2025-01-07", False), ("Z", True, 1.0, "2025-01-07", False), (None, True, 2.0, None, False)]
    got = reconciliation.monthly_revenue_reconciliation(orders(spark, stored), payments(spark, paid), f"{scratch}/out")
    assert {r.mes: tuple(round(float(v), 6) for v in r[1:]) for r in got.collect()} == {
        "2025-01": (2, 25, 3, 18.01, 0, 1),
        "2025-02": (2, 7, 0, 0, 1, 0),
        "2025-03": (0, 0, 1, 8, 0, 0),
        None: (1, 1, 2, 2, 1, 0),
    }
    assert [(r.id_pedido, float(r.valor_total_pedido), r.valor_aprovado) for r in spark.read.parquet(f"{scratch}/out").collect()] == [("B", 5, 5.01)]


def test_mistyped_ids_find_the_smallest_stored_one(spark):
    stored = orders(spark, [(i, "x", "1.00", 1, None, 1) for i in ("AB", " ab", "AB", "É1", "  ", None, "C\t")])
    asked = ["Ab", "Ab", "AB", "é1", " É1 ", "", " ", None, "c", "none"]
    got = reconciliation.orphan_payment_matches(stored, payments(spark, [(i, True, 1.0, None, None) for i in asked]))
    assert sorted(((r.id_pedido, r.id_corrigido) for r in got.collect()), key=str) == sorted(
        [("Ab", " ab"), ("Ab", " ab"), ("é1", None), (" É1 ", "É1"), ("", None), (" ", None), (None, None), ("c", None), ("none", None)], key=str
    )


def landing(spark):
    order_lines = ["header", "A;x;3.00;1;2025-01-05 12:00:00;RJ;1", ";x;3.00;1;2025-01-05;RJ;1", "N;x;4.00;1;2025-02-05;RJ;2", ""]
    payment_lines = [
        '{"id_pedido": "A", "forma_pagamento": "PIX", "valor_pagamento": 3, "status": false, "avaliacao_fraude": {"fraude": false}}',
        '{"id_pedido": "O", "status": false, "avaliacao_fraude": {"fraude": false}} x',
        '{"id_pedido": "N", "forma_pagamento": "PIX", "valor_pagamento": 1.0, "status": false, "data_processamento": "2025-01-07", "avaliacao_fraude": {"fraude": false, "score": 0.5}}',
    ]
    numbered = lambda name, lines: spark.createDataFrame([(name, i, t) for i, t in enumerate(lines, 1)], LINES)
    return numbered("pedidos-2025-02-lote000.csv.gz", order_lines), numbered("pagamentos-2025-02-lote000.json.gz", payment_lines)


def test_a_close_repeats_and_survives_a_crash(spark, scratch, monkeypatch):
    history = f"{scratch}/history"
    stored = orders(spark, [("A", "x", "10.00", 9, "2025-01-05", 1), ("O", "x", "2.00", 1, "2025-01-05", 1)])
    paid = payments(spark, [("O", False, 2.0, "2025-01-06", False), ("N", False, 1.0, "2025-01-07", False)])
    monthly_close.open_history(spark, history, stored, paid)
    lines = landing(spark)
    state = lambda: (
        sorted(map(str, monthly_close.stored_orders(spark, history).collect())),
        sorted(map(str, monthly_close.stored_payments(spark, history).collect())),
    )
    before = state()

    # The run dies after the first of the two tables is written.
    written = monthly_close.write_table

    def dies(df, path, **options):
        if path.endswith("/pagamentos"):
            raise RuntimeError("lost")
        written(df, path, **options)

    monkeypatch.setattr(monthly_close, "write_table", dies)
    with pytest.raises(RuntimeError):
        monthly_close.close_month(spark, history, *lines)
    assert state() == before
    monkeypatch.setattr(monthly_close, "write_table", written)

    report = lambda: [(r.id_pedido, r.uf, float(r.valor_total_pedido)) for r in monthly_close.close_month(spark, history, *lines).collect()]
    first = report()
    assert sorted(first) == [("A", "RJ", 3), ("N", "RJ", 4), ("O", "SP", 2)]
    after = state()
    assert len(after[0]) == 3 and len(after[1]) == 3
    assert report() == first and state() == after
    bad_orders, bad_payments = monthly_close.quarantined_lines(spark, history)
    assert [r.motivo for r in bad_orders.collect()] == ["id"] and [r.motivo for r in bad_payments.collect()] == ["json"]


def test_new_rows_join_the_stored_ones_like_a_distinct(spark):
    kind = "id string, v double, s struct<a:boolean,b:double>"
    some = [("A", 0.0, (True, -0.0)), ("A", None, None), ("A", None, (None, None)), (None, None, None), ("B", float("nan"), (None, 1.0))]
    stored = spark.createDataFrame(some, kind).distinct()
    landed = spark.createDataFrame(some[:3] * 2 + [("A", -0.0, (True, 0.0)), some[4]] + [("C", -0.0, None), ("", None, None)] * 3, kind)
    rows = lambda df: sorted(map(str, df.collect()))
    added = add_new_rows(stored, landed)
    assert rows(added) == rows(stored.union(landed).distinct()) and added.count() == 7
    assert rows(add_new_rows(added, landed)) == rows(added)


def test_a_close_does_not_shuffle_stored_payments(spark):
    stored, landed = spark.range(9).selectExpr("id AS a", "'x' AS b"), spark.range(5, 12).selectExpr("id AS a", "'x' AS b")
    plan = add_new_rows(stored.hint("merge"), landed)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and all("hashpartitioning(_row" in line for line in shuffled)


def test_changed_columns_are_named(spark):
    kind = "id_pedido string, uf string, n int"
    one = spark.createDataFrame([("A", "SP", 1), ("B", None, None), ("C", "", 1), ("D", "RJ", 1), (None, "x", 1)], kind)
    two = spark.createDataFrame([("A", "SP", 1), ("B", "", 2), ("C", "", None), ("E", "RJ", 1), (None, "y", 1)], kind)
    found = lambda a, b: {r.id_pedido: (r.mudanca, r.colunas) for r in table_changes(a, b).collect()}
    assert found(one, two) == {"B": ("alterado", ["uf", "n"]), "C": ("alterado", ["n"]), "D": ("removido", None), "E": ("incluido", None)}
    assert found(two, one) == found(one, two) | {"D": ("incluido", None), "E": ("removido", None)}
    assert found(one, one) == {}


def test_scores_tell_the_share_of_lower_customers(spark):
    stored = [(f"{c}{i}", "x", "1.00", c, f"2025-01-0{c}", c) for c in range(1, 6) for i in range(2 if c == 5 else 1)]
    stored += [("none", "x", None, 1, None, 6), ("open", "x", "9.00", 1, "2025-02-01", 1), ("x", "x", "9.00", 1, "2025-02-01", None)]
    paid = payments(spark, [(o[0], o[0] != "open", 1.0, None, False) for o in stored] * 2)
    got = {r.id_cliente: (r.pedidos, float(r.valor_total), r.recencia, r.frequencia, r.valor) for r in customers.customer_rfm_scores(orders(spark, stored), paid).collect()}
    assert got == {6: (1, 0, 1, 1, 1), 1: (1, 1, 1, 1, 1), 2: (1, 2, 2, 1, 2), 3: (1, 3, 3, 1, 3), 4: (1, 4, 4, 1, 4), 5: (2, 10, 5, 5, 5)}


def test_customers_who_return_or_buy_again(spark):
    stored = [("A1", "x", "1.00", 1, "2025-01-01", 1), ("A2", "x", "1.00", 1, "2025-01-31", 1), ("A3", "x", "1.00", 1, "2025-01-31", 1)]
    stored += [("B1", "x", "1.00", 1, "2025-01-01", 2), ("B2", "y", "1.00", 1, "2025-04-01", 2), ("C1", "x", None, 1, "2025-04-02", 3), ("D1", None, "1.00", 1, "2025-01-01", 4)]
    paid = [("A1", False, 1.0, None, False), ("A2", True, 1.0, None, False), ("A3", True, 1.0, None, False), ("B1", False, 1.0, None, False)]
    paid += [("B1", True, 1.0, None, True), ("C1", False, 1.0, None, False), ("D1", False, 1.0, None, False)]
    tables = orders(spark, stored + stored[:3]), payments(spark, paid + paid[:2])
    back = {(r.mes, r.desfecho): (r.clientes, r.voltaram) for r in customers.customer_return_after_decline(*tables).collect()}
    # The first order of customer 3 is too recent; customer 2 came back after exactly 90 days.
    assert back == {("2025-01", "recusado"): (3, 2)}
    again = {r.id_pedido: r.id_recompra for r in customers.declined_orders_bought_again(*tables).collect()}
    assert again == {"A1": "A2", "C1": None, "D1": None}


def test_quoted_fields_lose_their_quotes(spark):
    texts = ["header", 'A;"x ""y"" z; w";1.00;1;2025-01-01;SP;1', 'B;a\\b;1.00;1;2025-01-01;SP;1', 'C;"a\\";1.00;1;2025-01-01;SP;1']
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts, 1)], LINES)
    assert [(r.produto, r.id_cliente) for r in parse_order_lines(lines).collect()] == [('x "y" z; w', 1), ("a\\b", 1), ("a\\", 1)]
