"""Previews against a full sort, and late lines on made-up landing lines."""

from __future__ import annotations

import datetime
import os

from orderpay.plans import landing, outputs, steps
from orderpay.plans.report import payment_report
from orderpay.sources.tables import read_orders, read_payments
from tests.conftest import byte_key


def _keys(rows, cols):
    return [tuple(byte_key(r[c]) for c in cols) for r in rows]


def test_read_back_preview_is_start_of_report(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    cols = ["uf", "forma_pagamento", "data_criacao"]
    preview = outputs.report_read_back_preview_query(spark, tables).collect()
    full = payment_report(read_orders(spark, tables), read_payments(spark, tables)).collect()
    assert len(preview) == 20
    assert _keys(preview, cols) == _keys(full, cols)[:20]


def test_preview_rows_are_first_by_time_then_id(spark, data_root):
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    cols = ["data_criacao", "id_pedido"]
    got = steps.preview_rows_query(spark, tables).collect()
    every = sorted(_keys(read_orders(spark, tables).collect(), cols))
    assert _keys(got, cols) == every[:20]


def test_late_lines_on_made_up_files(spark):
    # Made-up landing lines: a line one month late, one that is late only in
    # local time (UTC would say the same month), a null time, a repeated line,
    # a blank line and an on-time line.
    name = "pedidos-2025-03-lote001.csv.gz"
    texts = [
        "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente",
        "a;x;1.00;1;2025-02-10T10:00:00;SP;1",
        "b;x;1.00;1;2025-03-01T02:00:00Z;SP;1",
        "c;x;1.00;1;08/01/2025;SP;1",
        "a;x;1.00;1;2025-02-10T10:00:00;SP;1",
        "",
        "d;x;1.00;1;2025-03-05;SP;1",
        "e;x;1.00;1;2024-12-31;SP;1",
    ]
    lines = spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)], "arquivo string, linha bigint, texto string")
    got = sorted((r.linha, r.id_pedido, r.atraso_meses) for r in landing.late_order_lines(lines).collect())
    assert got == [(2, "a", 1), (3, "b", 1), (5, "a", 1), (8, "e", 3)]
    row = [r for r in landing.late_order_lines(lines).collect() if r.id_pedido == "b"][0]
    assert row.data_criacao.astimezone(datetime.timezone.utc).day == 1
