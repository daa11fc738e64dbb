"""The file-to-file report job on hand-made export files with edge cases.

The orders and payments below are made up for the test: year boundaries in
local and UTC time, an 11-digit total, nulls, repeated and retried attempts, a
fraudulent attempt, a decimal comma, a lower-case id copy, null ids and a
truncated JSON line.
"""

from __future__ import annotations

import datetime
import gzip
import os
from decimal import Decimal

import pytest

from orderpay.plans.file_jobs import explore_order_files, explore_payment_files, run_report_job
from orderpay.plans.report import payment_report
from orderpay.sources.files import (
    read_orders_csv,
    read_orders_csv_glob,
    read_payments_json,
    read_payments_json_glob,
)
from orderpay.sources.lines import parse_order_lines, parse_payment_lines
from orderpay.sources.sinks import read_back, write_table

ORDER_LINES = """ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE
e01;first instant of year;19.99;3;2025-01-01T00:00:00;SP;1
e02;last instant of year;10.00;2;2025-12-31T23:59:59.999999;SP;2
e03;2024 in local time;10.00;1;2025-01-01T01:00:00Z;SP;3
e04;2025 in local time;10.00;4;2026-01-01T01:00:00Z;SP;4
e05;total needs 11 digits;99999999.99;2;2025-05-01T12:00:00;AM;5
e06;null price and state;;2;2025-05-02T12:00:00;;6
e07;three attempts;5.00;-1;2025-05-03T12:00:00;BA;7
e08;null status;1.00;1;2025-05-04T12:00:00;BA;8
e09;no fraud assessment;1.00;1;2025-05-05T12:00:00;BA;9
e10;fraudulent;1.00;1;2025-05-06T12:00:00;BA;10
e11;no payment;1.00;1;2025-05-07T12:00:00;BA;11
e12;unparseable date;1.00;1;08/05/2025;BA;12
e13;decimal comma;12,50;2;2025-05-09T12:00:00;SP;13
e14;first instant of next year;1.00;1;2026-01-01T00:00:00;SP;14
;null key;1.00;1;2025-05-10T12:00:00;BA;15
"""

PAYMENT_LINES = """{"id_pedido":"e01","forma_pagamento":"PIX","valor_pagamento":59.97,"status":false,"data_processamento":"2026-02-01T00:00:00","avaliacao_fraude":{"fraude":false,"score":0.99}}
{"id_pedido":"e02","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"e03","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"e04","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"e05","forma_pagamento":"BOLETO","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"e06","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"e07","forma_pagamento":"CARTAO","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"e07","forma_pagamento":"CARTAO","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"e07","forma_pagamento":"PIX","status":true,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"e08","forma_pagamento":"PIX","status":null,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"e09","forma_pagamento":"PIX","status":false}
{"id_pedido":"e10","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":true}}
{"id_pedido":"e12","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"e13","forma_pagamento":"Pix","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"e14","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"E11","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":null,"forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"truncated",
"""

# Expected report in order, as (id, uf, method, total, Sao Paulo wall-clock).
EXPECTED = [
    ("e06", None, "PIX", None, "2025-05-02 12:00:00"),
    ("e05", "AM", "BOLETO", Decimal("199999999.98"), "2025-05-01 12:00:00"),
    ("e07", "BA", "CARTAO", Decimal("-5.00"), "2025-05-03 12:00:00"),
    ("e07", "BA", "CARTAO", Decimal("-5.00"), "2025-05-03 12:00:00"),
    ("e01", "SP", "PIX", Decimal("59.97"), "2025-01-01 00:00:00"),
    ("e04", "SP", "PIX", Decimal("40.00"), "2025-12-31 22:00:00"),
    ("e02", "SP", "PIX", Decimal("20.00"), "2025-12-31 23:59:59.999999"),
    ("e13", "SP", "Pix", Decimal("2500.00"), "2025-05-09 12:00:00"),
]


def _write_gz(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="\n") as fh:
        fh.write(text)


@pytest.fixture()
def export_folders(scratch):
    orders = os.path.join(scratch, "pedidos")
    payments = os.path.join(scratch, "pagamentos")
    _write_gz(orders, "pedidos-2025-05-lote000.csv.gz", ORDER_LINES)
    _write_gz(payments, "pagamentos-2025-05-lote000.json.gz", PAYMENT_LINES)
    return orders, payments


def _sp_text(value: datetime.datetime) -> str:
    sp = datetime.timezone(datetime.timedelta(hours=-3))
    local = value.astimezone(sp)
    text = local.strftime("%Y-%m-%d %H:%M:%S")
    return text + (f".{local.microsecond:06d}" if local.microsecond else "")


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Sao_Paulo"])
def test_edge_cases_in_any_session_zone(spark, export_folders, scratch, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        orders, payments = export_folders
        out = os.path.join(scratch, f"report-{zone.replace('/', '-')}")
        rows = run_report_job(spark, orders, payments, out).collect()
        got = [(r.id_pedido, r.uf, r.forma_pagamento, r.valor_total_pedido, _sp_text(r.data_criacao.astimezone())) for r in rows]
        # Ties (the two e07 rows) are identical, so the order is fixed.
        assert got == EXPECTED
        assert [t for _, t in read_back(spark, out).dtypes] == ["string", "string", "string", "decimal(21,2)", "timestamp"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "Etc/UTC")


def test_second_run_replaces_with_same_rows(spark, export_folders, scratch):
    orders, payments = export_folders
    out = os.path.join(scratch, "report")
    first = sorted(map(tuple, run_report_job(spark, orders, payments, out).collect()), key=str)
    second = sorted(map(tuple, run_report_job(spark, orders, payments, out).collect()), key=str)
    assert first == second and len(first) == len(EXPECTED)


def test_output_inside_input_is_refused(spark, export_folders):
    orders, payments = export_folders
    with pytest.raises(ValueError):
        run_report_job(spark, orders, payments, os.path.join(orders, "out"))


def test_empty_result_keeps_schema(spark, export_folders, scratch):
    orders, payments = export_folders
    out = os.path.join(scratch, "empty")
    rows = run_report_job(spark, orders, payments, out, year=1990).collect()
    assert rows == []
    assert read_back(spark, out).columns == ["id_pedido", "uf", "forma_pagamento", "valor_total_pedido", "data_criacao"]


def test_csv_reader_rules(spark, export_folders):
    orders, _ = export_folders
    rows = {r.id_pedido: r for r in read_orders_csv(spark, orders).collect()}
    assert len(rows) == 15
    assert rows["e13"].valor_unitario == Decimal("1250.00")
    assert rows["e12"].data_criacao is None
    assert rows["e06"].valor_unitario is None and rows["e06"].uf is None
    assert None in rows


def test_glob_readers(spark, export_folders):
    orders, payments = export_folders
    upper = read_orders_csv_glob(spark, orders)
    assert upper.columns[0] == "ID_PEDIDO" and upper.count() == 15
    dec = read_payments_json_glob(spark, payments)
    assert dict(dec.dtypes)["valor_pagamento"] == "decimal(10,2)"
    assert dec.count() == 18
    with pytest.raises(Exception):
        read_orders_csv_glob(spark, orders, "nothing-*.csv.gz").count()


def test_json_reader_rules(spark, export_folders):
    _, payments = export_folders
    rows = read_payments_json(spark, payments).collect()
    assert len(rows) == 18
    assert sum(1 for r in rows if all(v is None for v in r)) == 1
    e09 = [r for r in rows if r.id_pedido == "e09"][0]
    assert e09.avaliacao_fraude is None


def test_explorations_are_rows_of_the_parse(spark, export_folders):
    orders, payments = export_folders
    full = set(map(tuple, read_orders_csv_glob(spark, orders).collect()))
    preview = explore_order_files(spark, orders).collect()
    assert 0 < len(preview) <= 20 and all(tuple(r) in full for r in preview)
    flat = explore_payment_files(spark, payments)
    assert flat.columns[-2:] == ["fraude", "score"] and flat.count() <= 20


def test_line_parsers_match_file_readers(spark, export_folders, scratch):
    # The same files as landing lines: parsing lines equals reading files.
    orders, payments = export_folders
    order_lines = [("pedidos-2025-05-lote000.csv.gz", i + 1, t) for i, t in enumerate(ORDER_LINES.splitlines())]
    pay_lines = [("pagamentos-2025-05-lote000.json.gz", i + 1, t) for i, t in enumerate(PAYMENT_LINES.splitlines())]
    schema = "arquivo string, linha bigint, texto string"
    parsed_orders = parse_order_lines(spark.createDataFrame(order_lines, schema)).drop("arquivo", "linha")
    parsed_pays = parse_payment_lines(spark.createDataFrame(pay_lines, schema)).drop("arquivo", "linha")
    assert sorted(map(str, parsed_orders.collect())) == sorted(map(str, read_orders_csv(spark, orders).collect()))
    assert sorted(map(str, parsed_pays.collect())) == sorted(map(str, read_payments_json(spark, payments).collect()))
    from_lines = payment_report(parsed_orders, parsed_pays).collect()
    assert len(from_lines) == len(EXPECTED)


def test_overwrite_replaces_other_schema(spark, scratch, export_folders):
    _, payments = export_folders
    out = os.path.join(scratch, "copy")
    write_table(spark.range(5).withColumnRenamed("id", "x"), out)
    df = read_payments_json(spark, payments)
    write_table(df, out)
    back = read_back(spark, out)
    assert back.columns == df.columns and back.count() == 18
    write_table(df.limit(0), out)
    assert read_back(spark, out).count() == 0 and read_back(spark, out).columns == df.columns


def test_command_line_job(spark, export_folders, scratch, capsys):
    from orderpay.__main__ import main

    orders, payments = export_folders
    out = os.path.join(scratch, "cli")
    assert main([orders, payments, out]) == 0
    assert "8 report rows" in capsys.readouterr().out
    assert read_back(spark, out).count() == len(EXPECTED)


def test_wrong_json_types_null_only_their_field(spark, scratch):
    # Made-up payment lines with a quoted amount, a quoted boolean, a number
    # as boolean, an extra key and a key in another case.
    folder = os.path.join(scratch, "typed")
    _write_gz(
        folder,
        "pagamentos-2025-01-lote000.json.gz",
        '{"id_pedido":"a","forma_pagamento":"PIX","valor_pagamento":"12.345","status":"false",'
        '"data_processamento":"x","avaliacao_fraude":{"fraude":1,"score":0.5}}\n'
        '{"id_pedido":"b","valor_pagamento":12.345,"status":true,"canal":"app","Status":false}\n',
    )
    a, b = sorted(read_payments_json(spark, folder).collect(), key=lambda r: r.id_pedido)
    assert (a.forma_pagamento, a.valor_pagamento, a.status, a.data_processamento) == ("PIX", None, None, "x")
    assert (a.avaliacao_fraude.fraude, a.avaliacao_fraude.score) == (None, 0.5)
    assert (b.valor_pagamento, b.status) == (12.345, True)
    dec = sorted(read_payments_json_glob(spark, folder).collect(), key=lambda r: r.id_pedido)
    assert [r.valor_pagamento for r in dec] == [Decimal("12.35"), Decimal("12.35")]
