"""The monthly close: landing files join the stored history, and the report is rebuilt.

The history has two slots, of which the one with the higher number is current. A
close writes both merged tables into the other slot and its number last. A crash at
any point leaves the current slot whole, and the next close starts from it again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderpay.operators.dedup import add_new_rows, distinct_rows
from orderpay.plans.landing import (
    ORDERS_CSV_QUARANTINE_SQL,
    PAYMENTS_JSON_QUARANTINE_SQL,
    merge_order_rows,
    quarantine_orders,
    quarantine_payments,
    read_clean,
    read_quarantined,
)
from orderpay.plans.reconciliation import CURRENT_ORDERS_DUCKDB
from orderpay.plans.report import payment_report
from orderpay.schemas import DEFAULT_TIME_ZONE, ORDER_COLUMNS, ORDERS_SCHEMA, PAYMENTS_SCHEMA, REPORT_DDL, ddl
from orderpay.session import work_dir
from orderpay.sources.lines import ORDER_LINES_DUCKDB
from orderpay.sources.sinks import COMPACT, read_back, write_table
from orderpay.sources.tables import read_order_lines, read_orders, read_payment_lines, read_payments

SLOTS = ("a", "b")
STORED_ORDERS_DDL = f"{ddl(ORDERS_SCHEMA)}, arquivo string, linha bigint"


def _number(spark: SparkSession, history: str, slot: str) -> int:
    """The number of the close that a slot holds, 0 if it has no complete one."""
    try:
        row = spark.read.schema("numero bigint").parquet(f"{history}/{slot}/fechamento").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return row["numero"] if row else 0


def _current(spark: SparkSession, history: str) -> tuple[str, str, int]:
    """The current slot, the other one, and the number of the last close."""
    numbers = {slot: _number(spark, history, slot) for slot in SLOTS}
    current = max(SLOTS, key=numbers.get)
    return current, SLOTS[1 - SLOTS.index(current)], numbers[current]


def _store(spark: SparkSession, folder: str, orders: DataFrame, payments: DataFrame, number: int) -> None:
    write_table(orders, f"{folder}/pedidos", compression=COMPACT)
    write_table(payments, f"{folder}/pagamentos", compression=COMPACT)
    write_table(spark.range(number, number + 1).toDF("numero"), f"{folder}/fechamento")


def open_history(spark: SparkSession, history: str, orders: DataFrame, payments: DataFrame) -> None:
    """Start a history folder from existing tables: one row per order id, each payment once."""
    _store(spark, f"{history}/{SLOTS[0]}", merge_order_rows(orders, None, origin=True), distinct_rows(payments), 1)


def stored_orders(spark: SparkSession, history: str) -> DataFrame:
    """The order table of the last complete close."""
    slot = _current(spark, history)[0]
    return read_back(spark, f"{history}/{slot}/pedidos", schema=STORED_ORDERS_DDL).select(*ORDER_COLUMNS)


def stored_payments(spark: SparkSession, history: str) -> DataFrame:
    """The payment table of the last complete close."""
    slot = _current(spark, history)[0]
    return read_back(spark, f"{history}/{slot}/pagamentos", schema=PAYMENTS_SCHEMA)


def close_month(
    spark: SparkSession,
    history: str,
    order_lines: DataFrame,
    payment_lines: DataFrame,
    *,
    zone: str = DEFAULT_TIME_ZONE,
    **report_options,
) -> DataFrame:
    """Merge landing lines into the history and return the rebuilt report.

    Lines that break a rule stay out; they are written with their reason to the
    folders `linhas_pedidos` and `linhas_pagamentos` of the slot. An order's latest
    file decides its row, and equal payments are kept once, so closing the same
    files again changes nothing. The report replaces the one in `relatorio`.
    """
    current, other, number = _current(spark, history)
    target = f"{history}/{other}"
    quarantine_orders(order_lines, f"{target}/linhas_pedidos", zone)
    quarantine_payments(payment_lines, f"{target}/linhas_pagamentos")
    orders = read_back(spark, f"{history}/{current}/pedidos", schema=STORED_ORDERS_DDL)
    payments = read_back(spark, f"{history}/{current}/pagamentos", schema=PAYMENTS_SCHEMA)
    landed_orders = read_clean(spark, f"{target}/linhas_pedidos", ORDERS_SCHEMA)
    landed_payments = read_clean(spark, f"{target}/linhas_pagamentos", PAYMENTS_SCHEMA).drop("arquivo", "linha")
    _store(
        spark,
        target,
        merge_order_rows(orders, landed_orders, origin=True),
        add_new_rows(payments, landed_payments),
        number + 1,
    )
    report = payment_report(stored_orders(spark, history), stored_payments(spark, history), zone=zone, **report_options)
    write_table(report, f"{history}/relatorio", compression=COMPACT)
    return payment_report_of(spark, history)


def payment_report_of(spark: SparkSession, history: str) -> DataFrame:
    """The report of the last close, in its order."""
    report = read_back(spark, f"{history}/relatorio", schema=REPORT_DDL)
    return report.orderBy("uf", "forma_pagamento", "data_criacao")


def quarantined_lines(spark: SparkSession, history: str) -> tuple[DataFrame, DataFrame]:
    """Order and payment lines that the last close set aside, with their reason."""
    slot = f"{history}/{_current(spark, history)[0]}"
    return read_quarantined(spark, f"{slot}/linhas_pedidos"), read_quarantined(spark, f"{slot}/linhas_pagamentos")


# The orders and payments after the close, from the stored tables and the good
# landing lines (lines in quarantine come from the landing module's statements).
LANDING_MONTH_CLOSE_SQL = f"""
WITH bad_o AS ({ORDERS_CSV_QUARANTINE_SQL}), bad_p AS ({PAYMENTS_JSON_QUARANTINE_SQL}),
land AS (SELECT l.* FROM ({ORDER_LINES_DUCKDB}) l ANTI JOIN bad_o USING (arquivo, linha)),
latest AS (
  SELECT * FROM land
  QUALIFY row_number() OVER (PARTITION BY id_pedido
    ORDER BY regexp_extract(arquivo, '(\\d{{4}}-\\d{{2}})', 1) DESC, arquivo DESC, linha DESC) = 1
),
o AS (
  SELECT id_pedido, valor_unitario, quantidade, data_criacao, uf FROM latest
  UNION ALL
  SELECT id_pedido, valor_unitario, quantidade, data_criacao, uf FROM ({CURRENT_ORDERS_DUCKDB}) ANTI JOIN latest USING (id_pedido)
),
j AS (SELECT texto::JSON AS j FROM pagamentos_json ANTI JOIN bad_p USING (arquivo, linha) WHERE texto <> ''),
p AS (
  SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento,
         avaliacao_fraude.fraude AS fraude, avaliacao_fraude.score AS score, avaliacao_fraude IS NULL AS sem
  FROM pagamentos
  UNION
  SELECT j->>'$.id_pedido', j->>'$.forma_pagamento', (j->>'$.valor_pagamento')::DOUBLE, (j->>'$.status')::BOOLEAN,
         j->>'$.data_processamento', (j->>'$.avaliacao_fraude.fraude')::BOOLEAN, (j->>'$.avaliacao_fraude.score')::DOUBLE,
         COALESCE(json_type(j, '$.avaliacao_fraude') <> 'OBJECT', true)
  FROM j
)
SELECT id_pedido, uf, forma_pagamento, CAST(valor_unitario * quantidade AS DECIMAL(21,2)) AS valor_total_pedido, data_criacao
FROM o JOIN p USING (id_pedido)
WHERE year(timezone('America/Sao_Paulo', data_criacao)) = 2025 AND status = false AND fraude = false
"""


def landing_month_close_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close the landing files into the stored tables twice, as a repeated run would, and return the report."""
    history = work_dir(spark, "monthly-close")
    open_history(spark, history, read_orders(spark, tables_dir), read_payments(spark, tables_dir))
    order_lines, payment_lines = read_order_lines(spark, tables_dir), read_payment_lines(spark, tables_dir)
    close_month(spark, history, order_lines, payment_lines)
    return close_month(spark, history, order_lines, payment_lines)
