"""Each report step run on its own over the stored tables.

Every function takes a session and the folder holding the typed tables
(`pedidos.parquet`, `pagamentos.parquet`, ...) and returns a lazy DataFrame.
The SQL constants state the same results for DuckDB over views named after the
tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.functions.time import parse_processing_time
from orderpay.operators.columns import flatten_struct, report_columns, with_order_total
from orderpay.operators.dedup import distinct_rows, duplicate_keys
from orderpay.operators.filters import filter_order_year, filter_payment_outcome
from orderpay.operators.joins import join_orders_payments, orders_without_payment, orphan_payments
from orderpay.operators.ordering import preview, sort_rows
from orderpay.plans.report import payment_report, report_tiebreak
from orderpay.schemas import DEFAULT_TIME_ZONE, REPORT_COLUMNS, REPORT_SORT_KEYS
from orderpay.sources.tables import read_orders, read_payments


def filter_payment_outcome_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declined attempts the fraud check judged legitimate (default settings)."""
    return filter_payment_outcome(read_payments(spark, tables_dir))


FILTER_PAYMENT_OUTCOME_SQL = """
SELECT * FROM pagamentos WHERE status = false AND avaliacao_fraude.fraude = false
"""


def filter_order_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders created in local 2025 (America/Sao_Paulo)."""
    return filter_order_year(read_orders(spark, tables_dir))


FILTER_ORDER_YEAR_SQL = """
SELECT * FROM pedidos WHERE year(timezone('America/Sao_Paulo', data_criacao)) = 2025
"""


def derive_order_total_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its exact total appended."""
    return with_order_total(read_orders(spark, tables_dir))


DERIVE_ORDER_TOTAL_SQL = """
SELECT *, CAST(valor_unitario * quantidade AS DECIMAL(21,2)) AS valor_total_pedido FROM pedidos
"""


def join_orders_payments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders joined with all payment attempts on the exact order id."""
    return join_orders_payments(read_orders(spark, tables_dir), read_payments(spark, tables_dir))


JOIN_ORDERS_PAYMENTS_SQL = """
SELECT o.id_pedido, o.produto, o.valor_unitario, o.quantidade, o.data_criacao, o.uf, o.id_cliente,
       p.forma_pagamento, p.valor_pagamento, p.status, p.data_processamento, p.avaliacao_fraude
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
"""


def _all_pairs_with_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_order_total(
        join_orders_payments(read_orders(spark, tables_dir), read_payments(spark, tables_dir))
    )


def project_report_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five report columns over all pairs, unfiltered and unsorted."""
    return report_columns(_all_pairs_with_total(spark, tables_dir))


PROJECT_REPORT_COLUMNS_SQL = """
SELECT o.id_pedido, o.uf, p.forma_pagamento,
       CAST(o.valor_unitario * o.quantidade AS DECIMAL(21,2)) AS valor_total_pedido, o.data_criacao
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
"""


def sort_report_query(spark: SparkSession, tables_dir: str, sort_by=tuple(REPORT_SORT_KEYS)) -> DataFrame:
    """All pairs' report columns, globally sorted by the report keys."""
    pairs = _all_pairs_with_total(spark, tables_dir).withColumn("_tb", report_tiebreak())
    projected = report_columns(pairs, [*REPORT_COLUMNS, "_tb"])
    return report_columns(sort_rows(projected, sort_by, tiebreak=F.col("_tb")))


SORT_REPORT_SQL = PROJECT_REPORT_COLUMNS_SQL + """
ORDER BY uf NULLS FIRST, forma_pagamento NULLS FIRST, data_criacao NULLS FIRST
"""


def flatten_fraud_assessment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with the fraud struct replaced by top-level fraude and score."""
    return flatten_struct(read_payments(spark, tables_dir))


FLATTEN_FRAUD_ASSESSMENT_SQL = """
SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento,
       avaliacao_fraude.fraude AS fraude, avaliacao_fraude.score AS score
FROM pagamentos
"""


def preview_rows_query(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first orders by creation time, then id, both nulls first (a top-k).

    Rows tied on both are ordered by the remaining columns, so the preview is
    the same on every run.
    """
    keys = ("data_criacao", "id_pedido", "produto", "valor_unitario", "quantidade", "uf", "id_cliente")
    return preview(read_orders(spark, tables_dir), n, order_by=keys)


PREVIEW_ROWS_SQL = """
SELECT * FROM pedidos
ORDER BY data_criacao NULLS FIRST, id_pedido NULLS FIRST, produto NULLS FIRST, valor_unitario NULLS FIRST,
         quantidade NULLS FIRST, uf NULLS FIRST, id_cliente NULLS FIRST
LIMIT 20
"""


def orders_without_payment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows with a null id or an id no payment attempt carries."""
    return orders_without_payment(read_orders(spark, tables_dir), read_payments(spark, tables_dir))


ORDERS_WITHOUT_PAYMENT_SQL = """
SELECT * FROM pedidos o
WHERE o.id_pedido IS NULL
   OR NOT EXISTS (SELECT 1 FROM pagamentos p WHERE p.id_pedido = o.id_pedido)
"""


def orphan_payments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows with a null id or an id that matches no order."""
    return orphan_payments(read_orders(spark, tables_dir), read_payments(spark, tables_dir))


ORPHAN_PAYMENTS_SQL = """
SELECT * FROM pagamentos p
WHERE p.id_pedido IS NULL
   OR NOT EXISTS (SELECT 1 FROM pedidos o WHERE o.id_pedido = p.id_pedido)
"""


def payments_distinct_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct payment row (repeated deliveries removed)."""
    return distinct_rows(read_payments(spark, tables_dir))


PAYMENTS_DISTINCT_SQL = "SELECT DISTINCT * FROM pagamentos"


def orders_duplicate_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids on several rows: how many rows and how many distinct versions."""
    return duplicate_keys(read_orders(spark, tables_dir))


ORDERS_DUPLICATE_KEYS_SQL = """
SELECT id_pedido, SUM(n)::BIGINT AS linhas, COUNT(*)::BIGINT AS versoes
FROM (SELECT id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente,
             COUNT(*) AS n
      FROM pedidos WHERE id_pedido IS NOT NULL
      GROUP BY ALL)
GROUP BY id_pedido HAVING SUM(n) >= 2
"""


def declined_legitimate_report_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default report after removing exact repeated order and payment rows."""
    return payment_report(
        distinct_rows(read_orders(spark, tables_dir)), distinct_rows(read_payments(spark, tables_dir))
    )


DECLINED_LEGITIMATE_REPORT_DEDUP_SQL = """
SELECT o.id_pedido, o.uf, p.forma_pagamento,
       CAST(o.valor_unitario * o.quantidade AS DECIMAL(21,2)) AS valor_total_pedido, o.data_criacao
FROM (SELECT DISTINCT * FROM pedidos) o JOIN (SELECT DISTINCT * FROM pagamentos) p
  ON o.id_pedido = p.id_pedido
WHERE year(timezone('America/Sao_Paulo', o.data_criacao)) = 2025
  AND p.status = false AND p.avaliacao_fraude.fraude = false
ORDER BY o.uf NULLS FIRST, p.forma_pagamento NULLS FIRST, o.data_criacao NULLS FIRST
"""


def with_processing_time(payments: DataFrame, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Payments with `processado_em`, the instant their processing text names."""
    return payments.withColumn("processado_em", parse_processing_time(F.col("data_processamento"), zone))


def parse_processing_time_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment row with its processing text read as an instant."""
    return with_processing_time(read_payments(spark, tables_dir))


# DuckDB form of the accepted processing-time texts (see PROCESSING_TIME_PATTERN).
PROCESSING_TIME_DUCKDB = r"""
CASE WHEN regexp_full_match(data_processamento,
        '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?')
THEN CASE
  WHEN regexp_full_match(data_processamento, '.*(Z|[+-]\d{2}:\d{2})')
    THEN try_cast(replace(replace(data_processamento, 'T', ' '), 'Z', '+00:00') AS TIMESTAMPTZ)
  ELSE try_cast(timezone('America/Sao_Paulo',
         try_cast(replace(data_processamento, 'T', ' ') AS TIMESTAMP)) AS TIMESTAMPTZ)
END END
"""

PARSE_PROCESSING_TIME_SQL = f"""
SELECT *, {PROCESSING_TIME_DUCKDB} AS processado_em FROM pagamentos
"""
