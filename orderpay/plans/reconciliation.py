"""Reconciliation between what orders cost and what payments did.

The jobs reduce per order with aggregations (partial step per task) before
any join, so an order with thousands of attempts costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.functions.time import local_month_text
from orderpay.operators.columns import with_order_total
from orderpay.operators.dedup import distinct_rows
from orderpay.operators.joins import join_orders_payments, orphan_payments
from orderpay.plans.analytics import declined_legitimate
from orderpay.plans.landing import merge_order_rows
from orderpay.plans.report import paired_rows
from orderpay.plans.steps import PROCESSING_TIME_DUCKDB, with_processing_time
from orderpay.schemas import DEFAULT_TIME_ZONE
from orderpay.session import materialize, work_dir
from orderpay.sources.sinks import write_table
from orderpay.sources.tables import read_orders, read_payments

# Half a cent: amounts closer than this to the order total agree.
AMOUNT_TOLERANCE = 0.005


def payment_amount_mismatch(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Attempts whose charged amount differs from their order's price times
    quantity by more than half a cent; one row per (order row, attempt) pair."""
    pairs = with_order_total(join_orders_payments(orders, payments))
    diff = F.col("valor_pagamento") - F.col("valor_total_pedido").cast("double")
    return pairs.where(F.abs(diff) > AMOUNT_TOLERANCE).select(
        "id_pedido",
        "forma_pagamento",
        "status",
        "valor_pagamento",
        "valor_total_pedido",
        diff.alias("diferenca"),
    )


def payment_amount_mismatch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts charging an amount that differs from their order's total."""
    return payment_amount_mismatch(read_orders(spark, tables_dir), read_payments(spark, tables_dir))


PAYMENT_AMOUNT_MISMATCH_SQL = """
SELECT o.id_pedido, p.forma_pagamento, p.status, p.valor_pagamento,
       CAST(o.valor_unitario * o.quantidade AS DECIMAL(21,2)) AS valor_total_pedido,
       p.valor_pagamento - CAST(o.valor_unitario * o.quantidade AS DOUBLE) AS diferenca
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE abs(p.valor_pagamento - CAST(o.valor_unitario * o.quantidade AS DOUBLE)) > 0.005
"""


def recovery_after_decline(payments: DataFrame, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Per order id with a declined-but-legitimate attempt of known time: the
    first such decline, the first approved attempt after it (null if none) and
    the whole seconds between them."""
    timed = with_processing_time(payments, zone).where(
        F.col("id_pedido").isNotNull() & F.col("processado_em").isNotNull()
    )
    first_decline = (
        timed.where(declined_legitimate())
        .groupBy("id_pedido")
        .agg(F.min("processado_em").alias("primeira_recusa"))
    )
    approvals = timed.where(F.col("status")).select("id_pedido", "processado_em")
    after = (
        approvals.join(first_decline, "id_pedido")
        .where(F.col("processado_em") > F.col("primeira_recusa"))
        .groupBy("id_pedido")
        .agg(F.min("processado_em").alias("aprovado_em"))
    )
    return first_decline.join(after, "id_pedido", "left").select(
        "id_pedido",
        "primeira_recusa",
        "aprovado_em",
        (F.unix_seconds("aprovado_em") - F.unix_seconds("primeira_recusa")).alias("segundos"),
    )


def recovery_after_decline_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order with a declined-but-legitimate attempt, the first later approval and the wait for it."""
    return recovery_after_decline(read_payments(spark, tables_dir))


RECOVERY_AFTER_DECLINE_SQL = f"""
WITH t AS (
  SELECT id_pedido, status, avaliacao_fraude.fraude AS fraude, {PROCESSING_TIME_DUCKDB} AS em
  FROM pagamentos WHERE id_pedido IS NOT NULL
), d AS (
  SELECT id_pedido, min(em) AS primeira_recusa FROM t
  WHERE em IS NOT NULL AND status = false AND fraude = false GROUP BY id_pedido
), a AS (
  SELECT d.id_pedido, min(t.em) AS aprovado_em FROM d JOIN t ON t.id_pedido = d.id_pedido
  WHERE t.status AND t.em > d.primeira_recusa GROUP BY d.id_pedido
)
SELECT d.id_pedido, d.primeira_recusa, a.aprovado_em,
       CAST(floor(epoch(a.aprovado_em)) - floor(epoch(d.primeira_recusa)) AS BIGINT) AS segundos
FROM d LEFT JOIN a ON a.id_pedido = d.id_pedido
"""


def customer_decline_share(pairs: DataFrame, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Per customer and local creation month of the order: attempts, declined
    but legitimate attempts and their share, to find customers hit repeatedly.

    Pairs with a null customer or creation time are left out. The customer
    aggregate has a partial step, so a reseller with a large share of orders
    collapses map-side.
    """
    return (
        pairs.where(F.col("id_cliente").isNotNull() & F.col("data_criacao").isNotNull())
        .withColumn("mes", local_month_text(F.col("data_criacao"), zone))
        .groupBy("id_cliente", "mes")
        .agg(
            F.count(F.lit(1)).alias("tentativas"),
            F.count_if(declined_legitimate()).alias("legitimas_recusadas"),
        )
        .withColumn("taxa", F.col("legitimas_recusadas") / F.col("tentativas"))
    )


def customer_decline_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and declined-but-legitimate share per customer and local month."""
    pairs = paired_rows(
        read_orders(spark, tables_dir), read_payments(spark, tables_dir), year=None, approved=None, fraud=None
    )
    return customer_decline_share(pairs)


CUSTOMER_DECLINE_SHARE_SQL = """
SELECT o.id_cliente, strftime(timezone('America/Sao_Paulo', o.data_criacao), '%Y-%m') AS mes,
       COUNT(*)::BIGINT AS tentativas,
       COUNT(*) FILTER (WHERE p.status = false AND p.avaliacao_fraude.fraude = false)::BIGINT AS legitimas_recusadas,
       (COUNT(*) FILTER (WHERE p.status = false AND p.avaliacao_fraude.fraude = false))::DOUBLE / COUNT(*) AS taxa
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE o.id_cliente IS NOT NULL AND o.data_criacao IS NOT NULL
GROUP BY ALL
"""


def monthly_revenue_reconciliation(
    orders: DataFrame, payments: DataFrame, divergent_path: str, zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Per local month, the value of orders created next to the payments approved.

    Counts one current row per order id, and each distinct approved payment once.
    Times that are missing or unreadable form a null month. `sem_aprovacao` counts
    the month's orders without an approval, `divergentes` those whose approved
    amounts differ from their total by more than half a cent; these orders are
    written to `divergent_path` with both sums, replacing what is there.
    """
    approved = with_processing_time(distinct_rows(payments).where("status"), zone)
    amount = F.coalesce(F.sum("valor_pagamento"), F.lit(0.0))
    per_order = approved.where("id_pedido IS NOT NULL").groupBy("id_pedido").agg(amount.alias("valor_aprovado"))
    named = merge_order_rows(orders, None)
    unnamed = distinct_rows(orders.select(named.columns).where("id_pedido IS NULL"))
    current = with_order_total(named.unionByName(unnamed))
    difference = F.abs(F.col("valor_aprovado") - F.col("valor_total_pedido").cast("double"))
    balances = materialize(
        current.join(per_order, "id_pedido", "left").select(
            "id_pedido",
            local_month_text(F.col("data_criacao"), zone).alias("mes"),
            "valor_total_pedido",
            "valor_aprovado",
            F.coalesce(difference > AMOUNT_TOLERANCE, F.lit(False)).alias("_differs"),
        ),
        "order-balances",
    )
    write_table(balances.where("_differs").select("id_pedido", "valor_total_pedido", "valor_aprovado"), divergent_path)

    created = balances.groupBy("mes").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.sum("valor_total_pedido").alias("valor_pedidos"),
        F.count_if(F.col("valor_aprovado").isNull()).alias("sem_aprovacao"),
        F.count_if("_differs").alias("divergentes"),
    )
    paid = approved.groupBy(local_month_text(F.col("processado_em"), zone).alias("mes")).agg(
        F.count(F.lit(1)).alias("aprovacoes"), amount.alias("valor_aprovado")
    )
    # Both sides have one row a month, the null month included, which a join would miss.
    both = created.unionByName(paid, allowMissingColumns=True).groupBy("mes")
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    return both.agg(
        total("pedidos", "bigint"),
        total("valor_pedidos", "decimal(31,2)"),
        total("aprovacoes", "bigint"),
        total("valor_aprovado", "double"),
        total("sem_aprovacao", "bigint"),
        total("divergentes", "bigint"),
    )


def monthly_revenue_reconciliation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order value against approved payments per month; divergent orders go to a folder of their own."""
    orders, payments = read_orders(spark, tables_dir), read_payments(spark, tables_dir)
    return monthly_revenue_reconciliation(orders, payments, work_dir(spark, "divergent-orders"))


# One current row per order id among the stored rows.
CURRENT_ORDERS_DUCKDB = """
  SELECT * FROM pedidos WHERE id_pedido IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_pedido
    ORDER BY quantidade DESC NULLS LAST, produto DESC NULLS LAST, valor_unitario DESC NULLS LAST,
             data_criacao DESC NULLS LAST, uf DESC NULLS LAST, id_cliente DESC NULLS LAST) = 1
"""

MONTHLY_REVENUE_RECONCILIATION_SQL = f"""
WITH o AS ({CURRENT_ORDERS_DUCKDB} UNION ALL SELECT DISTINCT * FROM pedidos WHERE id_pedido IS NULL),
a AS (SELECT *, {PROCESSING_TIME_DUCKDB} AS em FROM (SELECT DISTINCT * FROM pagamentos) WHERE status),
s AS (SELECT id_pedido, COALESCE(SUM(valor_pagamento), 0) AS pago FROM a GROUP BY id_pedido),
b AS (
  SELECT strftime(timezone('America/Sao_Paulo', o.data_criacao), '%Y-%m') AS mes, s.pago,
         CAST(valor_unitario * quantidade AS DECIMAL(21,2)) AS total
  FROM o LEFT JOIN s ON s.id_pedido = o.id_pedido
), c AS (
  SELECT mes, COUNT(*) AS pedidos, SUM(total) AS valor, COUNT(*) FILTER (WHERE pago IS NULL) AS sem,
         COUNT(*) FILTER (WHERE abs(pago - total::DOUBLE) > 0.005) AS div
  FROM b GROUP BY mes
), p AS (
  SELECT strftime(timezone('America/Sao_Paulo', em), '%Y-%m') AS mes, COUNT(*) AS n, SUM(valor_pagamento) AS valor
  FROM a GROUP BY ALL
)
SELECT COALESCE(c.mes, p.mes) AS mes, COALESCE(pedidos, 0)::BIGINT AS pedidos,
       COALESCE(c.valor, 0)::DECIMAL(31,2) AS valor_pedidos, COALESCE(n, 0)::BIGINT AS aprovacoes,
       COALESCE(p.valor, 0)::DOUBLE AS valor_aprovado, COALESCE(sem, 0)::BIGINT AS sem_aprovacao,
       COALESCE(div, 0)::BIGINT AS divergentes
FROM c FULL JOIN p ON c.mes IS NOT DISTINCT FROM p.mes
"""


def _plain_id(order_id):
    """An id without spaces at its ends and with A-Z in lower case; null if nothing is left."""
    plain = F.translate(F.trim(order_id), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(plain != "", plain)


def orphan_payment_matches(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments without a matching order, each with the order id that its own differs
    from only by letter case or surrounding spaces (`id_corrigido`, else null).

    Of several such ids the smallest by bytes counts. The order ids are reduced to
    one row for each plain form first, so no payment is repeated.
    """
    known = orders.groupBy(_plain_id(F.col("id_pedido")).alias("_plain")).agg(F.min("id_pedido").alias("id_corrigido"))
    orphans = orphan_payments(orders, payments).withColumn("_plain", _plain_id(F.col("id_pedido")))
    return orphans.join(known, "_plain", "left").select(*payments.columns, "id_corrigido")


def orphan_payment_matches_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan payments with the stored order id that they most likely mean."""
    return orphan_payment_matches(read_orders(spark, tables_dir), read_payments(spark, tables_dir))


ORPHAN_PAYMENT_MATCHES_SQL = """
WITH o AS (
  SELECT lower(trim(id_pedido, ' ')) AS k, min(id_pedido) AS id_corrigido FROM pedidos
  WHERE trim(id_pedido, ' ') <> '' GROUP BY k
)
SELECT p.*, o.id_corrigido
FROM (SELECT * FROM pagamentos p WHERE NOT EXISTS (SELECT 1 FROM pedidos o WHERE o.id_pedido = p.id_pedido)) p
LEFT JOIN o ON o.k = lower(trim(p.id_pedido, ' '))
"""
