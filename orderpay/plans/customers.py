"""What customers buy, and what wrong declines cost in their loyalty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.functions.time import local_month_text, year_range
from orderpay.operators.columns import with_order_total
from orderpay.operators.ranking import with_next, with_sums_before
from orderpay.plans.analytics import declined_legitimate
from orderpay.plans.landing import merge_order_rows
from orderpay.plans.reconciliation import CURRENT_ORDERS_DUCKDB
from orderpay.schemas import DEFAULT_TIME_ZONE, DEFAULT_YEAR
from orderpay.session import materialize
from orderpay.sources.tables import read_orders, read_payments

# Each score and the measure behind it.
SCORES = {"recencia": "ultima_compra", "frequencia": "pedidos", "valor": "valor_total"}
GRADES = 5
RETURN_DAYS = 90
REPURCHASE_DAYS = 30
_DAY = 86_400_000_000


def customer_rfm_scores(orders: DataFrame, payments: DataFrame, grades: int = GRADES) -> DataFrame:
    """Every paying customer with a score from 1 to `grades` for how recently, how
    often and for how much they bought; the highest is best.

    An order counts once and only if a payment for it was approved. A score tells the
    share of customers with a strictly lower measure (null is lowest), so equal
    customers score alike. The shares come from running counts over the distinct
    values of each measure, not from one global sort in one task.
    """
    paid = payments.where("status AND id_pedido IS NOT NULL").select("id_pedido")
    bought = merge_order_rows(orders, None).where("id_cliente IS NOT NULL").join(paid, "id_pedido", "left_semi")
    customers = materialize(
        with_order_total(bought).groupBy("id_cliente").agg(
            F.max("data_criacao").alias("ultima_compra"),
            F.count(F.lit(1)).alias("pedidos"),
            F.coalesce(F.sum("valor_total_pedido"), F.lit(0)).cast("decimal(31,2)").alias("valor_total"),
        ),
        "customers",
    )
    n = customers.count()
    scored = customers
    for score, measure in SCORES.items():
        values = customers.groupBy(F.col(measure).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        grade = (1 + F.floor(grades * F.col("_lower") / F.lit(max(n, 1)))).cast("int").alias(score)
        graded = with_sums_before(values, [], "_value", {"_lower": "_n"}).select("_value", grade)
        scored = scored.join(graded, F.col(measure).eqNullSafe(F.col("_value"))).drop("_value")
    return scored


def customer_rfm_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paying customers scored from 1 to 5 by recency, frequency and value."""
    return customer_rfm_scores(read_orders(spark, tables_dir), read_payments(spark, tables_dir))


CUSTOMER_RFM_SCORES_SQL = f"""
WITH o AS ({CURRENT_ORDERS_DUCKDB}), c AS (
  SELECT id_cliente, max(data_criacao) AS ultima_compra, COUNT(*)::BIGINT AS pedidos,
         COALESCE(SUM(CAST(valor_unitario * quantidade AS DECIMAL(21,2))), 0)::DECIMAL(31,2) AS valor_total
  FROM o WHERE id_cliente IS NOT NULL AND id_pedido IN (SELECT id_pedido FROM pagamentos WHERE status AND id_pedido IS NOT NULL)
  GROUP BY id_cliente
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY ultima_compra NULLS FIRST) - 1) // COUNT(*) OVER ())::INT AS recencia,
       (1 + 5 * (rank() OVER (ORDER BY pedidos) - 1) // COUNT(*) OVER ())::INT AS frequencia,
       (1 + 5 * (rank() OVER (ORDER BY valor_total) - 1) // COUNT(*) OVER ())::INT AS valor
FROM c
"""


def _outcomes(payments: DataFrame) -> DataFrame:
    """One row per order id: whether an attempt was declined although legitimate, and whether one was approved."""
    some = lambda flag: F.coalesce(F.max(flag), F.lit(False))
    return payments.where("id_pedido IS NOT NULL").groupBy("id_pedido").agg(
        some(declined_legitimate()).alias("_declined"), some(F.col("status")).alias("_paid")
    )


def customer_return_after_decline(
    orders: DataFrame, payments: DataFrame, *, days: int = RETURN_DAYS, zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """How many new customers order again within `days`, by month and by how the
    payment of their first order went.

    'recusado' is a first order with a decline of a legitimate attempt, 'aprovado'
    another one with an approval, 'outro' the rest. Customers whose first order is
    less than `days` older than the newest order are left out, as their return can't
    be known yet.
    """
    current = merge_order_rows(orders, None).where("id_cliente IS NOT NULL AND data_criacao IS NOT NULL")
    current = materialize(current.select("id_cliente", "id_pedido", F.unix_micros("data_criacao").alias("_at"), "data_criacao"), "orders")
    newest = current.agg(F.max("_at")).first()[0] or 0
    firsts = current.groupBy("id_cliente").agg(F.min(F.struct("_at", "id_pedido", "data_criacao")).alias("_first"))
    firsts = firsts.where(F.col("_first._at") <= newest - days * _DAY)
    again = current.join(firsts, "id_cliente").where(
        (F.col("id_pedido") != F.col("_first.id_pedido")) & (F.col("_at") - F.col("_first._at") <= days * _DAY)
    )
    known = (
        firsts.join(again.select("id_cliente", F.lit(1).alias("_again")).distinct(), "id_cliente", "left")
        .select("_first.id_pedido", local_month_text(F.col("_first.data_criacao"), zone).alias("mes"), "_again")
        .join(_outcomes(payments), "id_pedido", "left")
    )
    outcome = F.when(F.col("_declined"), "recusado").when(F.col("_paid"), "aprovado").otherwise("outro")
    counted = known.groupBy("mes", outcome.alias("desfecho")).agg(F.count(F.lit(1)).alias("clientes"), F.count("_again").alias("voltaram"))
    return counted.withColumn("taxa", F.col("voltaram") / F.col("clientes"))


def customer_return_after_decline_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of new customers who order again within 90 days, by the outcome of their first order."""
    return customer_return_after_decline(read_orders(spark, tables_dir), read_payments(spark, tables_dir))


_OUTCOMES_SQL = """
r AS (
  SELECT id_pedido, COALESCE(bool_or(status = false AND avaliacao_fraude.fraude = false), false) AS recusado,
         COALESCE(bool_or(status), false) AS pago FROM pagamentos GROUP BY id_pedido
)"""

CUSTOMER_RETURN_AFTER_DECLINE_SQL = f"""
WITH o AS (SELECT * FROM ({CURRENT_ORDERS_DUCKDB}) WHERE id_cliente IS NOT NULL AND data_criacao IS NOT NULL), {_OUTCOMES_SQL},
f AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY data_criacao, id_pedido) = 1),
c AS (
  SELECT strftime(timezone('America/Sao_Paulo', f.data_criacao), '%Y-%m') AS mes,
         CASE WHEN r.recusado THEN 'recusado' WHEN r.pago THEN 'aprovado' ELSE 'outro' END AS desfecho,
         EXISTS (SELECT 1 FROM o WHERE o.id_cliente = f.id_cliente AND o.id_pedido <> f.id_pedido
                 AND epoch_us(o.data_criacao) - epoch_us(f.data_criacao) <= 90 * 86400000000) AS voltou
  FROM f LEFT JOIN r ON r.id_pedido = f.id_pedido
  WHERE epoch_us(f.data_criacao) <= (SELECT max(epoch_us(data_criacao)) FROM o) - 90 * 86400000000
)
SELECT mes, desfecho, COUNT(*)::BIGINT AS clientes, COUNT(*) FILTER (WHERE voltou)::BIGINT AS voltaram,
       COUNT(*) FILTER (WHERE voltou) / COUNT(*) AS taxa
FROM c GROUP BY ALL
"""


def declined_orders_bought_again(
    orders: DataFrame, payments: DataFrame, *, year: int = DEFAULT_YEAR, days: int = REPURCHASE_DAYS, zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Unpaid orders of `year` with a decline of a legitimate attempt, and the paid order
    (`id_recompra`) in which the customer bought the same product within `days` after.

    Of several such orders the earliest counts, at equal times the smallest id. Orders
    without one are truly lost. One new order may stand for several declined ones.
    """
    current = with_order_total(merge_order_rows(orders, None)).join(_outcomes(payments), "id_pedido", "left")
    at = F.unix_micros("data_criacao").alias("_at")
    columns = ["id_pedido", "uf", "id_cliente", "valor_total_pedido"]
    wanted = ~F.coalesce("_paid", F.lit(False)) & F.col("_declined") & year_range(F.col("data_criacao"), year, zone)
    bought = F.when(F.col("_paid") & F.col("_at").isNotNull(), F.struct("_at", "id_pedido"))
    events = materialize(
        current.select(*columns, "produto", at, "_paid", F.coalesce(wanted, F.lit(False)).alias("_wanted")).where("_wanted OR _paid"),
        "purchases",
    )
    keyed = "id_cliente IS NOT NULL AND produto IS NOT NULL"
    followed = with_next(events.where(keyed).withColumn("_bought", bought), ["id_cliente", "produto"], "_at", "_bought", "_next")
    soon = F.when(F.col("_next._at") - F.col("_at") <= days * _DAY, F.col("_next.id_pedido")).alias("id_recompra")
    rest = events.where(f"_wanted AND NOT ({keyed})").select(*columns, F.lit(None).cast("string").alias("id_recompra"))
    return followed.where("_wanted").select(*columns, soon).unionByName(rest).select(
        "id_pedido", "uf", "id_cliente", "valor_total_pedido", "id_recompra"
    )


def declined_orders_bought_again_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrongly declined 2025 orders with the order in which the customer bought the product after all."""
    return declined_orders_bought_again(read_orders(spark, tables_dir), read_payments(spark, tables_dir))


DECLINED_ORDERS_BOUGHT_AGAIN_SQL = f"""
WITH o AS ({CURRENT_ORDERS_DUCKDB}), {_OUTCOMES_SQL},
p AS (SELECT o.* FROM o JOIN r USING (id_pedido) WHERE r.pago),
d AS (
  SELECT o.* FROM o JOIN r USING (id_pedido)
  WHERE r.recusado AND NOT r.pago AND year(timezone('America/Sao_Paulo', o.data_criacao)) = 2025
)
SELECT d.id_pedido, d.uf, d.id_cliente, CAST(d.valor_unitario * d.quantidade AS DECIMAL(21,2)) AS valor_total_pedido,
       p.id_pedido AS id_recompra
FROM d LEFT JOIN p ON p.id_cliente = d.id_cliente AND p.produto = d.produto
  AND epoch_us(p.data_criacao) - epoch_us(d.data_criacao) BETWEEN 1 AND 30 * 86400000000
QUALIFY row_number() OVER (PARTITION BY d.id_pedido ORDER BY p.data_criacao, p.id_pedido) = 1
"""
