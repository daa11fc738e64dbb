"""Aggregate reports over order and payment pairs.

All aggregations are hash aggregations with a partial step in each task before
the shuffle, so the hot order (one card-testing burst) and the large states
collapse map-side. Joins follow `orderpay.operators.joins`: payments stream,
orders are the per-key buffered side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpay.functions.time import local_month_text, local_year
from orderpay.operators.filters import filter_order_year
from orderpay.operators.profile import column_profile, leaf_columns
from orderpay.operators.ranking import number_within_groups
from orderpay.plans.report import paired_rows
from orderpay.plans.steps import PROCESSING_TIME_DUCKDB, with_processing_time
from orderpay.schemas import DEFAULT_TIME_ZONE, DEFAULT_YEAR
from orderpay.sources.tables import read_orders, read_payments


def _status() -> Column:
    return F.col("status")


def _verdict() -> Column:
    return F.col("avaliacao_fraude").getField("fraude")


def _score() -> Column:
    return F.col("avaliacao_fraude").getField("score")


def declined_legitimate() -> Column:
    """Declined although the fraud check judged it legitimate; null flags never match."""
    return (_status() == F.lit(False)) & (_verdict() == F.lit(False))


def _sum_total(col: str | Column = "valor_total_pedido") -> Column:
    return F.sum(col).cast("decimal(31,2)")


TIMES = "_vezes"


def counted_attempts(payments: DataFrame) -> DataFrame:
    """One row per order id, method, status and verdict, with the number of
    attempts alike in `_vezes`.

    Counted in each task before the shuffle, so an order with very many attempts
    brings a few rows to the join instead of all of them.
    """
    counts = payments.groupBy("id_pedido", "forma_pagamento", "status", _verdict().alias("fraude")).agg(
        F.count(F.lit(1)).alias(TIMES)
    )
    return counts.withColumn("avaliacao_fraude", F.struct("fraude")).drop("fraude")


def _times(pairs: DataFrame) -> Column:
    return F.col(TIMES) if TIMES in pairs.columns else F.lit(1).cast("long")


def lost_value_by_state_method(report_rows: DataFrame) -> DataFrame:
    """Per (uf, forma_pagamento): pairs, distinct orders, the total over all
    pairs (an order counted once per declined attempt) and over distinct
    (order, total) pairs.

    Aggregated first per (uf, method, order): the sum of distinct totals of
    one order is its contribution to `valor_pedidos`.
    """
    per_order = report_rows.groupBy("uf", "forma_pagamento", "id_pedido").agg(
        F.sum(_times(report_rows)).alias("_n"),
        F.sum(F.col("valor_total_pedido") * _times(report_rows)).alias("_s"),
        F.sum_distinct("valor_total_pedido").alias("_sd"),
    )
    return per_order.groupBy("uf", "forma_pagamento").agg(
        F.sum("_n").alias("pares"),
        F.count(F.lit(1)).alias("pedidos"),
        _sum_total("_s").alias("valor_total"),
        _sum_total("_sd").alias("valor_pedidos"),
    )


def lost_value_by_state_method_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2025 report summed per state and method, per pair and per distinct order."""
    pairs = paired_rows(read_orders(spark, tables_dir), counted_attempts(read_payments(spark, tables_dir)))
    return lost_value_by_state_method(pairs)


REPORT_PAIRS_CTE = """
WITH r AS (
  SELECT o.id_pedido, o.uf, p.forma_pagamento, o.id_cliente,
         CAST(o.valor_unitario * o.quantidade AS DECIMAL(21,2)) AS valor_total_pedido, o.data_criacao
  FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
  WHERE year(timezone('America/Sao_Paulo', o.data_criacao)) = 2025
    AND p.status = false AND p.avaliacao_fraude.fraude = false
)
"""

LOST_VALUE_BY_STATE_METHOD_SQL = REPORT_PAIRS_CTE + """
SELECT uf, forma_pagamento, COUNT(*)::BIGINT AS pares, COUNT(DISTINCT id_pedido)::BIGINT AS pedidos,
       CAST(SUM(valor_total_pedido) AS DECIMAL(31,2)) AS valor_total,
       CAST((SELECT SUM(t) FROM (SELECT DISTINCT r2.id_pedido, r2.valor_total_pedido AS t FROM r r2
             WHERE r2.uf IS NOT DISTINCT FROM r.uf
               AND r2.forma_pagamento IS NOT DISTINCT FROM r.forma_pagamento)) AS DECIMAL(31,2))
         AS valor_pedidos
FROM r GROUP BY uf, forma_pagamento
"""


def decline_rate_by_state_method(pairs: DataFrame) -> DataFrame:
    """Decline and declined-but-legitimate rates per (uf, forma_pagamento)."""
    known = F.count(_status())
    both_known = F.count_if(_status().isNotNull() & _verdict().isNotNull())
    agg = pairs.groupBy("uf", "forma_pagamento").agg(
        F.count(F.lit(1)).alias("tentativas"),
        F.count_if(_status() == F.lit(False)).alias("recusadas"),
        F.count_if(declined_legitimate()).alias("legitimas_recusadas"),
        known.alias("_known"),
        both_known.alias("_both"),
    )
    return agg.select(
        "uf",
        "forma_pagamento",
        "tentativas",
        "recusadas",
        "legitimas_recusadas",
        F.try_divide(F.col("recusadas").cast("double"), F.col("_known")).alias("taxa_recusa"),
        F.try_divide(F.col("legitimas_recusadas").cast("double"), F.col("_both")).alias("taxa_legitimas"),
    )


def decline_rate_by_state_method_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decline and declined-but-legitimate rates of 2025 attempts per state and method."""
    pairs = paired_rows(
        read_orders(spark, tables_dir), read_payments(spark, tables_dir), approved=None, fraud=None
    )
    return decline_rate_by_state_method(pairs)


YEAR_PAIRS_CTE = """
WITH j AS (
  SELECT o.*, p.forma_pagamento, p.valor_pagamento, p.status, p.data_processamento,
         p.avaliacao_fraude.fraude AS fraude, p.avaliacao_fraude.score AS score,
         CAST(o.valor_unitario * o.quantidade AS DECIMAL(21,2)) AS valor_total_pedido
  FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
  WHERE year(timezone('America/Sao_Paulo', o.data_criacao)) = 2025
)
"""

DECLINE_RATE_BY_STATE_METHOD_SQL = YEAR_PAIRS_CTE + """
SELECT uf, forma_pagamento, COUNT(*)::BIGINT AS tentativas,
       COUNT(*) FILTER (WHERE status = false)::BIGINT AS recusadas,
       COUNT(*) FILTER (WHERE status = false AND fraude = false)::BIGINT AS legitimas_recusadas,
       (COUNT(*) FILTER (WHERE status = false))::DOUBLE / NULLIF(COUNT(status), 0) AS taxa_recusa,
       (COUNT(*) FILTER (WHERE status = false AND fraude = false))::DOUBLE
         / NULLIF(COUNT(*) FILTER (WHERE status IS NOT NULL AND fraude IS NOT NULL), 0) AS taxa_legitimas
FROM j GROUP BY uf, forma_pagamento
"""


def top_customers(report_rows: DataFrame, n: int = 10) -> DataFrame:
    """The `n` customers with most pairs, ties to the smaller id, ranked 1..n.

    The per-customer aggregate is a full distributed aggregation; only the
    final top-n (a bounded `n` rows) is taken with a sort-limit.
    """
    agg = (
        report_rows.where(F.col("id_cliente").isNotNull())
        .groupBy("id_cliente")
        .agg(
            F.sum(_times(report_rows)).alias("pares"),
            F.count_distinct("id_pedido").alias("pedidos"),
            _sum_total(F.col("valor_total_pedido") * _times(report_rows)).alias("valor_total"),
        )
    )
    order = [F.col("pares").desc(), F.col("id_cliente").asc()]
    top = agg.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "id_cliente", "pares", "pedidos", "valor_total")


def top_customers_declined_legitimate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the most declined-but-legitimate 2025 attempts."""
    pairs = paired_rows(read_orders(spark, tables_dir), counted_attempts(read_payments(spark, tables_dir)))
    return top_customers(pairs)


TOP_CUSTOMERS_DECLINED_LEGITIMATE_SQL = REPORT_PAIRS_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY pares DESC, id_cliente) AS INTEGER) AS rank, *
FROM (SELECT id_cliente, COUNT(*)::BIGINT AS pares, COUNT(DISTINCT id_pedido)::BIGINT AS pedidos,
             CAST(SUM(valor_total_pedido) AS DECIMAL(31,2)) AS valor_total
      FROM r WHERE id_cliente IS NOT NULL GROUP BY id_cliente)
ORDER BY pares DESC, id_cliente LIMIT 10
"""


def declined_legitimate_recovered(
    orders: DataFrame, payments: DataFrame, *, year: int = DEFAULT_YEAR, zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Per order id of `year` with a declined-but-legitimate attempt: how many
    such attempts, whether any attempt was approved, and its smallest state.

    Both sides are reduced to one row per id before the join, so the join
    never sees the hot order's attempts individually.
    """
    per_payment = (
        payments.where(F.col("id_pedido").isNotNull())
        .groupBy("id_pedido")
        .agg(
            F.count_if(declined_legitimate()).alias("recusas"),
            F.coalesce(F.bool_or(_status()), F.lit(False)).alias("aprovado"),
        )
        .where(F.col("recusas") > 0)
    )
    per_order = (
        filter_order_year(orders, year, zone)
        .where(F.col("id_pedido").isNotNull())
        .groupBy("id_pedido")
        .agg(F.min("uf").alias("uf"))
    )
    return per_payment.join(per_order, "id_pedido").select("id_pedido", "uf", "recusas", "aprovado")


def declined_legitimate_recovered_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 2025 order with a declined-but-legitimate attempt: how many, and whether any attempt was approved."""
    return declined_legitimate_recovered(read_orders(spark, tables_dir), read_payments(spark, tables_dir))


DECLINED_LEGITIMATE_RECOVERED_SQL = """
SELECT p.id_pedido, o.uf, p.recusas, p.aprovado
FROM (SELECT id_pedido,
             COUNT(*) FILTER (WHERE status = false AND avaliacao_fraude.fraude = false)::BIGINT AS recusas,
             COALESCE(bool_or(status), false) AS aprovado
      FROM pagamentos WHERE id_pedido IS NOT NULL GROUP BY id_pedido) p
JOIN (SELECT id_pedido, MIN(uf) AS uf FROM pedidos
      WHERE id_pedido IS NOT NULL AND year(timezone('America/Sao_Paulo', data_criacao)) = 2025
      GROUP BY id_pedido) o ON o.id_pedido = p.id_pedido
WHERE p.recusas > 0
"""


def report_outcome_matrix(pairs: DataFrame) -> DataFrame:
    """Pairs, distinct orders and total per (status, fraude), nulls as groups."""
    return (
        pairs.withColumn("fraude", _verdict())
        .groupBy("status", "fraude")
        .agg(
            F.sum(_times(pairs)).alias("pares"),
            F.count_distinct("id_pedido").alias("pedidos"),
            _sum_total(F.col("valor_total_pedido") * _times(pairs)).alias("valor_total"),
        )
    )


def report_outcome_matrix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2025 order and payment pairs counted under every approval and fraud setting."""
    pairs = paired_rows(
        read_orders(spark, tables_dir), counted_attempts(read_payments(spark, tables_dir)), approved=None, fraud=None
    )
    return report_outcome_matrix(pairs)


REPORT_OUTCOME_MATRIX_SQL = YEAR_PAIRS_CTE + """
SELECT status, fraude, COUNT(*)::BIGINT AS pares, COUNT(DISTINCT id_pedido)::BIGINT AS pedidos,
       CAST(SUM(valor_total_pedido) AS DECIMAL(31,2)) AS valor_total
FROM j GROUP BY status, fraude
"""


def score_calibration_bins(payments: DataFrame) -> DataFrame:
    """Fraud verdict rate and approval rate per tenth of the score range."""
    scored = payments.where(_score().isNotNull() & _verdict().isNotNull())
    band = F.least(F.greatest(F.floor(_score() * 10), F.lit(0)), F.lit(9)).cast("int")
    return (
        scored.withColumn("faixa", band)
        .groupBy("faixa")
        .agg(
            F.count(F.lit(1)).alias("tentativas"),
            F.count_if(_verdict()).alias("fraudes"),
            F.count_if(_status()).alias("aprovadas"),
            F.avg(_score()).alias("score_medio"),
        )
        .select(
            "faixa",
            "tentativas",
            "fraudes",
            (F.col("fraudes") / F.col("tentativas")).alias("taxa_fraude"),
            "aprovadas",
            "score_medio",
        )
    )


def score_calibration_bins_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud verdict rate, approval count and mean score per tenth of the score range."""
    return score_calibration_bins(read_payments(spark, tables_dir))


SCORE_CALIBRATION_BINS_SQL = """
SELECT faixa, COUNT(*)::BIGINT AS tentativas, COUNT(*) FILTER (WHERE fraude)::BIGINT AS fraudes,
       (COUNT(*) FILTER (WHERE fraude))::DOUBLE / COUNT(*) AS taxa_fraude,
       COUNT(*) FILTER (WHERE status)::BIGINT AS aprovadas, AVG(score) AS score_medio
FROM (SELECT CAST(LEAST(GREATEST(FLOOR(avaliacao_fraude.score * 10), 0), 9) AS INTEGER) AS faixa,
             avaliacao_fraude.fraude AS fraude, avaliacao_fraude.score AS score, status
      FROM pagamentos
      WHERE avaliacao_fraude.score IS NOT NULL AND avaliacao_fraude.fraude IS NOT NULL)
GROUP BY faixa
"""


def _timed_pairs(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """All order and payment pairs with `processado_em` and `_timed`, true when
    both instants are known.

    Rows are not filtered on `_timed` here: a filter on the parsed time would be
    pushed below the join and parse every payment text a second time. The
    reports aggregate conditionally instead and drop groups with no timed row
    through an aggregated flag, which stays above the aggregation.
    """
    pairs = paired_rows(
        read_orders(spark, tables_dir),
        with_processing_time(read_payments(spark, tables_dir), zone),
        year=None,
        approved=None,
        fraud=None,
    )
    return pairs.withColumn("_timed", F.col("data_criacao").isNotNull() & F.col("processado_em").isNotNull())


def processing_delay_by_method(timed_pairs: DataFrame) -> DataFrame:
    """Seconds from order creation to payment processing, per method, over
    pairs with both instants known.

    The delay counts whole-second boundaries between the two instants.
    """
    timed = F.col("_timed")
    delay = F.when(timed, F.unix_seconds("processado_em") - F.unix_seconds("data_criacao"))
    return (
        timed_pairs.withColumn("_atraso", delay)
        .groupBy("forma_pagamento")
        .agg(
            F.count_if(timed).alias("tentativas"),
            F.avg("_atraso").alias("atraso_medio"),
            F.max("_atraso").alias("atraso_max"),
            F.count_if(F.col("_atraso") < 0).alias("negativos"),
            F.count_if(F.col("_atraso") > 2_592_000).alias("acima_30_dias"),
        )
        .where(F.col("tentativas") > 0)
    )


def processing_delay_by_method_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from order creation to payment processing, per payment method."""
    return processing_delay_by_method(_timed_pairs(spark, tables_dir))


TIMED_PAIRS_CTE = f"""
WITH j AS (
  SELECT o.data_criacao, p.forma_pagamento, p.status, p.avaliacao_fraude.fraude AS fraude,
         {PROCESSING_TIME_DUCKDB} AS processado_em
  FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
), t AS (
  SELECT *, CAST(floor(epoch(processado_em)) - floor(epoch(data_criacao)) AS BIGINT) AS atraso
  FROM j WHERE data_criacao IS NOT NULL AND processado_em IS NOT NULL
)
"""

PROCESSING_DELAY_BY_METHOD_SQL = TIMED_PAIRS_CTE + """
SELECT forma_pagamento, COUNT(*)::BIGINT AS tentativas, AVG(atraso) AS atraso_medio,
       MAX(atraso) AS atraso_max, COUNT(*) FILTER (WHERE atraso < 0)::BIGINT AS negativos,
       COUNT(*) FILTER (WHERE atraso > 2592000)::BIGINT AS acima_30_dias
FROM t GROUP BY forma_pagamento
"""


def payments_processed_next_year(timed_pairs: DataFrame, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Attempts per (creation year, processing year), both local in `zone`."""
    return (
        timed_pairs.withColumn("ano_criacao", local_year(F.col("data_criacao"), zone))
        .withColumn("ano_processamento", local_year(F.col("processado_em"), zone))
        .groupBy("ano_criacao", "ano_processamento")
        .agg(
            F.count(F.lit(1)).alias("tentativas"),
            F.count_if(declined_legitimate()).alias("recusadas_legitimas"),
            F.bool_and("_timed").alias("_all_timed"),
        )
        .where(F.col("_all_timed"))
        .drop("_all_timed")
    )


def payments_processed_next_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts per local creation year and processing year of the order and payment."""
    return payments_processed_next_year(_timed_pairs(spark, tables_dir))


PAYMENTS_PROCESSED_NEXT_YEAR_SQL = TIMED_PAIRS_CTE + """
SELECT CAST(year(timezone('America/Sao_Paulo', data_criacao)) AS INTEGER) AS ano_criacao,
       CAST(year(timezone('America/Sao_Paulo', processado_em)) AS INTEGER) AS ano_processamento,
       COUNT(*)::BIGINT AS tentativas,
       COUNT(*) FILTER (WHERE status = false AND fraude = false)::BIGINT AS recusadas_legitimas
FROM t GROUP BY ALL
"""


def approx_distinct_customers(orders: DataFrame, zone: str = DEFAULT_TIME_ZONE, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per (uf, local month), with exact row counts.

    HyperLogLog++ sketches (a fixed-size buffer per group, merged across tasks)
    instead of an exact distinct count, which would shuffle every distinct
    (group, customer) pair.
    """
    return (
        orders.where(F.col("data_criacao").isNotNull())
        .withColumn("mes", local_month_text(F.col("data_criacao"), zone))
        .groupBy("uf", "mes")
        .agg(
            F.approx_count_distinct("id_cliente", rsd).alias("clientes_aprox"),
            F.count(F.lit(1)).alias("pedidos"),
        )
    )


def approx_distinct_customers_by_state_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per state and local month, with exact order counts."""
    return approx_distinct_customers(read_orders(spark, tables_dir))


def _quantiles(value: Column, qs, accuracy: int, names) -> list[Column]:
    arr = F.percentile_approx(value, list(qs), accuracy)
    return [arr.getItem(i).alias(name) for i, name in enumerate(names)]


def approx_order_total_quantiles(
    orders: DataFrame, *, year: int = DEFAULT_YEAR, zone: str = DEFAULT_TIME_ZONE, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 50th, 95th and 99.9th percentiles of order totals per state.

    Greenwald-Khanna summaries merged across tasks; rank error about
    1/accuracy of the group size.
    """
    total = F.col("valor_unitario") * F.col("quantidade")
    rows = filter_order_year(orders, year, zone).withColumn("_t", total).where(F.col("_t").isNotNull())
    agg = rows.groupBy("uf").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.percentile_approx("_t", [0.5, 0.95, 0.999], accuracy).alias("_q"),
    )
    return agg.select(
        "uf",
        "pedidos",
        *[F.col("_q").getItem(i).cast("decimal(21,2)").alias(n) for i, n in enumerate(["p50", "p95", "p999"])],
    )


def approx_order_total_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 95th and 99.9th percentiles of 2025 order totals per state."""
    return approx_order_total_quantiles(read_orders(spark, tables_dir))


def approx_score_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th fraud-score percentiles per method."""
    rows = payments.where(_score().isNotNull()).withColumn("_s", _score())
    agg = rows.groupBy("forma_pagamento").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("_s", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "forma_pagamento",
        "rows",
        *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_score_quantiles_by_method_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th fraud-score percentiles per payment method."""
    return approx_score_quantiles(read_payments(spark, tables_dir))


def orders_column_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls, distinct values and extremes of every order column."""
    orders = read_orders(spark, tables_dir)
    return column_profile(orders, leaf_columns(orders))


def payments_column_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same profile for every payment column and fraud-check field."""
    payments = read_payments(spark, tables_dir)
    return column_profile(payments, leaf_columns(payments))


def _profile_sql(table: str, leaves: list[tuple[str, str, str]]) -> str:
    """DuckDB profile of (name, expression, kind) leaves; kind picks the text form."""
    text = {
        "time": "strftime({x} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')",
        "plain": "CAST({x} AS VARCHAR)",
    }
    parts = []
    for name, expr, kind in leaves:
        fmt = text[kind]
        parts.append(
            f"SELECT '{name}' AS coluna, COUNT(*)::BIGINT AS linhas, "
            f"(COUNT(*) - COUNT({expr}))::BIGINT AS nulos, COUNT(DISTINCT {expr})::BIGINT AS distintos, "
            f"{fmt.format(x=f'MIN({expr})')} AS minimo, {fmt.format(x=f'MAX({expr})')} AS maximo FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


ORDERS_COLUMN_PROFILE_SQL = _profile_sql(
    "pedidos",
    [
        ("id_pedido", "id_pedido", "plain"),
        ("produto", "produto", "plain"),
        ("valor_unitario", "valor_unitario", "plain"),
        ("quantidade", "quantidade", "plain"),
        ("data_criacao", "data_criacao", "time"),
        ("uf", "uf", "plain"),
        ("id_cliente", "id_cliente", "plain"),
    ],
)

PAYMENTS_COLUMN_PROFILE_SQL = _profile_sql(
    "pagamentos",
    [
        ("id_pedido", "id_pedido", "plain"),
        ("forma_pagamento", "forma_pagamento", "plain"),
        ("valor_pagamento", "valor_pagamento", "plain"),
        ("status", "status", "plain"),
        ("data_processamento", "data_processamento", "plain"),
        ("avaliacao_fraude.fraude", "avaliacao_fraude.fraude", "plain"),
        ("avaliacao_fraude.score", "avaliacao_fraude.score", "plain"),
    ],
)


def payment_attempt_sequence(payments: DataFrame, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Number each order's attempts by processing time (nulls last)."""
    timed = with_processing_time(payments.where(F.col("id_pedido").isNotNull()), zone)
    numbered = number_within_groups(
        timed.select("id_pedido", "forma_pagamento", "status", "processado_em"),
        ["id_pedido"],
        [F.col("processado_em").asc_nulls_last()],
        number_col="tentativa",
        size_col="total_tentativas",
    )
    return numbered.select(
        "id_pedido", "forma_pagamento", "status", "processado_em", "tentativa", "total_tentativas"
    )


def payment_attempt_sequence_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's attempts numbered by processing time, with the order's attempt count."""
    return payment_attempt_sequence(read_payments(spark, tables_dir))
