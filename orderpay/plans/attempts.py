"""What the order of payment attempts tells: bursts, retries, streaks and daily baselines.

One order may hold a tenth of all attempts and one customer a good share of all
orders. Attempts are therefore summed up by time before anything looks at their
sequence, and sequences are worked on in ranges of (group, time), so that a hot
order spans many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpay.functions.time import local_date
from orderpay.operators.dedup import distinct_rows
from orderpay.operators.ranking import with_next, with_sums_before
from orderpay.plans.analytics import declined_legitimate
from orderpay.plans.steps import PROCESSING_TIME_DUCKDB, with_processing_time
from orderpay.schemas import DEFAULT_TIME_ZONE
from orderpay.sources.tables import read_orders, read_payments

BURST_GAP_MINUTES = 10
BURST_ATTEMPTS = 10
BASELINE_DAYS = 28
STREAK_ATTEMPTS = 2


def timed_attempts(payments: DataFrame, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Distinct payment rows whose processing time can be read, with `processado_em`."""
    return with_processing_time(distinct_rows(payments), zone).where(F.col("processado_em").isNotNull())


_TIMED_SQL = f"""
t AS (
  SELECT *, avaliacao_fraude.fraude AS fraude FROM (
    SELECT *, {PROCESSING_TIME_DUCKDB} AS em FROM (SELECT DISTINCT * FROM pagamentos)
  ) WHERE em IS NOT NULL
)"""


def card_testing_bursts(
    payments: DataFrame,
    *,
    gap_minutes: int = BURST_GAP_MINUTES,
    least_attempts: int = BURST_ATTEMPTS,
    zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """Runs of attempts on one order with pauses of `gap_minutes` at most: the mark
    of stolen cards being tried out, with the approvals that got through.

    Two attempts in the same stretch of `gap_minutes` are never further apart than
    that, so each stretch is summed up first. The window over an order's stretches
    then has as many rows as the calendar allows, however many attempts there are.
    """
    gap = gap_minutes * 60_000_000
    approved = F.col("status") == F.lit(True)
    micros = F.unix_micros("processado_em")
    stretches = (
        timed_attempts(payments, zone)
        .where(F.col("id_pedido").isNotNull())
        .groupBy("id_pedido", F.floor(micros / F.lit(gap)).alias("_stretch"))
        .agg(
            F.min("processado_em").alias("inicio"),
            F.max("processado_em").alias("fim"),
            F.count(F.lit(1)).alias("tentativas"),
            F.count_if(approved).alias("aprovadas"),
            F.sum(F.when(approved, F.col("valor_pagamento"))).alias("valor_aprovado"),
        )
    )
    in_order = Window.partitionBy("id_pedido").orderBy("_stretch")
    pause = F.unix_micros("inicio") - F.unix_micros(F.lag("fim").over(in_order))
    started = stretches.withColumn("_new", F.coalesce((pause > gap).cast("int"), F.lit(0)))
    return (
        started.withColumn("_burst", F.sum("_new").over(in_order))
        .groupBy("id_pedido", "_burst")
        .agg(
            F.min("inicio").alias("inicio"),
            F.max("fim").alias("fim"),
            F.sum("tentativas").alias("tentativas"),
            F.sum("aprovadas").alias("aprovadas"),
            F.coalesce(F.sum("valor_aprovado"), F.lit(0.0)).alias("valor_aprovado"),
        )
        .where(F.col("tentativas") >= least_attempts)
        .drop("_burst")
    )


def card_testing_bursts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of ten or more attempts on one order, with the approvals that got through."""
    return card_testing_bursts(read_payments(spark, tables_dir))


CARD_TESTING_BURSTS_SQL = f"""
WITH {_TIMED_SQL}, n AS (
  SELECT *, em - lag(em) OVER (PARTITION BY id_pedido ORDER BY em) > INTERVAL 10 MINUTE AS novo
  FROM t WHERE id_pedido IS NOT NULL
), b AS (
  SELECT *, COUNT(*) FILTER (WHERE novo) OVER (PARTITION BY id_pedido ORDER BY em) AS rajada FROM n
)
SELECT id_pedido, min(em) AS inicio, max(em) AS fim, COUNT(*)::BIGINT AS tentativas,
       COUNT(*) FILTER (WHERE status)::BIGINT AS aprovadas,
       COALESCE(SUM(valor_pagamento) FILTER (WHERE status), 0)::DOUBLE AS valor_aprovado
FROM b GROUP BY id_pedido, rajada HAVING COUNT(*) >= 10
"""


def retry_funnel_by_method(payments: DataFrame, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """How often a decline of a legitimate attempt is followed by an approval on the
    same order, and by which method the customer then paid.

    A decline's recovery is the earliest later approval; of several at one time the
    method smallest by bytes counts, null last.
    """
    timed = timed_attempts(payments, zone).where(F.col("id_pedido").isNotNull())
    at = F.unix_micros("processado_em").alias("_at")
    approval = F.struct(F.col("_at").alias("at"), F.col("forma_pagamento").isNull().alias("none"), F.col("forma_pagamento").alias("forma"))
    empty = "struct<at:bigint,none:boolean,forma:string>"
    declines = timed.where(declined_legitimate()).groupBy("id_pedido", at, F.col("forma_pagamento").alias("forma_recusada")).agg(
        F.count(F.lit(1)).alias("recusas")
    )
    approvals = timed.where("status").select("id_pedido", at, "forma_pagamento").groupBy("id_pedido", "_at").agg(F.min(approval).alias("_approval"))
    events = declines.withColumn("_approval", F.lit(None).cast(empty)).unionByName(approvals, allowMissingColumns=True)
    followed = with_next(events, ["id_pedido"], "_at", "_approval", "_next").where("recusas > 0")
    funnel = followed.groupBy(
        "forma_recusada", F.col("_next").isNotNull().alias("recuperada"), F.col("_next.forma").alias("forma_aprovada")
    ).agg(F.sum("recusas").alias("recusas"))
    return funnel.withColumn("parcela", F.col("recusas") / F.sum("recusas").over(Window.partitionBy("forma_recusada")))


def retry_funnel_by_method_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declines of legitimate attempts by method, and by the method of the approval that followed."""
    return retry_funnel_by_method(read_payments(spark, tables_dir))


RETRY_FUNNEL_BY_METHOD_SQL = f"""
WITH {_TIMED_SQL}, a AS (
  SELECT id_pedido, em, min(forma_pagamento) AS forma FROM t WHERE status GROUP BY ALL
), d AS (
  SELECT t.forma_pagamento AS forma_recusada, a.em IS NOT NULL AS recuperada, a.forma AS forma_aprovada
  FROM (SELECT * FROM t WHERE id_pedido IS NOT NULL AND status = false AND fraude = false) t
  ASOF LEFT JOIN a ON t.id_pedido = a.id_pedido AND t.em < a.em
)
SELECT *, COUNT(*)::BIGINT AS recusas,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY forma_recusada) AS parcela
FROM d GROUP BY forma_recusada, recuperada, forma_aprovada
"""


def decline_streaks_by_customer(
    orders: DataFrame, payments: DataFrame, *, least_attempts: int = STREAK_ATTEMPTS, zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Customers declined several times in a row although legitimate: the longest
    streak over all their orders, and when it ended (the latest of equally long ones).

    Attempts belong to each customer that the order table names for their order. At
    equal times the declines come first. A streak is told apart by the number of
    other attempts before it, so that streaks of any length are plain sums.
    """
    owners = orders.where("id_pedido IS NOT NULL AND id_cliente IS NOT NULL").select("id_pedido", "id_cliente").distinct()
    declined = F.coalesce(declined_legitimate(), F.lit(False))
    counts = [F.count_if(declined).alias("_declined"), F.count_if(~declined).alias("_others")]
    per_order = timed_attempts(payments, zone).groupBy("id_pedido", "processado_em").agg(*counts)
    attempts = per_order.join(owners, "id_pedido").groupBy("id_cliente", "processado_em").agg(
        F.sum("_declined").alias("_declined"), F.sum("_others").alias("_others")
    )
    placed = with_sums_before(attempts, ["id_cliente"], "processado_em", {"_ended": "_others"})
    streaks = placed.where("_declined > 0").groupBy("id_cliente", "_ended").agg(
        F.sum("_declined").alias("maior_sequencia"), F.max("processado_em").alias("terminou_em")
    )
    longest = streaks.groupBy("id_cliente").agg(F.max(F.struct("maior_sequencia", "terminou_em")).alias("_s"))
    return longest.select("id_cliente", "_s.*").where(F.col("maior_sequencia") >= least_attempts)


def decline_streaks_by_customer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with two or more declines of legitimate attempts in a row."""
    return decline_streaks_by_customer(read_orders(spark, tables_dir), read_payments(spark, tables_dir))


DECLINE_STREAKS_BY_CUSTOMER_SQL = f"""
WITH {_TIMED_SQL}, c AS (
  SELECT o.id_cliente, t.em, COALESCE(status = false AND fraude = false, false) AS recusa
  FROM t JOIN (SELECT DISTINCT id_pedido, id_cliente FROM pedidos WHERE id_cliente IS NOT NULL) o USING (id_pedido)
), s AS (
  SELECT *, COUNT(*) FILTER (WHERE NOT recusa) OVER (PARTITION BY id_cliente ORDER BY em, recusa DESC
                                                     ROWS UNBOUNDED PRECEDING) AS antes FROM c
), r AS (
  SELECT id_cliente, COUNT(*)::BIGINT AS maior_sequencia, max(em) AS terminou_em
  FROM s WHERE recusa GROUP BY id_cliente, antes
)
SELECT * FROM r WHERE maior_sequencia >= 2
QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY maior_sequencia DESC, terminou_em DESC) = 1
"""


def legitimate_decline_rate_baseline(payments: DataFrame, *, days: int = BASELINE_DAYS, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Each day's decline rate of legitimate attempts per method next to the rate of
    the `days` calendar days before it, to spot outages at a payment provider.

    The window runs over one row per day and method.
    """
    legitimate = (F.col("avaliacao_fraude").getField("fraude") == F.lit(False)) & F.col("status").isNotNull()
    daily = (
        timed_attempts(payments, zone)
        .where(legitimate)
        .groupBy(local_date(F.col("processado_em"), zone).alias("dia"), "forma_pagamento")
        .agg(F.count(F.lit(1)).alias("tentativas"), F.count_if(~F.col("status")).alias("recusadas"))
    )
    before = Window.partitionBy("forma_pagamento").orderBy(F.unix_date("dia")).rangeBetween(-days, -1)
    return daily.withColumn("taxa", F.col("recusadas") / F.col("tentativas")).withColumn(
        "taxa_anterior", F.sum("recusadas").over(before) / F.sum("tentativas").over(before)
    )


def legitimate_decline_rate_baseline_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily decline rates of legitimate attempts per method, with the four weeks before."""
    return legitimate_decline_rate_baseline(read_payments(spark, tables_dir))


LEGITIMATE_DECLINE_RATE_BASELINE_SQL = f"""
WITH {_TIMED_SQL}, d AS (
  SELECT CAST(timezone('America/Sao_Paulo', em) AS DATE) AS dia, forma_pagamento, COUNT(*)::BIGINT AS tentativas,
         COUNT(*) FILTER (WHERE NOT status)::BIGINT AS recusadas
  FROM t WHERE fraude = false AND status IS NOT NULL GROUP BY ALL
)
SELECT d.*, d.recusadas / d.tentativas AS taxa, SUM(a.recusadas) / SUM(a.tentativas) AS taxa_anterior
FROM d LEFT JOIN d a ON a.forma_pagamento IS NOT DISTINCT FROM d.forma_pagamento AND a.dia BETWEEN d.dia - 28 AND d.dia - 1
GROUP BY ALL
"""


def fraud_score_auc_by_method(payments: DataFrame) -> DataFrame:
    """How well the fraud score ranks fraudulent attempts above legitimate ones, per
    method: the area under the ROC curve, null if either kind is missing.

    Each distinct score is one row with its counts; the legitimate attempts below
    it come from running sums, and those with the same score count half.
    """
    fraud, score = F.col("avaliacao_fraude").getField("fraude"), F.col("avaliacao_fraude").getField("score")
    scores = (
        payments.where(fraud.isNotNull() & score.isNotNull())
        .groupBy("forma_pagamento", score.alias("_score"))
        .agg(F.count_if(fraud).alias("_frauds"), F.count_if(~fraud).alias("_legitimate"))
    )
    ranked = with_sums_before(scores, ["forma_pagamento"], "_score", {"_below": "_legitimate"})
    won = F.col("_frauds").cast("double") * (F.col("_below") + F.col("_legitimate") / 2)
    sums = ranked.groupBy("forma_pagamento").agg(
        F.sum("_frauds").alias("fraudes"), F.sum("_legitimate").alias("legitimas"), F.sum(won).alias("_won")
    )
    pairs = F.col("fraudes").cast("double") * F.col("legitimas")
    return sums.select("forma_pagamento", "fraudes", "legitimas", F.when(pairs > 0, F.col("_won") / pairs).alias("auc"))


def fraud_score_auc_by_method_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area under the ROC curve of the fraud score for each payment method."""
    return fraud_score_auc_by_method(read_payments(spark, tables_dir))


FRAUD_SCORE_AUC_BY_METHOD_SQL = """
WITH p AS (
  SELECT forma_pagamento, avaliacao_fraude.fraude AS fraude, avaliacao_fraude.score + 0.0 AS score FROM pagamentos
  WHERE avaliacao_fraude.fraude IS NOT NULL AND avaliacao_fraude.score IS NOT NULL
), r AS (
  SELECT *, rank() OVER w + (COUNT(*) OVER (PARTITION BY forma_pagamento, score) - 1) / 2 AS posto
  FROM p WINDOW w AS (PARTITION BY forma_pagamento ORDER BY score)
), s AS (
  SELECT forma_pagamento, COUNT(*) FILTER (WHERE fraude)::BIGINT AS fraudes,
         COUNT(*) FILTER (WHERE NOT fraude)::BIGINT AS legitimas, SUM(posto) FILTER (WHERE fraude) AS postos
  FROM r GROUP BY forma_pagamento
)
SELECT forma_pagamento, fraudes, legitimas,
       CASE WHEN fraudes > 0 AND legitimas > 0
            THEN (postos - fraudes::DOUBLE * (fraudes + 1) / 2) / (fraudes::DOUBLE * legitimas) END AS auc
FROM s
"""
