"""The hot order (a card-testing burst with a large share of all attempts) is
split across tasks by adaptive execution instead of landing in one task.

Adaptive execution splits a skewed partition along the map tasks that wrote
it, so the payments are spread over several input partitions first, as a
table of many files would be."""

from __future__ import annotations

import os

from orderpay.operators.joins import join_orders_payments
from orderpay.plans.analytics import counted_attempts, lost_value_by_state_method, report_outcome_matrix, top_customers
from orderpay.plans.report import paired_rows
from orderpay.sources.tables import read_orders, read_payments

SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
}


def test_hot_order_join_is_split(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    before = {k: spark.conf.get(k, None) for k in SMALL}
    try:
        for k, v in SMALL.items():
            spark.conf.set(k, v)
        payments = read_payments(spark, tables).repartition(8)
        df = join_orders_payments(read_orders(spark, tables), payments)
        rows = df.count()
        plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert rows > 0
    assert "SortMergeJoin" in plan
    assert "skew=true" in final


def test_counted_attempts_collapse_a_hot_order(spark):
    # Made-up orders; order A has very many attempts, one of its two rows another total.
    orders = spark.createDataFrame(
        [("A", "2.00", 1, "SP", 1), ("A", "2.00", 3, "SP", 1), ("B", "5.00", 2, "RJ", 1), ("C", None, 1, None, None)],
        "id_pedido string, v string, quantidade int, uf string, id_cliente int",
    ).selectExpr("id_pedido", "cast(v as decimal(10,2)) valor_unitario", "quantidade", "timestamp'2025-05-01' data_criacao", "uf", "id_cliente")
    attempts = [("A", "PIX", False, (False, 0.1))] * 500 + [("A", "PIX", True, (False, 0.1)), ("B", "PIX", False, (False, None)), ("C", None, False, (False, 0.2)), (None, "PIX", False, None)]
    payments = spark.createDataFrame(attempts, "id_pedido string, forma_pagamento string, status boolean, avaliacao_fraude struct<fraude:boolean,score:double>")
    counted = counted_attempts(payments.repartition(4))
    assert counted.where("id_pedido = 'A'").count() == 2
    pairs = paired_rows(orders, counted)
    lost = {(r.uf, r.forma_pagamento): (r.pares, r.pedidos, r.valor_total, r.valor_pedidos) for r in lost_value_by_state_method(pairs).collect()}
    assert lost == {("SP", "PIX"): (1000, 1, 4000, 8), ("RJ", "PIX"): (1, 1, 10, 10), (None, None): (1, 1, None, None)}
    assert [tuple(r) for r in top_customers(pairs).collect()] == [(1, 1, 1001, 2, 4010)]
    every = report_outcome_matrix(paired_rows(orders, counted, approved=None, fraud=None)).collect()
    assert {(r.status, r.fraude): (r.pares, r.pedidos, r.valor_total) for r in every} == {(False, False): (1002, 3, 4010), (True, False): (2, 1, 8)}
