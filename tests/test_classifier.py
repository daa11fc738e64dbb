"""The fraud classifier: held-out quality on data with a known signal, and
that every attempt of the stored tables is scored once."""

from __future__ import annotations

import datetime
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from orderpay.plans.classifier import (
    attempt_features,
    fraud_flag_classifier_query,
    held_out_quality,
    score_attempts,
    train_fraud_model,
)
from orderpay.schemas import ORDERS_SCHEMA, PAYMENTS_SCHEMA


def test_learns_a_burst_signal(spark):
    # Made-up orders: card-testing bursts (many quick card attempts) are fraud,
    # single attempts rarely are.
    rng = random.Random(7)
    base = datetime.datetime(2025, 3, 1, 12, 0, 0)
    orders, payments = [], []
    for i in range(600):
        oid = f"{i:016X}"
        burst = i % 4 == 0
        orders.append((oid, "item", Decimal("50.00"), 1, base, "SP", i))
        for k in range(rng.randint(6, 12) if burst else 1):
            when = base + datetime.timedelta(minutes=k)
            fraud = (rng.random() < 0.8) if burst and k >= 3 else (rng.random() < 0.03)
            method = "CARTAO" if burst else rng.choice(["PIX", "BOLETO", "CARTAO"])
            payments.append((oid, method, 50.0, not fraud, when.isoformat(), (fraud, None)))
    feats = attempt_features(spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(payments, PAYMENTS_SCHEMA))
    feats = feats.cache()
    scored = score_attempts(train_fraud_model(feats), feats)
    quality = held_out_quality(scored)
    assert quality["rows"] > 0 and quality["auc"] > 0.8
    assert scored.count() == len(payments)


def test_scores_every_stored_attempt(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    scored = fraud_flag_classifier_query(spark, tables)
    total = spark.read.parquet(f"{tables}/pagamentos.parquet").count()
    assert scored.count() == total
    bad = scored.where((F.col("probabilidade") < 0) | (F.col("probabilidade") > 1)).count()
    assert bad == 0
    sets = {r.conjunto for r in scored.select("conjunto").distinct().collect()}
    assert sets <= {"treino", "teste", "sem_rotulo"} and "teste" in sets
