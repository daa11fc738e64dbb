"""Flag likely fraud before the external fraud check answers.

A logistic regression (Spark ML, trained with distributed aggregation) learns
the check's verdict from what is known when an attempt is made: the payment
method, the amount and how it compares with the order's total, how many
earlier attempts the order has had, the local hour and the delay since the
order was created. The check's own score and the approval status are not used, since
they come from or after the check.

Attempts are split into training and held-out sets by a hash of the order id,
so all attempts of one order (including a burst of thousands) fall on the same
side. Every attempt is scored; the held-out ones measure the model.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.functions.time import local_micros, parse_processing_time
from orderpay.operators.ranking import number_within_groups
from orderpay.schemas import DEFAULT_TIME_ZONE
from orderpay.session import materialize
from orderpay.sources.tables import read_orders, read_payments

NUMERIC_FEATURES = [
    "log_valor",
    "valor_ausente",
    "razao_total",
    "log_anteriores",
    "hora_sin",
    "hora_cos",
    "hora_ausente",
    "log_atraso",
    "atraso_ausente",
]
HELD_OUT_BUCKETS = 5  # one order in five is held out


# Methods are hashed into this many slots, so a new one needs no list and the
# model's size does not depend on what the column holds.
METHOD_SLOTS = 256


def _method(col):
    # Accents, case and spaces removed: 'CARTÃO', ' cartao' and 'CARTAO' agree.
    return F.upper(F.trim(F.translate(col, "ÃÁÀÂÉÊÍÓÔÕÚÇãáàâéêíóôõúç", "AAAAEEIOOOUCaaaaeeiooouc")))


def attempt_features(orders: DataFrame, payments: DataFrame, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """One row per payment attempt with its features and label `rotulo`."""
    order_side = (
        orders.where(F.col("id_pedido").isNotNull())
        .groupBy("id_pedido")
        .agg(
            F.max(F.col("valor_unitario") * F.col("quantidade")).alias("_total"),
            F.min("data_criacao").alias("_criado"),
        )
    )
    # Earlier attempts of the same order, by processing time: numbered without
    # gathering an order's attempts in one task, so a burst stays spread out.
    numbered = number_within_groups(
        payments.withColumn("_at", parse_processing_time(F.col("data_processamento"), zone)),
        ["id_pedido"],
        [F.col("_at").asc_nulls_last()],
        number_col="_n",
        size_col="_size",
    )
    hour = (F.floor(local_micros(F.col("_at"), zone) / 3_600_000_000) % 24).cast("double")
    delay_h = (F.unix_seconds("_at") - F.unix_seconds("_criado")) / 3600.0
    prior = F.when(F.col("id_pedido").isNull(), F.lit(0)).otherwise(F.col("_n") - 1)
    feats = (
        numbered.join(order_side, "id_pedido", "left")
        .select(
            *payments.columns,
            F.col("avaliacao_fraude").getField("fraude").alias("fraude"),
            F.coalesce(_method(F.col("forma_pagamento")), F.lit("?")).alias("metodo"),
            F.log1p(F.greatest(F.coalesce("valor_pagamento", F.lit(0.0)), F.lit(0.0))).alias("log_valor"),
            F.col("valor_pagamento").isNull().cast("double").alias("valor_ausente"),
            F.coalesce(
                F.log1p(F.greatest(F.try_divide(F.col("valor_pagamento"), F.col("_total").cast("double")), F.lit(0.0))),
                F.log1p(F.lit(1.0)),
            ).alias("razao_total"),
            F.log1p(prior).alias("log_anteriores"),
            F.coalesce(F.sin(hour * (2 * math.pi / 24)), F.lit(0.0)).alias("hora_sin"),
            F.coalesce(F.cos(hour * (2 * math.pi / 24)), F.lit(0.0)).alias("hora_cos"),
            F.col("_at").isNull().cast("double").alias("hora_ausente"),
            F.coalesce(F.signum(delay_h) * F.log1p(F.abs(delay_h)), F.lit(0.0)).alias("log_atraso"),
            (F.col("_at").isNull() | F.col("_criado").isNull()).cast("double").alias("atraso_ausente"),
        )
    )
    bucket = F.pmod(F.xxhash64(F.coalesce(F.col("id_pedido"), F.lit(""))), F.lit(HELD_OUT_BUCKETS))
    return feats.withColumn(
        "conjunto",
        F.when(F.col("fraude").isNull(), "sem_rotulo").when(bucket == 0, "teste").otherwise("treino"),
    ).withColumn("rotulo", F.col("fraude").cast("double"))


def fraud_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=["metodo"], outputCol="metodo_vec", numFeatures=METHOD_SLOTS),
            VectorAssembler(inputCols=["metodo_vec", *NUMERIC_FEATURES], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="rotulo", weightCol="peso", maxIter=50, regParam=0.001),
        ]
    )


def train_fraud_model(features: DataFrame) -> PipelineModel:
    """Fit on the training attempts, with classes weighted to equal mass."""
    train = features.where(F.col("conjunto") == "treino")
    rate = train.agg(F.avg("rotulo")).first()[0] or 0.5
    rate = min(max(rate, 1e-6), 1 - 1e-6)
    weighted = train.withColumn(
        "peso", F.when(F.col("rotulo") == 1.0, 0.5 / rate).otherwise(0.5 / (1 - rate))
    )
    return fraud_pipeline().fit(weighted)


def score_attempts(model: PipelineModel, features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every attempt with its fraud probability and flag."""
    scored = model.transform(features.withColumn("peso", F.lit(1.0)))
    prob = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        "id_pedido",
        "forma_pagamento",
        "valor_pagamento",
        "status",
        "data_processamento",
        "fraude",
        prob.alias("probabilidade"),
        (prob >= threshold).alias("sinalizado"),
        "conjunto",
    )


def fraud_flag_classifier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the stored tables and score every payment attempt."""
    features = attempt_features(read_orders(spark, tables_dir), read_payments(spark, tables_dir))
    # Written once to the shared work folder: training reads the features
    # several times, and scoring must see the same rows.
    features = materialize(features, "fraud-features")
    return score_attempts(train_fraud_model(features), features)


def held_out_quality(scored: DataFrame) -> dict:
    """Area under the ROC curve and flag accuracy on the held-out attempts."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    test = scored.where(F.col("conjunto") == "teste").withColumn("rotulo", F.col("fraude").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probabilidade", labelCol="rotulo").evaluate(test)
    acc = test.agg(F.avg((F.col("sinalizado") == F.col("fraude")).cast("double"))).first()[0]
    return {"auc": auc, "accuracy": acc, "rows": test.count()}
