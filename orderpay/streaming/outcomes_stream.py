"""Payment outcomes per local processing day and method, counted as files land.

A streaming aggregation keyed by (day, method); its state is one row per key,
bounded by the calendar and the method spellings, not by the data volume. No
watermark is set: a late file still updates its earlier days. Each micro-batch
writes the full, updated table over the output folder, so a re-run batch after
a failure rewrites the same rows and a restart from the checkpoint continues
the counts without counting any file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpay.functions.time import local_date, parse_processing_time
from orderpay.schemas import DEFAULT_TIME_ZONE
from orderpay.sources.sinks import write_table
from orderpay.streaming.report_stream import payment_file_stream, stream_session

OUTCOME_COLUMNS = ["dia", "forma_pagamento", "tentativas", "aprovadas", "recusadas", "legitimas_recusadas"]


def daily_outcomes(payments: DataFrame, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Counts per (local processing day, method); works on streams and tables."""
    status = F.col("status")
    verdict = F.col("avaliacao_fraude").getField("fraude")
    timed = payments.withColumn("_at", parse_processing_time(F.col("data_processamento"), zone)).where(
        F.col("_at").isNotNull()
    )
    return (
        timed.withColumn("dia", local_date(F.col("_at"), zone))
        .groupBy("dia", "forma_pagamento")
        .agg(
            F.count(F.lit(1)).alias("tentativas"),
            F.count_if(status).alias("aprovadas"),
            F.count_if(status == F.lit(False)).alias("recusadas"),
            F.count_if((status == F.lit(False)) & (verdict == F.lit(False))).alias("legitimas_recusadas"),
        )
    )


def start_outcomes_stream(
    spark: SparkSession,
    payments_folder: str,
    output_folder: str,
    checkpoint_folder: str,
    *,
    available_now: bool = True,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    zone: str = DEFAULT_TIME_ZONE,
) -> StreamingQuery:
    """Start counting; the output folder always holds the latest full counts.
    `state_partitions` sets how many partitions hold the counts' state."""
    spark = stream_session(spark, state_partitions)
    counts = daily_outcomes(payment_file_stream(spark, payments_folder, files_per_batch=files_per_batch), zone)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.select(*OUTCOME_COLUMNS), output_folder)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_folder)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
