"""The payment report run continuously as monthly export files land.

Both export folders are file streams with fixed schemas. The year and outcome
filters run before the join, so the join state holds only orders of the year
and attempts of the outcome. The join is a stream-stream inner join without a
watermark: a payment may land months before or after its order's file, and no
match may be lost, so neither side's state is ever dropped. Matches are
appended to a Parquet folder through the file sink, whose commit log and the
checkpoint make each file contribute exactly once across stops and restarts.

At scale the join state is large; run with the RocksDB state store
(`spark.sql.streaming.stateStore.providerClass =
org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider`),
which keeps it on local disk with incremental checkpoints instead of in the
executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpay.operators.columns import report_columns, with_order_total
from orderpay.operators.filters import filter_order_year, filter_payment_outcome
from orderpay.schemas import (
    DEFAULT_APPROVED,
    DEFAULT_FRAUD,
    DEFAULT_TIME_ZONE,
    DEFAULT_YEAR,
    ORDERS_SCHEMA,
)
from orderpay.sources.lines import csv_options, parse_payment_texts


def stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session a stream runs in. With `state_partitions`, a new session
    sharing this one's Spark context gets its own partition count for the
    stream's state (fixed for the life of the checkpoint), and the caller's
    session settings stay as they are."""
    if state_partitions is None:
        return spark
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


# How many ways the attempts of one order are dealt in the join's state.
JOIN_SHARES = 4

# By default a file stream ignores files more than a week older than the newest
# one it has seen, and forgets their names. Exports land monthly and late, so
# every file must stay eligible and remembered.
FILE_AGE = "36500d"


def order_file_stream(spark: SparkSession, folder: str, *, zone: str = DEFAULT_TIME_ZONE, files_per_batch: int | None = None) -> DataFrame:
    """Order CSV files of `folder` as a stream, oldest first."""
    reader = spark.readStream.schema(ORDERS_SCHEMA).options(header=True, maxFileAge=FILE_AGE, **csv_options(zone))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(folder)


def payment_file_stream(spark: SparkSession, folder: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Payment JSON Lines files of `folder` as a stream, oldest first."""
    reader = spark.readStream.options(maxFileAge=FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return parse_payment_texts(reader.text(folder).toDF("texto"))


def report_stream(
    orders: DataFrame,
    payments: DataFrame,
    *,
    year: int = DEFAULT_YEAR,
    approved: bool = DEFAULT_APPROVED,
    fraud: bool = DEFAULT_FRAUD,
    zone: str = DEFAULT_TIME_ZONE,
    shares: int = JOIN_SHARES,
) -> DataFrame:
    """Report rows of two streams (or a stream and a table), unsorted.

    One order can hold a tenth of all attempts. Attempts are dealt over `shares` and
    each order is repeated once for each, so that its state spans several partitions.
    """
    orders, payments = filter_order_year(orders, year, zone), filter_payment_outcome(payments, approved, fraud)
    share = F.pmod(F.xxhash64("valor_pagamento", "data_processamento"), F.lit(shares)).cast("int")
    orders = orders.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    pairs = payments.withColumn("_share", share).join(orders, ["id_pedido", "_share"])
    return report_columns(with_order_total(pairs))


def start_report_stream(
    spark: SparkSession,
    orders_folder: str,
    payments_folder: str,
    output_folder: str,
    checkpoint_folder: str,
    *,
    available_now: bool = True,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    zone: str = DEFAULT_TIME_ZONE,
    **report_options,
) -> StreamingQuery:
    """Start appending report matches to `output_folder`.

    With `available_now` the query processes the files present and stops;
    otherwise it keeps running. `files_per_batch` caps the files each source
    reads per micro-batch (all new files by default).
    Restarting with the same checkpoint folder resumes where it stopped.
    `state_partitions` sets how many partitions hold the join state (the
    session's shuffle partition count by default).
    """
    spark = stream_session(spark, state_partitions)
    rows = report_stream(
        order_file_stream(spark, orders_folder, zone=zone, files_per_batch=files_per_batch),
        payment_file_stream(spark, payments_folder, files_per_batch=files_per_batch),
        zone=zone,
        **report_options,
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_folder)
        .option("checkpointLocation", checkpoint_folder)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
