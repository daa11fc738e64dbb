"""Alerts for approvals that got through a burst of declines, raised while payments arrive.

An order under attack can hold a large share of all attempts, so attempts are dealt
by order and hour. Each micro-batch is first stored, then compared with what earlier
ones stored for the same orders and hours, since a late decline can complete the
burst before an approval that is long known. Counts for each order and hour come
first: whole rows are only compared where enough declines meet an approval. Both
folders are written under the batch's number: a batch that runs again after a
failure replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpay.operators.dedup import row_digest
from orderpay.plans.attempts import timed_attempts
from orderpay.schemas import DEFAULT_TIME_ZONE, PAYMENT_COLUMNS, PAYMENTS_SCHEMA
from orderpay.session import remove_work_dir, work_dir
from orderpay.sources.sinks import read_back, write_table
from orderpay.streaming.report_stream import FILE_AGE, stream_session

WINDOW_MINUTES = 60
LEAST_DECLINES = 3
_MINUTE = 60_000_000
_FIELDS = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in PAYMENTS_SCHEMA.fields)
ATTEMPTS_DDL = f"{_FIELDS}, processado_em timestamp, lote bigint"


def _with_stretches(attempts: DataFrame, minutes: int) -> DataFrame:
    """Each attempt in its stretch of `minutes`, declines in the next one, too, which they can still count for."""
    own = F.floor(F.unix_micros("processado_em") / F.lit(minutes * _MINUTE))
    both = F.when(F.col("status"), F.array(own)).otherwise(F.array(own, own + 1))
    return attempts.withColumn("_stretch", F.explode(both))


def burst_approvals(attempts: DataFrame, *, minutes: int = WINDOW_MINUTES, least_declines: int = LEAST_DECLINES) -> DataFrame:
    """Approved attempts with `least_declines` or more declines on the same order in the
    `minutes` before them, exactly that long ago included and the same time excluded.

    `attempts` are distinct rows with an order id, a status and `processado_em`.
    """
    declined = (~F.col("status")).cast("int")
    in_time = Window.partitionBy("id_pedido", "_stretch").orderBy(F.unix_micros("processado_em"))

    # Sums from the start run on from row to row; a moving frame would be summed anew for each.
    def declines_until(micros_ago: int) -> Column:
        return F.coalesce(F.sum(declined).over(in_time.rangeBetween(Window.unboundedPreceding, -micros_ago)), F.lit(0))

    within = declines_until(1) - declines_until(minutes * _MINUTE + 1)
    counted = _with_stretches(attempts, minutes).withColumn("_declines", within)
    return counted.where(F.col("status") & (F.col("_declines") >= least_declines)).select(*attempts.columns)


def possible_bursts(stored: DataFrame, number: int, *, minutes: int, least_declines: int) -> DataFrame:
    """Orders and stretches that batch `number` touches and that hold an approval and enough declines.

    Repeated deliveries may count twice here, so no burst is missed.
    """
    narrow = _with_stretches(stored.select("id_pedido", "status", "processado_em", "lote"), minutes)
    counts = narrow.groupBy("id_pedido", "_stretch").agg(
        F.max("lote").alias("_last"), F.count_if("status").alias("_approved"), F.count_if(~F.col("status")).alias("_declined")
    )
    possible = (F.col("_last") == number) & (F.col("_approved") > 0) & (F.col("_declined") >= least_declines)
    return counts.where(possible).select("id_pedido", "_stretch")


def usable_attempts(payments: DataFrame, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    return timed_attempts(payments.select(*PAYMENT_COLUMNS), zone).where("id_pedido IS NOT NULL AND status IS NOT NULL")


def read_alerts(spark: SparkSession, alerts_folder: str) -> DataFrame:
    """All alerts raised so far: the approved attempts with `processado_em`."""
    return spark.read.schema(ATTEMPTS_DDL).parquet(alerts_folder).drop("lote")


def start_burst_alerts(
    spark: SparkSession,
    payments_folder: str,
    attempts_folder: str,
    alerts_folder: str,
    checkpoint_folder: str,
    *,
    minutes: int = WINDOW_MINUTES,
    least_declines: int = LEAST_DECLINES,
    available_now: bool = True,
    files_per_batch: int | None = None,
    zone: str = DEFAULT_TIME_ZONE,
) -> StreamingQuery:
    """Start watching a folder of payment Parquet files.

    Alerts are appended to `alerts_folder`, each once and as soon as the rows that
    justify it have arrived. `attempts_folder` keeps the attempts seen. Repeated
    deliveries add neither a decline nor an alert. With `available_now` the query
    handles the files present and stops; a restart goes on where it stopped.
    """
    spark = stream_session(spark, None)

    def publish(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        write_table(usable_attempts(batch, zone), f"{attempts_folder}/lote={number}")
        stored = session.read.schema(ATTEMPTS_DDL).parquet(attempts_folder).where(F.col("lote") <= number)
        # Written first, so that a short list is known to be short and stored rows stay where they are.
        bursts_folder = work_dir(session, "possible-bursts")
        write_table(possible_bursts(stored, number, minutes=minutes, least_declines=least_declines), bursts_folder)
        near = _with_stretches(stored, minutes).join(read_back(session, bursts_folder), ["id_pedido", "_stretch"], "left_semi")
        alerts = burst_approvals(near.drop("lote", "_stretch").distinct(), minutes=minutes, least_declines=least_declines)
        write_table(alerts.limit(0), f"{alerts_folder}/lote={number}")  # so that the folder exists for the first batch
        raised = session.read.schema(ATTEMPTS_DDL).parquet(alerts_folder).where(F.col("lote") < number).drop("lote")
        new = alerts.withColumn("_row", row_digest(alerts)).join(raised.select(row_digest(raised).alias("_row")), "_row", "left_anti")
        write_table(new.drop("_row"), f"{alerts_folder}/lote={number}")
        remove_work_dir(session, bursts_folder)

    reader = spark.readStream.schema(PAYMENTS_SCHEMA).option("maxFileAge", FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(payments_folder).writeStream.option("checkpointLocation", checkpoint_folder).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
