"""Joins between orders and payment attempts on the order id.

Ids compare exactly (case and spaces matter) and null ids match nothing.
Payments are the larger side and one order can hold a large share of all
attempts, so payments are always the streamed side of a sort-merge join: the
rows buffered per key are the few order rows, and adaptive execution may split
the hot key's partition across tasks. Neither side is given a broadcast hint;
both grow with the data and Spark broadcasts only below its size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "id_pedido"


def join_orders_payments(orders: DataFrame, payments: DataFrame, key: str = KEY) -> DataFrame:
    """Inner equi-join; the key once, then the other order and payment columns.

    Repeated rows on either side multiply.
    """
    order_cols = [c for c in orders.columns if c != key]
    payment_cols = [c for c in payments.columns if c != key]
    joined = payments.join(orders, on=key, how="inner")
    return joined.select(key, *order_cols, *payment_cols)


def _distinct_keys(df: DataFrame, key: str) -> DataFrame:
    # Deduplicated map-side before the shuffle, so a hot id costs one row per task.
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def orders_without_payment(orders: DataFrame, payments: DataFrame, key: str = KEY) -> DataFrame:
    """Order rows whose id is null or matches no payment attempt."""
    return orders.join(_distinct_keys(payments, key), on=key, how="left_anti").select(*orders.columns)


def orphan_payments(orders: DataFrame, payments: DataFrame, key: str = KEY) -> DataFrame:
    """Payment rows whose id is null or matches no order id."""
    # The order ids are not made distinct first: an anti-join needs no such step,
    # and an aggregate there would keep Spark from splitting a hot id's partition.
    return payments.join(orders.select(key), on=key, how="left_anti").select(*payments.columns)
