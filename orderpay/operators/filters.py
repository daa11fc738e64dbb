"""Row filters of the report: payment outcome and order creation year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpay.functions.time import year_range
from orderpay.schemas import DEFAULT_APPROVED, DEFAULT_FRAUD, DEFAULT_TIME_ZONE, DEFAULT_YEAR


def filter_payment_outcome(
    payments: DataFrame,
    approved: bool = DEFAULT_APPROVED,
    fraud: bool = DEFAULT_FRAUD,
    *,
    status_col: str = "status",
    assessment_col: str = "avaliacao_fraude",
) -> DataFrame:
    """Keep attempts whose approval status and fraud verdict equal the settings.

    A null status, a null assessment or a null verdict never matches, so an
    unknown outcome is never counted as legitimate. The score is not consulted.
    The comparison with literals is folded by Catalyst into plain predicates
    that Parquet and JSON scans can evaluate early.
    """
    verdict = F.col(assessment_col).getField("fraude")
    return payments.where((F.col(status_col) == F.lit(approved)) & (verdict == F.lit(fraud)))


def filter_order_year(
    orders: DataFrame,
    year: int = DEFAULT_YEAR,
    zone: str = DEFAULT_TIME_ZONE,
    *,
    time_col: str = "data_criacao",
) -> DataFrame:
    """Keep orders created in local calendar `year` of `zone`; null times drop.

    The year is a half-open range between two constant instants, so both
    bounds are pushed into the Parquet scan and row groups outside the year are
    skipped.
    """
    return orders.where(year_range(F.col(time_col), year, zone))
