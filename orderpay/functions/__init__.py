"""Column expressions shared by the operators: zone-explicit time and text helpers."""

from orderpay.functions.text import count_csv_fields, double_text
from orderpay.functions.time import (
    local_date,
    local_micros,
    local_midnight,
    local_month_text,
    local_year,
    month_index,
    parse_processing_time,
    utc_text,
    year_range,
)

__all__ = [
    "count_csv_fields",
    "double_text",
    "local_date",
    "local_micros",
    "local_midnight",
    "local_month_text",
    "local_year",
    "month_index",
    "parse_processing_time",
    "utc_text",
    "year_range",
]
