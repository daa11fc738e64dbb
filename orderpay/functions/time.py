"""Zone-explicit time expressions.

Every expression here gives the same result whatever the session time zone is:
calendar fields are derived from the instant and the named zone only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderpay.schemas import DEFAULT_TIME_ZONE

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def local_midnight(year: int, month: int, day: int, zone: str = DEFAULT_TIME_ZONE) -> Column:
    """The instant of local midnight of a calendar day in `zone` (a literal)."""
    return F.make_timestamp(
        F.lit(year), F.lit(month), F.lit(day), F.lit(0), F.lit(0), F.lit(0), F.lit(zone)
    )


def year_range(ts: Column, year: int, zone: str = DEFAULT_TIME_ZONE) -> Column:
    """True when `ts` falls in local calendar `year` of `zone`.

    Written as a half-open range of two constant instants rather than
    `year(ts) = y`, so that both bounds reach the Parquet scan as pushed filters.
    """
    return (ts >= local_midnight(year, 1, 1, zone)) & (ts < local_midnight(year + 1, 1, 1, zone))


def local_micros(ts: Column, zone: str = DEFAULT_TIME_ZONE) -> Column:
    """Wall-clock time of `ts` in `zone`, as microseconds counted like UTC."""
    return F.unix_micros(F.from_utc_timestamp(ts, zone))


def local_date(ts: Column, zone: str = DEFAULT_TIME_ZONE) -> Column:
    """Calendar date of `ts` as wall-clock time in `zone`."""
    return F.date_from_unix_date(F.floor(local_micros(ts, zone) / MICROS_PER_DAY).cast("int"))


def local_year(ts: Column, zone: str = DEFAULT_TIME_ZONE) -> Column:
    return F.year(local_date(ts, zone))


def local_month_text(ts: Column, zone: str = DEFAULT_TIME_ZONE) -> Column:
    """'YYYY-MM' of `ts` as wall-clock time in `zone`."""
    return F.substring(local_date(ts, zone).cast("string"), 1, 7)


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, to subtract calendar months."""
    return year * 12 + month - 1


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS.ffffff' of the instant in UTC."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / MICROS_PER_DAY)
    rest = micros - days * MICROS_PER_DAY
    secs = F.floor(rest / MICROS_PER_SECOND)
    frac = rest - secs * MICROS_PER_SECOND

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit(" "),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.floor(secs / 60) % 60),
        F.lit(":"),
        two(secs % 60),
        F.lit("."),
        F.lpad(frac.cast("string"), 6, "0"),
    )


# Accepted processing-time text: a date, optionally followed by 'T' or one
# space and HH:MM:SS with up to six fraction digits, then optionally 'Z' or a
# +HH:MM / -HH:MM offset.
PROCESSING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?\z"


def parse_processing_time(text: Column, zone: str = DEFAULT_TIME_ZONE) -> Column:
    """Instant of an ISO processing-time text; null when it is not accepted.

    Text without an offset is wall-clock time in `zone`; a bare date is local
    midnight. Nothing is trimmed. Impossible dates or times give null. After
    the strict pattern check, text with an offset is cast as it is; zone-less
    text is cast as UTC wall-clock time and shifted from `zone` (a literal, so
    no zone is looked up per row). The session time zone never takes part.
    """
    ok = text.rlike(PROCESSING_TIME_PATTERN)
    has_offset = text.rlike(r"(Z|[+-]\d{2}:\d{2})\z")
    body = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(F.translate(text, "T", " "))
    local = F.to_utc_timestamp(F.concat(body, F.lit("Z")).try_cast("timestamp"), zone)
    return F.when(ok, F.when(has_offset, body.try_cast("timestamp")).otherwise(local))
