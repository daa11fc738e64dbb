"""Generated inputs for the processing-time parser and the field counter,
checked against plain-Python implementations of the same rules."""

from __future__ import annotations

import csv
import datetime
import io
import re
import zoneinfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderpay.functions.text import count_csv_fields
from orderpay.functions.time import parse_processing_time

ZONE = zoneinfo.ZoneInfo("America/Sao_Paulo")
ACCEPTED = re.compile(r"\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?")


def python_parse(text):
    if text is None or not ACCEPTED.fullmatch(text):
        return None
    try:
        if len(text) == 10:
            local = datetime.datetime.fromisoformat(text).replace(tzinfo=ZONE)
            return local.astimezone(datetime.timezone.utc)
        body = text.replace("Z", "+00:00")
        value = datetime.datetime.fromisoformat(body.replace(" ", "T"))
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=ZONE)
    return value.astimezone(datetime.timezone.utc)


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


texts = st.one_of(
    st.builds(
        lambda y, m, d, sep, hh, mm, ss, frac, off: f"{y}-{m}-{d}" + (f"{sep}{hh}:{mm}:{ss}{frac}{off}" if sep else ""),
        st.integers(1990, 2030).map(str),
        two(0, 13),
        two(0, 32),
        st.sampled_from(["", "T", " "]),
        two(0, 24),
        two(0, 59),
        two(0, 59),
        st.sampled_from(["", ".5", ".123", ".999999", ".1234567"]),
        st.sampled_from(["", "Z", "-03:00", "+05:30", "+00:00", "-3:00"]),
    ),
    st.sampled_from(["", "10/03/2025 09:00", "2025-03-10T09:00", " 2025-03-10", "2025-03-10 "]),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_processing_time_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.u for r in df.select(F.unix_micros(parse_processing_time(F.col("t"))).alias("u")).collect()]
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    want = []
    for v in values:
        parsed = python_parse(v)
        want.append(None if parsed is None else (parsed - epoch) // datetime.timedelta(microseconds=1))
    assert got == want


field = st.one_of(
    st.text(alphabet="ab 1.,-", max_size=5),
    st.text(alphabet="ab;1 ", max_size=5).map(lambda s: f'"{s}"'),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(field, min_size=1, max_size=9), min_size=1, max_size=30))
def test_field_count_matches_csv_module(spark, rows):
    lines = [";".join(r) for r in rows]
    df = spark.createDataFrame([(v,) for v in lines], "t string")
    got = [r.n for r in df.select(count_csv_fields(F.col("t")).alias("n")).collect()]
    want = [len(next(csv.reader(io.StringIO(v), delimiter=";"))) if v else 1 for v in lines]
    assert got == want
