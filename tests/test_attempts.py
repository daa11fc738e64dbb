"""Attempt sequences on made-up rows worked out by hand, and against plain loops when groups span many pieces."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderpay.operators.ranking import with_next, with_sums_before
from orderpay.plans import attempts
from orderpay.schemas import PAYMENTS_SCHEMA
from orderpay.streaming.burst_alerts import (
    burst_approvals,
    possible_bursts,
    read_alerts,
    start_burst_alerts,
    usable_attempts,
)

ORDERS = "id_pedido string, id_cliente int"


def payments(spark, rows):
    """Rows of (order, method, status, time, fraud, amount)."""
    full = [(o, m, v, s, t, None if f == "none" else (f, 0.5)) for o, m, s, t, f, v in rows]
    return spark.createDataFrame(full, PAYMENTS_SCHEMA)


def texts(df, *columns):
    """Times as UTC text, so that the session zone takes no part."""
    kinds = dict(df.dtypes)
    shown = [F.to_utc_timestamp(c, F.current_timezone()).cast("string").alias(c) if kinds[c] == "timestamp" else c for c in columns]
    return sorted((tuple(r) for r in df.select(*shown).collect()), key=str)


def test_a_pause_of_exactly_the_gap_stays_in_the_burst(spark):
    rows = [("A", "PIX", False, f"2025-01-01T00:{m:02d}:00Z", False, 1.0) for m in (0, 10, 20)]
    rows += rows[:1] * 3  # repeated deliveries
    rows += [("A", None, True, "2025-01-01T00:20:00Z", None, 5.0), ("A", "PIX", True, "2025-01-01T00:20:00Z", "none", None)]
    rows += [("A", "PIX", False, "2025-01-01T00:30:00.000001Z", False, 1.0)] + [(None, "PIX", False, "2025-01-01", False, 1.0)] * 2
    rows += [("A", "PIX", False, "", False, 1.0), ("B", "PIX", None, "2025-01-01T00:00:00Z", False, 1.0)]
    got = attempts.card_testing_bursts(payments(spark, rows), least_attempts=1)
    assert texts(got, "id_pedido", "inicio", "fim", "tentativas", "aprovadas", "valor_aprovado") == [
        ("A", "2025-01-01 00:00:00", "2025-01-01 00:20:00", 5, 2, 5.0),
        ("A", "2025-01-01 00:30:00.000001", "2025-01-01 00:30:00.000001", 1, 0, 0.0),
        ("B", "2025-01-01 00:00:00", "2025-01-01 00:00:00", 1, 0, 0.0),
    ]
    assert attempts.card_testing_bursts(payments(spark, rows), least_attempts=5).count() == 1


def test_recovery_is_strictly_later_and_the_smallest_method(spark):
    at = "2025-01-01T00:0{}:00Z".format
    rows = [("A", "PIX", False, at(1), False, 1.0)] * 2 + [("A", "PIX", False, at(2), False, 1.0), ("A", "BOLETO", True, at(2), True, 1.0)]
    rows += [("A", None, True, at(3), None, 1.0), ("A", "pix", True, at(3), None, 1.0), ("A", "PIX", False, at(4), False, 1.0)]
    rows += [("A", None, False, at(1), False, 2.0), ("B", "PIX", True, at(9), False, 1.0), ("A", "PIX", False, at(1), True, 1.0)]
    got = attempts.retry_funnel_by_method(payments(spark, rows))
    assert {tuple(r)[:4]: round(r.parcela, 6) for r in got.collect()} == {
        ("PIX", True, "BOLETO", 1): 0.333333,
        ("PIX", True, "pix", 1): 0.333333,
        ("PIX", False, None, 1): 0.333333,
        (None, True, "BOLETO", 1): 1.0,
    }


def test_streaks_end_at_any_other_attempt(spark):
    at = "2025-01-01T00:0{}:00Z".format
    rows = [("A", "PIX", False, at(1), False, 1.0), ("B", "PIX", False, at(2), False, 1.0), ("B", "PIX", True, at(2), False, 1.0)]
    rows += [("A", "PIX", False, at(3), False, 1.0), ("A", "PIX", False, at(4), False, 1.0), ("A", "PIX", None, at(5), False, 1.0)]
    rows += [("C", "PIX", False, at(1), False, 1.0), ("C", "PIX", False, at(2), None, 1.0), ("C", "PIX", False, at(3), False, 1.0)]
    orders = spark.createDataFrame([("A", 1), ("A", 1), ("B", 1), ("C", 2), ("A", 3), (None, 1), ("A", None)], ORDERS)
    got = attempts.decline_streaks_by_customer(orders, payments(spark, rows + rows[:2]))
    # Customer 1 has two streaks of two; the one at 00:02 ends before the approval of that minute.
    assert texts(got, "id_cliente", "maior_sequencia", "terminou_em") == [(1, 2, "2025-01-01 00:04:00"), (3, 3, "2025-01-01 00:04:00")]


def test_baseline_covers_28_days_without_today(spark):
    day = "2025-{}T12:00:00".format
    rows = [("A", "PIX", False, day("01-01"), False, 1.0), ("A", "PIX", True, day("01-02"), False, 1.0)]
    rows += [("A", "PIX", True, day("01-29"), False, 1.0), ("A", "PIX", False, day("01-30"), False, 1.0), ("A", None, False, day("01-30"), False, 1.0)]
    rows += [("A", "PIX", None, day("01-30"), False, 1.0), ("A", "PIX", False, day("01-30"), True, 1.0), ("A", "PIX", False, "2025-01-31T02:59:59Z", False, 9.0)]
    got = attempts.legitimate_decline_rate_baseline(payments(spark, rows))
    assert {(str(r.dia)[5:], r.forma_pagamento): (r.tentativas, r.recusadas, r.taxa_anterior) for r in got.collect()} == {
        ("01-01", "PIX"): (1, 1, None),
        ("01-02", "PIX"): (1, 0, 1.0),
        ("01-29", "PIX"): (1, 0, 0.5),
        ("01-30", "PIX"): (2, 2, 0.0),
        ("01-30", None): (1, 1, None),
    }


def test_area_under_the_curve_with_ties_and_odd_scores(spark):
    nan = float("nan")
    rows = [("PIX", (True, 0.9)), ("PIX", (False, 0.9)), ("PIX", (False, 0.1)), ("PIX", (True, -0.0)), ("PIX", (False, 0.0))]
    rows += [("PIX", (True, nan)), ("PIX", (None, 0.1)), ("PIX", (True, None)), ("PIX", None), (None, (True, 0.5)), (None, (True, 0.5))]
    frame = spark.createDataFrame(rows, "forma_pagamento string, avaliacao_fraude struct<fraude:boolean,score:double>")
    got = {r.forma_pagamento: (r.fraudes, r.legitimas, r.auc) for r in attempts.fraud_score_auc_by_method(frame).collect()}
    # 0.9 wins over two and ties with one, 0 ties with one, NaN wins over all three.
    assert got == {"PIX": (3, 3, (2.5 + 0.5 + 3) / 9), None: (2, 0, None)}


def test_burst_approvals_need_three_earlier_declines_within_the_hour(spark):
    declines = [("A", "PIX", False, f"2025-01-01T00:{m:02d}:00Z", None, 1.0) for m in (0, 1, 2)]
    at = [("00:02:00", 0), ("00:02:01", 1), ("01:00:00", 1), ("01:00:00.000001", 0)]
    rows = declines * 2 + [("A", "PIX", True, f"2025-01-01T{t}Z", None, 1.0) for t, _ in at] + [("A", "PIX", None, "2025-01-01", None, 1.0)]
    got = burst_approvals(usable_attempts(payments(spark, rows)))
    assert sorted(r.data_processamento[11:-1] for r in got.collect()) == [t for t, n in at if n]


def hour(order, minutes):
    """Made-up attempts on an order; minutes below zero stand for declines."""
    return [(order, "PIX", m >= 0, f"2025-01-01T05:{abs(m):02d}:00Z", None, 1.0) for m in minutes]


def test_only_touched_hours_with_approval_and_enough_declines_are_compared(spark):
    old = hour("full", [-1, -2, 9]) + hour("few", [-1, -2]) + hour("open", [-1, -2]) + hour("old", [-1, -2, -3, 9])
    new = hour("full", [-3]) + hour("few", [9]) + hour("open", [-3])
    stored = [usable_attempts(payments(spark, rows)).withColumn("lote", F.lit(n)) for n, rows in enumerate((old, new))]
    got = possible_bursts(stored[0].union(stored[1]), 1, minutes=60, least_declines=3).collect()
    assert [r.id_pedido for r in got] == ["full"]


def test_late_declines_raise_each_alert_once(spark, scratch):
    # The second batch completes a burst, the third delivers everything again.
    batches = [hour("A", [-1, -2, 9, 8]) + hour("B", [-1, -2, -3, 4]), hour("A", [-3]) + hour("B", [-1, 2]), hour("A", [-1, -2, -3, 8, 9])]
    raised = []
    for batch in batches:
        payments(spark, batch).write.mode("append").parquet(f"{scratch}/in")
        start_burst_alerts(spark, f"{scratch}/in", f"{scratch}/seen", f"{scratch}/alerts", f"{scratch}/cp").awaitTermination()
        raised.append(sorted((r.id_pedido, r.data_processamento[14:16]) for r in read_alerts(spark, f"{scratch}/alerts").collect()))
    assert raised == [[("B", "04")], [("A", "08"), ("A", "09"), ("B", "04")], [("A", "08"), ("A", "09"), ("B", "04")]]


@pytest.fixture()
def many_pieces(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_sums_and_next_values_across_pieces(spark, many_pieces):
    rng = random.Random(4)
    made = {(rng.choice(["hot"] * 9 + ["cold", None]), rng.randrange(400)) for _ in range(500)}
    rows = [(g, at, rng.randrange(5), at if rng.random() < 0.05 else None) for g, at in sorted(made, key=str)]
    frame = spark.createDataFrame(rows, "g string, at long, n long, event long").repartition(5)
    sums = with_sums_before(frame, ["g"], "at", {"before": "n"}).collect()
    following = with_next(frame, ["g"], "at", "event", "next").collect()
    assert len(sums) == len(following) == len(rows)
    for r in sums:
        assert r.before == sum(n for g, at, n, _ in rows if g == r.g and at < r.at)
    for r in following:
        assert r.next == min((e for g, at, _, e in rows if g == r.g and at > r.at and e is not None), default=None)
