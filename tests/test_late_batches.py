"""Files and batches that land late, twice or out of order."""

import os
import time

from orderpay.plans.file_jobs import run_report_job
from orderpay.plans.landing import classify_order_lines, create_order_table, merge_orders, read_order_table, upsert_order_table
from orderpay.schemas import ORDERS_SCHEMA
from orderpay.sources.files import read_orders_csv
from orderpay.streaming.outcomes_stream import start_outcomes_stream

import pytest

DAY = 86_400
LINES = "arquivo string, linha long, texto string"


def order_lines(spark, month, quantity):
    # Made-up order lines; every file sends order X again.
    name = f"pedidos-2025-{month:02}-lote000.csv.gz"
    rows = [(name, 1, "h"), (name, 2, f"X;caneta;2.00;{quantity};2025-01-05;SP;1"), (name, 3, f"M{month};mesa;9.00;1;2025-01-05;SP;1")]
    return spark.createDataFrame(rows, LINES)


@pytest.mark.parametrize("start", [[], [("X", "caneta", None, 99, None, None, None)]])
def test_order_table_does_not_depend_on_batch_order(spark, scratch, start):
    orders = spark.createDataFrame(start, ORDERS_SCHEMA)
    batches = {m: order_lines(spark, m, m) for m in (1, 2, 3)}
    want = sorted(map(str, merge_orders(orders, batches[1].union(batches[2]).union(batches[3])).collect()))
    create_order_table(orders, f"{scratch}/t", buckets=4)
    for month in (1, 3, 1, 2):
        upsert_order_table(spark, f"{scratch}/t", batches[month])
    assert sorted(map(str, read_order_table(spark, f"{scratch}/t").collect())) == want


def test_stream_counts_late_and_repeated_files_once(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    now = time.time()

    def land(name, age_days):
        with open(f"{folder}/{name}", "w") as f:
            f.write('{"forma_pagamento":"PIX","status":true,"data_processamento":"2025-01-02"}\n')
        os.utime(f"{folder}/{name}", (now - age_days * DAY,) * 2)

    for name, age in (("jan.json", 90), ("mar.json", 30), ("jan.json", 10), ("fev.json", 60), ("abr.json", 0)):
        land(name, age)
        start_outcomes_stream(spark, folder, f"{scratch}/out", f"{scratch}/cp", state_partitions=2).awaitTermination()
    assert [r.tentativas for r in spark.read.parquet(f"{scratch}/out").collect()] == [4]


def test_only_dates_and_date_times_are_times(spark, scratch):
    forms = {
        "2025-01-05": True, "2025-01-05 10:30:00": True, "2025-01-05T10:30:00.123": True, "2025-01-05T10:30:00Z": True,
        "2025-01-05 10:30:00.123456": True, "2025-01-05T10:30:00-03:00": True, "10:30:00": False, "2025": False, "05/01/2025": False,
    }
    rows = [("f", i + 2, f"a;b;1.00;1;{t};SP;1") for i, t in enumerate(forms)] + [("f", 99, 'a;"b;1.00;1;2025-01-05;SP;1')]
    found = {r.linha: r.motivo for r in classify_order_lines(spark.createDataFrame(rows, LINES)).collect()}
    assert found == {i + 2: None if ok else "data" for i, ok in enumerate(forms.values())} | {99: "campos"}
    with open(f"{scratch}/o.csv", "w") as f:
        f.write("\n".join(["h", *(r[2] for r in rows[:-1])]))
    assert [r.data_criacao is not None for r in read_orders_csv(spark, f"{scratch}/o.csv").collect()] == list(forms.values())


@pytest.mark.parametrize("output", ["file:{}/in/out", "{}/in/../in/x", "file:{}"])
def test_output_inside_an_input_is_refused(spark, scratch, output):
    with pytest.raises(ValueError, match="overlaps"):
        run_report_job(spark, f"{scratch}/in/*.csv", f"{scratch}/pay", output.format(scratch))
