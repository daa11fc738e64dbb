"""The file streams: results after a stop and restart equal one batch run.

The export files are made up for the test; payments land before and after
their orders' files, and one file lands twice under the same name.
"""

from __future__ import annotations

import collections
import gzip
import os
import time

from orderpay.plans.file_jobs import run_report_job
from orderpay.sources.files import read_payments_json
from orderpay.sources.sinks import read_back
from orderpay.streaming.outcomes_stream import daily_outcomes, start_outcomes_stream
from orderpay.streaming.report_stream import start_report_stream

HEADER = "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente"

ORDER_FILES = {
    "pedidos-2025-01-lote000.csv.gz": [HEADER, "a1;x;10.00;1;2025-01-05T10:00:00;SP;1", "a2;x;5.00;2;2025-01-06;RJ;2"],
    "pedidos-2025-02-lote000.csv.gz": [HEADER, "b1;x;7.00;3;2025-02-01T08:00:00;SP;3", "", "b2;x;1.00;1;2024-12-31T23:00:00;MG;4"],
    "pedidos-2025-03-lote000.csv.gz": [HEADER, "c1;x;2.50;4;2025-03-03 09:30:00;BA;5"],
}
PAYMENT_FILES = {
    "pagamentos-2025-01-lote000.json.gz": [
        '{"id_pedido":"a1","forma_pagamento":"PIX","status":false,"data_processamento":"2025-01-05T10:05:00","avaliacao_fraude":{"fraude":false,"score":0.1}}',
        '{"id_pedido":"c1","forma_pagamento":"CARTAO","status":false,"data_processamento":"2025-01-07","avaliacao_fraude":{"fraude":false,"score":0.2}}',
    ],
    "pagamentos-2025-02-lote000.json.gz": [
        '{"id_pedido":"a2","forma_pagamento":"BOLETO","status":false,"data_processamento":"2025-02-01T00:00:00Z","avaliacao_fraude":{"fraude":false}}',
        '{"id_pedido":"b1","forma_pagamento":"PIX","status":true,"data_processamento":"2025-02-01 08:10:00","avaliacao_fraude":{"fraude":false,"score":0.0}}',
        '{"id_pedido":"b1","forma_pagamento":"PIX","status":false,"data_processamento":"2025-02-01 08:01:00","avaliacao_fraude":{"fraude":false,"score":0.3}}',
    ],
    "pagamentos-2025-03-lote000.json.gz": [
        '{"id_pedido":"b2","forma_pagamento":"PIX","status":false,"data_processamento":"2025-03-01","avaliacao_fraude":{"fraude":false}}',
        '{"id_pedido":"c1","forma_pagamento":"CARTAO","status":false,"data_processamento":"bad","avaliacao_fraude":{"fraude":true}}',
        '{"id_pedido":"a1","forma_pagamento":"PIX","status":false,',
    ],
}


def _land(folder, files, names, offset):
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 3600
    for i, name in enumerate(names):
        path = os.path.join(folder, name)
        with gzip.open(path, "wt", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(files[name]) + "\n")
        os.utime(path, (base + offset + i, base + offset + i))


def _all(folder, files):
    _land(folder, files, sorted(files), 0)


def test_report_stream_restart_equals_batch(spark, scratch):
    orders, payments = f"{scratch}/in/pedidos", f"{scratch}/in/pagamentos"
    o_names, p_names = sorted(ORDER_FILES), sorted(PAYMENT_FILES)
    _land(orders, ORDER_FILES, o_names[:1], 0)
    _land(payments, PAYMENT_FILES, p_names[:2], 0)
    args = (spark, orders, payments, f"{scratch}/out", f"{scratch}/ckpt")
    start_report_stream(*args, files_per_batch=1).awaitTermination()
    _land(orders, ORDER_FILES, o_names[1:], 10)
    _land(payments, PAYMENT_FILES, p_names[1:], 10)
    start_report_stream(*args, files_per_batch=1).awaitTermination()
    streamed = collections.Counter(map(tuple, read_back(spark, f"{scratch}/out").collect()))
    _all(f"{scratch}/batch/pedidos", ORDER_FILES)
    _all(f"{scratch}/batch/pagamentos", PAYMENT_FILES)
    batch = run_report_job(spark, f"{scratch}/batch/pedidos", f"{scratch}/batch/pagamentos", f"{scratch}/report")
    assert streamed == collections.Counter(map(tuple, batch.collect()))
    assert sum(streamed.values()) == 4


def test_outcomes_stream_restart_equals_batch(spark, scratch):
    payments = f"{scratch}/in/pagamentos"
    names = sorted(PAYMENT_FILES)
    _land(payments, PAYMENT_FILES, names[:2], 0)
    args = (spark, payments, f"{scratch}/out", f"{scratch}/ckpt")
    start_outcomes_stream(*args).awaitTermination()
    _land(payments, PAYMENT_FILES, names[1:], 10)
    start_outcomes_stream(*args).awaitTermination()
    streamed = sorted(map(tuple, read_back(spark, f"{scratch}/out").collect()), key=str)
    _all(f"{scratch}/batch", PAYMENT_FILES)
    batch = sorted(map(tuple, daily_outcomes(read_payments_json(spark, f"{scratch}/batch")).collect()), key=str)
    assert streamed == batch
    assert sum(r[2] for r in streamed) == 6
