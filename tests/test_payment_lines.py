"""Why payment lines are set aside, on lines made up for the test."""

from orderpay.plans.landing import classify_payment_lines
from orderpay.schemas import PAYMENTS_DECIMAL_SCHEMA
from orderpay.sources.lines import parse_payment_lines

LINES = {
    '{"id_pedido": "A1", "status": true, "canal": "app"}': None,
    '{"id_pedido": "A1", "forma_pagamento": "PI\u0085X"}': None,
    '{"id_pedido": "A1", "avaliacao_fraude": null}': None,
    '{"id_pedido": "A1", "avaliacao_fraude": {"fraude": false}}': None,
    '{"id_pedido": "A1", "avaliacao_fraude": {"Fraude": false}}': "chave",
    '{"id_pedido": "A1", "Status": true}': "chave",
    '{"id_pedido": "A1", "Status": true, "valor_pagamento": "1"}': "tipo",
    '{"id_pedido": "A1", "avaliacao_fraude": {"score": "0.1"}}': "tipo",
    '{"ID_PEDIDO": "A1"}': "id",
    '{"id_pedido": 7}': "id",
    '{"id_pedido": "A1"': "json",
    '["A1"]': "json",
}


def test_first_broken_rule_of_each_line(spark):
    rows = [("pagamentos-2025-01-lote000.json.gz", i, text) for i, text in enumerate(LINES, 1)]
    lines = spark.createDataFrame(rows, "arquivo string, linha long, texto string")
    assert {r.texto: r.motivo for r in classify_payment_lines(lines).collect()} == LINES


# Lines made up for the test, and the (id, method, amount, decimal amount, status, fraud check) that each gives.
NOTHING = (None,) * 6
PARSED = {
    '{"id_pedido": "A", "forma_pagamento": " Pix", "valor_pagamento": 1.005, "status": true}': [("A", " Pix", 1.005, "1.01", True, None)],
    '{"id_pedido": 123, "forma_pagamento": {"a": 1}, "valor_pagamento": "NaN", "status": "false"}': [NOTHING],
    '{"id_pedido": "A", "valor_pagamento": "12.345", "status": 1}': [("A", None, None, "12.35", None, None)],
    '{"id_pedido": "A", "valor_pagamento": "12,50"}': [("A", None, None, None, None, None)],
    '{"id_pedido": "A", "valor_pagamento": 123456789}': [("A", None, 123456789.0, None, None, None)],
    '{"Id_pedido": "A", "status": null, "avaliacao_fraude": {"fraude": false}}': [(None,) * 5 + ((False, None),)],
    '{"avaliacao_fraude": {"fraude": "no", "score": 1}}': [(None,) * 5 + ((None, 1.0),)],
    '{"avaliacao_fraude": [true]}': [NOTHING],
    '{"id_pedido": "A"} trailing': [NOTHING],
    '{"id_pedido": "A"} {"id_pedido": "B"}': [NOTHING],
    '{"id_pedido": "A"}, {"id_pedido": "B"}': [NOTHING],
    "{'id_pedido': 'A'}": [NOTHING],
    '{"id_pedido": "A"': [NOTHING],
    '"A"': [NOTHING],
    "[]": [NOTHING],
    '[{"id_pedido": "A"}, 1]': [NOTHING],
    ' [{"id_pedido": "A"}, {"id_pedido": "B"}] ': [("A", *NOTHING[1:]), ("B", *NOTHING[1:])],
    " \t": [],
}


def test_fields_of_each_line(spark):
    rows = [("f", i, text) for i, text in enumerate(PARSED)]
    lines = spark.createDataFrame(rows, "arquivo string, linha long, texto string")
    got = {i: [] for i, _ in enumerate(PARSED)}
    exact = {i: [] for i, _ in enumerate(PARSED)}
    for r in parse_payment_lines(lines).collect():
        got[r.linha].append((r.id_pedido, r.forma_pagamento, r.valor_pagamento, r.status, r.avaliacao_fraude and tuple(r.avaliacao_fraude)))
    for r in parse_payment_lines(lines, schema=PAYMENTS_DECIMAL_SCHEMA).collect():
        exact[r.linha].append(r.valor_pagamento and str(r.valor_pagamento))
    assert list(got.values()) == [[(a, b, c, e, f) for a, b, c, _, e, f in rows] for rows in PARSED.values()]
    assert list(exact.values()) == [[d for _, _, _, d, *_ in rows] for rows in PARSED.values()]


def test_text_after_an_object_is_set_aside(spark):
    texts = ['{"id_pedido": "c"} {"id_pedido": "d"}', '{"id_pedido": "c"}, {"id_pedido": "d"}', '[{"id_pedido": "c"}]']
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "arquivo string, linha long, texto string")
    assert [r.motivo for r in classify_payment_lines(lines).collect()] == ["json"] * 3
