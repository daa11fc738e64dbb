"""Queries without equivalent SQL, checked against brute force or invariants."""

from __future__ import annotations

import collections
import datetime
import os

import pytest
from pyspark.sql import functions as F

from orderpay.functions.time import parse_processing_time, utc_text
from orderpay.operators.ranking import number_within_groups
from orderpay.plans import analytics, landing
from orderpay.schemas import ORDER_COLUMNS, ORDERS_SCHEMA
from orderpay.sources.lines import parse_order_lines
from orderpay.sources.tables import read_order_lines, read_orders, read_payment_lines, read_payments
from tests.conftest import byte_key


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    return path


def _check_numbering(rows, group, number, size, order):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[group]].append(r)
    for members in groups.values():
        members.sort(key=lambda r: r[number])
        assert [r[number] for r in members] == list(range(1, len(members) + 1))
        assert all(r[size] == len(members) for r in members)
        keys = [order(r) for r in members]
        assert keys == sorted(keys)


def test_numbering_splits_a_hot_group(spark):
    # A made-up hot group of 3000 rows with ties and null times, plus small groups.
    base = datetime.datetime(2025, 1, 1)
    rows = [("hot", base + datetime.timedelta(seconds=i % 700) if i % 9 else None) for i in range(3000)]
    rows += [(f"g{i}", base) for i in range(50)] + [(None, base), (None, None)]
    df = spark.createDataFrame(rows, "g string, t timestamp")
    out = number_within_groups(df, ["g"], [F.col("t").asc_nulls_last()], num_partitions=8).collect()
    assert len(out) == len(rows)
    _check_numbering(out, "g", "numero", "tamanho", lambda r: (r.t is None, r.t or base))


def test_attempt_sequence_on_odd_tables(spark, odd):
    out = analytics.payment_attempt_sequence_query(spark, odd).collect()
    expected = read_payments(spark, odd).where(F.col("id_pedido").isNotNull()).count()
    assert len(out) == expected
    far = datetime.datetime(9999, 1, 1)
    _check_numbering(out, "id_pedido", "tentativa", "total_tentativas", lambda r: (r.processado_em is None, r.processado_em or far))


def test_processing_time_forms(spark):
    texts = [
        "2025-03-10T09:00:00",
        "2025-03-10 09:00:00",
        "2025-03-10T12:00:00Z",
        "2025-03-10T09:00:00.000-03:00",
        "2025-03-10",
        "10/03/2025 09:00",
        "",
        None,
        "2025-02-30T00:00:00",
        " 2025-03-10",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.u for r in df.select(utc_text(parse_processing_time(F.col("t"))).alias("u")).collect()]
    same = "2025-03-10 12:00:00.000000"
    assert got[:4] == [same] * 4
    assert got[4] == "2025-03-10 03:00:00.000000"
    assert got[5:] == [None] * 5


def test_order_quarantine_splits_every_data_line(spark, sf):
    lines = read_order_lines(spark, sf)
    classified = landing.classify_order_lines(lines)
    data = lines.where((F.col("linha") != 1) & (F.col("texto") != "")).count()
    assert classified.count() == data
    counts = {r.motivo: r["count"] for r in classified.groupBy("motivo").count().collect()}
    assert counts.get(None, 0) > 0 and sum(counts.values()) == data


def test_order_quarantine_rules(spark):
    # Made-up raw order lines, one per rule, plus clean ones.
    texts = [
        "a;b;1.00;1;2025-01-01;SP;1",
        'a;"x;y";1.5;1;2025-01-01T10:00:00Z;SP;',
        "a;b;1.00;1;2025-01-01;SP",
        ";b;1.00;1;2025-01-01;SP;1",
        "a;b;12,50;1;2025-01-01;SP;1",
        "a;b;123456789.00;1;2025-01-01;SP;1",
        "a;b;1.00;2.0;2025-01-01;SP;1",
        "a;b;1.00;1;08/05/2025;SP;1",
        "a;b;1.00;1;2025-01-01;SP;x",
        "a;b;1.00;99999999999;2025-01-01;SP;1",
    ]
    rows = [("pedidos-2025-01-lote000.csv.gz", 1, "header")] + [
        ("pedidos-2025-01-lote000.csv.gz", i + 2, t) for i, t in enumerate(texts)
    ]
    lines = spark.createDataFrame(rows, "arquivo string, linha bigint, texto string")
    got = [r.motivo for r in landing.classify_order_lines(lines).orderBy("linha").collect()]
    assert got == [None, None, "campos", "id", "valor", "valor", "quantidade", "data", "cliente", "quantidade"]


def test_payment_quarantine_rules(spark):
    # Made-up raw payment lines, one per rule, plus clean ones.
    texts = [
        '{"id_pedido":"a","forma_pagamento":"PIX","valor_pagamento":1.5,"status":false,"avaliacao_fraude":{"fraude":false,"score":0.1}}',
        '{"id_pedido":"a","canal":"app","avaliacao_fraude":null,"status":null}',
        '{"id_pedido":"a","valor_pag',
        '[{"id_pedido":"a"}]',
        '{"forma_pagamento":"PIX"}',
        '{"id_pedido":7}',
        '{"id_pedido":"a","valor_pagamento":"1.50"}',
        '{"id_pedido":"a","status":"false"}',
        '{"id_pedido":"a","avaliacao_fraude":{"fraude":1}}',
        '{"id_pedido":"a","Status":true}',
    ]
    rows = [("pagamentos-2025-01-lote000.json.gz", i + 1, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "arquivo string, linha bigint, texto string")
    got = [r.motivo for r in landing.classify_payment_lines(lines).orderBy("linha").collect()]
    assert got == [None, None, "json", "json", "id", "id", "tipo", "tipo", "tipo", "chave"]


def test_payment_quarantine_covers_every_line(spark, sf):
    lines = read_payment_lines(spark, sf)
    classified = landing.classify_payment_lines(lines)
    assert classified.count() == lines.where(F.col("texto") != "").count()


def test_merge_is_idempotent_and_prefers_latest_file(spark, sf, scratch):
    orders, lines = read_orders(spark, sf), read_order_lines(spark, sf)
    merged = landing.merge_orders(orders, lines)
    path = os.path.join(scratch, "merged")
    merged.write.parquet(path)
    once = spark.read.parquet(path)
    again = landing.merge_orders(once, lines)
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))
    assert once.count() == once.select("id_pedido").distinct().count()
    landing_rows = parse_order_lines(lines).where(F.col("id_pedido").isNotNull()).collect()
    latest = {}
    for r in landing_rows:
        key = (r.arquivo[8:15], r.arquivo, r.linha)
        if r.id_pedido not in latest or key > latest[r.id_pedido][0]:
            latest[r.id_pedido] = (key, tuple(r[c] for c in ORDER_COLUMNS))
    current = {r.id_pedido: tuple(r) for r in once.collect()}
    assert all(current[k] == v for k, (_, v) in latest.items())


def test_merge_rules_for_table_rows(spark):
    # Made-up conflicting order rows without landing lines.
    rows = [
        ("A", "p", None, None, None, None, None),
        ("A", "p", None, 2, None, None, None),
        ("A", "q", None, 2, None, None, None),
        ("B", "p", None, None, None, None, None),
        ("B", "p", None, None, None, None, None),
    ]
    orders = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(ORDER_COLUMNS, ["string", "string", "decimal(10,2)", "int", "timestamp", "string", "int"])))
    lines = spark.createDataFrame([], "arquivo string, linha bigint, texto string")
    got = {r.id_pedido: (r.produto, r.quantidade) for r in landing.merge_orders(orders, lines).collect()}
    assert got == {"A": ("q", 2), "B": ("p", None)}


def test_late_lines_match_brute_force(spark, sf):
    got = {(r.arquivo, r.linha): r.atraso_meses for r in landing.late_order_lines_query(spark, sf).collect()}
    sp = datetime.timezone(datetime.timedelta(hours=-3))
    want = {}
    for r in parse_order_lines(read_order_lines(spark, sf)).collect():
        if r.data_criacao is None:
            continue
        local = r.data_criacao.astimezone(sp)
        fy, fm = int(r.arquivo[8:12]), int(r.arquivo[13:15])
        delay = (fy * 12 + fm) - (local.year * 12 + local.month)
        if delay >= 1:
            want[(r.arquivo, r.linha)] = delay
    assert got == want and len(got) > 0


def _profile_brute(values):
    present = [v for v in values if v is not None]
    return len(values), len(values) - len(present), len(set(present))


def test_order_profile_counts(spark, sf):
    prof = {r.coluna: r for r in analytics.orders_column_profile_query(spark, sf).collect()}
    rows = read_orders(spark, sf).collect()
    assert list(prof) == ORDER_COLUMNS
    for c in ORDER_COLUMNS:
        values = [r[c] for r in rows]
        assert (prof[c].linhas, prof[c].nulos, prof[c].distintos) == _profile_brute(values)
    strings = [r.uf for r in rows if r.uf is not None]
    assert prof["uf"].minimo == min(strings, key=byte_key) and prof["uf"].maximo == max(strings, key=byte_key)
    assert prof["valor_unitario"].maximo == "99999999.99"
    first = min(r.data_criacao for r in rows if r.data_criacao is not None)
    assert prof["data_criacao"].minimo == first.astimezone(datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def test_payment_profile_counts(spark, sf):
    prof = {r.coluna: r for r in analytics.payments_column_profile_query(spark, sf).collect()}
    rows = read_payments(spark, sf).collect()
    assert "avaliacao_fraude.score" in prof and "avaliacao_fraude" not in prof
    scores = [r.avaliacao_fraude.score if r.avaliacao_fraude else None for r in rows]
    assert (prof["avaliacao_fraude.score"].linhas, prof["avaliacao_fraude.score"].nulos) == _profile_brute(scores)[:2]
    assert prof["status"].minimo == "false" and prof["status"].maximo == "true"
    amounts = [r.valor_pagamento for r in rows if r.valor_pagamento is not None]
    assert float(prof["valor_pagamento"].maximo) == max(amounts) and "E" not in prof["valor_pagamento"].maximo


def test_approx_distinct_within_tolerance(spark, sf):
    sp = datetime.timezone(datetime.timedelta(hours=-3))
    exact = collections.defaultdict(set)
    count = collections.Counter()
    for r in read_orders(spark, sf).collect():
        if r.data_criacao is None:
            continue
        key = (r.uf, r.data_criacao.astimezone(sp).strftime("%Y-%m"))
        count[key] += 1
        if r.id_cliente is not None:
            exact[key].add(r.id_cliente)
    got = {(r.uf, r.mes): r for r in analytics.approx_distinct_customers_by_state_query(spark, sf).collect()}
    assert set(got) == set(count)
    for key, r in got.items():
        n = len(exact[key])
        assert r.pedidos == count[key]
        assert abs(r.clientes_aprox - n) <= (2 if n < 40 else 0.05 * n)


def _rank_ok(values, v, q, tol):
    # v must occupy some rank within (q +- tol) * n; with tied values that is a
    # range of ranks, from the count below v to the count at or below it.
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + tol) * n + 1 and at_or_below >= (q - tol) * n


def test_approx_quantiles_rank_error(spark, sf):
    scores = collections.defaultdict(list)
    for r in read_payments(spark, sf).collect():
        if r.avaliacao_fraude is not None and r.avaliacao_fraude.score is not None:
            scores[r.forma_pagamento].append(r.avaliacao_fraude.score)
    for r in analytics.approx_score_quantiles_by_method_query(spark, sf).collect():
        values = scores[r.forma_pagamento]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q, 0.01)
    totals = collections.defaultdict(list)
    for r in analytics.filter_order_year(read_orders(spark, sf)).collect():
        if r.valor_unitario is not None and r.quantidade is not None:
            totals[r.uf].append(r.valor_unitario * r.quantidade)
    for r in analytics.approx_order_total_quantiles_query(spark, sf).collect():
        values = totals[r.uf]
        assert r.pedidos == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.999, r.p999)):
            assert _rank_ok(values, v, q, 0.005)


def test_delay_and_year_pairs_match_brute_force(spark, sf):
    from orderpay.plans.steps import with_processing_time

    pays = with_processing_time(read_payments(spark, sf)).collect()
    orders = collections.defaultdict(list)
    for o in read_orders(spark, sf).collect():
        if o.id_pedido is not None:
            orders[o.id_pedido].append(o)
    sp = datetime.timezone(datetime.timedelta(hours=-3))
    delays = collections.defaultdict(list)
    years = collections.Counter()
    for p in pays:
        for o in orders.get(p.id_pedido, []):
            if o.data_criacao is None or p.processado_em is None:
                continue
            d = int(p.processado_em.timestamp() // 1) - int(o.data_criacao.timestamp() // 1)
            delays[p.forma_pagamento].append(d)
            years[(o.data_criacao.astimezone(sp).year, p.processado_em.astimezone(sp).year)] += 1
    got = {r.forma_pagamento: r for r in analytics.processing_delay_by_method_query(spark, sf).collect()}
    assert set(got) == set(delays)
    for m, ds in delays.items():
        r = got[m]
        assert r.tentativas == len(ds) and r.atraso_max == max(ds)
        assert r.negativos == sum(1 for d in ds if d < 0) and r.acima_30_dias == sum(1 for d in ds if d > 2_592_000)
        assert abs(r.atraso_medio - sum(ds) / len(ds)) < 1e-6 * max(1, abs(r.atraso_medio))
    got_years = {(r.ano_criacao, r.ano_processamento): r.tentativas for r in analytics.payments_processed_next_year_query(spark, sf).collect()}
    assert got_years == dict(years)


def test_year_bounds_reach_the_scan(spark, sf):
    from orderpay.plans.report import declined_legitimate_report

    df = declined_legitimate_report(spark, sf)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(data_criacao" in plan and "LessThan(data_criacao" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_quarantine_folders_split_every_line(spark, sf, scratch):
    lines = read_order_lines(spark, sf)
    out = os.path.join(scratch, "q")
    landing.quarantine_orders(lines, out)
    clean = landing.read_clean(spark, out, ORDERS_SCHEMA)
    bad = landing.read_quarantined(spark, out)
    data = lines.where((F.col("linha") != 1) & (F.col("texto") != ""))
    keys = lambda df: {(r.arquivo, r.linha) for r in df.select("arquivo", "linha").collect()}
    assert keys(clean).isdisjoint(keys(bad)) and keys(clean) | keys(bad) == keys(data)
    assert bad.columns == ["arquivo", "linha", "texto", "motivo"] and bad.where(F.col("texto").isNull()).count() == 0
    parsed = {(r.arquivo, r.linha): tuple(r) for r in parse_order_lines(lines).collect()}
    assert all(parsed[(r.arquivo, r.linha)] == tuple(r) for r in clean.collect())


def test_upsert_in_place_equals_full_merge(spark, sf, scratch):
    orders, lines = read_orders(spark, sf), read_order_lines(spark, sf)
    table = os.path.join(scratch, "orders")
    landing.create_order_table(orders, table)
    landing.upsert_order_table(spark, table, lines)
    once = sorted(map(str, landing.read_order_table(spark, table).collect()))
    assert once == sorted(map(str, landing.merge_orders(orders, lines).collect()))
    landing.upsert_order_table(spark, table, lines)
    assert sorted(map(str, landing.read_order_table(spark, table).collect())) == once


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    # Made-up orders spread over the buckets, and one landing line for one id.
    rows = [(f"ID{i:04d}", "p", None, 1, None, "SP", i) for i in range(400)]
    schema = ", ".join(f"{c} {t}" for c, t in zip(ORDER_COLUMNS, ["string", "string", "decimal(10,2)", "int", "timestamp", "string", "int"]))
    table = os.path.join(scratch, "orders")
    landing.create_order_table(spark.createDataFrame(rows, schema), table, buckets=8)
    stored = os.path.join(table, "buckets=8")
    before = {d: sorted(os.listdir(os.path.join(stored, d))) for d in os.listdir(stored) if d.startswith("bucket=")}
    lines = spark.createDataFrame(
        [("pedidos-2025-01-lote000.csv.gz", 1, "h"), ("pedidos-2025-01-lote000.csv.gz", 2, "ID0007;novo;1.00;9;2025-01-02;RJ;7")],
        "arquivo string, linha bigint, texto string",
    )
    landing.upsert_order_table(spark, table, lines)  # the table knows its bucket count
    after = {d: sorted(os.listdir(os.path.join(stored, d))) for d in os.listdir(stored) if d.startswith("bucket=")}
    changed = [d for d in before if before[d] != after[d]]
    assert len(changed) == 1 and set(after) == set(before)
    current = {r.id_pedido: r for r in landing.read_order_table(spark, table).collect()}
    assert len(current) == 400 and current["ID0007"].produto == "novo" and current["ID0008"].produto == "p"
