"""Landing-file jobs: inventory, late lines, strict validation and the order merge.

They read the landing tables (one row per file line), so every result can name
the file and line it came from. Parsing is a projection per line; the only
shuffles are the aggregations per file, per (file, text) and per order id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderpay.functions.text import count_csv_fields
from orderpay.functions.time import local_date, month_index
from orderpay.schemas import (
    DEFAULT_TIME_ZONE,
    ORDER_COLUMNS,
    ORDERS_CSV_HEADER,
    ORDERS_SCHEMA,
    PAYMENTS_SCHEMA,
    ddl,
)
from orderpay.session import remove_work_dir, work_dir
from orderpay.sources.lines import (
    NUMBER_TYPES,
    ORDER_LINES_DUCKDB,
    csv_options,
    file_month,
    json_type,
    parse_order_lines,
    payment_fields,
    payment_object,
)
from orderpay.sources.sinks import COMPACT, read_back, write_table
from orderpay.sources.tables import read_order_lines, read_orders, read_payment_lines

MANIFEST_COLUMNS = [
    "arquivo",
    "tipo",
    "mes",
    "linhas",
    "vazias",
    "dados",
    "cabecalho_ok",
    "linhas_repetidas",
]


def _file_manifest(lines: DataFrame, kind: str, has_header: bool) -> DataFrame:
    texto, linha = F.col("texto"), F.col("linha")
    is_header = (linha == 1) if has_header else F.lit(False)
    is_data = (texto != "") & ~is_header
    # Per (file, text) first: a data line repeats when the same text occurs
    # on an earlier line of its file, which the header line always is. Texts
    # are grouped by their SHA-256 digest (32 bytes, collisions infeasible), so
    # the shuffle carries digests rather than whole lines.
    digest = F.unhex(F.sha2(texto, 256))
    per_text = lines.groupBy("arquivo", digest.alias("_digest")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_data).alias("_data"),
        F.count_if(is_header).alias("_head"),
        F.count_if(texto == "").alias("_empty"),
        F.max(F.when(is_header, F.lower(texto) == F.lit(ORDERS_CSV_HEADER.lower()))).alias("_head_ok"),
    )
    repeated = F.when(F.col("_data") > 0, F.col("_data") - 1 + F.col("_head")).otherwise(F.lit(0))
    per_file = per_text.groupBy("arquivo").agg(
        F.sum("_n").alias("linhas"),
        F.sum("_empty").alias("vazias"),
        F.sum("_data").alias("dados"),
        F.max("_head_ok").alias("_head_ok"),
        F.sum(repeated).alias("linhas_repetidas"),
    )
    header_ok = F.coalesce(F.col("_head_ok"), F.lit(False)) if has_header else F.lit(None).cast("boolean")
    return per_file.select(
        "arquivo",
        F.lit(kind).alias("tipo"),
        file_month(F.col("arquivo")).alias("mes"),
        F.col("linhas").cast("bigint").alias("linhas"),
        F.col("vazias").cast("bigint").alias("vazias"),
        F.col("dados").cast("bigint").alias("dados"),
        header_ok.alias("cabecalho_ok"),
        F.col("linhas_repetidas").cast("bigint").alias("linhas_repetidas"),
    )


def landing_file_manifest(order_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """One row per landing file: line counts, header check and repeated lines."""
    return _file_manifest(order_lines, "pedidos", True).unionByName(
        _file_manifest(payment_lines, "pagamentos", False)
    )


def landing_file_manifest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines, empty and data lines, header check, month and repeated lines."""
    return landing_file_manifest(read_order_lines(spark, tables_dir), read_payment_lines(spark, tables_dir))


LANDING_FILE_MANIFEST_SQL = """
WITH l AS (
  SELECT arquivo, linha, texto, 'pedidos' AS tipo, linha = 1 AS cab FROM pedidos_csv
  UNION ALL
  SELECT arquivo, linha, texto, 'pagamentos', false FROM pagamentos_json
), d AS (
  SELECT *, texto <> '' AND NOT cab AS dado,
         COUNT(*) OVER (PARTITION BY arquivo, texto ORDER BY linha
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS antes
  FROM l
)
SELECT arquivo, any_value(tipo) AS tipo, regexp_extract(arquivo, '(\\d{4}-\\d{2})', 1) AS mes,
       COUNT(*)::BIGINT AS linhas, COUNT(*) FILTER (WHERE texto = '')::BIGINT AS vazias,
       COUNT(*) FILTER (WHERE dado)::BIGINT AS dados,
       CASE WHEN any_value(tipo) = 'pedidos'
            THEN COALESCE(bool_or(cab AND lower(texto) = lower('id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente')), false)
       END AS cabecalho_ok,
       COUNT(*) FILTER (WHERE dado AND antes > 0)::BIGINT AS linhas_repetidas
FROM d GROUP BY arquivo
"""


def late_order_lines(order_lines: DataFrame, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Order lines in a monthly file later than the order's local creation month."""
    parsed = parse_order_lines(order_lines, zone=zone).where(F.col("data_criacao").isNotNull())
    month = file_month(F.col("arquivo"))
    created = local_date(F.col("data_criacao"), zone)
    delay = month_index(F.substring(month, 1, 4).cast("int"), F.substring(month, 6, 2).cast("int")) - month_index(
        F.year(created), F.month(created)
    )
    return (
        parsed.withColumn("atraso_meses", delay.cast("int"))
        .where(F.col("atraso_meses") >= 1)
        .select("arquivo", "linha", "id_pedido", "data_criacao", "atraso_meses")
    )


def late_order_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that landed in a file of a later month than the order's local creation month."""
    return late_order_lines(read_order_lines(spark, tables_dir))


# Equivalent DuckDB statement for the ISO forms the order files use: the fifth
# field outside quoted segments, with an offset or as Sao Paulo wall-clock time.
LATE_ORDER_LINES_SQL = r"""
WITH f AS (
  SELECT arquivo, linha, split_part(texto, ';', 1) AS id_raw,
         split_part(regexp_replace(texto, '"[^"]*"', '', 'g'), ';', 5) AS t
  FROM pedidos_csv WHERE linha <> 1 AND texto <> ''
), p AS (
  SELECT arquivo, linha, NULLIF(id_raw, '') AS id_pedido,
         CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN timezone('America/Sao_Paulo', TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP))
              WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(replace(replace(t, 'T', ' '), 'Z', '+00:00') AS TIMESTAMPTZ)
         END AS data_criacao
  FROM f
)
SELECT arquivo, linha, id_pedido, data_criacao,
       CAST((CAST(substr(regexp_extract(arquivo, '(\d{4}-\d{2})', 1), 1, 4) AS INTEGER) * 12
             + CAST(substr(regexp_extract(arquivo, '(\d{4}-\d{2})', 1), 6, 2) AS INTEGER))
            - (year(timezone('America/Sao_Paulo', data_criacao)) * 12
               + month(timezone('America/Sao_Paulo', data_criacao))) AS INTEGER) AS atraso_meses
FROM p
WHERE data_criacao IS NOT NULL AND atraso_meses >= 1
"""


# Strict field rules of the order files.
PRICE_TEXT = r"^-?\d{1,8}(\.\d{0,2})?$"
INTEGER_TEXT = r"^-?\d+$"


def _int_text_bad(field: Column) -> Column:
    return (field != "") & ~(field.rlike(INTEGER_TEXT) & field.try_cast("int").isNotNull())


def classify_order_lines(order_lines: DataFrame, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Every order data line with its parsed columns and `motivo`, the first
    rule it breaks (null for a clean line).

    Rules in order: 'campos' (not exactly 7 fields, double quotes protecting
    ';', or a quote that is not closed), 'id' (empty id), 'valor' (not digits with an optional '-', '.' and at
    most two decimals, at most eight integer digits), 'quantidade' (not an
    int), 'data' (not a date or date-time the order reader accepts),
    'cliente' (not an int). Empty fields other than the id are allowed.
    """
    texto = F.col("texto")
    # Field texts as the order reader splits them (quotes removed, empty
    # fields null), and the typed parse the clean output keeps.
    raw = F.from_csv(texto, ", ".join(f"`_f{i}` string" for i in range(7)), csv_options(zone))
    parsed = F.from_csv(texto, ddl(ORDERS_SCHEMA), csv_options(zone))

    def field(i):
        return F.coalesce(F.col(f"_r._f{i}"), F.lit(""))

    motivo = (
        F.when((count_csv_fields(texto) != 7) | (F.length(F.regexp_replace(texto, '[^"]', "")) % 2 == 1), "campos")
        .when(field(0) == "", "id")
        .when((field(2) != "") & ~field(2).rlike(PRICE_TEXT), "valor")
        .when(_int_text_bad(field(3)), "quantidade")
        .when((field(4) != "") & F.col("_o.data_criacao").isNull(), "data")
        .when(_int_text_bad(field(6)), "cliente")
    )
    data = order_lines.where((F.col("linha") != 1) & (texto != ""))
    return data.select("arquivo", "linha", "texto", raw.alias("_r"), parsed.alias("_o")).select(
        "arquivo", "linha", "texto", "_o.*", motivo.alias("motivo")
    )


# Equivalent DuckDB statement of the quarantined order lines, for the ISO time
# forms the order files use.
ORDERS_CSV_QUARANTINE_SQL = r"""
WITH l AS (
  SELECT arquivo, linha, texto,
         length(regexp_replace(texto, '"[^"]*"', '', 'g'))
           - length(replace(regexp_replace(texto, '"[^"]*"', '', 'g'), ';', '')) + 1 AS campos,
         array_to_string(list_transform(string_split(texto, '"'),
           lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ';', chr(1)) ELSE x END), '') AS body
  FROM pedidos_csv WHERE linha <> 1 AND texto <> ''
), f AS (
  SELECT arquivo, linha, texto, campos,
         list_transform(string_split(body, ';'), lambda x: coalesce(replace(x, chr(1), ';'), '')) AS v
  FROM l
), c AS (
  SELECT *, CASE
    WHEN campos <> 7 THEN 'campos'
    WHEN v[1] = '' THEN 'id'
    WHEN v[3] <> '' AND NOT regexp_full_match(v[3], '-?\d{1,8}(\.\d{0,2})?') THEN 'valor'
    WHEN v[4] <> '' AND NOT (regexp_full_match(v[4], '-?\d+') AND TRY_CAST(v[4] AS INTEGER) IS NOT NULL)
      THEN 'quantidade'
    WHEN v[5] <> '' AND NOT regexp_full_match(v[5],
      '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN 'data'
    WHEN v[7] <> '' AND NOT (regexp_full_match(v[7], '-?\d+') AND TRY_CAST(v[7] AS INTEGER) IS NOT NULL)
      THEN 'cliente'
  END AS motivo FROM f
)
SELECT arquivo, linha, texto, motivo FROM c WHERE motivo IS NOT NULL
"""


QUARANTINE_COLUMNS = ["arquivo", "linha", "texto", "motivo"]


CLEAN, QUARANTINED = "limpo", "quarentena"


def _split_write(classified: DataFrame, data_cols, path: str) -> None:
    """Write every classified line once, into `path/destino=limpo` (parsed
    columns, no text or reason) or `path/destino=quarentena` (line text and
    reason). One pass over the lines produces both outputs."""
    bad = F.col("motivo").isNotNull()
    rows = classified.select(
        "arquivo",
        "linha",
        *[F.when(~bad, F.col(c)).alias(c) for c in data_cols],
        F.when(bad, F.col("texto")).alias("texto"),
        "motivo",
        F.when(bad, F.lit(QUARANTINED)).otherwise(F.lit(CLEAN)).alias("destino"),
    )
    write_table(rows, path, partition_by=["destino"], compression=COMPACT)


def read_clean(spark: SparkSession, path: str, data_schema: StructType) -> DataFrame:
    """The clean, parsed lines of a quarantine folder (partition pruning reads
    only the clean sub-folder); no rows when there was no clean line."""
    schema = f"arquivo STRING, linha BIGINT, {ddl(data_schema)}, destino STRING"
    return spark.read.schema(schema).parquet(path).where(F.col("destino") == CLEAN).drop("destino")


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines of a quarantine folder, with their reason; no rows
    when every line was clean."""
    schema = "arquivo STRING, linha BIGINT, texto STRING, motivo STRING, destino STRING"
    lines = spark.read.schema(schema).parquet(path)
    return lines.where(F.col("destino") == QUARANTINED).select(*QUARANTINE_COLUMNS)


def quarantine_orders(order_lines: DataFrame, path: str, zone: str = DEFAULT_TIME_ZONE) -> None:
    """Write every order data line, in one pass, either parsed as a clean
    order or set aside with its reason; see `read_clean` and `read_quarantined`."""
    _split_write(classify_order_lines(order_lines, zone), ORDER_COLUMNS, path)


def orders_csv_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined order lines, read back from the written folder."""
    out = work_dir(spark, "orders-quarantine")
    quarantine_orders(read_order_lines(spark, tables_dir), out)
    return read_quarantined(spark, out)


# Known keys of a payment line and the JSON types each may hold (besides null).
PAYMENT_KEY_TYPES = {
    "id_pedido": "string",
    "forma_pagamento": "string",
    "valor_pagamento": "number",
    "status": "boolean",
    "data_processamento": "string",
    "avaliacao_fraude": "object",
    "avaliacao_fraude.fraude": "boolean",
    "avaliacao_fraude.score": "number",
}
# Variant type names (as schema_of_variant prints them) of each JSON type.
_TYPE_PATTERNS = {"string": r"^STRING$", "number": NUMBER_TYPES, "boolean": r"^BOOLEAN$", "object": r"^OBJECT.*$"}


def _has_case_variant(value: Column, path: str, known: list[str]) -> Column:
    """Whether the object at `path` has a key that equals a known one except for letter case."""
    keys = F.map_keys(F.try_variant_get(value, path, "map<string,variant>"))
    return F.coalesce(F.exists(keys, lambda k: F.lower(k).isin(known) & ~k.isin(known)), F.lit(False))


def classify_payment_lines(payment_lines: DataFrame) -> DataFrame:
    """Every non-empty payment line with its parsed columns and `motivo`.

    Rules in order: 'json' (not one complete JSON object), 'id' (id_pedido
    missing, null or not a string), 'tipo' (a known key holding another JSON
    type than its own or null), 'chave' (a key, also of the fraud object, equal
    to a known key except for letter case). Unknown keys, missing keys and nulls are allowed.

    Each line is parsed once into a variant, in its own projection; the rules and
    the columns are then read from it.
    """
    texto = F.col("texto")
    staged = payment_lines.where(texto != "").select("arquivo", "linha", "texto", payment_object(texto).alias("_v"))
    v = F.col("_v")
    wrong_type = F.lit(False)
    for path, kind in PAYMENT_KEY_TYPES.items():
        if path == "id_pedido":
            continue
        t = json_type(v, f"$.{path}")
        wrong_type = wrong_type | (t.isNotNull() & (t != "VOID") & ~t.rlike(_TYPE_PATTERNS[kind]))
    known = [k for k in PAYMENT_KEY_TYPES if "." not in k]
    inner = [k.split(".")[1] for k in PAYMENT_KEY_TYPES if "." in k]
    case_variant = _has_case_variant(v, "$", known) | _has_case_variant(v, "$.avaliacao_fraude", inner)
    id_type = json_type(v, "$.id_pedido")
    motivo = (
        F.when(v.isNull(), "json")
        .when(id_type.isNull() | (id_type != "STRING"), "id")
        .when(wrong_type, "tipo")
        .when(case_variant, "chave")
    )
    return staged.select("arquivo", "linha", "texto", *payment_fields(v), motivo.alias("motivo"))


# Equivalent DuckDB statement of the quarantined payment lines.
PAYMENTS_JSON_QUARANTINE_SQL = r"""
WITH l AS (
  SELECT arquivo, linha, texto,
         CASE WHEN json_valid(texto) AND regexp_full_match(texto, '\s*\{.*\}\s*') THEN texto::JSON END AS j
  FROM pagamentos_json WHERE texto <> ''
), c AS (
  SELECT arquivo, linha, texto, CASE
    WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'json'
    WHEN json_type(j, '$.id_pedido') IS DISTINCT FROM 'VARCHAR' THEN 'id'
    WHEN json_type(j, '$.forma_pagamento') NOT IN ('VARCHAR', 'NULL')
      OR json_type(j, '$.valor_pagamento') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
      OR json_type(j, '$.status') NOT IN ('BOOLEAN', 'NULL')
      OR json_type(j, '$.data_processamento') NOT IN ('VARCHAR', 'NULL')
      OR json_type(j, '$.avaliacao_fraude') NOT IN ('OBJECT', 'NULL')
      OR json_type(j, '$.avaliacao_fraude.fraude') NOT IN ('BOOLEAN', 'NULL')
      OR json_type(j, '$.avaliacao_fraude.score') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL') THEN 'tipo'
    WHEN len(list_filter(json_keys(j), lambda k: lower(k) IN ('id_pedido', 'forma_pagamento', 'valor_pagamento',
           'status', 'data_processamento', 'avaliacao_fraude')
           AND k NOT IN ('id_pedido', 'forma_pagamento', 'valor_pagamento', 'status', 'data_processamento',
           'avaliacao_fraude'))) > 0
      OR len(list_filter(json_keys(j, '$.avaliacao_fraude'),
           lambda k: lower(k) IN ('fraude', 'score') AND k NOT IN ('fraude', 'score'))) > 0 THEN 'chave'
  END AS motivo FROM l
)
SELECT arquivo, linha, texto, motivo FROM c WHERE motivo IS NOT NULL
"""


PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]


def quarantine_payments(payment_lines: DataFrame, path: str) -> None:
    """Write every non-empty payment line, in one pass, either parsed as a
    clean payment or set aside with its reason."""
    _split_write(classify_payment_lines(payment_lines), PAYMENT_COLUMNS, path)


def payments_json_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined payment lines, read back from the written folder."""
    out = work_dir(spark, "payments-quarantine")
    quarantine_payments(read_payment_lines(spark, tables_dir), out)
    return read_quarantined(spark, out)


def merge_order_rows(orders: DataFrame, landing: DataFrame | None, *, origin: bool = False) -> DataFrame:
    """Upsert parsed landing orders (with `arquivo` and `linha`) into order
    rows: one current row per order id.

    A row from a landing file beats any other; among them the latest file
    (file-name month, then file name, then line) wins. `orders` may carry
    `arquivo` and `linha`, too, so a stored row is ranked by the file it came
    from and batches give the same table in any order. An id without landing
    rows keeps one row: the largest quantity (null lowest), then the greatest of
    the remaining columns in table order (nulls lowest). All of this is one max
    over a struct per id with a partial step, so no id's rows are ever gathered
    in one place. Null ids are dropped. With `origin`, the result keeps the two
    file columns.
    """
    others = [c for c in ORDER_COLUMNS if c not in ("id_pedido", "quantidade")]

    def ranked(rows):
        if "arquivo" not in rows.columns:
            rows = rows.withColumns({"arquivo": F.lit(None).cast("string"), "linha": F.lit(None).cast("bigint")})
        fields = ["arquivo", "linha", "quantidade", *others]
        rank = F.struct(file_month(F.col("arquivo")).alias("mes"), *fields)
        return rows.where(F.col("id_pedido").isNotNull()).select("id_pedido", rank.alias("_p"))

    candidates = ranked(orders) if landing is None else ranked(orders).unionByName(ranked(landing))
    best = candidates.groupBy("id_pedido").agg(F.max("_p").alias("_p")).select("id_pedido", "_p.*")
    return best.select(*ORDER_COLUMNS, *(["arquivo", "linha"] if origin else []))


def merge_orders(orders: DataFrame, order_lines: DataFrame, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """`merge_order_rows` over landing files held as text lines."""
    return merge_order_rows(orders, parse_order_lines(order_lines, zone=zone))


# Hash buckets of the stored order table: a merge rewrites only the buckets
# that its landing lines touch.
ORDER_BUCKETS = 64


def order_bucket(order_id: Column, buckets: int = ORDER_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("int")


# A stored row carries the landing file and line it came from (null for rows the
# table was created with); the folder names tell the bucket count and the bucket.
ORDER_TABLE_DDL = f"{ddl(ORDERS_SCHEMA)}, arquivo string, linha bigint, buckets int, bucket int"


def _bucketed(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumns({"buckets": F.lit(buckets), "bucket": order_bucket(F.col("id_pedido"), buckets)})


def create_order_table(orders: DataFrame, path: str, buckets: int = ORDER_BUCKETS) -> None:
    """Write an order table folder: one current row per id, partitioned by
    id-hash bucket (`buckets=64/bucket=N` sub-folders)."""
    rows = _bucketed(merge_order_rows(orders, None, origin=True), buckets)
    # Rebalanced by bucket so each task writes few bucket folders; adaptive
    # execution splits a large bucket over several tasks.
    write_table(rows.hint("rebalance", "bucket"), path, partition_by=["buckets", "bucket"])


def read_order_table(spark: SparkSession, path: str) -> DataFrame:
    return read_back(spark, path, schema=ORDER_TABLE_DDL).select(*ORDER_COLUMNS)


def upsert_order_table(
    spark: SparkSession,
    path: str,
    order_lines: DataFrame,
    *,
    buckets: int = ORDER_BUCKETS,
    zone: str = DEFAULT_TIME_ZONE,
) -> None:
    """Merge landing order lines into the table folder at `path` in place.

    Only buckets holding a landing id are read (the semi-join on the partition
    column lets Spark prune the others) and only those are replaced (dynamic
    partition overwrite); the rest of the table is untouched. The merged rows
    are written to the shared work folder first, since the write replaces the
    folders they were read from. Batches may come in any order and repeatedly.
    The table's own bucket count holds; `buckets` counts for an empty table.
    """
    stored = read_back(spark, path, schema=ORDER_TABLE_DDL)
    first = stored.select("buckets").first()
    buckets = first["buckets"] if first else buckets
    landing = parse_order_lines(order_lines, zone=zone).where(F.col("id_pedido").isNotNull())
    touched = landing.select(order_bucket(F.col("id_pedido"), buckets).alias("bucket")).distinct()
    current = stored.join(touched, "bucket", "left_semi").drop("buckets", "bucket")
    merged = _bucketed(merge_order_rows(current, landing, origin=True), buckets).hint("rebalance", "bucket")
    staging = work_dir(spark, "orders-upsert")
    merged.write.parquet(staging)
    write_table(spark.read.parquet(staging), path, partition_by=["buckets", "bucket"], partitionOverwriteMode="dynamic")
    remove_work_dir(spark, staging)


# Equivalent DuckDB statement of the merged order table.
ORDERS_TABLE_MERGE_SQL = f"""
WITH land AS ({ORDER_LINES_DUCKDB}),
latest AS (
  SELECT * FROM land WHERE id_pedido IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_pedido
    ORDER BY regexp_extract(arquivo, '(\\d{{4}}-\\d{{2}})', 1) DESC, arquivo DESC, linha DESC) = 1
),
kept AS (
  SELECT * FROM pedidos
  WHERE id_pedido IS NOT NULL AND id_pedido NOT IN (SELECT id_pedido FROM latest)
  QUALIFY row_number() OVER (PARTITION BY id_pedido
    ORDER BY quantidade DESC NULLS LAST, produto DESC NULLS LAST, valor_unitario DESC NULLS LAST,
             data_criacao DESC NULLS LAST, uf DESC NULLS LAST, id_cliente DESC NULLS LAST) = 1
)
SELECT id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente FROM latest
UNION ALL
SELECT id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente FROM kept
"""


def orders_table_merge_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the order table, merge the landing order files into it in place
    and read it back."""
    table = work_dir(spark, "orders-table")
    create_order_table(read_orders(spark, tables_dir), table)
    upsert_order_table(spark, table, read_order_lines(spark, tables_dir))
    return read_order_table(spark, table)
