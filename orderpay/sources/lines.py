"""Parsing landing files held as text lines, one row per (arquivo, linha, texto).

The file readers parse the same way, so these functions give the rows that the
readers would give while keeping each row's file name and line number. They are
plain projections: no shuffle, and they scale with the line table's partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType, StringType, StructType

from orderpay.schemas import DEFAULT_TIME_ZONE, ORDERS_SCHEMA, PAYMENTS_SCHEMA, ddl

# Lines the file readers skip: empty, or only characters up to the space
# (what Java's String.trim removes).
BLANK_LINE = r"^[\x00-\x20]*$"


# A date, or a date, a space or 'T' and a time with an optional offset. Without
# it Spark also takes a lone time (as of today) or a lone year.
ORDER_TIME_FORMAT = (
    "yyyy-MM-dd[ HH:mm:ss[.SSSSSSSSS][.SSSSSS][.SSS][XXX]]['T'HH:mm:ss[.SSSSSSSSS][.SSSSSS][.SSS][XXX]]"
)


def csv_options(zone: str = DEFAULT_TIME_ZONE) -> dict:
    """Reader options of the order files: ';' separator, zone-less times in `zone`.

    Two double quotes within a quoted field are one, and a backslash is text.
    """
    return {"sep": ";", "escape": '"', "timeZone": zone, "timestampFormat": ORDER_TIME_FORMAT}


def file_month(arquivo: Column) -> Column:
    """'YYYY-MM' in a landing file name such as pedidos-2024-01-lote000.csv.gz."""
    return F.regexp_extract(arquivo, r"(\d{4}-\d{2})", 1)


def order_data_lines(lines: DataFrame) -> DataFrame:
    """Lines that give order rows: all but each file's header line and blank lines."""
    return lines.where((F.col("linha") != 1) & ~F.col("texto").rlike(BLANK_LINE))


def parse_order_lines(
    lines: DataFrame, *, schema: StructType = ORDERS_SCHEMA, zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Order rows of the landing lines, with `arquivo` and `linha` first.

    Fields bind by position; short lines are padded with nulls, extra fields
    dropped; a field that does not parse as its type is null and the row stays.
    """
    parsed = F.from_csv(F.col("texto"), ddl(schema), csv_options(zone))
    return order_data_lines(lines).select("arquivo", "linha", parsed.alias("_o")).select(
        "arquivo", "linha", "_o.*"
    )


NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
NUMBER_TEXT = r"^-?\d+(\.\d*)?([eE][+-]?\d+)?\z"


def json_type(value: Column, path: str = "$") -> Column:
    """Variant type name of the value at `path`, 'VOID' for JSON null, null when absent."""
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))


def _is_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))


def _in_brackets(texto: Column) -> Column:
    """The line's values as a list, null if it isn't JSON. What follows a complete
    value, which a parser of single values may overlook, breaks the list."""
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), texto, F.lit("]"))), "$", "array<variant>")


def payment_object(texto: Column) -> Column:
    """The one complete JSON object that a line holds, null for any other line."""
    values = _in_brackets(texto)
    return F.when((F.size(values) == 1) & _is_object(F.get(values, F.lit(0))), F.get(values, F.lit(0)))


def _field(value: Column, path: str, kind: DataType) -> Column:
    """The value at `path` if its JSON type is the one that `kind` asks for, else null."""
    found = json_type(value, path)
    text = F.try_variant_get(value, path, "string")
    if isinstance(kind, StructType):
        inner = F.struct(*[_field(value, f"{path}.{f.name}", f.dataType).alias(f.name) for f in kind.fields])
        return F.when(found.startswith("OBJECT"), inner)
    if isinstance(kind, StringType):
        return F.when(found == "STRING", text)
    if isinstance(kind, BooleanType):
        return F.when(found == "BOOLEAN", F.try_variant_get(value, path, "boolean"))
    if isinstance(kind, DecimalType):
        exact = (found.rlike(NUMBER_TYPES) | (found == "STRING")) & text.rlike(NUMBER_TEXT)
        return F.when(exact, text.try_cast(kind.simpleString()))
    return F.when(found.rlike(NUMBER_TYPES), F.try_variant_get(value, path, kind.simpleString()))


def payment_fields(value: Column, schema: StructType = PAYMENTS_SCHEMA) -> list[Column]:
    """The payment columns of a JSON object (a variant), all null if it is null."""
    return [_field(value, f"$.{f.name}", f.dataType).alias(f.name) for f in schema.fields]


def parse_payment_texts(texts: DataFrame, *, schema: StructType = PAYMENTS_SCHEMA) -> DataFrame:
    """Payment rows of the lines in `texto`, after the table's other columns.

    Keys bind by exact name. A value of another JSON type than its column's is null
    while the other fields keep theirs; a decimal amount also takes a quoted
    number, and halves round up. A line with an array of objects gives a row for
    each. Any other line that isn't one complete object gives a row of nulls.
    """
    others = [c for c in texts.columns if c != "texto"]
    listed = texts.where(~F.col("texto").rlike(BLANK_LINE)).select(*others, _in_brackets(F.col("texto")).alias("_values"))
    one = F.when(F.size("_values") == 1, F.get("_values", F.lit(0)))
    many = F.try_variant_get(one, "$", "array<variant>")
    objects = (
        F.when(_is_object(one), F.array(one))
        .when((F.size(many) > 0) & F.forall(many, _is_object), many)
        .otherwise(F.array(F.lit(None).cast("variant")))
    )
    return listed.select(*others, F.explode(objects).alias("_value")).select(*others, *payment_fields(F.col("_value"), schema))


def parse_payment_lines(lines: DataFrame, *, schema: StructType = PAYMENTS_SCHEMA) -> DataFrame:
    """Payment rows of the landing lines, with `arquivo` and `linha` first."""
    return parse_payment_texts(lines.select("arquivo", "linha", "texto"), schema=schema)


# DuckDB form of `parse_order_lines` over a view `pedidos_csv`, for the ISO time
# forms the order files use: fields split outside double quotes, empty fields
# null, decimal commas ignored, strict integers, times with an offset or as
# Sao Paulo wall-clock time. Columns: arquivo, linha and the seven order fields.
ORDER_LINES_DUCKDB = r"""
WITH l AS (
  SELECT arquivo, linha,
         array_to_string(list_transform(string_split(texto, '"'),
           lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ';', chr(1)) ELSE x END), '') AS body
  FROM pedidos_csv WHERE linha <> 1 AND texto <> ''
), f AS (
  SELECT arquivo, linha,
         list_transform(string_split(body, ';'), lambda x: NULLIF(replace(x, chr(1), ';'), '')) AS v
  FROM l
)
SELECT arquivo, linha, v[1] AS id_pedido, v[2] AS produto,
       TRY_CAST(replace(v[3], ',', '') AS DECIMAL(10,2)) AS valor_unitario,
       CASE WHEN regexp_full_match(v[4], '-?\d+') THEN TRY_CAST(v[4] AS INTEGER) END AS quantidade,
       CASE WHEN regexp_full_match(v[5], '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?')
            THEN timezone('America/Sao_Paulo', TRY_CAST(replace(v[5], 'T', ' ') AS TIMESTAMP))
            WHEN regexp_full_match(v[5], '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
            THEN TRY_CAST(replace(replace(v[5], 'T', ' '), 'Z', '+00:00') AS TIMESTAMPTZ) END AS data_criacao,
       v[6] AS uf,
       CASE WHEN regexp_full_match(v[7], '-?\d+') THEN TRY_CAST(v[7] AS INTEGER) END AS id_cliente
FROM f
"""
