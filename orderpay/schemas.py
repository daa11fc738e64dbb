"""Fixed schemas and defaults of the order and payment exports.

Column names are the exports' own (Portuguese); they are the file contract, so
every reader binds to them and every report keeps them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Zone in which zone-less times are read and in which calendar years begin.
DEFAULT_TIME_ZONE = "America/Sao_Paulo"
# Year, approval status and fraud verdict that the report selects by default.
DEFAULT_YEAR = 2025
DEFAULT_APPROVED = False
DEFAULT_FRAUD = False

ORDERS_SCHEMA = StructType(
    [
        StructField("id_pedido", StringType(), True),
        StructField("produto", StringType(), True),
        StructField("valor_unitario", DecimalType(10, 2), True),
        StructField("quantidade", IntegerType(), True),
        StructField("data_criacao", TimestampType(), True),
        StructField("uf", StringType(), True),
        StructField("id_cliente", IntegerType(), True),
    ]
)
ORDER_COLUMNS = [f.name for f in ORDERS_SCHEMA.fields]

# The exploration schema of the order files: the same types, upper-case names,
# given as DDL text.
ORDERS_DDL_UPPER = (
    "ID_PEDIDO STRING, PRODUTO STRING, VALOR_UNITARIO DECIMAL(10,2), "
    "QUANTIDADE INT, DATA_CRIACAO TIMESTAMP, UF STRING, ID_CLIENTE INT"
)

# Header line of a well-formed order file.
ORDERS_CSV_HEADER = "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente"

FRAUD_ASSESSMENT_TYPE = StructType(
    [
        StructField("fraude", BooleanType(), True),
        StructField("score", DoubleType(), True),
    ]
)


def payments_schema(amount_type=None) -> StructType:
    """Payments schema; the amount is a double unless another type is given."""
    return StructType(
        [
            StructField("id_pedido", StringType(), True),
            StructField("forma_pagamento", StringType(), True),
            StructField("valor_pagamento", amount_type or DoubleType(), True),
            StructField("status", BooleanType(), True),
            StructField("data_processamento", StringType(), True),
            StructField("avaliacao_fraude", FRAUD_ASSESSMENT_TYPE, True),
        ]
    )


PAYMENTS_SCHEMA = payments_schema()
# The exploration schema reads the amount as an exact decimal instead.
PAYMENTS_DECIMAL_SCHEMA = payments_schema(DecimalType(10, 2))
PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]

# Report columns, in the report's fixed order, and its default sort keys.
REPORT_COLUMNS = ["id_pedido", "uf", "forma_pagamento", "valor_total_pedido", "data_criacao"]
REPORT_SORT_KEYS = ["uf", "forma_pagamento", "data_criacao"]
REPORT_DDL = (
    "id_pedido STRING, uf STRING, forma_pagamento STRING, "
    "valor_total_pedido DECIMAL(21,2), data_criacao TIMESTAMP"
)

# Landing tables: one row per text line of a landing file.
LANDING_LINES_DDL = "arquivo STRING, linha BIGINT, texto STRING"


def ddl(schema: StructType) -> str:
    """DDL text of a flat schema, e.g. 'id_pedido string, quantidade int'."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
