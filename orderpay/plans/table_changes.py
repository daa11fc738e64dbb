"""What changed between two versions of a table that has one row for each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, CHANGED, REMOVED = "incluido", "alterado", "removido"


def table_changes(earlier: DataFrame, later: DataFrame, key: str = "id_pedido") -> DataFrame:
    """Rows that differ between two versions: the key, `mudanca` and `colunas`.

    `mudanca` is 'incluido' for a key that only the later version has, 'removido' for
    one that only the earlier has, and 'alterado' if any column differs; `colunas`
    then names those columns in table order. Nulls equal each other and differ from
    every value. Rows without a key can't be matched and take no part.
    """
    columns = [c for c in earlier.columns if c != key]
    side = lambda df, name: df.where(F.col(key).isNotNull()).select(key, F.struct(*columns).alias(name))
    both = side(earlier, "_before").join(side(later, "_after"), key, "full")
    before, after = F.col("_before"), F.col("_after")
    differing = F.array_compact(F.array(*[F.when(~before[c].eqNullSafe(after[c]), F.lit(c)) for c in columns]))
    kind = F.when(before.isNull(), ADDED).when(after.isNull(), REMOVED).when(F.size(differing) > 0, CHANGED)
    found = both.select(key, kind.alias("mudanca"), differing.alias("colunas")).where("mudanca IS NOT NULL")
    return found.withColumn("colunas", F.when(F.col("mudanca") == CHANGED, F.col("colunas")))
