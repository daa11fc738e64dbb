"""Writing tables and reports to folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Formats a report can be written in and read back with its schema.
REPORT_FORMATS = ("parquet", "orc", "json", "csv")
# Parquet compression of tables that are written whole again and again: ids made of
# random letters and digits take about half the room that they take by default.
COMPACT = "zstd"


def text_format_options(format: str) -> dict:
    """Writer options that keep values exact in text formats: CSV gets a
    header and keeps leading and trailing spaces, which Spark trims by default."""
    if format == "csv":
        return {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    return {}


def write_table(
    df: DataFrame,
    path: str,
    *,
    format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write `df` to the folder `path`, replacing it by default.

    One file per non-empty task output; the data is never forced into a
    single file. An empty result still leaves a folder whose files carry the
    schema (Parquet and ORC). Overwrite is not atomic: the old contents are
    removed before the new files are committed.
    """
    writer = df.write.mode(mode).format(format).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_back(spark: SparkSession, path: str, *, format: str = "parquet", schema: StructType | str | None = None) -> DataFrame:
    """Read a folder written by `write_table`, optionally with a fixed schema."""
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    if format == "csv":
        reader = reader.option("header", True)
    return reader.load(path)
