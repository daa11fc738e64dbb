"""Helpers shared by the corpus operators: tables, lineage cuts, bounded batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpay.session import checkpoint_root

PIECE_CHARS = 1_000_000
Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and return it read back.

    Later uses read the same rows, also after an executor is lost. Spark removes
    the files once nothing refers to them, if
    spark.cleaner.referenceTracking.cleanCheckpoints is set.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def tidy(task: Task) -> Task:
    """Give a task's freed memory back to the system at its end.

    Idle Python workers live on beside the JVM, and what they hold on to counts
    against the memory of the executor.
    """

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return run


def ranges(sizes: Iterable[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items whose sizes add up to `most` or less, one item at least."""
    begin, held, i = 0, 0, -1
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield begin, i
            begin, held = i, 0
        held += size
    if i >= begin:
        yield begin, i + 1


def pieces(texts: Sequence[str | bytes | None], most: int = PIECE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about `most` characters each, one text at least."""
    return ranges((len(t or "") for t in texts), most)


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column over one buffer: value i ends at item `ends[i]` of `data`."""
    offsets = (np.concatenate([[0], ends]) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def runs(batches: Iterable[pa.RecordBatch], key: str, most: int) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by `key`, with `most` rows or little more.

    Only a group larger than `most` makes a table larger, however many rows a batch has.
    """
    step = max(most // 4, 1)
    held: list[pa.RecordBatch] = []
    for part in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
        held.append(part)
        if sum(b.num_rows for b in held) < most:
            continue
        whole = pa.Table.from_batches(held)
        keys = whole[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if last:
            yield whole.slice(0, last)
            held = whole.slice(last).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def with_offsets(rows: DataFrame) -> DataFrame:
    """Add `before`, the tokens of all earlier parts, to rows that carry `part` and `n_tokens`.

    The table of totals has one row for each part, so its size is the number of
    partitions and not that of the data.
    """
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(before), "part")
