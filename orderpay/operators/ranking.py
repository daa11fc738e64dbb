"""Numbering rows within groups when one group may hold a large share of rows.

A window `row_number() OVER (PARTITION BY g ORDER BY t)` sends each group to a
single task, so a hot group (one order's burst of thousands of attempts, or a
third of the table) becomes one straggler that buffers the whole group. Here
the rows are instead range-partitioned on (group, order keys, a unique row id)
so every partition holds about the same number of rows and a hot group spans
many partitions. Each row's position inside its partition is read from
`monotonically_increasing_id()` after the partition is sorted, and the sorted
rows are written once so that every later use sees the same positions; a small
aggregate per (group, partition) then gives the offset of each piece and the
group size. Its window runs over at most one row per partition touched by a
group, which is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpay.session import materialize

_PART = "_rank_part"
_POS = "_rank_pos"
_ROW = "_rank_row"


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    *,
    number_col: str = "numero",
    size_col: str = "tamanho",
    num_partitions: int | None = None,
) -> DataFrame:
    """Append 1, 2, ... within each group in `order_by` order, and the group size.

    Rows tied in `order_by` take consecutive numbers in an unspecified order.
    The input should be a deterministic plan (a file scan, or a written
    table), since the unique row id is derived from input positions.
    """
    columns = df.columns
    keyed = df.withColumn(_ROW, F.monotonically_increasing_id())
    sort_keys = [*[F.col(g).asc_nulls_first() for g in group_cols], *order_by, F.col(_ROW).asc()]
    # Without a fixed count, adaptive execution merges neighbouring range
    # partitions to its advisory size; merged neighbours stay in order.
    if num_partitions:
        ranged = keyed.repartitionByRange(num_partitions, *sort_keys)
    else:
        ranged = keyed.repartitionByRange(*sort_keys)
    ranged = (
        ranged.sortWithinPartitions(*sort_keys)
        .withColumn(_PART, F.spark_partition_id())
        # Position in the sorted partition (the partition index sits in the
        # high bits, which cancel out below).
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    # Both the piece aggregate and the join below must see the same partition
    # of every row; range bounds are sampled per evaluation, so the numbered
    # rows are written once to the shared work folder. This also cuts the
    # lineage: a lost executor re-reads them instead of re-sorting.
    ranged = materialize(ranged, "numbered")
    pieces = ranged.groupBy(*group_cols, _PART).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(_POS).alias("_first")
    )
    in_group = Window.partitionBy(*group_cols).orderBy(_PART)
    pieces = pieces.select(
        *[F.col(g).alias(f"_rank_g{i}") for i, g in enumerate(group_cols)],
        F.col(_PART).alias("_rank_gpart"),
        "_first",
        F.coalesce(
            F.sum("_cnt").over(in_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*group_cols)).alias(size_col),
    )
    # Null-safe equality so that a null group key keeps its rows.
    cond = [F.col(g).eqNullSafe(F.col(f"_rank_g{i}")) for i, g in enumerate(group_cols)]
    cond.append(F.col(_PART) == F.col("_rank_gpart"))
    joined = ranged.join(pieces, on=cond, how="inner")
    number = (F.col(_POS) - F.col("_first") + F.col("_offset") + 1).cast("int")
    return joined.select(*columns, number.alias(number_col), F.col(size_col))


def in_pieces(df: DataFrame, keys: Sequence[str], piece_col: str = "_piece") -> DataFrame:
    """`df` dealt by ranges of `keys` (nulls first) and written once, with the number of each row's range.

    Rows with equal keys share a piece, and pieces follow each other in key order,
    so a hot group becomes several pieces that can be worked on apart.
    """
    ranged = df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys])
    return materialize(ranged.withColumn(piece_col, F.spark_partition_id()), "pieces")


def with_sums_before(df: DataFrame, group_cols: Sequence[str], order_col: str, sums: dict[str, str]) -> DataFrame:
    """Append, for each `new name: column` of `sums`, the column's sum over all earlier rows of the group.

    `order_col` must not repeat within a group (aggregate first). Sums run within
    pieces of a group; what earlier pieces add comes from one row for each of them.
    """
    pieces = in_pieces(df, [*group_cols, order_col])
    earlier = Window.partitionBy(*group_cols, "_piece").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = pieces.withColumns({new: F.coalesce(F.sum(old).over(earlier), F.lit(0)) for new, old in sums.items()})
    totals = pieces.groupBy(*group_cols, "_piece").agg(*[F.sum(old).alias(f"_{new}") for new, old in sums.items()])
    before = Window.partitionBy(*group_cols).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *[F.col(g).alias(f"_of_{g}") for g in group_cols],
        F.col("_piece").alias("_of_piece"),
        *[F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in sums],
    )
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group_cols] + [F.col("_piece") == F.col("_of_piece")]
    joined = within.join(totals, same)
    return joined.select(*df.columns, *[(F.col(new) + F.col(f"_{new}")).alias(new) for new in sums])


def with_next(df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str, next_col: str) -> DataFrame:
    """Append the least `value_col` among the group's rows with a greater `order_col` (a bigint).

    With values that start with `order_col` this is the next event. Each piece of a
    group knows its own values and the least one of the pieces after it, so no pairs
    are made.
    """
    pieces = in_pieces(df, [*group_cols, order_col])
    # Greatest first, so that what follows is what the window has already seen.
    seen = Window.partitionBy(*group_cols, "_piece").orderBy(F.desc(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    within = pieces.withColumn("_within", F.min(value_col).over(seen))
    least = pieces.groupBy(*group_cols, "_piece").agg(F.min(value_col).alias("_least"))
    after = Window.partitionBy(*group_cols).orderBy(F.desc("_piece")).rowsBetween(Window.unboundedPreceding, -1)
    least = least.select(
        *[F.col(g).alias(f"_of_{g}") for g in group_cols], F.col("_piece").alias("_of_piece"), F.min("_least").over(after).alias("_after")
    )
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group_cols] + [F.col("_piece") == F.col("_of_piece")]
    return within.join(least, same).select(*df.columns, F.coalesce("_within", "_after").alias(next_col))
