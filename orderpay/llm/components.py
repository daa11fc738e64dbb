"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpay.llm.frames import cut_lineage


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """One step of the large-star or small-star rewriting (Kiveris et al., 2014).

    Large-star ties each node's larger neighbours to its smallest neighbour,
    small-star its smaller neighbours and itself. The smallest neighbour comes
    from an aggregate that is joined back, so a node with many links is never
    gathered into one row.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    if larger:
        tied = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = tied.union(least.select("a", F.col("least").alias("b")))
    return tied.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link; a component is named by its smallest node.

    `links` has two long columns `a` and `b`. Links with a null end or from a
    node to itself are ignored. The number of steps grows with the logarithm of
    the longest chain.
    """
    state = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        state = cut_lineage(_stars(_stars(state, larger=True), larger=False))
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = state.select(F.col("b").alias("node")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
