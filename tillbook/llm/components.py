"""Connected components of a link table by alternating star contractions.

Each round points every node's neighbours at the smallest node around, first
over larger neighbours and then over smaller ones, so any component becomes a
star around its smallest id after a number of rounds that grows with the
logarithm of its size.  A round is made of partial aggregates and equi-joins
whose skewed partitions adaptive execution can split, so a node with millions of
links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.store import checkpoint_root


def _around_smallest(links: DataFrame) -> DataFrame:
    """One round over links (a, b) with a > b; the result has the same components and form."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but the smallest of each component.

    ``links`` holds pairs of ids in its first two columns, in any order and as
    often as you like; pairs with a NULL or of a node with itself link nothing.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    summary = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = edges.agg(*summary).first()
    while before[0]:
        edges = _around_smallest(edges).checkpoint()
        now = edges.agg(*summary).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
