"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``(a, b)`` edges to ``(node, component)`` rows.

    A component's smallest node has no row of its own.

    Alternates two rewirings until nothing changes: larger neighbours move to
    a node's smallest neighbour, then smaller ones do.  Each keeps the
    components, never adds links, and turns every component into a star in a
    logarithmic number of steps.  Minima are aggregated before the joins, so a
    node with very many links is only a skewed join side, which Spark splits.
    """
    stars = cut_lineage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).distinct()
    )
    state = None
    while True:
        both = stars.union(stars.select(F.col("up").alias("node"), F.col("node").alias("up")))
        low = both.groupBy("node").agg(F.min("up").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("up > node").join(low, "node").select(F.col("up").alias("node"), F.col("low").alias("up")).distinct()
        least = large.groupBy("node").agg(F.min("up").alias("low"))
        moved = large.join(least, "node").where("up <> low").select(F.col("up").alias("node"), F.col("low").alias("up"))
        stars = cut_lineage(moved.union(least.select("node", F.col("low").alias("up"))).distinct())
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "up"))).first()
        if now == state:
            return stars.select("node", F.col("up").alias("component"))
        state = now
