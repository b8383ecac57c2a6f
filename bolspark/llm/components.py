"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolspark.session import written


def connected_components(edges: DataFrame, purpose: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to the smallest node it knows, then its smaller neighbours to
    that node.  The number of rounds grows with the logarithm of the longest
    chain.  Every round is written to the shared folder, so a lost executor
    costs one round at most.  Self links and repeated edges are allowed and a
    node of self links only is its own component; no edges give no rows.
    """
    nodes = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = written(nodes, purpose)
    last = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
        links = now.where("a != b")
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                              .alias("a"), F.col("m").alias("b"))
        small = small.union(least.select("a", F.col("m").alias("b")))
        alone = now.where("a = b")
        now = written(small.union(alone).distinct(), purpose)
    stars = now.where("a != b")
    every = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return every.union(roots).groupBy("node").agg(F.min("component").alias("component"))
