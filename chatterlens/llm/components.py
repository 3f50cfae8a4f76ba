"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from chatterlens.sources.store import saved



def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges(a, b)`` (longs) to the smallest node it can reach: ``(node, root)``.

    Every round links the larger neighbours of a node to its smallest
    neighbour and then does the same on the smaller side (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014).  The minimum of a
    node's neighbours is a combined aggregate joined back to its edges, so no
    neighbour list is ever gathered.  Rounds grow with the logarithm of the
    longest chain; each is written to shared storage.
    """
    pairs = saved(_pointed(edges), "components")
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = saved(_pointed(large), "components")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        pairs = saved(_pointed(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                               .unionByName(least.select("a", F.col("m").alias("b")))), "components")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _pointed(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller, without loops."""
    return (edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
