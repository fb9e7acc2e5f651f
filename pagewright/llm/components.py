"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.llm.common import stored


def _larger_first(links: DataFrame) -> DataFrame:
    """The distinct links (a, b) with a > b, written out."""
    return stored(links.filter("a > b").distinct(), "components_links")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (a, b).

    Each round hangs every node's larger neighbours on its smallest one, then the node and its
    smaller neighbours on the smallest. Rounds grow with the logarithm of the longest chain, every
    round only joins and aggregates, and its result is written out, so no group is ever gathered in
    one place. Links may repeat and point either way; nodes linked only to themselves are left out.
    """
    stars = _larger_first(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        # a larger neighbour b of a is hung on a's smallest neighbour
        large = stars.select(F.col("b").alias("u"), F.col("a").alias("v")).join(
            least.withColumnRenamed("a", "u"), "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        large = _larger_first(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("s")).select("s.*")
        joined = _larger_first(small)
        if joined.count() == stars.count() and joined.join(stars, ["a", "b"], "left_anti").isEmpty():
            break
        stars = joined
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
