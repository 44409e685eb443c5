"""Connected components of a large graph, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.sources.workspace import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (``a long, b long``), as ``node, component``.

    Every round links each node to the smallest node among its neighbours and
    itself, first from larger neighbours and then from smaller ones, until the
    links form stars. Rounds grow with the logarithm of the graph's size; a
    node with very many neighbours is only ever a minimum, which tasks combine
    before the shuffle. Each round is stored, so lost executors repeat one round.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "component-links")
    while True:
        # Larger neighbours of every node move to its smallest neighbour.
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # Smaller neighbours of every node, and the node, move to the smallest of them.
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u <> v").distinct())
        new = stored(small, "component-links")
        sums = [x.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first() for x in (links, new)]
        links = new
        if sums[0] == sums[1]:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
