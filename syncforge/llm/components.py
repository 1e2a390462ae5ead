"""Connected components of a graph given by its links, as joins and keyed minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncforge.llm.storage import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for each node with a link.

    ``links`` has two long columns ``a`` and ``b``.  Each round ties every
    node's larger neighbours to its smallest neighbour, then every node's
    smaller neighbours likewise, until all nodes hang on their root.  The
    number of links never grows, and a node with very many links only enters
    keyed minima and joins, which Spark can split.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_least_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        large = stored(large, "links")
        # Every link now leads to a smaller node: those of one node meet in the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).distinct())
        small = stored(small, "links")
        # Done when each node hangs on one root, and no root hangs on another node.
        ends = small.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
            small.select("b", F.lit(0), F.lit(1)))
        loose = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
        if loose.where("hangs > 1 or (hangs = 1 and holds = 1)").isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = small
