"""Connected components of a graph whose edges never leave Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.plans.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` reaches over undirected edges (``a``, ``b``).

    Every round ties the larger neighbours of a node to its smallest neighbour,
    then does the same for the smaller ones, until each component is a star
    round its smallest node.  The number of rounds grows with the logarithm of
    the nodes.  Null nodes and loops are left out; repeated edges count once.
    Joins on a node with very many neighbours can be split, as one side has
    a single row for it.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct())
    if links.isEmpty():
        return links
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.where("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        large = stored(large)
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.when(F.col("root") == F.col("least"), F.col("node"))
                                                 .otherwise(F.col("root")).alias("node"), F.col("least").alias("root")).distinct()
        small = stored(small)
        # A star forest: every node has one root, and no root has a root.
        roots = small.select(F.col("root").alias("node")).distinct()
        settled = (small.groupBy("node").count().where("count > 1").isEmpty()
                   and small.join(roots, "node", "left_semi").isEmpty())
        links = small
        if settled:
            return links
