"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchpost.session import materialize


def _to_lowest(pairs: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the lowest among them and the node.

    With ``both_ways`` only higher neighbours move; else each node moves with
    its lower neighbours. Lowest neighbours are aggregated before they are
    joined back, so a node with very many links needs no group in one task. The
    join is told to shuffle: both sides grow with the graph, and Spark's estimates
    would have the driver collect and broadcast one of them.
    """
    lowest = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = pairs.join(lowest.hint("merge"), "u")
    if both_ways:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest.toDF("u", "v"))
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Lowest node reachable from every node that has a link: ``node, component``.

    ``edges`` has two columns of node ids. Alternating large-star and small-star
    steps turn each component into a star around its lowest node. Each round is
    checkpointed; their number grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    links = materialize(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where("u != v").distinct())
    before = None
    while True:
        count, checksum = links.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if (count, checksum) == before or not count:
            break
        before = (count, checksum)
        around = links.union(links.select("v", "u"))
        links = materialize(_to_lowest(_to_lowest(around, True), False))
    stars = links.toDF("node", "component")
    return stars.union(links.select("v", "v").distinct())
