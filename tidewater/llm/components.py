"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it; edges run from large to small.

    The smallest nodes are written first, so that the join reads two plain
    tables and Spark can split a node with very many neighbours among tasks.
    """
    lowest = materialize(edges.groupBy("src").agg(F.min("dst").alias("low")), "lowest").withColumnRenamed("src", "dst")
    return edges.join(lowest, "dst", "left").select("src", F.coalesce("low", "dst").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them; edges run from large to small."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(lowest, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.union(lowest.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two bigint columns, the ends of each link in any order; links
    from a node to itself, repeated links and nulls are ignored.  Returns
    ``node`` and ``component``, the smallest node reachable, for every node with
    a link to another.  Alternating large and small star steps need a number of
    passes that grows with the logarithm of the longest chain, and each is an
    aggregation and a join, so no component is gathered in one task.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct()
    edges = materialize(edges, "links")  # each step reads them several times
    before = None
    while True:
        edges = materialize(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        before = now
