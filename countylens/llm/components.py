"""Connected components of a graph of links, as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.session import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component.

    ``links`` has the columns ``a`` and ``b``. Returns ``node`` and ``component`` for every node of a
    link. Each pass hangs the larger neighbours of every node, then the smaller ones, on its smallest
    neighbour, until every node hangs on the smallest of its component. A pass shuffles the links
    only, takes minima before shuffling, and is stored, so a lost executor repeats one pass.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
        larger = both.filter("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = larger.filter("a != b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "node")
        smaller = edges.join(least, F.col("a") == F.col("node"))
        edges = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
        edges = materialise(edges.filter("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
