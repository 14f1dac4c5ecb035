"""Connected components of a large graph in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.sources.scratch import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, as rows (node, component).

    ``edges`` has two columns of one type; loops and nulls are ignored, so a node
    without another edge has no row.  Alternating large and small stars shrink every
    component to a star in about log(nodes) rounds, however long its paths.  Minima
    are combined before each shuffle, so a hub does not fill one task.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    now = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").checkpoint()
    seen = None
    while True:
        now = _small_star(_large_star(now)).checkpoint()
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        seen = state
