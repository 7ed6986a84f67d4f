"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) contract every component into
a star around its smallest node in O(log^2 n) rounds, however long its chains.
Each round is a few grouped aggregates and joins; lineage is cut with
``checkpoint()`` in the cluster's checkpoint folder after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusight.session import checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges)
    low = adj.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (
        adj.where(F.col("b") > F.col("a"))
        .join(low, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges).where(F.col("b") < F.col("a"))
    low = adj.groupBy("a").agg(F.min("b").alias("m"))
    linked = adj.join(low, "a")
    return (
        linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
        .unionByName(linked.select("a", F.col("m").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``a`` and ``b`` of the
    same type.  Returns ``node, component``; isolated nodes are their own component.
    """
    checkpoint_dir(nodes.sparkSession)
    current = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    current = current.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        # Converged when the edges form stars: every node points at one centre,
        # and no centre points anywhere.  One aggregate over edge ends checks both.
        ends = current.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("inn")).unionByName(
            current.select(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("inn")))
        degrees = ends.groupBy("node").agg(F.sum("out").alias("out"), F.sum("inn").alias("inn"))
        if degrees.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("inn") > 0))).isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (
        nodes.select("node").distinct()
        .join(labels, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
