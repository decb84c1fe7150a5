"""Connected components of an edge table, contracted round by round on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.common import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); the component is one of its nodes.

    In each round a node joins the neighbour (or stays itself) whose hash is
    least, and edges inside a joined group vanish.  The hash changes with the
    round, so chains shrink by a constant factor and stars at once.
    """
    edges = settle(edges.where("a <> b").select("a", "b").distinct(), "edges")
    steps = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        order = F.xxhash64(F.lit(len(steps)), "b")
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(order.alias("h"), F.col("b"))).alias("best")).select(
            "node", F.when(F.struct(F.xxhash64(F.lit(len(steps)), "node").alias("h"), F.col("node").alias("b")) < F.col("best"), F.col("node"))
            .otherwise(F.col("best.b")).alias("parent"))
        parents = settle(parents, "parents")
        steps.append(parents)
        edges = settle(edges.join(parents.toDF("a", "pa"), "a").join(parents.toDF("b", "pb"), "b").where("pa <> pb").select(
            F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps[-1].toDF("node", "component")
    for parents in reversed(steps[:-1]):
        later = labels.toDF("parent", "component")
        labels = parents.join(later, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))
    return labels
