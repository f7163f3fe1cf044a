"""Connected components of large graphs by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from terrastar.llm.stages import stored
from terrastar.session import new_run_dir


def _linked_to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours on one side of it to the least node around it."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    side = F.col("b") > F.col("a") if larger else F.col("b") <= F.col("a")
    linked = edges.filter(side).join(least, "a")
    out = linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out if larger else out.union(least.select("a", F.col("least").alias("b")))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every node of ``links`` (a, b).

    Each round links the larger neighbours of every node, then the smaller ones, to the least
    node around; rounds end when nothing changes. Their number grows with the logarithm of the
    longest path, and each round's edges go to the shared folder.
    """
    folder = new_run_dir(spark, "components")
    edges = stored(spark, links.select("a", "b").filter("a != b").distinct(), f"{folder}/0")
    before, number = None, 0
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before or not state["n"]:
            break
        before, number = state, number + 1
        both = edges.union(edges.select("b", "a"))
        wide = _linked_to_least(both.toDF("a", "b"), larger=True).filter("a != b").distinct()
        # Every edge now leads from a node to a lesser one.
        edges = stored(spark, _linked_to_least(wide, larger=False).filter("a != b").distinct(), f"{folder}/{number}")
    return (edges.groupBy("a").agg(F.min("b").alias("component"))
            .union(edges.select("b", "b").distinct()).toDF("node", "component"))
