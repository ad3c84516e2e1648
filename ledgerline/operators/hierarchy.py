"""Ancestor closure of a parent-pointer tree, as iterated DataFrame joins.

Each round extends every open path by one parent with an equi-join on the
node id; the loop ends when no path can grow, i.e. after (tree depth + 1)
rounds.  Paths stop at a root (no parent), at a parent outside the node set,
or at a node already on the path, so cycles terminate.  Every few rounds the
frontier is checkpointed to the shared checkpoint folder to keep the plan
short on deep trees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 8


def ancestor_closure(nodes: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """All (node, ancestor, depth) pairs, depth 0 being the node itself.

    ``nodes`` has one row per node with its parent id (NULL or an id outside
    the node set ends the path).
    """
    edges = nodes.select(F.col(node).alias("a"), F.col(parent).alias("p")).distinct()
    frontier = edges.select("a").distinct().select(
        F.col("a").alias("node"), F.col("a").alias("ancestor"), F.lit(0).alias("depth"), F.array(F.col("a")).alias("path"))
    closure = frontier.select("node", "ancestor", "depth")
    rounds = 0
    while True:
        step = (frontier.join(edges, frontier["ancestor"] == edges["a"])
                .join(edges.select(F.col("a").alias("known")), F.col("p") == F.col("known"), "left_semi")
                .where(~F.array_contains(F.col("path"), F.col("p")))
                .select("node", F.col("p").alias("ancestor"), (F.col("depth") + 1).alias("depth"),
                        F.concat(F.col("path"), F.array(F.col("p"))).alias("path")))
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            step = step.checkpoint()
        if step.isEmpty():
            return closure.groupBy("node", "ancestor").agg(F.min("depth").alias("depth"))
        closure = closure.unionByName(step.select("node", "ancestor", "depth"))
        frontier = step
