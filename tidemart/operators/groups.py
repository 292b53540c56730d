"""Connected groups in a large graph, by randomised contraction.

Each round merges every node into its neighbour of best priority. Priorities are the ids at
first and random later, so the rounds grow with the logarithm of the graph also for a
chain of ids in order. They stay for two rounds, in which any star becomes one node. A node with very many neighbours only meets partial minima, never a list of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.session import staged


def connected_groups(edges: DataFrame) -> DataFrame:
    """Groups of the undirected ``edges`` (a, b) as rows (id, root), one per node.

    Nodes connected by any chain of edges share their ``root``, which is one of them. Edges without one of
    their ends and edges from a node to itself don't count.
    """
    edges = staged(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        def ranked(node: str) -> Column:
            seed = len(steps) // 2
            priority = F.xxhash64(node, F.lit(seed)) if seed else F.lit(0).cast("long")
            return F.struct(priority.alias("priority"), F.col(node).alias("node"))

        both = edges.select(F.col("a").alias("id"), F.col("b").alias("other")).union(edges.select("b", "a"))
        step = staged(both.groupBy("id").agg(F.min(ranked("other")).alias("best"))
                      .select("id", F.least("best", ranked("id"))["node"].alias("root")), "step")
        steps.append(step)
        ends = edges.join(step.select(F.col("id").alias("a"), F.col("root").alias("_a")), "a").join(
            step.select(F.col("id").alias("b"), F.col("root").alias("_b")), "b")
        edges = staged(ends.where("_a <> _b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "edges")
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    # Later rounds hold ever fewer nodes; going backwards, each is followed to its last root.
    groups = steps.pop()
    while steps:
        last = groups.select(F.col("id").alias("root"), F.col("root").alias("_last"))
        groups = staged(steps.pop().join(last, "root", "left").select("id", F.coalesce("_last", "root").alias("root")), "groups")
    return groups
