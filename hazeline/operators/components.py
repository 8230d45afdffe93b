"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows
with the logarithm of a component's size rather than with its diameter, and no step increases the number
of edges.
"""

from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from hazeline.operators.joins import lookup_join
from hazeline.runtime.scratch import materialize


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Given undirected edges (`a`, `b`), return each `node` with the minimum node of its component as `root`.

    Roots and isolated nodes are omitted.
    """
    edges = undirected_edges.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    unchanged_steps = 0
    for step in cycle((_large_star, _small_star)):
        observation = Observation()
        deduplicated = (
            step(edges).groupBy("node", "other").agg(expr("any(moved) AS moved"))
        )
        edges = materialize(
            deduplicated.observe(observation, expr("count_if(moved) AS moved")).drop(
                "moved"
            )
        )
        unchanged_steps = 0 if observation.get["moved"] else unchanged_steps + 1
        if unchanged_steps == 2:
            break
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with its minimum neighbor, if smaller. Edges always have `node > other`."""
    min_neighbors = edges.groupBy(col("node").alias("other")).agg(
        expr("min(other) AS lowest")
    )
    return lookup_join(edges, min_neighbors, ["other"]).selectExpr(
        "node", "coalesce(lowest, other) AS other", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("node").agg(expr("min(other) AS lowest"))
    return lookup_join(edges, min_neighbors, ["node"]).selectExpr(
        "IF(other = lowest, node, other) AS node",
        "lowest AS other",
        "other <> lowest AS moved",
    )
