"""Connected components by alternating large-star and small-star contraction.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count and needs a logarithmic number of iterations even for one long chain. A node's
neighbours are only aggregated to their minimum, so a high-degree node's edges are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hashmark.operators.lookups import lookup
from hashmark.runtime import RollingCopy, materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest reachable node.

    To include an isolated node, pass it as a self-loop.
    """
    directed_edges = pairs.toDF("a", "b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    input_edges = materialize(directed_edges.dropna().distinct())
    edges = input_edges.filter("child != parent")
    checkpoint = RollingCopy(pairs.sparkSession)
    while not _is_forest_of_stars(edges):
        edges, _ = checkpoint.store(_small_star(_large_star(edges)))

    nodes = input_edges.selectExpr("explode(array(child, parent)) AS node").selectExpr(
        "node", "node AS component"
    )
    return nodes.union(edges).groupBy("node").agg(F.min("component").alias("component"))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent, if it has one."""
    joined_df = lookup(edges, _min_parents(edges), {"parent": "child"})
    return joined_df.selectExpr("child", "coalesce(least, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    joined_df = lookup(edges, _min_parents(edges), ["child"])
    return joined_df.selectExpr(
        "if(parent = least, child, parent) AS child", "least AS parent"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every child has one parent and no children, so that it occurs in exactly one edge."""
    endpoints = edges.selectExpr("posexplode(array(parent, child)) AS (is_child, node)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees.filter("is_child = 1 AND degree > 1").isEmpty()
