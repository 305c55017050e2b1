"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.operators.keyed import join_null_safe
from factorpanel.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the graph defined by the two-column ``edges`` DataFrame.

    Each component is identified by its smallest node, which has no row of its own in the result.
    """
    current_edges = materialize(
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS lesser")
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges.withColumnRenamed("lesser", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    adjacency = edges.selectExpr(
        "stack(2, node, lesser, lesser, node) AS (node, neighbour)"
    )
    node_stats = adjacency.groupBy("node").agg(
        F.count("*").alias("links"), F.min("neighbour").alias("low")
    )
    return node_stats.filter("low < node AND links > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lesser").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_null_safe(
        edges, _min_neighbours(edges).toDF("lesser", "low"), ["lesser"], "left"
    )
    return joined.selectExpr("node", "coalesce(low, lesser) AS lesser")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_null_safe(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(lesser = low, node, lesser) AS node", "low AS lesser"
    ).distinct()
