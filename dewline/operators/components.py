"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of edges never grows, and a chain of n nodes needs about log n iterations.
"""

from pyspark.sql import DataFrame

from dewline.functions.expressions import aliased_exprs
from dewline.operators.joins import lookup_join
from dewline.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges from ``node`` to ``parent``, map each node to the minimum node of its component.

    The minimum node (the root) has no output row of its own.
    """
    edges = materialize(
        input_edges.filter("node != parent")
        .selectExpr("greatest(node, parent) AS node", "least(node, parent) AS parent")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other neighbour."""
    unconverged_nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*aliased_exprs(degree="count(*)", least_neighbour="min(neighbour)"))
        .filter("least_neighbour < node AND degree > 1")
    )
    return unconverged_nodes.isEmpty()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*aliased_exprs(least_parent="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return (
        lookup_join(edges, grandparents, ["parent"], "left", spread_by="node")
        .selectExpr("node", "coalesce(least_parent, parent) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all its other parents to its minimum parent."""
    return (
        lookup_join(edges, _min_parents(edges), ["node"], "inner", spread_by="parent")
        .selectExpr(
            "if(parent = least_parent, node, parent) AS node", "least_parent AS parent"
        )
        .distinct()
    )
