"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and long
paths shrink by a factor in every iteration. Each step is a grouped minimum and a join, so the neighbours of a
high-degree node are never collected into a single task.
"""

from pyspark.sql import DataFrame

from walletlens.functions.frames import (
    aggregate,
    select_exprs,
    salted_join,
    union_all,
    explode_variants,
)
from walletlens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` in the graph to its ``root``, the smallest node in its component.

    Each edge has a ``node`` column for its larger endpoint and a ``smaller`` column for the other.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return select_exprs(edges, "node", root="smaller")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["node"], lowest="min(smaller)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "smaller")
    joined = salted_join(
        edges, min_neighbours, ["smaller"], spread_by="node", how="left"
    )
    return select_exprs(joined, "node", smaller="coalesce(lowest, smaller)")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = _get_min_neighbours(edges)
    joined = salted_join(edges, min_neighbours, ["node"], spread_by="smaller")
    neighbour_edges = select_exprs(joined, "lowest", node="smaller").filter(
        "lowest < node"
    )
    return (
        union_all([min_neighbours, neighbour_edges])
        .withColumnRenamed("lowest", "smaller")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = explode_variants(
        edges,
        [],
        [
            {"member": "node", "links_down": "true"},
            {"member": "smaller", "links_down": "false"},
        ],
    )
    return (
        aggregate(
            endpoints, ["member"], unsettled="bool_or(links_down) AND count(*) > 1"
        )
        .filter("unsettled")
        .isEmpty()
    )
