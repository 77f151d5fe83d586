"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from lexivote.plans.joins import HotKeys
from lexivote.plans.lineage import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add each node's minimum neighbour as ``lowest``.

    Uses a join because, unlike a window, it can be split across tasks for high-degree nodes.
    """
    return hot_keys.join(
        edges, materialize(edges.groupBy("node").agg(F.min("other").alias("lowest")))
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star/small-star round on edges from ``node`` to a smaller ``other``."""
    node = col("node")
    other = col("other")
    lowest = col("lowest")
    hot_keys = HotKeys.of(_symmetrize_edges(edges), "node")
    # Large-star: link each node's larger neighbours to the minimum of the node and its neighbours.
    large_star_edges = materialize(
        _with_min_neighbour(_symmetrize_edges(edges), hot_keys)
        .where(other > node)
        .select(other.alias("node"), least(node, lowest).alias("other"))
        .distinct()
    )
    # Small-star: link each node and its smaller neighbours to the minimum among them.
    return (
        _with_min_neighbour(large_star_edges, hot_keys)
        .select(
            when(other == lowest, node).otherwise(other).alias("node"),
            lowest.alias("other"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
    )
    return node_stats.where(
        (col("lowest") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, lowest)``, mapping each node to the minimum node of its component.

    ``pairs`` is a two-column edge list. The minimum nodes themselves are omitted from the result.

    Alternates the large-star and small-star operations of Kiveris et al. (2014). Paths shrink
    geometrically, the edge count never grows, and no component has to fit in a single task.
    """
    endpoint_cols = pairs.columns
    oriented_edges = pairs.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("other")
    )
    edges = materialize(oriented_edges.where(col("node") != col("other")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(edges))
    return edges.toDF("node", "lowest")
