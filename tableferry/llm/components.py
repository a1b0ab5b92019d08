"""Large-star/small-star connected components (Kiveris et al., "Connected components in MapReduce and beyond", 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.operators.skew import with_group_aggregates
from tableferry.session import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` in ``edges`` (pairs of IDs) with the smallest ID in its component as ``component_id``.

    The smallest node of each component is omitted. The edge count never grows, and the number of iterations is
    logarithmic in component size. Each iteration is checkpointed to ``scratch``. Edges of high-degree nodes are
    aggregated map-side rather than shuffled to a single task.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_neighbour = F.col("lowest")
    directed_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("other")
    )
    directed_edges = scratch.written(directed_edges.filter(node > neighbour).distinct())
    while True:
        symmetric_edges = directed_edges.union(directed_edges.select("other", "node"))
        node_stats = symmetric_edges.groupBy("node").agg(
            F.min(neighbour).alias("lowest"), F.count("*").alias("links")
        )
        if (
            node_stats.filter((min_neighbour < node) & (F.col("links") > 1)).count()
            == 0
        ):
            return directed_edges.withColumnRenamed("other", "component_id")

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        neighbourhoods = with_group_aggregates(
            symmetric_edges, ["node"], lowest=F.min(neighbour)
        )
        large_star_edges = neighbourhoods.filter(neighbour > node).select(
            neighbour.alias("node"), F.least(node, min_neighbour).alias("other")
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        smaller_neighbours = with_group_aggregates(
            scratch.written(large_star_edges), ["node"], lowest=F.min(neighbour)
        )
        small_star_edges = smaller_neighbours.select(
            F.when(neighbour == min_neighbour, node).otherwise(neighbour).alias("node"),
            min_neighbour.alias("other"),
        )
        directed_edges = scratch.written(small_star_edges.distinct())
