"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter. Every step is an
aggregation and a join, so no task has to collect a node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.operators.joins import join_lookup
from tapemill.sources.scratch import checkpointed


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its component's minimum node, ``root``. Roots are omitted."""
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        directed_edges = checkpointed(directed_edges.filter("node != root").distinct())
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum out-neighbour, if there is one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its out-neighbours to its minimum out-neighbour."""
    return join_lookup(edges, _min_neighbours(edges), ["node"]).select(
        F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either points to exactly one root or is itself a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, outgoing, incoming)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("outgoing") + F.max("incoming")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
