"""Connected components by alternating large-star and small-star steps.

Both steps preserve connectivity and never increase the edge count. Together they reduce each
component to a star centered on its minimum node in a roughly logarithmic number of iterations.
See Kiveris et al., "Connected components in MapReduce and beyond" (2014).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from emberline.workspace import stage

_EDGES_PER_FILE = 2_000_000


def star_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the minimum node of its ``component``.

    The minimum nodes themselves are omitted. Self-loops, duplicate edges and edges with a null
    endpoint do not affect the result. Adjacency lists are never collected: minima use partial
    aggregation and are materialized before being joined back, which lets Spark split skewed join
    partitions for high-degree nodes.
    """
    edges = stage(
        input_edges.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
    )
    parallelism = input_edges.sparkSession.sparkContext.defaultParallelism
    n_files = max(edges.count() // _EDGES_PER_FILE, parallelism)

    def materialize(df: DataFrame) -> DataFrame:
        return stage(df.coalesce(n_files))

    while True:
        nodes = materialize(
            edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
            .groupBy("node")
            .agg(
                least("node", F.min("neighbour")).alias("least"),
                count("*").alias("degree"),
            )
        )
        if nodes.filter("least < node AND degree > 1").isEmpty():
            return edges.toDF("node", "component")
        edges = _small_star(materialize(_large_star(edges, nodes)), materialize)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = nodes.selectExpr("node AS low", "least")
    return (
        edges.join(min_neighbours, "low").selectExpr("high", "least AS low").distinct()
    )


def _small_star(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = materialize(edges.groupBy("high").agg(F.min("low").alias("least")))
    new_edges = edges.join(min_neighbours, "high").selectExpr(
        "if(low = least, high, low) high", "least AS low"
    )
    return materialize(new_edges.distinct())
