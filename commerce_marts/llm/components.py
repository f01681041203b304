"""Connected components using the small-star/large-star algorithm (Kiveris et al., 2014).

The minimum node of a large component accumulates many larger neighbours. These edges are only
counted or joined, so Spark can pre-aggregate and split the skewed work. Each iteration is
materialized to truncate lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from commerce_marts.operators.skew import LookupTable
from commerce_marts.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node of its component.

    ``edges`` must have two non-null columns of the same type. Direction and duplicates are ignored.
    A node's smaller neighbours are sorted in a single task, so pass a large group as edges to its
    minimum node.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    oriented_edges = oriented_edges.filter("high != low")
    while True:
        oriented_edges = materialize(_small_star(oriented_edges), "links")
        min_neighbours, converged = _find_min_neighbours(oriented_edges)
        if converged:
            return oriented_edges.toDF("node", "root")
        # Large-star step: connect each node's larger neighbours to its minimum neighbour.
        oriented_edges = min_neighbours.join(oriented_edges, "left").select(
            "high", F.coalesce("lowest", "low").alias("low")
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min = edges.withColumn("lowest", F.min("low").over(Window.partitionBy("high")))
    return with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> tuple[LookupTable, bool]:
    """Return a lookup of each node's minimum smaller neighbour (``lowest``) and a convergence flag.

    The graph has converged when every node with a smaller neighbour has degree 1.
    """
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)")
    nodes = endpoints.groupBy("node").agg(
        F.min("lower").alias("lowest"), F.count("*").alias("degree")
    )
    observation = Observation()
    non_roots = nodes.dropna().observe(
        observation, F.count_if(F.col("degree") > 1).alias("unsettled")
    )
    min_neighbours = LookupTable.stored(
        non_roots.selectExpr("node AS low", "lowest"), "low", "lowest"
    )
    return min_neighbours, not observation.get["unsettled"]
