"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and an equi-join, so no task collects a whole component or adjacency
list. The number of iterations is polylogarithmic in the size of the largest component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from fleetwatt.session import enable_skew_join_optimization
from fleetwatt.sources.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``raw_edges`` has two node columns. Edge direction, duplicates and self-loops are ignored.
    """
    enable_skew_join_optimization(raw_edges.sparkSession)
    pairs_df = raw_edges.toDF("a", "b").where(col("a") != col("b"))
    edges = pairs_df.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    while True:
        edges = materialize(edges.distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return the minimum neighbour of each ``high`` node, keyed by ``join_key``.

    Materialized because Spark can't split a skewed key in a join that reuses an aggregation's
    shuffle.
    """
    return materialize(
        edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = edges.join(_min_neighbours(edges, "high"), "high")
    return joined_df.select(new_high.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees_df.where((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
