"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path
of n edges converges in about log n iterations. Each step aggregates a minimum per node and joins
it back to the edges, so the neighbours of a high-degree node are never collected in one task.
"""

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

from saleslake.operators.balancing import join_group_aggregates
from saleslake.sources.scratch import IterationCheckpoint


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Return (`node`, `root`) rows for undirected edges given as two non-null columns.

    A root is the smallest node of its component and has no row of its own.
    """
    checkpoint = IterationCheckpoint()
    node_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("lower")
    )
    edges_df = checkpoint.advance(
        edges_df.where(col("node") != col("lower")).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpoint.advance(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("lower", "root")


def _lowest_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours_df = _lowest_neighbours(edges_df).withColumnRenamed("node", "lower")
    joined_df = join_group_aggregates(edges_df, min_neighbours_df, ["lower"], "left")
    return joined_df.select("node", coalesce("lowest", "lower").alias("lower"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    is_lowest = col("lower") == col("lowest")
    node = when(is_lowest, col("node")).otherwise(col("lower"))
    joined_df = join_group_aggregates(edges_df, _lowest_neighbours(edges_df), ["node"])
    return joined_df.select(node.alias("node"), col("lowest").alias("lower")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "lower")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees_df.where((col("side") == 0) & (col("links") > 1)).isEmpty()
