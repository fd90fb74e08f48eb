"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and long chains shrink geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.scale.joins import prepare_for_skew_join
from paceline.session import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's minimum node.

    The result has no rows for the roots themselves.
    """
    oriented_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("high"),
        F.least(*edges_df.columns).alias("low"),
    )
    current_edges_df = checkpoint(
        oriented_df.where(F.col("high") != F.col("low")).distinct()
    )
    while not _is_forest_of_stars(current_edges_df):
        current_edges_df = checkpoint(_small_star(_large_star(current_edges_df)))
    return current_edges_df.toDF("node", "root")


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees_df.where((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges_df.groupBy("high").agg(F.min("low").alias("lowest")), "high"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = edges_df.join(min_neighbours_df, "low", "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined_df = edges_df.join(_find_min_neighbours(edges_df), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()
