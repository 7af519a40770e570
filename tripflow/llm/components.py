"""Distributed connected components using large-star/small-star (Kiveris et al., 2014)."""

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

from tripflow.storage import broadcast_if_small, materialize, release


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has two non-null numeric columns. Roots get no row of their own. Neighbours are
    only aggregated or joined, so a high-degree node's edges are never collected in a single task.
    """
    non_loop_df = edges_df.toDF("one", "other").filter(col("one") != col("other"))
    directed_df = non_loop_df.select(greatest("one", "other"), least("one", "other"))
    stars_df = materialize(directed_df.toDF("node", "root").distinct())
    while not _is_star_forest(stars_df):
        min_before_df = _find_min_neighbours(stars_df)
        large_star_df = _large_star(stars_df, min_before_df)
        min_after_df = _find_min_neighbours(large_star_df)
        stars_df, previous_df = (
            materialize(_small_star(large_star_df, min_after_df).distinct()),
            stars_df,
        )
        release(previous_df, min_before_df, min_after_df)
    return stars_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees_df.filter((col("has_root") == 1) & (col("links") > 1)).count() == 0


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the smallest neighbour of each node.

    Materialized because Spark can't split skewed join keys in the same stage as an aggregation.
    """
    return materialize(edges_df.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges_df: DataFrame, min_neighbours_df: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its root."""
    joined_df = edges_df.join(
        broadcast_if_small(min_neighbours_df.toDF("root", "lowest")), "root", "left"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame, min_neighbours_df: DataFrame) -> DataFrame:
    """Connect each node and all its roots to the smallest of those roots."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = edges_df.join(broadcast_if_small(min_neighbours_df), "node")
    return joined_df.select(source_node.alias("node"), col("lowest").alias("root"))
