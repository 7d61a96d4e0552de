"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths
shrink geometrically, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import lookup_join
from tillstream.storage.workspace import materialize


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated `node` with the minimum node of its component as `root`."""
    parents_df = materialize(
        edges_df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("parent"),
        )
        .distinct()
    )
    while not _is_star_forest(parents_df):
        parents_df = materialize(_small_star(materialize(_large_star(parents_df))))
    roots_df = parents_df.select(F.col("parent").alias("node"), "parent").distinct()
    return parents_df.unionByName(roots_df).withColumnRenamed("parent", "root")


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    return lookup_join(edges_df, grandparents_df, ["parent"]).select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup_join(edges_df, _get_min_parents(edges_df), ["node"])
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints_df = edges_df.select("node", F.lit(True).alias("has_parent")).unionAll(
        edges_df.select("parent", F.lit(False))
    )
    not_converged = (F.bool_or("has_parent") & (F.count("*") > 1)).alias("unsettled")
    return endpoints_df.groupBy("node").agg(not_converged).filter("unsettled").isEmpty()
