"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of n edges takes
about log n iterations, the edge count never grows, and a node's neighbours are never collected into one
task. Each iteration is materialized as a table: a checkpoint would retain Spark's size estimate, which
every join squares, until query planning takes far longer than execution.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.lookups import join_null_safe
from tillwright.operators.staging import materialize


def find_component_roots(edge_list_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its connected component.

    Root nodes themselves are omitted from the result.
    """
    endpoint_columns = edge_list_df.columns
    oriented_df = edge_list_df.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("neighbour"),
    )
    edges_df = materialize(
        oriented_df.filter(F.col("node") > F.col("neighbour")).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "root")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("neighbour", "node"))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add a ``smallest`` column with the minimum of each node and its neighbours."""
    min_neighbour_df = edges_df.groupBy("node").agg(
        F.least(F.col("node"), F.min("neighbour")).alias("smallest")
    )
    return join_null_safe(edges_df, min_neighbour_df, ["node"])


def _large_star(edges_df: DataFrame) -> DataFrame:
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        F.col("neighbour") > F.col("node")
    )
    return (
        larger_neighbours_df.select("neighbour", "smallest")
        .toDF("node", "neighbour")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    source_node = F.when(
        F.col("neighbour") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    return (
        _with_min_neighbour(edges_df)
        .select(source_node, "smallest")
        .toDF("node", "neighbour")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    has_smaller_neighbour = F.bool_or(F.col("neighbour") < F.col("node"))
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg((has_smaller_neighbour & (F.count("*") > 1)).alias("unsettled"))
    )
    return nodes_df.filter("unsettled").isEmpty()
