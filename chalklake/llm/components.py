"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, every, explode, when

from chalklake.execution import materialize
from chalklake.llm.grouping import with_group_aggregates
from chalklake.operators.graph import normalize_edges


def star_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` is a two-column undirected edge list. Self-loops, duplicate edges and edges with a null endpoint
    are ignored. Each iteration is materialized, so losing an executor costs at most one iteration.
    A node's edges are never gathered into a single task.
    """
    edges = materialize(normalize_edges(edges).toDF("low", "high"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    endpoints_df = edges.withColumn("node", explode(array("low", "high")))
    return endpoints_df.withColumn("upward", col("node") == col("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges), "node", "high", F.min("low").alias("least")
    )
    return neighbours_df.filter("upward").select(col("least").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours_df = with_group_aggregates(
        edges, "high", "low", F.min("low").alias("least")
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return smaller_neighbours_df.select(
        col("least").alias("low"), new_high.alias("high")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), every("upward").alias("root"))
    )
    return nodes_df.filter(~col("root") & (col("degree") > 1)).count() == 0
