"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from chalklake.execution import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` of a two-column undirected edge list, with its `component` and component `size`.

    A component's ID is its smallest node. Each iteration contracts every node into the neighbour
    with the lowest hash, which shrinks the graph by a constant factor regardless of topology, so even
    long chains converge in O(log n) iterations. Iterations use only aggregations and joins, and
    continue until no edges remain.
    """
    edges = materialize(normalize_edges(edges))
    contractions = []
    while not edges.isEmpty():
        mapping = _choose_representatives(edges, seed=len(contractions))
        contractions.append(mapping)
        for endpoint in ("source", "target"):
            edges = (
                edges.join(mapping.toDF(endpoint, "leader"), endpoint)
                .withColumn(endpoint, col("leader"))
                .drop("leader")
            )
        edges = materialize(normalize_edges(edges))

    roots = (contractions.pop() if contractions else edges).toDF("node", "root")
    for mapping in reversed(contractions):
        joined = mapping.join(roots.toDF("leader", "root"), "leader", "left")
        roots = materialize(
            joined.select("node", coalesce("root", "leader").alias("root"))
        )
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return roots.join(materialize(components), "root").drop("root")


def with_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, component_col: str, size_col: str
) -> DataFrame:
    """Add each node's component ID and component size. An isolated node forms its own component of size 1."""
    components = connected_components(edges).toDF(node_col, component_col, size_col)
    return nodes.join(components, node_col, "left").withColumns(
        {
            component_col: coalesce(component_col, node_col),
            size_col: coalesce(size_col, lit(1)),
        }
    )


def normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate a two-column undirected edge list into `source` < `target` pairs, dropping self-loops."""
    pairs = edges.toDF("one", "other").filter(col("one") != col("other"))
    return pairs.select(
        least("one", "other").alias("source"), greatest("one", "other").alias("target")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("lot"), col(name).alias("leader"))
        for name in edges.columns
    ]
    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        least(*endpoints).alias("offer"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))
    )
