"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.shuffles import with_group_aggregates
from gaugeflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes themselves are omitted. The edge count never grows, the number of iterations is
    polylogarithmic, and edges of high-degree nodes are salted. Each iteration is materialized to
    the shared directory.
    """
    pairs = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    oriented = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    current_edges = materialize(oriented.distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)).distinct())
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter(
        F.col("root") > F.col("node")
    )
    return larger_neighbours.select("root", F.least("node", "lowest")).toDF(
        "node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _with_min_neighbour(edges).select(src_node, "lowest").toDF("node", "root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], {"lowest": F.min("root")}, spread_by="root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    is_unconverged = (F.count("*") > 1) & (F.min("root") < F.col("node"))
    nodes = symmetric_edges.groupBy("node").agg(is_unconverged.alias("unsettled"))
    return nodes.filter("unsettled").isEmpty()
