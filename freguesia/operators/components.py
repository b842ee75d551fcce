"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the longest path, the number of edges never grows,
and the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.operators.lookup import Lookup
from freguesia.runtime import checkpoint


def _link_to_min_neighbour(neighbours: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``node`` with its neighbourhood minimum ``low``, and ``neighbours`` with ``low`` joined on."""
    min_node = F.least(F.min("other"), F.col("node")).alias("low")
    min_lookup = Lookup(
        neighbours.groupBy("node").agg(min_node, F.count("*").alias("n_rows")), "node"
    )
    return min_lookup.table.select("node", "low"), min_lookup.attach(neighbours, "low")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").unionByName(edges.toDF("other", "node"))


def _run_star_steps(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from ``high`` to ``low``."""
    _, neighbours = _link_to_min_neighbour(_symmetrize_edges(edges))
    large_star = neighbours.filter(F.col("other") > F.col("node")).select(
        "other", "low"
    )
    min_neighbours, neighbours = _link_to_min_neighbour(
        large_star.toDF("node", "other")
    )
    small_star = (
        neighbours.select("other", "low").union(min_neighbours).toDF("high", "low")
    )
    return small_star.filter(F.col("high") != F.col("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("n"), F.min("other").alias("low"))
    )
    return degrees.filter((F.col("low") < F.col("node")) & (F.col("n") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, identified by its minimum node.

    Minimum nodes and isolated nodes are omitted, as each is its own component id.
    """
    src, dst = edge_list.columns
    edges = (
        edge_list.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst), F.least(src, dst))
        .toDF("high", "low")
    )
    edges = checkpoint(edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = checkpoint(_run_star_steps(edges))
    return edges.toDF("node", "component")
