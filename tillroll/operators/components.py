"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps is logarithmic
in the longest chain, the edge count never grows, and no component is collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from tillroll.operators.skew import skew_join
from tillroll.storage.scratch import materialize, scratch_space


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    directed_edges = undirected_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    with scratch_space(undirected_edges.sparkSession) as checkpoint:
        edges = checkpoint(directed_edges.where(col("node") != col("root")).distinct())
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
        return materialize(edges, "components")


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own smallest root, if it has one."""
    joined = skew_join(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    joined = skew_join(edges, _min_root_per_node(edges), "node")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either has exactly one root or is a root, but not both."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "id")
    out_degree = count_if(col("end") == "node")
    is_root = bool_or(col("end") == "root")
    return (
        endpoints.groupBy("id")
        .agg((out_degree + is_root.cast("int")).alias("roles"))
        .where("roles > 1")
        .isEmpty()
    )
