"""Distributed union-find for edge lists too large for a single task.

Each task runs union-find on a bounded partition of the edges and emits only a pointer from each node to the smallest
node of its local component. The pointers are then advanced one hop (pointer jumping) and repartitioned by node, until
each node has a single root. Tree height roughly halves per iteration, and a large component is never collected into
one partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.llm.batches import Columns, map_partitions
from tillroll.operators.skew import skew_join
from tillroll.storage.scratch import materialize, scratch_space


def union_find(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` in the materialized edges (``a``, ``b``) to its ``root``, its component's smallest node."""
    num_tasks = math.ceil(edges.count() / links_per_task)
    if num_tasks <= 1:
        return materialize(_union_within_partitions(edges.coalesce(1)), "roots")
    with scratch_space(edges.sparkSession) as checkpoint:
        forest = checkpoint(
            _union_within_partitions(edges.repartition(num_tasks, "a", "b"))
        )
        while True:
            min_roots = forest.groupBy(col("node").alias("root")).agg(
                F.min("root").alias("b")
            )
            shortcuts = skew_join(forest, min_roots, "root").select(
                col("node").alias("a"), "b"
            )
            forest = checkpoint(
                _union_within_partitions(
                    shortcuts.unionByName(min_roots.toDF("a", "b")).repartition(
                        num_tasks, "a"
                    )
                )
            )
            if _is_flat(forest):
                return materialize(forest.distinct(), "roots")


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every node has exactly one root.

    Every root also points to itself, so a root that has a parent appears as a node with two roots.
    """
    return (
        forest.groupBy("node")
        .agg((F.min("root") != F.max("root")).alias("torn"))
        .where("torn")
        .isEmpty()
    )


def _union_within_partitions(edges: DataFrame) -> DataFrame:
    return map_partitions(edges, _union_find_partition, "node long, root long")


def _union_find_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            roots = find(a), find(b)
            parents[max(roots)] = min(roots)
    yield {"node": list(parents), "root": [find(node) for node in parents]}
