"""Weighted PageRank over a fixed number of iterations.

Each iteration propagates scores along the edges and distributes the remaining mass uniformly. The final
scores are therefore a weighted sum of *walks*: uniform scores propagated for one step, two steps and so on.
Each walk takes one join. The weights are computed at the end from each walk's total score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, lit

from tillroll.operators.frames import cached, union_by_name
from tillroll.operators.shares import join_in_shares, estimate_partition_count
from tillroll.operators.sizes import fits_broadcast, get_shuffle_partitions
from tillroll.operators.skew import SALT_COLUMN, Salting
from tillroll.storage.scratch import materialize, scratch_space


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the ``score`` of each ``node``, given one edge (``source``, ``target``, ``weight``) per pair.

    Scores start uniform and always sum to 1: a dangling node distributes its score over all nodes. Edges
    are partitioned once and cached, so only scores are shuffled in an iteration. Scores are checkpointed
    after each iteration, so losing an executor costs at most one iteration.
    """
    with scratch_space(nodes.sparkSession) as checkpoint:
        walks = [
            checkpoint(
                nodes.select("node", lit(1.0).alias("score"), lit(0).alias("steps"))
            )
        ]
        partitioned_edges, join_scores = _partition_edges(edges, walks[0])
        with cached(partitioned_edges):
            for steps in range(1, iterations + 1):
                incoming_score = F.sum(col("score") * col("share")).alias("score")
                contributions = join_scores(walks[-1]).groupBy(
                    col("target").alias("node")
                )
                walks.append(
                    checkpoint(
                        contributions.agg(incoming_score, lit(steps).alias("steps"))
                    )
                )

        all_walks = union_by_name(*walks)
        totals = dict(all_walks.groupBy("steps").sum("score").collect())
        weights = _walk_weights(
            [totals.get(steps, 0.0) for steps in range(len(walks))], damping
        )
        score = F.sum(col("score") * get(lit(weights), "steps"))
        return materialize(
            all_walks.groupBy("node").agg(score.alias("score")), "scores"
        )


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Compute each edge's ``share`` of its source's outgoing weight, renaming ``source`` to ``node``."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("weight_out"))
    normalized_weight = col("weight") / col("weight_out")
    joined = join_in_shares(edges, out_weights, "source")
    return joined.select(
        col("source").alias("node"), "target", normalized_weight.alias("share")
    )


def _partition_edges(
    edges: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the normalized, partitioned edges and a function that joins them with per-node scores."""
    normalized_edges = _normalize_edge_weights(edges)
    num_partitions = max(
        get_shuffle_partitions(edges.sparkSession), estimate_partition_count(edges)
    )
    if fits_broadcast(nodes):
        by_target = normalized_edges.repartition(num_partitions, "target")
        return by_target, lambda scores: by_target.join(broadcast(scores), "node")
    salting = Salting.measure(edges.withColumnRenamed("source", "node"), "node")
    join_keys = ["node", SALT_COLUMN]
    by_source = (
        salting.deal(normalized_edges)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    return by_source, lambda scores: by_source.join(salting.copy(scores), join_keys)


def _walk_weights(totals: Sequence[float], damping: float) -> list[float]:
    """Compute the weight of each walk in the final scores.

    Each iteration extends every walk by one damped step and adds a uniform term so that the scores sum to 1.
    """
    num_nodes = totals[0] or 1.0
    weights: list[float] = []
    for _ in totals:
        damped_weights = [damping * weight for weight in weights]
        propagated_mass = sum(
            weight * total
            for weight, total in zip(damped_weights, totals[1:], strict=False)
        )
        weights = [(1 - propagated_mass) / num_nodes, *damped_weights]
    return weights
