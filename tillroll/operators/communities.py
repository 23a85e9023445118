"""Community detection by label propagation.

In each iteration, a node joins the neighbouring community with the highest modularity gain (actual minus expected
edge weight). See Barber and Clark, "Detecting network communities by propagating labels under constraints" (2009).
Each iteration uses every edge and is linear in the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when

from tillroll.operators.popular import popular_join
from tillroll.operators.shares import estimate_partition_count
from tillroll.operators.skew import SALT_COLUMN, Salting, skew_join
from tillroll.storage.scratch import materialize, scratch_space


def detect_communities(edges: DataFrame, iterations: int = 3) -> DataFrame:
    """Return the ``community`` of each node.

    ``edges`` must be materialized and list both directions, with ``node``, ``neighbour`` and an integer ``weight``.
    """
    with scratch_space(edges.sparkSession) as checkpoint:
        nodes = checkpoint(
            edges.groupBy("node")
            .agg(F.sum("weight").alias("degree"))
            .withColumn("community", col("node"))
        )
        (total_degree,) = nodes.agg(F.sum("degree")).first()
        num_partitions = max(
            estimate_partition_count(edges),
            edges.sparkSession.sparkContext.defaultParallelism,
        )
        salting = Salting.measure(edges, "node", num_partitions)
        partition_keys = ["node", SALT_COLUMN]
        for iteration in range(iterations):
            volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
            memberships = skew_join(nodes, volumes, "community").select(
                "node", "community", "volume"
            )
            labelled_edges = popular_join(
                edges,
                checkpoint(memberships.toDF("neighbour", "offer", "volume")),
                "neighbour",
            )
            # Reuse one shuffle to sum weights per candidate community, join the nodes and pick the best candidate.
            partitioned_edges = salting.deal_by(labelled_edges, "offer").repartition(
                num_partitions, *partition_keys
            )
            candidate_weights = partitioned_edges.groupBy(
                *partition_keys, "offer", "volume"
            ).agg(F.sum("weight").alias("weight"))
            candidates = candidate_weights.join(salting.copy(nodes), partition_keys)

            volume_without_node = col("volume") - when(
                col("offer") == col("community"), col("degree")
            ).otherwise(0)
            gain = col("weight") - col("degree") * (
                volume_without_node / lit(total_degree or 1)
            )
            best = candidates.groupBy(*nodes.columns).agg(
                F.max(struct(gain, "offer", "volume")).alias("best")
            )
            # In the first iteration, only the lower-degree node of a pair moves. Otherwise they would swap labels.
            keeps_label = lit(iteration == 0) & (
                array("best.volume", "best.offer") < array("degree", "node")
            )
            community = when(keeps_label, col("community")).otherwise(col("best.offer"))
            nodes = checkpoint(
                best.select("node", "degree", community.alias("community"))
            )
        return materialize(nodes.select("node", "community"), "communities")
