"""Shuffle rows uniformly into shards of exact sizes, without a global sort.

Under a uniform random permutation, the row counts sent from each partition to each shard follow a multivariate
hypergeometric distribution. This communication matrix is sampled first. Each partition permutes its rows and routes
them according to its matrix row, and each shard permutes the rows it receives. All permutations are then equally
likely. See Gustedt, "Efficient sampling of random permutations" (2008).

Each matrix column is a target: a single shard or, with many shards, a contiguous range that is permuted together
and then split. The shard count therefore limits neither parallelism nor per-task throughput.

Rows are processed only by native Spark expressions. There is no data-dependent key, so there is no key skew.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    from_json,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    size,
    spark_partition_id,
    xxhash64,
)

from tillroll.llm.corpus import PassthroughColumns, read_corpus, text_bytes
from tillroll.operators.sizes import get_shuffle_partitions
from tillroll.storage.scratch import materialize

# Caps the size of the matrix, which is sampled on the driver and broadcast. Partitions are coalesced to fit.
_MAX_MATRIX_CELLS = 2**20
# Each data row is compared against an entire matrix row, so keep matrix rows short.
_MAX_TARGETS = 64
_ROW_OVERHEAD_BYTES = 16


def sample_hypergeometric(n_good: int, n_bad: int, n_draws: int, rng: Random) -> int:
    """Sample the number of good items in ``n_draws`` draws without replacement, for any population size.

    Uses the ratio-of-uniforms method (Stadlober, "The ratio of uniforms approach for generating discrete random
    variates", 1990), which is exact and needs only a few iterations regardless of the parameters.
    """
    min_count = max(0, n_draws - n_bad)
    max_count = min(n_draws, n_good)
    total = n_good + n_bad
    if min_count == max_count:
        return min_count

    def log_weight(count: int) -> float:
        return -sum(
            math.lgamma(1 + cell)
            for cell in (
                count,
                n_good - count,
                n_draws - count,
                n_bad - n_draws + count,
            )
        )

    mean = n_draws * n_good / total
    variance = mean * n_bad / total * (total - n_draws) / (total - 1)
    width = math.sqrt(8 / math.e * (variance + 0.5)) + 3 - math.sqrt(12 / math.e)
    mode_log_weight = log_weight((n_draws + 1) * (n_good + 1) // (total + 2))
    while True:
        u = 1 - rng.random()
        count = math.floor(mean + 0.5 + width * (rng.random() - 0.5) / u)
        if (
            min_count <= count <= max_count
            and 2 * math.log(u) <= log_weight(count) - mode_log_weight
        ):
            return count


def sample_communication_matrix(
    source_sizes: Sequence[int], target_sizes: Sequence[int], rng: Random
) -> Iterator[list[int]]:
    """For each source, yield the number of rows sent to each target. Both size lists must have the same sum."""
    capacities = list(target_sizes)
    for n_unassigned in source_sizes:
        matrix_row = []
        remaining_capacity = sum(capacities)
        for target, capacity in enumerate(capacities):
            remaining_capacity -= capacity
            matrix_row.append(
                n_assigned := sample_hypergeometric(
                    capacity, remaining_capacity, n_unassigned, rng
                )
            )
            capacities[target], n_unassigned = (
                capacity - n_assigned,
                n_unassigned - n_assigned,
            )
        yield matrix_row


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` in it, consecutive from 0. The first shards may have one extra row.

    No column values are read, so nulls, long texts, ties and duplicate rows need no special handling, and all columns
    are passed through. With fewer rows than shards, the last shards are empty. The order is deterministic for a given
    seed and input partitioning. The first permutation is materialized so that executor loss can't change it.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    passthrough = PassthroughColumns(df)
    n_targets = min(shards, _MAX_TARGETS)
    permuted = _permute_within_partitions(
        passthrough.beside({}).coalesce(_MAX_MATRIX_CELLS // n_targets), seed
    )
    partition_sizes = dict(sorted(permuted.groupBy("source").count().collect()))
    base_size, remainder = divmod(sum(partition_sizes.values()), shards)
    first_shards = (shards * target // n_targets for target in range(n_targets + 1))
    target_offsets = [
        shard * base_size + min(shard, remainder) for shard in first_shards
    ]
    shuffled = _exchange_and_permute(
        _assign_targets(permuted, partition_sizes, target_offsets, seed),
        target_offsets,
        seed,
    )

    shard = expr(
        f"if(place < {remainder * (base_size + 1)}, place div {base_size + 1}, (place - {remainder}) div {max(base_size, 1)})"
    )
    slot = col("place") - shard * base_size - least(shard, lit(remainder))
    return passthrough.restore(
        shuffled.withColumns({"shard": shard.cast("int"), "slot": slot}),
        ["shard", "slot"],
    )


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Shuffle rows into ``shard=<n>`` partitions under a new ``path``. Within a shard, file name order is slot order."""
    sharded = shuffle_into_shards(df, shards, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shuffle the corpus into shards of equal row counts, and return each document's position, size and checksum."""
    return shuffle_into_shards(
        read_corpus(spark, data_dir).select("doc_id", "text"), shards
    ).select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        # Only key-based sharding can predict a row's assignment after a shard is added.
        lit(None).cast("int").alias("grown_shard"),
    )


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Materialize the rows with their partition id as ``source`` and a random ``rank`` in it, consecutive from 0."""
    partition_id = spark_partition_id()
    row_id = monotonically_increasing_id()
    rank = row_id - shiftleft(partition_id.cast("long"), 33)
    permuted = df.sortWithinPartitions(xxhash64(row_id, lit(seed)))
    return materialize(
        permuted.withColumns({"source": partition_id, "rank": rank}), "permuted"
    )


def _assign_targets(
    permuted: DataFrame,
    partition_sizes: Mapping[int, int],
    target_offsets: Sequence[int],
    seed: int,
) -> DataFrame:
    """Add a ``target`` column. Consecutive ``target_offsets`` determine each target's exact row count."""
    matrix = sample_communication_matrix(
        list(partition_sizes.values()),
        [end - start for start, end in pairwise(target_offsets)],
        Random(seed),
    )
    route_records = [
        {"source": partition_id, "ends": list(accumulate(matrix_row))}
        for partition_id, matrix_row in zip(partition_sizes, matrix, strict=True)
    ]
    routes = from_json(
        lit(json.dumps(route_records)), "array<struct<source: int, ends: array<long>>>"
    )
    routed = permuted.join(
        broadcast(permuted.sparkSession.range(0, 1, 1, 1).select(inline(routes))),
        "source",
    )
    return routed.withColumn(
        "target", size(F.filter("ends", lambda end: end <= col("rank")))
    ).drop("ends")


def _exchange_and_permute(
    assigned: DataFrame, target_offsets: list[int], seed: int
) -> DataFrame:
    """Assign each row a random global position, ``place``, within its target's offset range.

    Each target is split into random sections, one per task, so it can be far larger than one task could sort.
    """
    n_targets = len(target_offsets) - 1
    sections_per_target = math.ceil(
        get_shuffle_partitions(assigned.sparkSession) / n_targets
    )
    section = col("target") * sections_per_target + pmod(
        _deterministic_random("section", seed), lit(sections_per_target)
    ).cast("int")
    assigned = assigned.withColumn("section", section)
    # One row per section, so bounded by the number of shuffle partitions plus the number of targets.
    section_counts = assigned.groupBy("target", "section").count()
    offset_in_target = F.sum("count").over(
        Window.partitionBy("target").orderBy("section")
    ) - col("count")
    section_offsets = section_counts.select(
        "section",
        (lit(target_offsets)[col("target")] + offset_in_target).alias("before"),
    )
    repartitioned = assigned.join(
        broadcast(section_offsets), "section"
    ).repartitionById(n_targets * sections_per_target, "section")
    rank_in_section = row_number().over(
        Window.partitionBy("section").orderBy(
            _deterministic_random("slot", seed), "source", "rank"
        )
    )
    return repartitioned.withColumn("place", col("before") + rank_in_section - 1)


def _deterministic_random(salt: str, seed: int) -> Column:
    """Return a pseudorandom number for each materialized row that is stable across recomputation."""
    return xxhash64("source", "rank", lit(salt), lit(seed))
