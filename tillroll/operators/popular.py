"""Partial broadcast join: broadcast a large dimension's most referenced rows to avoid shuffling their facts.

Otherwise, all facts would be shuffled as soon as the dimension exceeded the broadcast threshold by one row.
No rows are dropped, and the result does not depend on which keys are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, log2, pmod

from tillroll.operators.frames import union_by_name
from tillroll.operators.sizes import (
    broadcast_budget,
    estimate_broadcast_row_bytes,
    is_estimated_small,
)
from tillroll.operators.skew import skew_join
from tillroll.storage.scratch import materialize, scratch_space

_SAMPLE_FRACTION = 1 / 8
# Keys are prioritized by facts per byte, with _STEPS levels per doubling. _LOTS hash buckets break ties in a level.
_STEPS, _LOTS = 4, 16


def popular_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    join_others: Callable[..., DataFrame] = skew_join,
) -> DataFrame:
    """Perform an inner or left ``skew_join``, broadcasting as much of the dimension as the session's threshold allows.

    The facts are scanned once for the broadcast keys and once for the rest, so they should be cheap to read.
    """
    keys_like = facts if keys_like is None else keys_like
    budget = broadcast_budget(facts.sparkSession)
    if budget <= 0 or is_estimated_small(dimension) or is_estimated_small(keys_like):
        return skew_join(facts, dimension, key, how, keys_like=keys_like)
    broadcast_keys = broadcast(
        _select_broadcast_keys(keys_like, dimension, key, budget)
    )
    is_broadcast_key = col(key) == col("_popular")
    broadcast_joined = facts.join(
        broadcast(dimension.join(broadcast_keys, is_broadcast_key, "left_semi")), key
    )
    # Spark would push an anti join below an earlier shuffle of the facts, preventing the two branches from reusing it.
    remaining_facts = (
        facts.join(broadcast_keys, is_broadcast_key, "left")
        .where(col("_popular").isNull())
        .drop("_popular")
    )
    remaining_dimension = dimension.join(broadcast_keys, is_broadcast_key, "left_anti")
    return union_by_name(
        broadcast_joined,
        join_others(
            remaining_facts, remaining_dimension, key, how, keys_like=keys_like
        ),
    )


def _select_broadcast_keys(
    facts: DataFrame, dimension: DataFrame, key: str, budget: int
) -> DataFrame:
    """Select the keys with the most facts per byte of dimension data, up to ``budget`` bytes.

    The result is materialized so that every read sees the same keys.
    """
    sampled_keys = facts.select(key, lit(1).alias("facts")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    row_sizes = dimension.select(
        key, estimate_broadcast_row_bytes(dimension).alias("bytes")
    )
    key_stats = (
        union_by_name(sampled_keys, row_sizes)
        .groupBy(key)
        .agg(F.sum("facts").alias("facts"), F.sum("bytes").alias("bytes"))
    )
    priority = floor(_STEPS * log2(col("facts") / col("bytes"))) * _LOTS + pmod(
        F.hash(key), lit(_LOTS)
    )
    with scratch_space(facts.sparkSession) as checkpoint:
        prioritized_keys = checkpoint(
            key_stats.dropna().select(
                col(key).alias("_popular"), "bytes", priority.alias("grade")
            )
        )
        # Safe to collect: one row per priority bucket, so a few thousand at most.
        bucket_sizes = dict(
            sorted(
                prioritized_keys.groupBy("grade").sum("bytes").collect(), reverse=True
            )
        )
        selected_buckets = [
            bucket
            for bucket, total in zip(
                bucket_sizes, accumulate(bucket_sizes.values()), strict=True
            )
            if total <= budget
        ]
        fits_budget = (
            col("grade") >= selected_buckets[-1] if selected_buckets else lit(False)
        )
        return materialize(
            prioritized_keys.where(fits_budget).select("_popular"), "popular"
        )
