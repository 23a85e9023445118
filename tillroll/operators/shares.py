"""Group and join large tables in partitions sized by row count, so that the task count scales with the data.

Spark sizes tasks by compressed bytes. Narrow numeric rows compress so well that a single task can end up sorting
or grouping many millions of them, using ten times the memory that their compressed size suggests.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.operators.frames import union_by_name
from tillroll.operators.sizes import is_estimated_small, rows_per_task
from tillroll.operators.skew import SALT_COLUMN, Salting, skew_join

Transform = Callable[[DataFrame], DataFrame]


def estimate_partition_count(df: DataFrame, growth: int = 1) -> int:
    """Return the partition count needed if each row expands to ``growth`` rows, or 1 to leave partitioning to Spark.

    This may trigger a count, so ``df`` should be cheap to read.
    """
    num_partitions = (
        1
        if is_estimated_small(df)
        else math.ceil(growth * df.count() / rows_per_task(df.sparkSession))
    )
    return (
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
        if num_partitions > 1
        else 1
    )


def transform_per_key(
    df: DataFrame, key: str, step: Transform, hot_step: Transform | None = None
) -> DataFrame:
    """Apply a per-key transform ``step``, such as an aggregation, to a DataFrame that is cheap to read.

    Rows are first repartitioned by key. Hot and null keys would skew their partitions, so they skip the
    repartition, which lets partial aggregation reduce them before the shuffle. If provided, ``hot_step``
    replaces ``step`` for those rows, and for all rows of a table that is too small to repartition.
    """
    hot_step = hot_step or step
    num_partitions = estimate_partition_count(df)
    if num_partitions == 1:
        return hot_step(df)
    is_hot = col(key).isNull() | Salting.measure(df, key, num_partitions).is_hot()
    return union_by_name(
        step(df.where(~is_hot).repartition(num_partitions, key)),
        hot_step(df.where(is_hot)),
    )


def join_in_shares(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    growth: int = 1,
) -> DataFrame:
    """Perform a ``skew_join``, sizing partitions by fact row count if the facts need to be shuffled."""
    keys_like = facts if keys_like is None else keys_like
    num_partitions = (
        1
        if is_estimated_small(dimension)
        else estimate_partition_count(keys_like, growth)
    )
    if num_partitions == 1:
        return skew_join(facts, dimension, key, how, keys_like=keys_like)
    salting = Salting.measure(keys_like, key, num_partitions)
    salted_facts, salted_dimension = (
        side.repartition(num_partitions, key, SALT_COLUMN)
        for side in (salting.deal(facts), salting.copy(dimension))
    )
    return salted_facts.join(
        salted_dimension.hint("merge"), [key, SALT_COLUMN], how
    ).drop(SALT_COLUMN)
