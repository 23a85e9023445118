"""Skew-resistant joins for fact tables dominated by a few hot keys.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle.
A dimension that was just grouped by the join key does not, and that is the usual case here. Hot keys are
therefore detected up front and salted: their facts are spread across many tasks and their dimension rows are
replicated. No rows are dropped, and the result does not depend on which keys are classified as hot.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tillroll.operators.heavy_keys import find_heavy_hitters
from tillroll.operators.sizes import (
    fits_broadcast,
    is_estimated_small,
    estimate_plan_bytes,
    get_shuffle_partitions,
)

SALT_COLUMN = "_salt"
# Caps the number of hot keys at 10,000. AQE handles the remaining skew, since salted join inputs
# do come directly from a shuffle.
_MIN_HOT_KEY_FRACTION = 0.0001
# Salts are hash-partitioned, so many are needed per partition to even out collisions.
_SALTS_PER_PARTITION = 32
_MAX_SALTS = 2**15
# For key columns above this size, a 1/32 sample detects hot keys as reliably as the full column.
_LONG_COLUMN_BYTES = 2**20
_SKETCHED_SHARE = 1 / 32


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    also_on: Sequence[str] = (),
    keys_like: DataFrame | None = None,
    texts_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join of ``facts`` with ``dimension`` on ``key`` and ``also_on``.

    A dimension within the session's broadcast threshold is broadcast, so the facts are not shuffled. If only
    the facts are within it, as in a micro-batch, the dimension is prefiltered with a semi join. If both are
    large, the hot keys are salted. ``keys_like`` is a DataFrame with the same ``key`` distribution as the
    facts that is cheaper to scan, such as their source table. ``texts_like`` is a similar proxy for measuring
    the size of the dimension's text columns.
    """
    join_keys = [key, *also_on]
    if fits_broadcast(dimension, texts_like):
        return facts.join(broadcast(dimension), join_keys, how)
    if is_estimated_small(dimension):
        # Without the hint, Spark would trust its low size estimate and broadcast the dimension.
        dimension = dimension.hint("merge")
    elif is_estimated_small(facts):
        return facts.join(
            dimension.join(facts.select(*join_keys).distinct(), join_keys, "left_semi"),
            join_keys,
            how,
        )
    salting = Salting.measure(facts if keys_like is None else keys_like, key)
    if not salting.hot_keys and how in ("inner", "left_semi"):
        # These joins drop null keys before the shuffle, so no salting is needed.
        return facts.join(dimension, join_keys, how)
    return (
        salting.deal(facts)
        .join(salting.copy(dimension), [*join_keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


@dataclass(frozen=True)
class Salting:
    """Adds ``SALT_COLUMN`` to both join sides so that each fact matches each of its dimension rows exactly once.

    ``salts`` holds the salt count for each of the ``hot_keys``, proportional to its frequency in the facts.
    """

    key: str
    hot_keys: list
    salts: list[int]

    @classmethod
    def measure(
        cls, facts: DataFrame, key: str, num_partitions: int | None = None
    ) -> Salting:
        """Detect hot keys in one scan of the key column. A key is hot if it would fill half a shuffle partition."""
        if is_estimated_small(facts):
            # The table is too small for any key to cause a straggler task.
            return cls(key, [], [])
        num_partitions = num_partitions or get_shuffle_partitions(facts.sparkSession)
        min_share = max(0.5 / num_partitions, _MIN_HOT_KEY_FRACTION)
        key_values = facts.select(key)
        if estimate_plan_bytes(key_values) > _LONG_COLUMN_BYTES:
            key_values = key_values.sample(_SKETCHED_SHARE, seed=0)
        heavy_hitters = find_heavy_hitters(
            key_values, [key], min_share, max_error=min_share / 2
        ).collect()
        total_salts = min(num_partitions * _SALTS_PER_PARTITION, _MAX_SALTS)
        salt_counts = [
            math.ceil(total_salts * row.estimated_rows / row.total_rows)
            for row in heavy_hitters
        ]
        return cls(key, [row.id_value for row in heavy_hitters], salt_counts)

    def deal(self, facts: DataFrame) -> DataFrame:
        """Salt hot and null keys using the first non-key column (usually an ID) and the input partition ID.

        Hashing more columns would prevent column pruning, and the partition ID spreads even exact duplicates.
        The salt does not depend on row order, so a task retried after an executor failure sends each row to
        the same partition.
        """
        hash_column = next(
            (name for name in facts.columns if name != self.key), self.key
        )
        salt_hash = F.hash(hash_column).cast("long") + spark_partition_id()
        num_salts = when(col(self.key).isNull(), _MAX_SALTS).otherwise(
            self._salts_if_hot()
        )
        return facts.withColumn(
            SALT_COLUMN, coalesce(pmod(salt_hash, num_salts).cast("int"), lit(0))
        )

    def deal_by(self, facts: DataFrame, column: str) -> DataFrame:
        """Salt hot keys by hashing only ``column``, so that rows with the same key and value stay co-located."""
        return facts.withColumn(
            SALT_COLUMN, coalesce(pmod(F.hash(column), self._salts_if_hot()), lit(0))
        )

    def copy(self, dimension: DataFrame) -> DataFrame:
        """Replicate each hot key's dimension rows once per salt value."""
        max_salt = coalesce(self._salts_if_hot() - 1, lit(0))
        return dimension.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))

    def is_hot(self) -> Column:
        return col(self.key).isin(self.hot_keys)

    def _salts_if_hot(self) -> Column:
        if not self.hot_keys:
            return lit(None).cast("int")
        return when(
            self.is_hot(),
            map_from_arrays(lit(self.hot_keys), lit(self.salts))[col(self.key)],
        )
