"""Running totals and consecutive pairs over ordered data that is too large for a single task.

An unpartitioned window, or one with a very large partition, sorts everything in one task. These operators
range-partition the rows instead. Each range is processed independently, and the results are combined
using one summary row per range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, spark_partition_id, struct

from tillroll.operators.frames import create_small_df, union_by_name
from tillroll.operators.shares import transform_per_key, estimate_partition_count
from tillroll.storage.scratch import materialize

_RANGE_COLUMN = "_range"


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named expression in ``totals``.

    The expressions must be non-null, and ``order_by`` must have no ties.
    """
    ranged_df = _assign_ranges(df.withColumns(dict(totals)), order_by)
    sums = ranged_df.groupBy(_RANGE_COLUMN).agg(
        *(F.sum(name).alias(f"_before_{name}") for name in totals)
    )
    # Safe to collect: one row per range, bounded by the number of shuffle partitions.
    offsets, running_totals = [], None
    for range_id, *range_totals in sorted(sums.collect()):
        running_totals = running_totals or [value * 0 for value in range_totals]
        offsets.append((range_id, *running_totals))
        running_totals = [
            total + value
            for total, value in zip(running_totals, range_totals, strict=True)
        ]
    window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _repartition_by_range_id(ranged_df, offsets)
        .join(
            broadcast(create_small_df(df.sparkSession, offsets, sums.schema)),
            _RANGE_COLUMN,
        )
        .withColumns(
            {name: col(f"_before_{name}") + F.sum(name).over(window) for name in totals}
        )
        .select(*df.columns, *totals)
    )


def get_consecutive_pairs(
    df: DataFrame, key: str, order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return the ``earlier`` and ``later`` values for each pair of consecutive rows within a key.

    Duplicate rows count once. ``value_column`` must be one of the ``order_by`` columns, which must be non-null.
    """
    row = struct(key, *order_by)

    def pair_within_groups(input_df: DataFrame, *group_columns: str) -> DataFrame:
        return (
            input_df.withColumn(
                "_previous",
                lag(row).over(
                    Window.partitionBy(*group_columns, key).orderBy(*order_by)
                ),
            )
            .where(col("_previous") != row)
            .select(
                col("_previous")[value_column].alias("earlier"),
                col(value_column).alias("later"),
            )
        )

    def pair_by_ranges(input_df: DataFrame) -> DataFrame:
        ranged_df, boundary_pairs = _split_keys_into_ranges(
            input_df, key, order_by, value_column
        )
        in_range_pairs = pair_within_groups(ranged_df, _RANGE_COLUMN)
        return union_by_name(
            in_range_pairs,
            create_small_df(df.sparkSession, boundary_pairs, in_range_pairs.schema),
        )

    return transform_per_key(
        df.select(key, *order_by), key, pair_within_groups, hot_step=pair_by_ranges
    )


def _split_keys_into_ranges(
    df: DataFrame, key: str, order_by: Sequence[str], value_column: str
) -> tuple[DataFrame, list[tuple]]:
    """Return the range-partitioned rows and the consecutive value pairs that span range boundaries."""
    columns = [key, *order_by]
    # Break ties by input partition ID, so that even a heavily duplicated row is split across ranges.
    ranged_df = _assign_ranges(
        df.withColumn("_task", spark_partition_id()),
        [*columns, "_task"],
        estimate_partition_count(df),
    )
    row = struct(*columns)
    # Safe to collect: one row per range, bounded by the number of shuffle partitions.
    bounds = sorted(
        ranged_df.groupBy(_RANGE_COLUMN)
        .agg(F.min(row).alias("first"), F.max(row).alias("last"))
        .collect()
    )
    boundary_pairs = [
        (previous.last[value_column], current.first[value_column])
        for previous, current in pairwise(bounds)
        if previous.last[key] == current.first[key] and previous.last != current.first
    ]
    return _repartition_by_range_id(ranged_df, bounds), boundary_pairs


def _assign_ranges(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int = 1
) -> DataFrame:
    """Assign range IDs and materialize them, since range bounds are sampled and could change on recomputation."""
    ranged_df = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions > 1
        else df.repartitionByRange(*order_by)
    )
    return materialize(
        ranged_df.withColumn(_RANGE_COLUMN, spark_partition_id()), "ranges"
    )


def _repartition_by_range_id(
    ranged_df: DataFrame, summaries: Sequence[Sequence]
) -> DataFrame:
    """Give each range its own partition, which hash partitioning would not guarantee.

    ``summaries`` must be sorted and have the range ID as their first field.
    """
    return ranged_df.repartitionById(
        summaries[-1][0] + 1 if summaries else 1, _RANGE_COLUMN
    )
