"""Aggregations over weighted DataFrames, where a weight column avoids materializing repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, when, xxhash64

from tillroll.operators.sizes import get_shuffle_partitions

WEIGHT_COLUMN = "row_weight"
# Number of quantile summaries merged at a time.
_FAN_IN = 256


def get_row_weight(df: DataFrame) -> Column:
    """Return the number of rows each row represents: ``WEIGHT_COLUMN`` if present, otherwise 1."""
    return col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else lit(1)


def count_weighted(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate expression for the weighted row count, optionally filtered by ``condition``."""
    weight = (
        get_row_weight(df) if condition is None else when(condition, get_row_weight(df))
    )
    return coalesce(F.sum(weight), lit(0))


def weighted_percentiles(
    df: DataFrame, key_col: str, value_col: str, percents: Sequence[int], error: float
) -> DataFrame:
    """Compute ``count``, ``least``, each ``p<percent>`` and ``greatest`` per key, ignoring null values.

    Each percentile is an observed value whose rank error is less than ``error`` times the count. The other
    statistics are exact. Spark's ``percentile_approx`` does not support weights, so each key's values are hashed
    into buckets, each bucket is compressed to a fixed-size summary, and the summaries are merged the same way.
    """
    points = df.where(col(value_col).isNotNull()).select(
        key_col,
        col(value_col).alias("value"),
        col(value_col).alias("least"),
        get_row_weight(df).alias("weight"),
    )
    buckets_per_level = [get_shuffle_partitions(df.sparkSession)]
    while buckets_per_level[-1] > _FAN_IN:
        buckets_per_level.append(buckets_per_level[-1] // _FAN_IN + 1)
    for num_buckets in buckets_per_level:
        points = _compress_quantile_summary(
            points, key_col, num_buckets, steps=len(buckets_per_level) / error
        )

    weight_sum = F.sum("weight")
    key_window = Window.partitionBy(key_col)
    cumulative = points.withColumn(
        "share",
        weight_sum.over(key_window.orderBy("value")) / weight_sum.over(key_window),
    )
    return cumulative.groupBy(key_col).agg(
        weight_sum.alias("count"),
        F.min("least").alias("least"),
        *(
            F.min(when(col("share") >= percent / 100, col("value"))).alias(
                f"p{percent}"
            )
            for percent in percents
        ),
        F.max("value").alias("greatest"),
    )


def _compress_quantile_summary(
    points: DataFrame, key_col: str, num_buckets: int, steps: float
) -> DataFrame:
    """Split each hash bucket into equal-weight bins, keeping the largest value that starts in each and their total weight."""
    aggregates = (F.min("least").alias("least"), F.sum("weight").alias("weight"))
    bucketed = (
        points.groupBy(key_col, "value")
        .agg(*aggregates)
        .withColumn("lane", pmod(xxhash64("value"), lit(num_buckets)))
    )
    weight_sum = F.sum("weight")
    bucket_window = Window.partitionBy(key_col, "lane")
    start_fraction = (
        weight_sum.over(bucket_window.orderBy("value")) - col("weight")
    ) / weight_sum.over(bucket_window)
    binned = bucketed.withColumn("step", floor(start_fraction * steps))
    return (
        binned.groupBy(key_col, "lane", "step")
        .agg(F.max("value").alias("value"), *aggregates)
        .drop("lane", "step")
    )
