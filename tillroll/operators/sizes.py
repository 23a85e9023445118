"""DataFrame size estimates, broadcast limits and shuffle partition sizing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType

# Spark's broadcast threshold applies to on-disk sizes. Decoded values may be larger by this factor.
_DECODED_ALLOWANCE = 8
# Per-row hash table overhead, and the total size of a narrow numeric row.
_ENTRY_BYTES, _NARROW_ROW_BYTES = 40, 64


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``.

    The estimate is based on input file sizes and is not reduced by filters or aggregations. It also ignores
    ``explode``, so call this before exploding.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_estimated_small(df: DataFrame) -> bool:
    """Whether the frame's planned size is within ``spark.sql.autoBroadcastJoinThreshold``. No rows are read."""
    return estimate_plan_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame, texts_like: DataFrame | None = None) -> bool:
    """Return whether both the estimated and decoded sizes are small enough to broadcast.

    Long, repetitive values compress into small files, so variable-length columns are measured directly.
    ``texts_like`` is a DataFrame with at least as much text that is cheaper to scan, such as the source of ``df``.
    """
    if not is_estimated_small(df):
        return False
    df = df if texts_like is None else texts_like
    renamed_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    text_columns = [
        field.name
        for field in renamed_df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    nested_columns = [
        field.name
        for field in renamed_df.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    if not text_columns and not nested_columns:
        return True
    size_exprs = (
        F.sum(octet_length(col(name).cast("string")))
        for name in text_columns + nested_columns
    )
    (column_sizes,) = renamed_df.coalesce(1).agg(*size_exprs).collect()
    return sum(
        size or 0 for size in column_sizes
    ) <= _DECODED_ALLOWANCE * _get_broadcast_threshold(df.sparkSession)


def broadcast_budget(spark: SparkSession) -> int:
    """Return the memory budget in bytes for a partial broadcast. An equal amount is reserved for its keys."""
    return _DECODED_ALLOWANCE * _get_broadcast_threshold(spark) // 2


def estimate_broadcast_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size when broadcast."""
    text_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    nested_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    size_exprs = (
        coalesce(octet_length(col(name).cast("string")), lit(0))
        for name in text_columns + nested_columns
    )
    return sum(size_exprs, lit(_ENTRY_BYTES + 8 * len(df.columns)).cast("long"))


def rows_per_task(spark: SparkSession) -> int:
    """How many narrow rows fill ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` once decoded."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    return max(advisory_bytes // _NARROW_ROW_BYTES, 1)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
