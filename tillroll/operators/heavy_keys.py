"""Find a column's most frequent values (heavy hitters) in one pass with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# A frequent-items sketch that tracks k values has a maximum error of about 2.7 / k times the row count.
_ERROR_TIMES_TRACKED = 3
# Per-task sketches are first merged into this many buckets, so that no task has to read them all.
_MERGE_BUCKETS = 64


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float, max_error: float
) -> DataFrame:
    """Find the non-null values estimated to occur in at least ``min_share`` of a column's non-null rows.

    Returns ``column_name``, ``id_value``, ``estimated_rows`` and the exact ``total_rows``. The estimation
    error is at most ``max_error`` times ``total_rows``. All columns must have the same type.
    """
    max_items_tracked = math.ceil(_ERROR_TIMES_TRACKED / max_error)
    top_k = min(max_items_tracked, math.ceil(1 / min_share))
    values = df.unpivot([], list(columns), "column_name", "id_value").where(
        col("id_value").isNotNull()
    )
    partial_sketches = values.groupBy(
        "column_name", (spark_partition_id() % _MERGE_BUCKETS).alias("lane")
    ).agg(
        call_function(
            "approx_top_k_accumulate", col("id_value"), lit(max_items_tracked)
        ).alias("sketch"),
        count("*").alias("total_rows"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return merged_sketches.select(
        "column_name",
        inline(frequent_items).alias("id_value", "estimated_rows"),
        "total_rows",
    ).where(col("estimated_rows") >= col("total_rows") * min_share)
