"""Select the top row or top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of ``order_by`` columns for each key, with nulls sorting lowest.

    This uses an aggregate rather than a window, so each task emits one candidate per key regardless of skew.
    Only the key and ordering columns are returned, so tied rows are identical and the result is deterministic.
    """
    max_row = F.max(struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(max_row).select(*keys, "_winner.*")


def top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based rank in ``place``.

    Spark applies limits of up to 1,000 within each task before the shuffle, so even a hot key shuffles few rows.
    """
    ranked_df = df.withColumn(
        "place", row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked_df.where(col("place") <= n).withColumn(
        "place", col("place").cast("long")
    )
