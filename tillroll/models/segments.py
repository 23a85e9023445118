"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillroll.analytics.customers import compute_rfm_metrics
from tillroll.defaults import RUN_DATE
from tillroll.history.current import current_sales
from tillroll.layers.bronze import Bronze
from tillroll.storage.scratch import materialize_with_aggregates

NUM_SEGMENTS = 5
_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def segment_customers(
    rfm_df: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Assign each customer a ``segment``, numbered in ascending order of centroid spend.

    The RFM metrics are long-tailed and in different units, so they are log-transformed and standardized first.
    """
    log_rfm_df = rfm_df.select(
        "customer_id",
        *(log1p(greatest(name, lit(0))).alias(name) for name in _RFM_COLUMNS),
    )
    log_rfm_df, stats = materialize_with_aggregates(
        log_rfm_df,
        "measures",
        customers=count("*"),
        means=array(*(avg(name) for name in _RFM_COLUMNS)),
        spreads=array(*(stddev_pop(name) for name in _RFM_COLUMNS)),
    )
    if not stats["customers"]:
        return log_rfm_df.select("customer_id", lit(0).cast("long").alias("segment"))
    scaled_cols = [
        (col(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(
            _RFM_COLUMNS, stats["means"], stats["spreads"], strict=True
        )
    ]
    features_df = log_rfm_df.select(
        "customer_id", array_to_vector(array(*scaled_cols)).alias("features")
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=20, tol=0.01).fit(features_df)

    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(features_df).select("customer_id", segment.alias("segment"))


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return segment_customers(
        compute_rfm_metrics(
            current_sales(Bronze.of(spark, data_dir, warehouse_dir)), run_date
        )
    )
