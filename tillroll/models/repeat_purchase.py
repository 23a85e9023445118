"""Predict each customer's probability of a repeat purchase within 90 days.

A logistic regression is trained on features as of 90 days before the cutoff, labelled by whether the customer bought
again before the cutoff. It is then applied to features as of the cutoff. Later purchases are used only to populate
``bought_again``, the ground truth for evaluating the scores.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    struct,
    when,
)

from tillroll.defaults import HOLDOUT_FROM
from tillroll.layers.bronze import read_bronze
from tillroll.layers.silver import filter_purchases
from tillroll.storage.scratch import materialize_with_aggregates

HORIZON = timedelta(days=90)


def score_repeat_purchase(purchases: DataFrame, cutoff: date) -> DataFrame:
    purchase_days = purchases.select("customer_id", "sale_date").distinct()
    customers, train_stats = materialize_with_aggregates(
        purchase_days.groupBy("customer_id").agg(
            _customer_stats_as_of(cutoff - HORIZON).alias("then"),
            _customer_stats_as_of(cutoff).alias("now"),
        ),
        "customers",
        examples=count("then.last_date"),
        repeats=count_if(col("then.last_date").isNotNull() & col("then.bought_again")),
    )
    scored_df = _build_features_as_of(customers, "now", cutoff)
    if 0 < train_stats["repeats"] < train_stats["examples"]:
        train_df = _build_features_as_of(
            customers, "then", cutoff - HORIZON
        ).withColumn("label", col("bought_again").cast("double"))
        # With so few features, the IRLS solver needs far fewer passes over the data than gradient methods.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, tol=1e-4, predictionCol="probability"
        )
        scored_df = estimator.fit(train_df).transform(scored_df)
    else:
        # The training set is empty or has only one class, so fall back to the smoothed base rate.
        scored_df = scored_df.withColumn(
            "probability",
            lit((train_stats["repeats"] + 1) / (train_stats["examples"] + 2)),
        )
    return scored_df.select(
        "customer_id",
        col("last_date").alias("last_purchase_date"),
        "bought_again",
        "probability",
    )


def _customer_stats_as_of(as_of_date: date) -> Column:
    """Aggregate a customer's purchase days into statistics before ``as_of_date`` and the ``bought_again`` label."""
    sale_date = col("sale_date")
    is_past = sale_date < as_of_date
    return struct(
        F.min(when(is_past, sale_date)).alias("first_date"),
        F.max(when(is_past, sale_date)).alias("last_date"),
        count_if(is_past).alias("days"),
        count_if(is_past & (sale_date >= as_of_date - HORIZON)).alias("recent_days"),
        bool_or(~is_past & (sale_date < as_of_date + HORIZON)).alias("bought_again"),
    )


def _build_features_as_of(
    customers: DataFrame, snapshot_col: str, as_of_date: date
) -> DataFrame:
    recency = datediff(lit(as_of_date), "last_date")
    tenure = datediff(lit(as_of_date), "first_date")
    # Time since the last purchase, relative to the customer's typical interval between purchases.
    relative_recency = recency * col("days") / (tenure - recency + HORIZON.days)
    features = (recency, tenure, col("days"), col("recent_days"), relative_recency)
    return (
        customers.select("customer_id", f"{snapshot_col}.*")
        .where(col("last_date").isNotNull())
        .withColumn(
            "features",
            array_to_vector(array(*(log1p(feature) for feature in features))),
        )
    )


def repeat_purchase_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = HOLDOUT_FROM,
) -> DataFrame:
    """Predict each customer's probability of buying in the 90 days from ``cutoff``, to identify churn risk."""
    return score_repeat_purchase(
        filter_purchases(read_bronze(spark, data_dir, warehouse_dir, "sales")), cutoff
    )
