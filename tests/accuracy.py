"""Accuracy metrics for estimates and models, evaluated against reference SQL over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.support import run_sql
from tillroll.definitions import load_sql_definition


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(load_sql_definition(name), data_dir).to_pandas()


def query(statement: str, **tables) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).fetchall()


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def evaluate_segments(result: DataFrame, data_dir: str) -> dict:
    customers = run_reference_query("customer_rfm", data_dir)
    assignments = result.toPandas()
    assert sorted(assignments.customer_id) == sorted(customers.customer_id)
    customers = customers.merge(assignments, on="customer_id")
    points = np.log1p(
        customers[["recency_days", "frequency", "monetary"]]
        .clip(lower=0)
        .to_numpy(float)
    )
    points = (points - points.mean(0)) / points.std(0)
    segments = customers.segment.to_numpy()
    segment_ids = sorted(set(segments))
    centroids = np.array(
        [points[segments == segment].mean(0) for segment in segment_ids]
    )
    nearest = np.array(segment_ids)[
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    ]
    baseline_wcss = min(
        within_cluster_sum_of_squares(points, customers[score].to_numpy())
        for score in ("r_score", "f_score", "m_score")
    )
    wcss_ratio = within_cluster_sum_of_squares(points, segments) / baseline_wcss
    return {
        "used": segment_ids,
        "spread_ratio": wcss_ratio,
        "at_nearest": (nearest == segments).mean(),
    }


def evaluate_recommendations(result: DataFrame, data_dir: str) -> dict:
    """Count hits on held-out purchases for the model and for a baseline of the most popular unpurchased products."""
    purchases = run_reference_query("purchases", data_dir)
    is_history = purchases.sale_date < pd.Timestamp("2025-07-01").date()
    history = purchases[is_history].groupby("customer_id").product_id.agg(set).to_dict()
    held_out = (
        purchases[~is_history].groupby("customer_id").product_id.agg(set).to_dict()
    )
    buyer_counts = purchases[is_history].groupby("product_id").customer_id.nunique()
    popular = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    catalogue = set(popular)

    recommendations = (
        result.toPandas().sort_values("place").groupby("customer_id").agg(list)
    )
    assert set(recommendations.index) == {
        customer for customer, owned in history.items() if owned != catalogue
    }
    hits = baseline_hits = 0
    for customer, ranks, products in recommendations.itertuples():
        owned = history[customer]
        assert ranks == list(range(1, min(10, len(catalogue) - len(owned)) + 1))
        assert (
            len(set(products)) == len(products)
            and set(products) <= catalogue
            and owned.isdisjoint(products)
        )
        new_purchases = held_out.get(customer, set()) - owned
        hits += not new_purchases.isdisjoint(products)
        eligible = [
            product for product in popular[: len(owned) + 10] if product not in owned
        ]
        baseline_hits += not new_purchases.isdisjoint(eligible[:10])
    return {"hits": hits, "baseline_hits": baseline_hits}


def roc_auc(scores: pd.Series, outcomes: pd.Series) -> float:
    positives = outcomes.sum()
    negatives = (~outcomes).sum()
    return (scores.rank()[outcomes].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def evaluate_repeat_purchases(result: DataFrame, data_dir: str) -> dict:
    predictions = result.toPandas()
    expected = query(
        """
        SELECT customer_id, max(sale_date) FILTER (sale_date < '2025-07-01') AS last_date,
            bool_or(sale_date BETWEEN '2025-07-01' AND '2025-09-28')
        FROM bought GROUP BY ALL HAVING last_date IS NOT NULL
        """,
        bought=run_sql(load_sql_definition("purchases"), data_dir),
    )
    assert sorted(
        predictions.drop(columns="probability").itertuples(index=False, name=None)
    ) == sorted(expected)
    assert predictions.probability.between(0, 1).all()
    return {
        "area": roc_auc(predictions.probability, predictions.bought_again),
        "recency_area": roc_auc(
            pd.to_datetime(predictions.last_purchase_date), predictions.bought_again
        ),
        "bias": predictions.probability.mean() - predictions.bought_again.mean(),
    }


def evaluate_forecast(result: DataFrame, data_dir: str) -> dict:
    """Return the squared error relative to a seasonal naive baseline that repeats the last week."""
    ((row_count, series_count, invalid_count, error, baseline_error),) = query(
        """
        WITH daily AS (SELECT [country, category] AS series, sale_date, count(*) AS sales FROM sold GROUP BY ALL),
            compared AS (
                SELECT found.*, coalesce(actual.sales, 0) AS actual, coalesce(last_week.sales, 0) AS baseline
                FROM found
                LEFT JOIN daily AS actual ON actual.series = [country, category] AND actual.sale_date = found.sale_date
                LEFT JOIN daily AS last_week
                    ON last_week.series = [country, category]
                    AND last_week.sale_date = DATE '2025-08-25' + ((found.sale_date - DATE '2025-09-01') % 7)::INTEGER
            )
        SELECT
            count(*),
            (SELECT count(DISTINCT series) FROM daily WHERE sale_date < '2025-09-01'),
            count(*) FILTER (actual != actual_sales OR (isfinite(forecast_sales) AND forecast_sales >= 0) IS NOT TRUE),
            sum((forecast_sales - actual) ** 2),
            sum((baseline - actual) ** 2)
        FROM compared
        """,
        found=result.toArrow(),
        sold=run_sql(load_sql_definition("sales_current"), data_dir),
    )
    assert (row_count, invalid_count) == (28 * series_count, 0)
    return {"error_ratio": error / baseline_error}


def evaluate_category_predictions(result: DataFrame) -> dict:
    predictions = result.toPandas()
    held_out = predictions[predictions.role == "test"]
    return {
        "held_out": len(held_out),
        "accuracy": (held_out.category == held_out.predicted_category).mean(),
    }
