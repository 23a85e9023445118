"""Check that models beat simple baselines on held-out data, avoid data leakage and handle edge cases."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests import accuracy, odd_shop
from tests.support import (
    create_df,
    collect_sorted_rows,
    get_test_data_dir,
    write_tables,
)
from tillroll.defaults import CATEGORIES
from tillroll.models.categories import product_category_repair, predict_categories
from tillroll.models.forecast import demand_forecast, forecast_sales
from tillroll.models.recommendations import (
    learn_tastes,
    product_recommendations,
    recommend,
)
from tillroll.models.repeat_purchase import repeat_purchase_scores
from tillroll.models.segments import customer_segments, segment_customers


@pytest.fixture(scope="module")
def sample_dir() -> str:
    return get_test_data_dir("sf0.01")


def write_shop_before_cutoff(tmp_path, cutoff: date) -> str:
    """Write the edge-case dataset without sales on or after ``cutoff``. Sale IDs are made unique so no row corrects another."""
    tables = odd_shop.tables()
    sales = [(sale_id, *row[1:]) for sale_id, row in enumerate(tables["raw_sales"])]
    tables["raw_sales"] = [row for row in sales if row[4] is None or row[4] < cutoff]
    return write_tables(tmp_path / cutoff.isoformat(), **tables)


def test_segments_are_more_compact_than_single_score_baselines(spark, sample_dir):
    metrics = accuracy.evaluate_segments(
        customer_segments(spark, sample_dir), sample_dir
    )
    assert metrics["used"] == [0, 1, 2, 3, 4]
    assert metrics["spread_ratio"] < 0.8 and metrics["at_nearest"] > 0.95


def test_identical_customers_share_a_segment_with_fewer_distinct_points_than_clusters(
    spark,
):
    rows = [
        (customer_id, 3, 1, Decimal(-5 if customer_id < 4 else 900))
        for customer_id in range(8)
    ]
    rfm_df = create_df(
        spark,
        rows,
        "customer_id long, recency_days long, frequency long, monetary decimal(38,2)",
    )
    assert [
        segment for _, segment in collect_sorted_rows(segment_customers(rfm_df))
    ] == [0] * 4 + [1] * 4


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    metrics = accuracy.evaluate_recommendations(
        product_recommendations(spark, sample_dir), sample_dir
    )
    assert metrics["hits"] >= 1.2 * metrics["baseline_hits"]


def test_recommendations_are_complete_and_ignore_held_out_sales(as_if_large, tmp_path):
    full_dir = write_shop_before_cutoff(tmp_path, date.max)
    train_dir = write_shop_before_cutoff(tmp_path, date(2025, 7, 1))
    recommendations_df = product_recommendations(as_if_large, full_dir)
    accuracy.evaluate_recommendations(recommendations_df, full_dir)
    assert collect_sorted_rows(recommendations_df) == collect_sorted_rows(
        product_recommendations(as_if_large, train_dir)
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(0)
    purchases = [
        (n // 12, 100 * rng.choice([n // 12 % 3] * 5 + [3]) + rng.randrange(30), n)
        for n in range(2400)
    ]
    history_df = create_df(
        spark, purchases, "customer_id long, product_id long, sale_id long"
    )
    history_df = history_df.withColumn("sale_date", lit(date(2025, 1, 1)))
    product_clusters = dict(learn_tastes(history_df).collect())
    purchased_pairs = {row[:2] for row in purchases}
    buyer_counts = Counter(product for _, product in purchased_pairs)
    cluster_totals = Counter(
        product_clusters[product] for _, product in purchased_pairs
    )
    affinity = Counter(
        (customer, product_clusters[product]) for customer, product in purchased_pairs
    )
    expected = []
    for customer in range(200):
        scores = {
            candidate: affinity[customer, cluster] ** 2
            * (buyer_counts[candidate] / cluster_totals[cluster])
            for candidate, cluster in product_clusters.items()
        }
        ranked = sorted(
            scores,
            key=lambda candidate: (
                -scores[candidate],
                0 if scores[candidate] else -buyer_counts[candidate],
                candidate,
            ),
        )
        recommendations = [
            product for product in ranked if (customer, product) not in purchased_pairs
        ][:10]
        expected += [
            (customer, rank, product) for rank, product in enumerate(recommendations, 1)
        ]
    assert collect_sorted_rows(recommend(history_df)) == expected
    assert sum(
        product // 100 == customer % 3 for customer, _, product in expected
    ) > 0.8 * len(expected)


def test_recommends_remaining_products_when_customer_has_purchased_nearly_all(spark):
    purchases = [(1, product) for product in range(25_000)] + [
        (2, product) for product in (0, 25_000, 25_001)
    ]
    history_df = create_df(spark, purchases, "customer_id long, product_id long")
    recommendations_df = recommend(
        history_df.withColumns(
            {"sale_date": lit(date(2025, 1, 1)), "sale_id": col("product_id")}
        )
    )
    assert collect_sorted_rows(
        recommendations_df.where("customer_id = 1").select("product_id")
    ) == [(25_000,), (25_001,)]


def test_repeat_purchase_scores_meet_recency_baseline_auc_and_are_calibrated(
    spark, sample_dir
):
    metrics = accuracy.evaluate_repeat_purchases(
        repeat_purchase_scores(spark, sample_dir), sample_dir
    )
    assert metrics["area"] >= metrics["recency_area"] and abs(metrics["bias"]) < 0.05


def test_repeat_purchase_scores_ignore_held_out_sales(spark, tmp_path):
    full_dir = write_shop_before_cutoff(tmp_path, date.max)
    train_dir = write_shop_before_cutoff(tmp_path, date(2025, 7, 1))
    scores_df = repeat_purchase_scores(spark, full_dir)
    accuracy.evaluate_repeat_purchases(scores_df, full_dir)
    expected = dict(
        collect_sorted_rows(
            repeat_purchase_scores(spark, train_dir).select(
                "customer_id", "probability"
            )
        )
    )
    assert dict(
        collect_sorted_rows(scores_df.select("customer_id", "probability"))
    ) == pytest.approx(expected)


def test_forecasts_beat_seasonal_naive_baseline(spark, sample_dir):
    assert (
        accuracy.evaluate_forecast(demand_forecast(spark, sample_dir), sample_dir)[
            "error_ratio"
        ]
        < 0.75
    )


def test_forecasts_use_old_sales_and_ignore_placeholder_dates(spark):
    cutoff = date(2025, 9, 1)

    def compute_mean_forecasts(*sales: tuple) -> dict[str, float]:
        sales_df = create_df(spark, sales, "country string, sale_date date").withColumn(
            "category", lit("Home")
        )
        return dict(
            forecast_sales(sales_df, cutoff)
            .groupBy("country")
            .avg("forecast_sales")
            .collect()
        )

    steady_sales = [
        ("steady", cutoff - timedelta(days_ago)) for days_ago in range(1, 15)
    ]
    assert compute_mean_forecasts(
        *steady_sales, ("steady", date(1970, 1, 1))
    ) == pytest.approx({"steady": 1})
    assert (
        compute_mean_forecasts(*steady_sales, ("old", cutoff - timedelta(500)))["old"]
        > 0
    )


def test_forecasts_ignore_held_out_sales(spark, tmp_path):
    full_dir = write_shop_before_cutoff(tmp_path, date.max)
    train_dir = write_shop_before_cutoff(tmp_path, date(2025, 9, 1))
    forecasts_df = demand_forecast(spark, full_dir)
    accuracy.evaluate_forecast(forecasts_df, full_dir)
    actual, expected = (
        collect_sorted_rows(df.drop("actual_sales"))
        for df in (forecasts_df, demand_forecast(spark, train_dir))
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_category_predictions_are_accurate_on_held_out_products(spark, sample_dir):
    metrics = accuracy.evaluate_category_predictions(
        product_category_repair(spark, sample_dir)
    )
    assert metrics["held_out"] >= 100 and metrics["accuracy"] >= 0.9


def test_categories_are_learned_from_training_rows_only(spark):
    rows = [
        (1, "Red Kettle", "Home"),
        (2, "Red Novel", "Books"),
        (3, "Blue Kettle", "Misc"),
        (-5, "Novel", "Sports"),
        (10, "Novel", "Sports"),
        (11, "", "Home"),
        (12, None, None),
        (13, "?!", None),
    ]
    products_df = create_df(
        spark, rows, "product_id long, name string, category string"
    )
    predictions = {
        row.product_id: (row.role, row.predicted_category)
        for row in predict_categories(products_df).collect()
    }
    assert predictions[-5] == predictions[10] == ("test", "Books") and predictions[
        3
    ] == ("repair", "Home")
    assert (
        predictions[11] == predictions[12] == ("unnamed", None)
        and predictions[13][1] in CATEGORIES
    )
    untrained_df = predict_categories(products_df.where("product_id NOT IN (1, 2)"))
    assert {row.predicted_category for row in untrained_df.collect()} == {None}
