"""Check that approximate results stay within their documented error bounds."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.accuracy import run_reference_query
from tests.support import run_sql, get_test_data_dir
from tillroll.analytics import estimates


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else get_test_data_dir("sf0.01")


def assert_estimates_within_tolerance(
    approx_pdf: pd.DataFrame,
    exact_pdf: pd.DataFrame,
    key: str,
    approx_columns: list[str],
) -> None:
    approx_pdf, exact_pdf = (
        pdf.sort_values(key, ignore_index=True) for pdf in (approx_pdf, exact_pdf)
    )
    pd.testing.assert_frame_equal(
        approx_pdf.drop(columns=approx_columns),
        exact_pdf.drop(columns=approx_columns),
        check_exact=True,
    )
    for column in approx_columns:
        assert (approx_pdf[column] >= 1).all()
        assert (
            (approx_pdf[column] - exact_pdf[column]).abs()
            <= (0.05 * exact_pdf[column]).clip(lower=2)
        ).all()


def test_distinct_counts_by_country(spark, data_dir):
    approx_pdf = estimates.approx_sales_by_country(spark, data_dir).toPandas()
    exact_pdf = run_reference_query("sales_by_country", data_dir)
    assert_estimates_within_tolerance(
        approx_pdf, exact_pdf, "country", ["number_of_sales", "number_of_customers"]
    )


def test_active_customers(spark, data_dir):
    approx_pdf = estimates.approx_active_customers(spark, data_dir).toPandas()
    exact_pdf = run_reference_query("active_customers", data_dir)
    assert_estimates_within_tolerance(
        approx_pdf,
        exact_pdf,
        "sale_date",
        ["customers_1d", "customers_7d", "customers_30d"],
    )


def test_amount_percentiles(spark, data_dir):
    sales = run_reference_query("sales_enriched", data_dir).dropna(
        subset="total_amount"
    )
    approx_rows = estimates.approx_amount_percentiles(spark, data_dir).collect()
    assert sum(row.amounts for row in approx_rows) == len(sales)
    for row in approx_rows:
        amounts = sales.total_amount[
            (
                sales.category.isna()
                if row.category is None
                else sales.category == row.category
            )
        ]
        assert (row.amounts, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts.min(),
            amounts.max(),
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (amounts == value).any()
            assert (amounts < value).mean() <= quantile + 0.002 and (
                amounts <= value
            ).mean() >= quantile - 0.002


def test_heavy_keys(spark, data_dir):
    sales = run_sql("SELECT customer_id, product_id FROM raw_sales", data_dir)
    approx_rows = estimates.approx_heavy_keys(spark, data_dir).collect()
    for column in sales.column_names:
        counts = pd.Series(sales[column].drop_null()).value_counts()
        total = counts.sum()
        reported = {
            row.id_value: row for row in approx_rows if row.column_name == column
        }
        assert (
            set(counts.index[counts >= 0.005 * total])
            <= set(reported)
            <= set(counts.index[counts >= 0.0025 * total])
        )
        for key, row in reported.items():
            assert (
                row.total_rows == total
                and abs(row.estimated_rows - counts[key]) <= 0.001 * total
            )
