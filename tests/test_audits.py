"""Tests for audits and returns, using small synthetic datasets with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

from tests.support import create_df, collect_sorted_rows
from tillroll.analytics.returns import returns_by_product
from tillroll.audits.resends import (
    classify_deliveries,
    find_unloaded_lines,
    count_resent_by_file,
)
from tillroll.layers.bronze import Bronze
from tillroll.quality.drift import compute_bronze_drift
from tillroll.schemas import BRONZE_SCHEMAS, INPUT_SCHEMAS


def deliveries(spark, *files: tuple[str, str]):
    """Build a landing files DataFrame from (name, body) pairs given in arrival order."""
    rows = [
        (i, name, datetime(2025, 10, 1, i), body)
        for i, (name, body) in enumerate(files)
    ]
    return create_df(spark, rows, INPUT_SCHEMAS["landing_files"])


def test_returns_match_only_units_purchased_and_not_yet_returned(session):
    sales = {
        1: [(7, 1, 1), (7, -50, 2), (7, -50, 3), (7, -50, 3)],
        2: [(7, -1, 1), (7, 3, 2), (7, -2, 2), (7, -1, 8), (7, -1, 9)],
        3: [(7, 9, 1), (8, -1, 2), (None, 9, 1), (None, -1, 2), (7, -1, None)],
        4: [(7, 5, 1), (7, -2, 5), (7, -2, 5), (7, -2, 5)],
        5: [(7, 5, 1)],
    }
    rows = [
        (product_id, customer_id, quantity, day and date(2025, 1, day))
        for product_id in sales
        for customer_id, quantity, day in sales[product_id]
    ]
    result_df = returns_by_product(
        create_df(
            session,
            rows,
            "product_id long, customer_id long, quantity long, sale_date date",
        )
    )
    assert collect_sorted_rows(result_df.drop("return_rate")) == [
        (1, 1, 150, 3, 3, 149, 1.0),
        (2, 3, 5, 4, 2, 2, 2.0),
        (3, 18, 3, 3, 3, 3, None),
        (4, 5, 6, 3, 1, 1, 4.0),
    ]


def test_corrected_lines_are_listed_once_until_loaded_from_any_file(session):
    files_df = deliveries(
        session,
        ("sales_1.json", "a"),
        ("sales_1.json", "a\nsent anew\nstill missing"),
        ("sales_2.json", "sent anew"),
        ("sales_2.json", "still missing"),
        ("products.csv", "header\nstill missing"),
        ("products.csv", "other header\na"),
    )
    expected = [
        ("products", "products.csv", 5, "a"),
        ("sales", "sales_1.json", 1, "still missing"),
    ]
    assert collect_sorted_rows(find_unloaded_lines(files_df)) == expected


def test_classifies_deliveries_as_loaded_repeated_changed_or_unrouted(session):
    files_df = deliveries(
        session,
        ("sales.json", "é"),
        ("sales.json", "é"),
        ("sales.json", "new"),
        ("notes.txt", ""),
    )
    assert collect_sorted_rows(classify_deliveries(files_df).drop("file_name")) == [
        (0, "sales", 2, "loaded", 0),
        (1, "sales", 2, "repeated", 0),
        (2, "sales", 3, "changed", 0),
        (3, None, 0, "unrouted", None),
    ]


def test_row_counts_as_resent_only_if_present_in_earlier_file(session):
    files = {("z", 1): [1, 1, None], ("b", 2): [1, 1, None, 2], ("c", 3): [2]}
    rows = [
        (value, name, datetime(2025, 1, day))
        for (name, day), values in files.items()
        for value in values
    ]
    df = create_df(
        session, rows, "value long, source_file string, loaded_at timestamp_ntz"
    )
    assert collect_sorted_rows(count_resent_by_file(df)) == [
        ("b", 4, 3, 0.75),
        ("c", 1, 1, 1.0),
        ("z", 3, 0, 0.0),
    ]


def test_drift_is_total_variation_distance(session):
    countries_by_month = {1: "AABC", 2: "AAAAAAAB", 4: "C"}
    rows = [
        (1, "n", country, "e", "file", datetime(2025, month, 9))
        for month in countries_by_month
        for country in countries_by_month[month]
    ]
    bronze = Bronze(
        *(
            create_df(session, rows * (entity == "customers"), schema)
            for entity, schema in BRONZE_SCHEMAS.items()
        )
    )
    assert collect_sorted_rows(compute_bronze_drift(bronze)) == [
        ("raw_customers", "country", date(2025, 2, 1), 8, 0.375, "A", 0.5, 0.875)
    ]
