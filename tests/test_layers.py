"""Tests for the silver and gold layers, using small datasets with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from tests.support import (
    create_df,
    get_query_plan,
    collect_sorted_rows,
    get_test_data_dir,
)
from tillroll.functions.money import MONEY_TYPE, cast_decimals_to_double, format_dollars
from tillroll.jobs import JOBS
from tillroll.layers import gold
from tillroll.layers.bronze import Bronze
from tillroll.layers.silver import (
    clean_customers,
    clean_products,
    aggregate_enriched_sales,
)
from tillroll.operators.skew import Salting
from tillroll.quality.suites import SALES_SILVER
from tillroll.quality.validation import validate
from tillroll.schemas import BRONZE_SCHEMAS, ENTITIES

LINEAGE = ("file", datetime(2025, 1, 1))
DAY = date(2025, 1, 1)


def make_bronze(spark, customers=(), products=(), sales=()) -> Bronze:
    tables = zip(ENTITIES, (customers, products, sales), strict=True)
    return Bronze(
        *(
            create_df(spark, [(*row, *LINEAGE) for row in rows], BRONZE_SCHEMAS[entity])
            for entity, rows in tables
        )
    )


def test_customers_are_normalised_before_deduplication(spark):
    raw_rows = [
        (1, " o'KEL-ra  dux\tjr ", " côte ", " A@Shop.Example "),
        (1, "O'kel-ra  Dux\tJR", "CÔTE", "a@shop.example"),
        (1, None, "  ", ""),
        (None, "no id", "x", "b@shop.example"),
        (2, "no mail", "x", None),
    ]
    assert collect_sorted_rows(
        clean_customers(make_bronze(spark, customers=raw_rows).customers)
    ) == [
        (1, None, "", ""),
        (1, "O'kel-ra  Dux\tjr", "CÔTE", "a@shop.example"),
    ]


def test_prices_are_filtered_before_decimal_half_up_rounding(spark):
    prices = (1.005, 2.675, 0.004, 0.0, -1.0, None, 1e300)
    raw_df = make_bronze(
        spark,
        products=[
            (product_id, "a", "b", price) for product_id, price in enumerate(prices)
        ],
    ).products
    assert collect_sorted_rows(
        clean_products(raw_df).select("product_id", "price")
    ) == [(0, 1.01), (1, 2.68), (2, 0.0), (6, 1e300)]


def test_cleaning_is_idempotent(spark, odd_dir):
    bronze = Bronze.of(spark, odd_dir)
    customers = clean_customers(bronze.customers)
    products = clean_products(bronze.products).where("price > 0")
    assert collect_sorted_rows(clean_customers(customers)) == collect_sorted_rows(
        customers
    )
    assert collect_sorted_rows(clean_products(products)) == collect_sorted_rows(
        products
    )


def test_gold_counts_each_sale_once_per_version_pair(spark):
    bronze = make_bronze(
        spark,
        customers=[
            (1, "a", "x", "one"),
            (1, "a", "x", "two"),
            (1, "a", None, "one"),
            (2, "idle", "y", "e"),
        ],
        products=[(1, "p", "c", 0.1), (1, "q", "c", 0.2)],
        sales=[
            (10, 1, 1, 3, DAY),
            (11, 1, 1, None, None),
            (None, 1, 1, 5, DAY),
            (12, 9, 1, 5, DAY),
        ],
    )
    source = gold.GoldSource.of(bronze)
    # Sale 10 contributes 3 * (0.1 + 0.2) for each of three customer versions, totalling 2.70 in silver.
    assert collect_sorted_rows(
        cast_decimals_to_double(gold.sum_by_country(source))
    ) == [(None, 2.7, 2, 1), ("X", 5.4, 2, 1)]
    customers = gold.sum_by_customer(source)
    assert collect_sorted_rows(cast_decimals_to_double(customers)) == [
        (1, "A", None, 12, 2.7, DAY),
        (1, "A", "X", 24, 5.4, DAY),
    ]
    products = gold.sum_by_product(source.product_totals(), source.products)
    assert collect_sorted_rows(cast_decimals_to_double(products)) == [
        ("P", "C", 18, 2.7),
        ("Q", "C", 18, 2.7),
    ]


def test_gold_and_validation_avoid_join_fan_out_with_many_versions(spark):
    """Materialising the full join would produce 2,000 ** 4 rows."""
    indices = range(2000)
    bronze = make_bronze(
        spark,
        customers=[(1, "a", "x", f"mail {n}") for n in indices],
        products=[(1, "p", "c", n + 1.0) for n in indices],
        sales=[(n, 1, 1, 1, DAY) for n in indices],
    )
    (row,) = gold.sum_by_customer(gold.GoldSource.of(bronze)).collect()
    assert (row.number_of_purchases, row.total_spent) == (
        2000**4,
        2000**3 * sum(n + 1 for n in indices),
    )
    validation_df = validate(aggregate_enriched_sales(bronze), SALES_SILVER).select(
        "element_count", "unexpected_count"
    )
    assert set(collect_sorted_rows(validation_df)) == {(2000**3, 0)}


def test_customer_with_many_countries_does_not_fan_out_sales(as_if_large):
    """A naive join would produce four billion rows. Sale 0 is a hot key, and sale 5 has two customers."""
    bronze = make_bronze(
        as_if_large,
        customers=[(1, "guest", f"{n}", "mail") for n in range(20_000)]
        + [(2, "b", "0", "m"), (2, "b", "X", "m")],
        products=[(1, "p", "c", 1.0)],
        sales=[(n if n % 2 else 0, 1, 1, 1, DAY) for n in range(200_000)]
        + [(n, 2, 1, 0, DAY) for n in (-1, 0, 5)],
    )
    country_rows = gold.sum_by_country(gold.GoldSource.of(bronze)).collect()
    metrics = {country: tuple(values) for country, *values in country_rows}
    assert (metrics.pop("0"), metrics.pop("X")) == ((4 * 10**9, 100_002, 2), (0, 3, 1))
    assert len(metrics) == 19_999 and set(metrics.values()) == {(4 * 10**9, 100_001, 1)}


def test_customer_with_many_names_is_distributed_across_partitions(as_if_large):
    bronze = make_bronze(
        as_if_large,
        customers=[(1, f"guest {n}", "x", "mail") for n in range(2000)],
        products=[(1, "p", "c", 1.0)],
        sales=[(1, 1, 1, 1, DAY)],
    )
    activity_df = gold.sum_by_customer(gold.GoldSource.of(bronze))
    partition_counts = [
        count
        for _, count in activity_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 2000 and max(partition_counts) < 1000


def test_products_are_stored_and_returned_by_descending_revenue(spark, warehouse):
    returned_df = gold.top_products(spark, get_test_data_dir("sf0.001"), warehouse.root)
    stored_df = warehouse.read(gold.TOP_PRODUCTS).withColumn("file", input_file_name())
    for rows in (
        returned_df.collect(),
        sorted(stored_df.collect(), key=lambda row: row.file),
    ):
        revenues = [row.total_revenue for row in rows if row.total_revenue is not None]
        assert revenues == sorted(revenues, reverse=True)


def test_gold_uses_column_pruning_and_predicate_pushdown(session):
    source = gold.GoldSource.of(Bronze.of(session, get_test_data_dir("sf0.001")))
    plan = get_query_plan(source.product_totals())
    assert (
        "ReadSchema: struct<sale_id:bigint,customer_id:bigint,product_id:bigint,quantity:bigint>"
        in plan
    )
    assert "IsNotNull(sale_id)" in plan and "GreaterThan(price,0.0)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "top_products",
        "client_activity",
        "approx_sales_by_country",
        "revenue_as_of_sale",
        "product_flow_rank",
    ],
)
def test_hot_key_detection_scans_stored_tables_without_shuffle(
    as_if_large, odd_dir, monkeypatch, name
):
    plans = []

    def capture_plan(facts, key):
        plans.append(get_query_plan(facts))
        return Salting(key, [], [])

    monkeypatch.setattr(Salting, "measure", capture_plan)
    JOBS[name](as_if_large, odd_dir)
    assert plans and not any("Exchange" in plan for plan in plans)


def test_format_dollars(spark):
    amounts_df = create_df(
        spark, [("1234.5",), ("0",), ("-7",), ("90071992547409.93",)], "amount string"
    )
    formatted_df = amounts_df.select(format_dollars(col("amount").cast(MONEY_TYPE)))
    assert collect_sorted_rows(formatted_df) == [
        ("$-7.00",),
        ("$0.00",),
        ("$1,234.50",),
        ("$90,071,992,547,409.93",),
    ]
