"""The four built-in suites for bronze, silver and gold. They report failures; only the quality gate blocks the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.defaults import CATEGORIES, EMAIL_PATTERN
from tillroll.functions.dates import load_date
from tillroll.functions.text import anchor_pattern
from tillroll.layers.bronze import Bronze, read_bronze
from tillroll.layers.gold import GoldSource, sum_by_country
from tillroll.layers.silver import aggregate_enriched_sales
from tillroll.operators.frames import union_by_name
from tillroll.quality.rules import Between, InSet, MatchesRegex, NotNull, Suite, Unique
from tillroll.quality.validation import get_failing_rows, validate
from tillroll.storage.warehouse import Warehouse

FAILED_CUSTOMERS = "quarantine.failed_customers"

# Customer rules, keyed by the name of the flag column that marks a violation.
CUSTOMER_FLAGS = {
    "id_repeated": Unique("customer_id"),
    "id_null": NotNull("customer_id"),
    "name_null": NotNull("name"),
    "email_malformed": MatchesRegex("email", anchor_pattern(EMAIL_PATTERN)),
}
CUSTOMERS_BRONZE = Suite("customers_bronze", tuple(CUSTOMER_FLAGS.values()))
PRODUCTS_BRONZE = Suite(
    "products_bronze", (Between("price", 0, 10_000), InSet("category", CATEGORIES))
)
SALES_SILVER = Suite(
    "sales_enriched_silver",
    (
        NotNull("sale_id"),
        NotNull("customer_id"),
        NotNull("product_id"),
        NotNull("total_amount"),
        Between("total_amount", min_value=0),
        Between("quantity", 1, 100),
    ),
)
COUNTRIES_GOLD = Suite(
    "sales_by_country_gold",
    (Between("total_sales", min_value=0), Between("number_of_customers", min_value=1)),
)


def built_in_checks(bronze: Bronze) -> dict[Suite, DataFrame]:
    """Map each built-in suite to the table that it validates."""
    return {
        CUSTOMERS_BRONZE: bronze.customers,
        PRODUCTS_BRONZE: bronze.products,
        SALES_SILVER: aggregate_enriched_sales(bronze),
        COUNTRIES_GOLD: sum_by_country(GoldSource.of(bronze)),
    }


def expect_customers_bronze(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate bronze customers: unique non-null IDs, non-null names and well-formed email addresses."""
    return validate(
        read_bronze(spark, data_dir, warehouse_dir, "customers"), CUSTOMERS_BRONZE
    )


def expect_products_bronze(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate bronze products: prices from 0 to 10,000 and categories in the allowed set."""
    return validate(
        read_bronze(spark, data_dir, warehouse_dir, "products"), PRODUCTS_BRONZE
    )


def expect_sales_enriched(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate silver sales: non-null IDs and amounts, non-negative amounts and quantities from 1 to 100."""
    return validate(
        aggregate_enriched_sales(Bronze.of(spark, data_dir, warehouse_dir)),
        SALES_SILVER,
    )


def expect_sales_by_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the gold country table: non-negative revenue and at least one customer per country."""
    return validate(
        sum_by_country(GoldSource.of(Bronze.of(spark, data_dir, warehouse_dir))),
        COUNTRIES_GOLD,
    )


def expectations_by_load_day(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate customers and products separately for each load date, to show when data quality degraded."""
    bronze = Bronze.of(spark, data_dir, warehouse_dir)
    return union_by_name(
        validate(
            bronze.customers.withColumn("load_date", load_date()),
            CUSTOMERS_BRONZE,
            by=["load_date"],
        ),
        validate(
            bronze.products.withColumn("load_date", load_date()),
            PRODUCTS_BRONZE,
            by=["load_date"],
        ),
    )


def expectation_failed_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the bronze customers that fail validation, flagging the rules that each row violates."""
    failed_df = get_failing_rows(
        read_bronze(spark, data_dir, warehouse_dir, "customers").drop("loaded_at"),
        CUSTOMER_FLAGS,
    )
    return Warehouse.at(spark, warehouse_dir).publish(FAILED_CUSTOMERS, failed_df)
