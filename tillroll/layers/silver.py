"""Silver layer: cleaned customers and products, and sales joined with both.

Cleaning drops exact duplicates but does not deduplicate by id. Each id keeps all of its distinct versions,
so a sale joins to every version of its customer and of its product. See ``history.current`` for the
alternative with one row per sale.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.functions.money import cast_decimals_to_double, to_money, round_price
from tillroll.functions.text import lower_case, title_case, upper_case
from tillroll.layers.bronze import Bronze, read_bronze
from tillroll.operators.popular import popular_join
from tillroll.operators.skew import skew_join
from tillroll.operators.weighted import WEIGHT_COLUMN
from tillroll.schemas import RECORD_SCHEMAS, SALE_COLUMNS
from tillroll.storage.warehouse import Snapshot, Transaction, Warehouse

CUSTOMERS_CLEAN = "silver.customers_clean"
PRODUCTS_CLEAN = "silver.products_clean"
SALES_ENRICHED = "silver.sales_enriched"


class Silver(NamedTuple):
    """The three silver tables."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame

    @classmethod
    def from_warehouse(cls, snapshot: Snapshot) -> Silver:
        return cls(
            *(
                snapshot.read(table)
                for table in (CUSTOMERS_CLEAN, PRODUCTS_CLEAN, SALES_ENRICHED)
            )
        )


def tidy_customers(raw: DataFrame) -> DataFrame:
    """Filter to rows with an id and an email, and normalise their text. Keeps lineage columns and duplicates."""
    return raw.where(
        col("customer_id").isNotNull() & col("email").isNotNull()
    ).withColumns(
        {
            "name": title_case("name"),
            "country": upper_case("country"),
            "email": lower_case("email"),
        }
    )


def tidy_products(raw: DataFrame) -> DataFrame:
    """Filter to rows with an id and a positive price, and normalise them. Keeps lineage columns and duplicates.

    The filter runs before rounding, so 0.004 passes and rounds to 0. The quality gate catches this case.
    """
    return raw.where(col("product_id").isNotNull() & (col("price") > 0)).withColumns(
        {
            "name": title_case("name"),
            "category": title_case("category"),
            "price": round_price("price"),
        }
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    return tidy_customers(raw).select(*RECORD_SCHEMAS["customers"].names).distinct()


def clean_products(raw: DataFrame) -> DataFrame:
    return tidy_products(raw).select(*RECORD_SCHEMAS["products"].names).distinct()


def count_customer_versions(customers: DataFrame) -> DataFrame:
    """Count the cleaned ``versions`` of each customer."""
    return customers.groupBy("customer_id").agg(count("*").alias("versions"))


def filter_sales_with_id(raw: DataFrame) -> DataFrame:
    """Select the business columns of sales with a non-null id. Only these sales reach silver."""
    return raw.where(col("sale_id").isNotNull()).select(*SALE_COLUMNS)


def filter_visits(raw: DataFrame) -> DataFrame:
    """Return sales with a non-null id, customer and date. The product may be null."""
    return filter_sales_with_id(raw).where(
        col("customer_id").isNotNull() & col("sale_date").isNotNull()
    )


def filter_purchases(raw: DataFrame) -> DataFrame:
    """Return sales with a non-null id, customer, date and product, regardless of quantity."""
    return filter_visits(raw).where(col("product_id").isNotNull())


def enrich_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join each sale to every matching customer and product row. ``total_amount`` remains an exact decimal."""
    # Sales that need a ``keys_like`` proxy are too expensive to recompute for each branch of ``popular_join``.
    join_fn, keys_like = (
        (popular_join, sales) if keys_like is None else (skew_join, keys_like)
    )
    customer_dim = customers.select(
        "customer_id", col("name").alias("customer_name"), "country"
    )
    product_dim = products.select(
        "product_id",
        col("name").alias("product_name"),
        "category",
        to_money("price").alias("price"),
    )
    # Join customers first: that join is more likely to shuffle, and the sales rows are still narrow.
    customer_sales = join_fn(
        filter_sales_with_id(sales), customer_dim, "customer_id", keys_like=keys_like
    )
    return join_fn(
        customer_sales, product_dim, "product_id", keys_like=keys_like
    ).select(
        "sale_id",
        "sale_date",
        "customer_id",
        "customer_name",
        "country",
        "product_id",
        "product_name",
        "category",
        "quantity",
        (col("quantity") * col("price")).alias("total_amount"),
    )


def aggregate_enriched_sales(bronze: Bronze) -> DataFrame:
    """Return the enriched sales as weighted rows, for checks and reports on quantities and amounts.

    There is one row per product version and quantity. ``WEIGHT_COLUMN`` holds the number of enriched rows it
    represents, and ``sale_id`` and ``customer_id`` are the minimums over those rows. Sales are not fanned out
    across versions, so customers and products with many versions cost no more than others.
    """
    version_counts = count_customer_versions(clean_customers(bronze.customers))
    weighted_sales = (
        skew_join(filter_sales_with_id(bronze.sales), version_counts, "customer_id")
        .groupBy("product_id", "quantity")
        .agg(
            F.min("sale_id").alias("sale_id"),
            F.min("customer_id").alias("customer_id"),
            F.sum("versions").alias(WEIGHT_COLUMN),
        )
    )
    product_dim = clean_products(bronze.products).select(
        "product_id", "category", to_money("price").alias("price")
    )
    # Both sides are shuffled only for this join, so adaptive query execution can split a skewed product partition.
    return (
        weighted_sales.join(product_dim, "product_id")
        .withColumn("total_amount", col("quantity") * col("price"))
        .drop("price")
    )


def write_dimensions(
    transaction: Transaction, customers: DataFrame, products: DataFrame
) -> list[DataFrame]:
    """Overwrite the cleaned customer and product dimensions, and return the stored tables."""
    return transaction.together(
        lambda: transaction.replace(CUSTOMERS_CLEAN, customers),
        lambda: transaction.replace(PRODUCTS_CLEAN, products),
    )


def refresh_dimensions(warehouse: Warehouse, bronze: Bronze) -> list[DataFrame]:
    """Rebuild and commit only the customer and product dimensions, for streaming lookups."""
    with warehouse.transaction() as transaction:
        return write_dimensions(
            transaction,
            clean_customers(bronze.customers),
            clean_products(bronze.products),
        )


def write_silver(
    transaction: Transaction,
    customers: DataFrame,
    products: DataFrame,
    sales: DataFrame,
) -> Silver:
    """Overwrite all three silver tables from cleaned customers, cleaned products and raw sales."""
    customers, products = write_dimensions(transaction, customers, products)
    enriched = transaction.replace(
        SALES_ENRICHED,
        cast_decimals_to_double(enrich_sales(sales, customers, products)),
    )
    return Silver(customers, products, enriched)


def rebuild_silver(transaction: Transaction, bronze: Bronze) -> Silver:
    return write_silver(
        transaction,
        clean_customers(bronze.customers),
        clean_products(bronze.products),
        bronze.sales,
    )


def customers_clean(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite silver customers: drop incomplete rows, normalise text and remove exact duplicates."""
    customers = clean_customers(
        read_bronze(spark, data_dir, warehouse_dir, "customers")
    )
    return Warehouse.at(spark, warehouse_dir).publish(CUSTOMERS_CLEAN, customers)


def products_clean(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite silver products: drop unpriced rows, normalise text and prices, and remove exact duplicates."""
    products = clean_products(read_bronze(spark, data_dir, warehouse_dir, "products"))
    return Warehouse.at(spark, warehouse_dir).publish(PRODUCTS_CLEAN, products)


def sales_enriched(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver layer in one commit, and return the sales enriched with customer, product and amount."""
    with Warehouse.at(spark, warehouse_dir).transaction() as transaction:
        return rebuild_silver(
            transaction, Bronze.of(spark, data_dir, warehouse_dir)
        ).sales
