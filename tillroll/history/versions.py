"""Customer history (SCD Type 2), price history and point-in-time valuation of sales.

Loads are first deduplicated to one row per id and day. This bounds each id's window partition by the
number of days, however often the id was loaded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillroll.functions.dates import month_start
from tillroll.functions.money import cast_decimals_to_double, to_money, sum_money
from tillroll.history.current import CUSTOMERS, PRODUCTS, SALES
from tillroll.layers.bronze import Bronze, read_bronze
from tillroll.layers.silver import filter_sales_with_id
from tillroll.operators.as_of import as_of_join
from tillroll.storage.warehouse import Warehouse

CUSTOMER_HISTORY = "silver.customer_history"


def build_customer_scd2(raw_customers: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per customer version. ``valid_to`` is exclusive, and null for the current version."""
    window = Window.partitionBy("customer_id").orderBy("load_date")
    attributes = struct("name", "country", "email")
    changes = (
        CUSTOMERS.per_day(raw_customers)
        .withColumn("changed", ~attributes.eqNullSafe(lag(attributes).over(window)))
        .where("changed")
    )
    return changes.select(
        "customer_id",
        row_number().over(window).cast("long").alias("version_no"),
        "name",
        "country",
        "email",
        col("load_date").alias("valid_from"),
        lead("load_date").over(window).alias("valid_to"),
    )


def daily_prices(raw_products: DataFrame) -> DataFrame:
    """Return the latest ``price`` for each product and ``load_date``."""
    return PRODUCTS.per_day(raw_products).select("product_id", "load_date", "price")


def price_as_of_sale(raw_sales: DataFrame, raw_products: DataFrame) -> DataFrame:
    prices = daily_prices(raw_products).withColumnRenamed("price", "unit_price")
    sales = filter_sales_with_id(raw_sales).select(
        "sale_id", "product_id", "sale_date", "quantity"
    )
    priced_sales = as_of_join(
        sales, prices, "product_id", fact_time="sale_date", version_time="load_date"
    )
    return cast_decimals_to_double(
        priced_sales.withColumn(
            "total_amount", col("quantity") * to_money("unit_price")
        )
    )


def compute_point_in_time_revenue(bronze: Bronze) -> DataFrame:
    """Aggregate deduplicated sales by country and month, using the country and price as of the sale date.

    ``moved_sales`` counts sales whose customer has since changed country. Reports on the latest records attribute
    these to the new country, and value all sales as ``revenue_at_current_prices`` does. Values are not backfilled:
    sales before a product's first price are ``unpriced_sales`` and are excluded from both revenue columns, and
    sales before a customer's first load are ``unplaced_sales`` and have a null country. Sales with no date, or
    whose customer or product was never loaded, are dropped.
    """
    countries = _with_historical_and_current(
        CUSTOMERS.per_day(bronze.customers), "customer_id", "country"
    )
    prices = _with_historical_and_current(
        daily_prices(bronze.products).withColumn("price", to_money("price")),
        "product_id",
        "price",
    )
    sales = filter_sales_with_id(SALES.of(bronze.sales)).dropna(subset="sale_date")
    for join_key, versions in (("customer_id", countries), ("product_id", prices)):
        sales = as_of_join(
            sales, versions, join_key, "sale_date", "since", keys_like=bronze.sales
        )
    sales = sales.dropna(subset=["had_country", "had_price"])
    monthly_revenue = sales.groupBy(
        "country", month_start("sale_date").alias("sale_month")
    ).agg(
        count("*").alias("number_of_sales"),
        count_if(
            col("had_country") & ~col("country").eqNullSafe(col("current_country"))
        ).alias("moved_sales"),
        count_if(~col("had_country")).alias("unplaced_sales"),
        count_if(~col("had_price")).alias("unpriced_sales"),
        sum_money(col("quantity") * col("price")).alias("revenue"),
        sum_money(expr("if(had_price, quantity * current_price, NULL)")).alias(
            "revenue_at_current_prices"
        ),
    )
    return cast_decimals_to_double(monthly_revenue)


def _with_historical_and_current(
    daily_records: DataFrame, key: str, column: str
) -> DataFrame:
    """Return each daily value of ``column`` with its effective date (``since``) and the id's current value.

    A sentinel row per id covers dates before its first load, with a null value and ``had_<column>`` set to false.
    """
    window = Window.partitionBy(key).orderBy("load_date")
    current_value = last(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    history = daily_records.withColumns(
        {f"current_{column}": current_value, "is_first": row_number().over(window) == 1}
    )
    was_loaded = col(f"had_{column}")
    with_sentinel = history.withColumn(
        f"had_{column}", explode(lit([True, False]))
    ).where(was_loaded | col("is_first"))
    valid_from = when(was_loaded, col("load_date")).otherwise(
        lit(date.min.isoformat()).cast("date")
    )
    return with_sentinel.select(
        key,
        valid_from.alias("since"),
        when(was_loaded, col(column)).alias(column),
        f"current_{column}",
        was_loaded,
    )


def customer_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and publish the SCD Type 2 customer table, with no gaps or overlaps between versions."""
    versions = build_customer_scd2(
        read_bronze(spark, data_dir, warehouse_dir, "customers")
    )
    return Warehouse.at(spark, warehouse_dir).publish(CUSTOMER_HISTORY, versions)


def sales_priced_as_of(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Price each sale as of its sale date, so later price changes do not affect it."""
    sales, products = (
        read_bronze(spark, data_dir, warehouse_dir, entity)
        for entity in ("sales", "products")
    )
    return price_as_of_sale(sales, products)


def revenue_as_of_sale(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report point-in-time monthly revenue per country, and the impact of later country and price changes."""
    return compute_point_in_time_revenue(Bronze.of(spark, data_dir, warehouse_dir))
