"""Backfill run metrics as of every past month end, without replaying each month.

Bronze is append-only, so each metric is a running total of deltas. A sale, customer version or product version
contributes its delta in the first month by which all the rows it depends on have been loaded. Deltas are summed
per month and then accumulated. Sales are scanned once per metric, regardless of the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    last_day,
    lit,
    struct,
    when,
)

from tillroll.functions.dates import load_date
from tillroll.functions.money import to_money, sum_money
from tillroll.layers.bronze import Bronze
from tillroll.layers.silver import tidy_customers, tidy_products
from tillroll.operators.frames import union_by_name
from tillroll.operators.shares import join_in_shares
from tillroll.operators.skew import skew_join
from tillroll.schemas import RECORD_SCHEMAS
from tillroll.storage.scratch import materialize


def month_end_metrics(bronze: Bronze) -> DataFrame:
    customers = materialize(
        _with_first_load_month(
            tidy_customers(bronze.customers), RECORD_SCHEMAS["customers"].names
        ),
        "customers",
    )
    products = materialize(
        _with_first_load_month(
            tidy_products(bronze.products), RECORD_SCHEMAS["products"].names
        ),
        "products",
    )
    demand = _monthly_demand_deltas(bronze.sales, customers)
    deltas = union_by_name(
        _monthly_revenue_deltas(demand, products),
        _monthly_group_deltas(
            products, "product_id", ["name", "category"], demand, "products"
        ),
        _monthly_group_deltas(
            customers,
            "customer_id",
            ["country"],
            _priced_sales(bronze.sales, products),
            "countries",
        ),
        _monthly_orphan_deltas(bronze),
    )
    monthly_deltas = deltas.groupBy("month").agg(
        count("countries").alias("countries"),
        sum_money("revenue").alias("revenue"),
        count("products").alias("products"),
        coalesce(F.sum("orphans"), lit(0)).alias("orphans"),
        bool_or("has_sales").alias("has_sales"),
    )
    # An unpartitioned window is safe here: there is only one row per month.
    cumulative_window = Window.orderBy("month")
    return (
        monthly_deltas.select(
            col("month").alias("run_date"),
            F.sum("countries").over(cumulative_window).alias("countries"),
            F.sum("revenue")
            .over(cumulative_window)
            .cast("double")
            .alias("total_revenue"),
            F.sum("products").over(cumulative_window).alias("products"),
            F.sum("orphans").over(cumulative_window).alias("orphan_sales"),
            "has_sales",
        )
        .where("has_sales")
        .drop("has_sales")
    )


def _load_month() -> Column:
    return last_day(load_date())


def _with_first_load_month(df: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate on ``columns`` and add each row's first load month as ``since``."""
    return df.groupBy(*columns).agg(F.min(_load_month()).alias("since"))


def _sales_with_load_month(raw_sales: DataFrame) -> DataFrame:
    return raw_sales.where(col("sale_id").isNotNull()).withColumn(
        "month", _load_month()
    )


def _monthly_demand_deltas(raw_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the ``units`` added per product and month. Each unit counts k * k times for a customer with k versions."""
    new_versions = customers.groupBy("customer_id", "since").agg(
        count("*").alias("added")
    )
    version_count = F.sum("added").over(
        Window.partitionBy("customer_id").orderBy("since")
    )
    prior_count = version_count - col("added")
    weights = new_versions.select(
        "customer_id",
        "since",
        (version_count * version_count - prior_count * prior_count).alias("weight"),
    )
    return (
        join_in_shares(_sales_with_load_month(raw_sales), weights, "customer_id")
        .groupBy("product_id", greatest("month", "since").alias("month"))
        .agg(F.sum(col("quantity") * col("weight")).alias("units"))
    )


def _monthly_revenue_deltas(demand: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue deltas. Both sides of the join have at most one row per product and month."""
    prices = products.groupBy("product_id", "since").agg(
        F.sum(to_money("price")).alias("price")
    )
    return demand.join(prices, "product_id").select(
        greatest("month", "since").alias("month"),
        (col("units") * col("price")).alias("revenue"),
    )


def _priced_sales(raw_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sale's customer ID and the first month by which both the sale and its product were loaded."""
    product_first_months = products.groupBy("product_id").agg(
        F.min("since").alias("since")
    )
    matched = join_in_shares(
        _sales_with_load_month(raw_sales), product_first_months, "product_id"
    )
    return matched.select("customer_id", greatest("month", "since").alias("month"))


def _monthly_group_deltas(
    versions: DataFrame,
    join_key: str,
    group_columns: list[str],
    sales: DataFrame,
    metric_name: str,
) -> DataFrame:
    """Emit a delta of 1 for each gold group in the first month that any of its versions has a sale."""
    first_sales = sales.groupBy(join_key).agg(F.min("month").alias("month"))
    first_month = F.min(greatest("month", "since"))
    versions_with_sales = skew_join(versions, first_sales, join_key)
    return (
        versions_with_sales.groupBy(*group_columns)
        .agg(first_month.alias("month"))
        .select("month", lit(1).alias(metric_name))
    )


def _monthly_orphan_deltas(bronze: Bronze) -> DataFrame:
    """Compute orphan count deltas. A sale is an orphan from its load month until its customer's first load month."""
    sales = bronze.sales.select("customer_id", _load_month().alias("month"))
    known_customers = _with_first_load_month(bronze.customers, ["customer_id"])
    sale_counts = (
        join_in_shares(sales, known_customers, "customer_id", "left")
        .groupBy("month", "since")
        .count()
    )
    resolved_count = when(col("since").isNotNull(), col("count")).otherwise(0)

    def build_delta(month: Column, orphans: Column, has_sales: bool) -> Column:
        return struct(
            month.alias("month"),
            orphans.alias("orphans"),
            lit(has_sales).alias("has_sales"),
        )

    deltas = (
        build_delta(col("month"), col("count"), True),
        build_delta(greatest("month", "since"), -resolved_count, False),
    )
    return sale_counts.select(inline(array(*deltas)))


def run_metrics_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute countries, revenue, products and orphan sales as of the end of each month with a sales load."""
    return month_end_metrics(Bronze.of(spark, data_dir, warehouse_dir))
