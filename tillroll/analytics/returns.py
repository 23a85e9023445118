"""Reports on returns, which are ingested into bronze as negative-quantity sales and netted out in gold totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    greatest,
    lag,
    lit,
    try_divide,
    when,
)

from tillroll.history.current import SALES
from tillroll.layers.bronze import read_bronze


def returns_by_product(sales: DataFrame) -> DataFrame:
    """Match returns to purchases and compute return metrics for each product with at least one return.

    A return can only match units the customer bought on or before that day and has not already returned. Excess
    units, and returned units with no customer or date, are ``unmatched_units``. A return with any such units counts
    towards ``unmatched_returns``. Within a day, purchases are processed first, then returns from smallest to largest.
    ``mean_days_kept`` is the time since the last purchase, averaged over matched units. Sales are pre-aggregated by
    day and return size, so even a hot key, such as the guest checkout's best-seller, has few rows per day to sort.
    """
    quantity = col("quantity")
    valid_sales = sales.where(col("product_id").isNotNull() & (quantity != 0))
    daily_totals = valid_sales.groupBy(
        "product_id",
        "customer_id",
        "sale_date",
        greatest(-quantity, lit(0)).alias("size"),
    ).agg(
        _sum_if(quantity > 0, quantity).alias("sold"),
        count_if(quantity < 0).alias("returns"),
    )
    window = Window.partitionBy("product_id", "customer_id").orderBy(
        "sale_date", "size"
    )
    is_returnable = (
        (col("sold") > 0)
        & col("customer_id").isNotNull()
        & col("sale_date").isNotNull()
    )
    returned_units = col("size") * col("returns")
    # The largest deficit in the running balance so far equals the cumulative number of unmatched units.
    reconciled = (
        daily_totals.withColumn(
            "balance",
            F.sum(when(is_returnable, col("sold")).otherwise(-returned_units)).over(
                window
            ),
        )
        .withColumn(
            "days_kept",
            datediff(
                "sale_date", F.max(when(is_returnable, col("sale_date"))).over(window)
            ),
        )
        .withColumn("shortfall", greatest(-F.min("balance").over(window), lit(0)))
        .withColumn(
            "unmatched", col("shortfall") - lag("shortfall", default=0).over(window)
        )
    )
    matched_units = returned_units - col("unmatched")
    product_metrics = reconciled.groupBy("product_id").agg(
        F.sum("sold").alias("units_sold"),
        F.sum(returned_units).alias("units_returned"),
        try_divide(F.sum(returned_units), F.sum("sold")).alias("return_rate"),
        F.sum("returns").alias("returns"),
        _sum_if(col("unmatched") > 0, expr("(unmatched - 1) div size + 1")).alias(
            "unmatched_returns"
        ),
        F.sum("unmatched").alias("unmatched_units"),
        try_divide(F.sum(matched_units * col("days_kept")), F.sum(matched_units)).alias(
            "mean_days_kept"
        ),
    )
    return product_metrics.where(col("returns") > 0)


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def product_returns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match returns to purchases and report each product's return rate and mean time to return."""
    return returns_by_product(
        SALES.of(read_bronze(spark, data_dir, warehouse_dir, "sales"))
    )
