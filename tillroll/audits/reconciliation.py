"""Reconcile the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    try_divide,
    when,
)

from tillroll.functions.dates import load_date, month_start
from tillroll.functions.money import cast_decimals_to_double, sum_money
from tillroll.history.current import current_sales
from tillroll.layers.bronze import Bronze, read_bronze
from tillroll.layers.gold import GoldSource, sum_by_country
from tillroll.layers.silver import clean_customers, clean_products
from tillroll.operators.frames import union_by_name
from tillroll.operators.shares import join_in_shares
from tillroll.operators.skew import skew_join
from tillroll.storage.scratch import materialize


def count_drop_reasons(bronze: Bronze) -> DataFrame:
    """Count sales by load month and outcome, classifying them in fixed-size chunks first to limit per-task state."""
    customers = _count_clean_versions(
        bronze.customers, clean_customers(bronze.customers), "customer_id"
    )
    products = _count_clean_versions(
        bronze.products, clean_products(bronze.products), "product_id"
    )
    null_id_outcome = when(col("sale_id").isNull(), "null_sale_id").alias("outcome")
    sales = bronze.sales.select(
        "customer_id",
        "product_id",
        month_start(load_date()).alias("load_month"),
        null_id_outcome,
    )
    outcome = coalesce("outcome", _unmatched_reason("customer")).alias("outcome")
    with_customers = join_in_shares(sales, customers, "customer_id", "left").select(
        "product_id", "load_month", outcome, col("versions").alias("pairs")
    )
    classified = join_in_shares(
        with_customers, products, "product_id", "left", keys_like=sales
    ).withColumn(
        "outcome", coalesce("outcome", _unmatched_reason("product"), lit("kept"))
    )
    silver_rows = when(
        col("outcome") == "kept", col("pairs") * col("versions")
    ).otherwise(0)
    return classified.groupBy("load_month", "outcome").agg(
        count("*").alias("raw_rows"), F.sum(silver_rows).alias("silver_rows")
    )


def _count_clean_versions(
    raw_df: DataFrame, clean_df: DataFrame, key: str
) -> DataFrame:
    """Count the clean ``versions`` of every raw ID. The count is 0 if cleaning dropped them all."""
    ids = union_by_name(
        raw_df.select(key), clean_df.select(key, lit(True).alias("is_clean"))
    )
    return ids.groupBy(key).agg(count("is_clean").alias("versions"))


def _unmatched_reason(dimension: str) -> Column:
    """Return the reason a sale matches no clean dimension row, or null if it has a match."""
    return (
        when(col(f"{dimension}_id").isNull(), f"null_{dimension}")
        .when(col("versions").isNull(), f"unknown_{dimension}")
        .when(col("versions") == 0, f"filtered_{dimension}")
    )


def inflation_by_country(bronze: Bronze) -> DataFrame:
    gold = sum_by_country(GoldSource.of(bronze))
    current = (
        current_sales(bronze)
        .groupBy("country")
        .agg(
            F.sum("total_amount").alias("current_revenue"),
            count("*").alias("current_sales"),
        )
    )
    totals = (
        union_by_name(gold, current)
        .groupBy("country")
        .agg(
            sum_money("total_sales").alias("gold_revenue"),
            coalesce(F.sum("number_of_sales"), lit(0)).alias("gold_sales"),
            sum_money("current_revenue").alias("current_revenue"),
            coalesce(F.sum("current_sales"), lit(0)).alias("current_sales"),
        )
    )
    comparison = cast_decimals_to_double(
        totals.withColumn(
            "excess_revenue", col("gold_revenue") - col("current_revenue")
        )
    )
    return comparison.withColumn(
        "inflation", try_divide("gold_revenue", "current_revenue")
    )


def find_duplicate_sale_ids(raw_sales: DataFrame) -> DataFrame:
    """Classify duplicate sale IDs. They are rare, so find them by shuffling IDs alone, then compare only their rows."""
    sales = raw_sales.where(col("sale_id").isNotNull())
    duplicate_ids = materialize(
        sales.groupBy("sale_id").count().where(col("count") > 1).select("sale_id"),
        "ids",
    )
    foreign_keys = struct("customer_id", "product_id")
    duplicate_stats = (
        skew_join(sales, duplicate_ids, "sale_id", "left_semi")
        .groupBy("sale_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("files"),
            count_distinct(
                struct("customer_id", "product_id", "quantity", "sale_date")
            ).alias("versions"),
            count_distinct(foreign_keys).alias("parties"),
            F.min(load_date()).alias("first_load_date"),
            F.max(load_date()).alias("last_load_date"),
        )
    )
    kind = (
        when(col("versions") == 1, "copy")
        .when(col("parties") == 1, "correction")
        .otherwise("reused")
    )
    return duplicate_stats.select(
        "sale_id",
        "row_count",
        "files",
        "versions",
        kind.alias("kind"),
        "first_load_date",
        "last_load_date",
    )


def sales_drop_reasons(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Per load month, count dropped bronze sales by first drop reason, and the silver rows the rest produce."""
    return count_drop_reasons(Bronze.of(spark, data_dir, warehouse_dir))


def gold_inflation_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure, per country, how much duplicate sales and dimension join fan-out inflate published revenue."""
    return inflation_by_country(Bronze.of(spark, data_dir, warehouse_dir))


def sale_id_conflicts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find sale IDs loaded more than once and classify them as copies, corrections or reused IDs."""
    return find_duplicate_sale_ids(read_bronze(spark, data_dir, warehouse_dir, "sales"))
