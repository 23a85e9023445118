"""Approximate aggregations using mergeable sketches. Each task emits a fixed-size summary instead of its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from tillroll.functions.money import cast_decimals_to_double
from tillroll.layers.bronze import Bronze, read_bronze
from tillroll.layers.gold import GoldSource
from tillroll.layers.silver import aggregate_enriched_sales, filter_visits
from tillroll.operators.frames import union_by_name
from tillroll.operators.heavy_keys import find_heavy_hitters
from tillroll.operators.skew import skew_join
from tillroll.operators.weighted import weighted_percentiles
from tillroll.storage.warehouse import Warehouse

DAILY_BUYERS = "gold.daily_buyers"

# 2 ** 14 registers give distinct counts a standard error of 0.8%, in at most 8 kB.
HLL_LG_CONFIG_K = 14
MAX_COUNTRY_FANOUT = 3
ACTIVE_WINDOW_DAYS = (1, 7, 30)
PERCENTILES = (50, 90, 99)
# Upper bound on a percentile's rank error, as a fraction of the number of amounts.
PERCENTILE_ERROR = 0.0002
# With this error bound, every key above 0.5% of the rows is reported, and none below 0.25%.
HEAVY_SHARE, HEAVY_ERROR = 0.00375, 0.0005


def _distinct_sketch(column: str) -> Column:
    return hll_sketch_agg(column, HLL_LG_CONFIG_K)


def estimate_by_country(source: GoldSource) -> DataFrame:
    """Compute revenue and HyperLogLog (HLL) estimates of distinct sales and customers per country.

    Sales are normally added directly to the sketches of their customer's countries. To limit join fan-out, a
    customer with many countries, such as the guest checkout, is sketched separately and merged into each country.
    """
    accounts = source.accounts("country")
    country_counts = (
        source.customers.select("customer_id", "country")
        .distinct()
        .groupBy("customer_id")
        .count()
    )
    high_fanout_customers = country_counts.where(
        col("count") > MAX_COUNTRY_FANOUT
    ).select("customer_id")
    sketch_keys = union_by_name(
        skew_join(
            accounts,
            high_fanout_customers,
            "customer_id",
            "left_anti",
            keys_like=source.stored.customers,
        ),
        high_fanout_customers.withColumns(
            {"roamer": col("customer_id"), "weight": lit(1)}
        ),
    )
    lines = skew_join(
        source.lines(), sketch_keys, "customer_id", keys_like=source.sales
    )
    sketches = lines.groupBy("country", "roamer").agg(
        F.sum(col("amount") * col("weight")).alias("amount"),
        _distinct_sketch("sale_id").alias("sales"),
        _distinct_sketch("customer_id").alias("customers"),
    )
    customer_countries = accounts.withColumnsRenamed(
        {"customer_id": "roamer", "country": "visited"}
    )
    country_sketches = sketches.join(customer_countries, "roamer", "left").fillna(
        {"weight": 1}
    )
    return country_sketches.groupBy(
        coalesce("country", "visited").alias("country")
    ).agg(
        F.sum(col("amount") * col("weight")).cast("double").alias("total_sales"),
        hll_sketch_estimate(hll_union_agg("sales")).alias("number_of_sales"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("number_of_customers"),
    )


def build_daily_sketches(raw_sales: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of distinct ``buyers`` for each sale date."""
    return (
        filter_visits(raw_sales)
        .groupBy("sale_date")
        .agg(
            count("*").alias("sale_rows"),
            _distinct_sketch("customer_id").alias("buyers"),
        )
    )


def estimate_active_buyers(
    daily_sketches: DataFrame, window_days: Sequence[int] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct buyers over trailing windows ending on each day, using only the daily sketches."""
    day_offset = col("age")

    def estimate_buyers_within(days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(day_offset < days, col("buyers")))
        )

    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    return (
        exploded.groupBy(date_add("sale_date", day_offset).alias("sale_date"))
        .agg(
            F.max(when(day_offset == 0, col("sale_rows"))).alias("sale_rows"),
            *(
                estimate_buyers_within(days).alias(f"customers_{days}d")
                for days in window_days
            ),
        )
        .where(col("sale_rows").isNotNull())
    )


def estimate_amount_percentiles(enriched: DataFrame) -> DataFrame:
    """Estimate sale amount percentiles per category from row-level or pre-aggregated enriched sales."""
    summary = weighted_percentiles(
        cast_decimals_to_double(enriched),
        "category",
        "total_amount",
        PERCENTILES,
        PERCENTILE_ERROR,
    )
    return summary.withColumnsRenamed(
        {"count": "amounts", "least": "min_amount", "greatest": "max_amount"}
    )


def approx_sales_by_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the gold country table with exact revenue and distinct counts estimated to within a few percent."""
    return estimate_by_country(GoldSource.of(Bronze.of(spark, data_dir, warehouse_dir)))


def approx_active_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a sketch of each day's buyers, and estimate daily, weekly and monthly active buyers from them."""
    daily_sketches = build_daily_sketches(
        read_bronze(spark, data_dir, warehouse_dir, "sales")
    )
    return estimate_active_buyers(
        Warehouse.at(spark, warehouse_dir).publish(DAILY_BUYERS, daily_sketches)
    )


def approx_amount_percentiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate median and tail sale amounts per category, as a basis for range checks."""
    return estimate_amount_percentiles(
        aggregate_enriched_sales(Bronze.of(spark, data_dir, warehouse_dir))
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find heavy hitters: customers and products that account for at least 0.5% of the raw sales rows."""
    sales = read_bronze(spark, data_dir, warehouse_dir, "sales")
    return find_heavy_hitters(
        sales, ["customer_id", "product_id"], HEAVY_SHARE, HEAVY_ERROR
    )
