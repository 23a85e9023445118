"""Revenue reports over the current sales, deduplicated so that each sale counts once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lag,
    lit,
    row_number,
    unix_date,
    when,
    year,
)

from tillroll.functions.dates import month_start
from tillroll.functions.money import cast_decimals_to_double, sum_money
from tillroll.history.current import current_sales
from tillroll.layers.bronze import Bronze
from tillroll.operators.frames import join_null_safe
from tillroll.operators.top import top_n_per_key
from tillroll.storage.scratch import materialize

TOP_N = 10
# 52 weeks, so that a day is compared with the same weekday.
YOY_LAG_DAYS = 364


def build_revenue_cube(sales: DataFrame) -> DataFrame:
    """Build the revenue cube by country, category and month.

    Sales are pre-aggregated to the finest grain, since a plain cube with a distinct count would expand each sale
    16 times. A customer has one current country, so distinct customer counts are additive across countries. To
    make them additive across months and categories too, each customer's first row is flagged per category, per
    month and overall. Skew is bounded, as no customer has more pre-aggregated rows than the result has rows.
    """
    dimensions = ("country", "category", "sale_month")
    measures = ("revenue", "units", "number_of_sales")
    customer_totals = (
        sales.withColumn("sale_month", month_start("sale_date"))
        .groupBy("customer_id", *dimensions)
        .agg(
            sum_money("total_amount").alias("revenue"),
            coalesce(F.sum("quantity"), lit(0)).alias("units"),
            count("*").alias("number_of_sales"),
        )
    )
    # Neither ordering has ties, so the flags are deterministic across task retries.
    by_category = Window.partitionBy("customer_id").orderBy("category", "sale_month")
    by_month = Window.partitionBy("customer_id").orderBy("sale_month", "category")

    def is_first_in_group(column: str, window: WindowSpec) -> Column:
        return (row_number().over(window) == 1) | ~lag(column).over(window).eqNullSafe(
            col(column)
        )

    # Ordered by grouping ID (rolled_up): no rollup, months rolled up, categories rolled up, both.
    flags = {
        "in_cell": lit(True),
        "in_category": is_first_in_group("category", by_category),
        "in_month": is_first_in_group("sale_month", by_month),
        "in_all": row_number().over(by_month) == 1,
    }
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    base_totals = (
        customer_totals.withColumns(flags)
        .groupBy(*dimensions)
        .agg(*sum_exprs, *(count_if(name).alias(name) for name in flags))
    )
    cube = base_totals.cube(*dimensions).agg(
        grouping_id().alias("rolled_up"),
        *sum_exprs,
        array(*map(F.sum, flags)).alias("marked"),
    )
    customer_count = col("marked")[col("rolled_up") % len(flags)]
    return cast_decimals_to_double(
        cube.select(
            "rolled_up",
            *dimensions,
            *measures,
            customer_count.alias("number_of_customers"),
        )
    )


def compute_revenue_trend(sales: DataFrame) -> DataFrame:
    """Aggregate to one row per country and day, then add trailing 7-day, year-to-date and prior-year revenue."""
    daily_revenue = (
        sales.dropna(subset="sale_date")
        .groupBy("country", "sale_date")
        .agg(sum_money("total_amount").alias("revenue"))
    )
    epoch_day = unix_date("sale_date")
    daily_window = Window.partitionBy("country").orderBy(epoch_day)
    ytd_window = Window.partitionBy("country", year("sale_date")).orderBy(epoch_day)
    return cast_decimals_to_double(
        daily_revenue.withColumns(
            {
                "revenue_7d": F.sum("revenue").over(daily_window.rangeBetween(-6, 0)),
                "revenue_ytd": F.sum("revenue").over(ytd_window),
                "revenue_year_ago": F.sum("revenue").over(
                    daily_window.rangeBetween(-YOY_LAG_DAYS, -YOY_LAG_DAYS)
                ),
            }
        )
    )


def rank_best_sellers(sales: DataFrame, top_n: int = TOP_N) -> DataFrame:
    product_revenue = sales.groupBy("country", "product_id", "product_name").agg(
        sum_money("total_amount").alias("revenue")
    )
    product_revenue = materialize(product_revenue, "sold")
    top_products = top_n_per_key(
        product_revenue, "country", [col("revenue").desc(), col("product_id")], top_n
    )
    country_totals = product_revenue.groupBy("country").agg(
        F.sum("revenue").alias("country_revenue")
    )
    return cast_decimals_to_double(
        join_null_safe(top_products, country_totals, ["country"])
    ).select(
        "country",
        "place",
        "product_id",
        "product_name",
        "revenue",
        when(col("country_revenue") > 0, col("revenue") / col("country_revenue")).alias(
            "revenue_share"
        ),
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report revenue, units, sales and distinct customers by country, category and month, with all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of rolled-up dimensions: 4 for country, 2 for category, 1 for month.
    """
    return build_revenue_cube(current_sales(Bronze.of(spark, data_dir, warehouse_dir)))


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each country's daily revenue with its trailing week, year to date and the same weekday a year ago."""
    return compute_revenue_trend(
        current_sales(Bronze.of(spark, data_dir, warehouse_dir))
    )


def top_products_per_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each country's top ten products by revenue and their share of the country's total."""
    return rank_best_sellers(current_sales(Bronze.of(spark, data_dir, warehouse_dir)))
