"""Load lag and load volume audits for bronze.

Both reports pre-aggregate by day, so their window functions run over daily counts rather than raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    sort_array,
    when,
)

from tillroll.functions.dates import load_date, month_start
from tillroll.layers.bronze import Bronze, read_bronze
from tillroll.operators.frames import union_by_name

PERCENTILES = (50, 95, 99)
BASELINE_WEEKS = 5
LOW_VOLUME, HIGH_VOLUME = 0.5, 1.5


def compute_monthly_load_lag(raw_sales: DataFrame) -> DataFrame:
    """Compute exact monthly percentiles of the sale-to-load lag in days, using a histogram."""
    lag, row_count = col("lag"), col("rows")
    histogram = raw_sales.groupBy(
        month_start(load_date()).alias("load_month"),
        datediff(load_date(), "sale_date").cast("long").alias("lag"),
    ).agg(count("*").alias("rows"))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    month_window = Window.partitionBy("load_month")
    cumulative = histogram.withColumns(
        {
            "up_to_here": count_where(lag >= 0).over(month_window.orderBy("lag")),
            "measured": count_where(lag >= 0).over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(
                (lag >= 0) & (100 * col("up_to_here") >= percent * col("measured")), lag
            )
        )

    return cumulative.groupBy("load_month").agg(
        F.sum(row_count).alias("row_count"),
        count_where(lag.isNull()).alias("undated_rows"),
        count_where(lag < 0).alias("future_rows"),
        count_where(lag > 0).alias("late_rows"),
        *(percentile(percent).alias(f"p{percent}_lag") for percent in PERCENTILES),
        percentile(100).alias("max_lag"),
    )


def compute_daily_load_volume(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each day's row count with the median for the same weekday over the previous five weeks."""
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), load_date().alias("day"))
        for name, df in tables.items()
    )
    load_counts = union_by_name(*tagged_dfs).groupBy("table_name", "day").count()
    gap_end = coalesce(
        lead("day").over(Window.partitionBy("table_name").orderBy("day")) - 1, "day"
    )
    daily_counts = (
        load_counts.withColumn("last_day", gap_end)
        .withColumn("load_date", explode(sequence("day", "last_day")))
        .withColumn(
            "row_count", when(col("load_date") == col("day"), col("count")).otherwise(0)
        )
        .select("table_name", "load_date", "row_count")
    )
    date_window = Window.partitionBy("table_name").orderBy("load_date")
    prior_counts = [
        F.lag("row_count", 7 * weeks).over(date_window)
        for weeks in range(1, BASELINE_WEEKS + 1)
    ]
    median = when(
        prior_counts[-1].isNotNull(),
        sort_array(array(*prior_counts))[BASELINE_WEEKS // 2],
    )
    row_count = col("row_count")
    baseline = col("baseline")
    status = (
        when(baseline.isNull(), "warmup")
        .when((row_count == 0) & (baseline > 0), "missing")
        .when(row_count < LOW_VOLUME * baseline, "low")
        .when(row_count > HIGH_VOLUME * baseline, "high")
        .otherwise("ok")
    )
    return daily_counts.withColumn("baseline", median).withColumn("status", status)


def load_lag_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report, per month, how many days sales take to reach bronze."""
    return compute_monthly_load_lag(
        read_bronze(spark, data_dir, warehouse_dir, "sales")
    )


def load_volume_anomalies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag days on which a bronze table had no load, or an unusually low or high row count."""
    return compute_daily_load_volume(
        Bronze.of(spark, data_dir, warehouse_dir).by_name()
    )
