"""Detect distribution drift in a feed, even when every row still passes validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, count, lit, struct, when

from tillroll.functions.dates import load_date, month_start
from tillroll.layers.bronze import Bronze
from tillroll.operators.frames import union_by_name
from tillroll.storage.scratch import materialize

# Prices are compared by band, each labeled with its exclusive upper bound.
PRICE_BANDS = (0.01, 10, 30, 100, 300, 1_000, 3_000, 10_000)


def count_by_month(df: DataFrame, monitored_columns: Mapping[str, Column]) -> DataFrame:
    """Count ``rows`` per ``column_name``, ``load_month`` and ``value`` (cast to string) in a single scan."""
    value_columns = [
        column.cast("string").alias(name) for name, column in monitored_columns.items()
    ]
    unpivoted = df.unpivot(
        [month_start(load_date()).alias("load_month")],
        value_columns,
        "column_name",
        "value",
    )
    return unpivoted.groupBy("column_name", "load_month", "value").agg(
        count("*").alias("rows")
    )


def compute_monthly_drift(counts: DataFrame) -> DataFrame:
    """Compare each month from ``count_by_month`` with the previous month, where both have rows.

    ``shift`` is the total variation distance between the two distributions: 0 if they are identical, 1 if
    they have no value in common. ``moved_value`` is the value whose share changed most.
    Shares are compared by integer cross-multiplication, so neither result depends on row order.
    """
    group_keys = ["table_name", "column_name", "load_month"]
    lagged_counts = counts.withColumn(
        "load_month", add_months("load_month", 1)
    ).withColumnRenamed("rows", "before")
    combined = union_by_name(counts, lagged_counts).fillna(0, ["rows", "before"])
    totals = combined.groupBy(*group_keys).agg(
        F.sum("rows").alias("row_count"), F.sum("before").alias("count_before")
    )
    value_counts = combined.groupBy(*group_keys, "value").agg(
        F.sum("rows").alias("rows"), F.sum("before").alias("before")
    )

    current_total, previous_total = (
        col(name).cast("decimal(19, 0)") for name in ("row_count", "count_before")
    )
    scaled_diff = F.abs(col("rows") * previous_total - col("before") * current_total)
    return (
        value_counts.join(
            totals.where((current_total > 0) & (previous_total > 0)), group_keys
        )
        .groupBy(*totals.columns)
        .agg(
            F.sum(scaled_diff).alias("gaps"),
            F.max(struct(scaled_diff, "value", "before", "rows")).alias("most"),
        )
        .select(
            *group_keys,
            "row_count",
            (
                col("gaps").cast("double") / 2 / col("row_count") / col("count_before")
            ).alias("shift"),
            col("most.value").alias("moved_value"),
            (col("most.before") / col("count_before")).alias("share_before"),
            (col("most.rows") / col("row_count")).alias("share_now"),
        )
    )


def compute_bronze_drift(bronze: Bronze) -> DataFrame:
    price = col("price")
    bands = (when(price < bound, f"under {bound}") for bound in PRICE_BANDS)
    monitored_columns = {
        "raw_customers": {"country": col("country")},
        "raw_products": {
            "category": col("category"),
            "price": coalesce(*bands, when(price.isNotNull(), "more")),
        },
        "raw_sales": {"quantity": col("quantity")},
    }
    counts = (
        count_by_month(df, monitored_columns[name]).withColumn("table_name", lit(name))
        for name, df in bronze.by_name().items()
    )
    return compute_monthly_drift(materialize(union_by_name(*counts), "counts"))


def load_drift(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure drift in the country, category, price and quantity distributions between consecutive load months."""
    return compute_bronze_drift(Bronze.of(spark, data_dir, warehouse_dir))
