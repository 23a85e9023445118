"""Customer reports: RFM (recency, frequency, monetary) scores and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    datediff,
    explode,
    lit,
    when,
)

from tillroll.defaults import RUN_DATE
from tillroll.functions.dates import month_number, month_start
from tillroll.functions.money import MONEY_TYPE, cast_decimals_to_double, sum_money
from tillroll.history.current import current_sales
from tillroll.layers.bronze import Bronze, read_bronze
from tillroll.layers.silver import filter_visits
from tillroll.operators.ordered import with_running_totals
from tillroll.storage.scratch import materialize_with_aggregates

NUM_SCORE_BUCKETS = 5


def compute_rfm_metrics(sales: DataFrame, run_date: date) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` per customer from sales before the run date."""
    by_customer_day = sales.where(col("sale_date") < run_date).groupBy(
        "customer_id", "sale_date"
    )
    return (
        by_customer_day.agg(sum_money("total_amount").alias("spent"))
        .groupBy("customer_id")
        .agg(
            datediff(lit(run_date), F.max("sale_date"))
            .cast("long")
            .alias("recency_days"),
            count("*").alias("frequency"),
            F.sum("spent").alias("monetary"),
        )
    )


def compute_rfm_scores(metrics: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the fraction of customers with a strictly worse value.

    Only the exact quintile boundaries are needed. They are computed over distinct values, which avoids
    sorting or joining the customers and gives tied values the same score.
    """
    metrics, totals = materialize_with_aggregates(
        metrics, "measures", customers=count("*")
    )
    score_inputs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = metrics.unpivot(
        [],
        [expr.cast(MONEY_TYPE).alias(name) for name, expr in score_inputs.items()],
        "score",
        "merit",
    )
    cumulative_counts = with_running_totals(
        unpivoted.groupBy("score", "merit").count(),
        [col("score"), col("merit")],
        {"up_to_here": col("count")},
    )
    # Every metric covers all customers, so the next metric starts at each multiple of the customer count.
    num_customers = max(totals["customers"], 1)
    count_at_or_below = (col("up_to_here") - 1) % num_customers + 1
    quintiles = range(1, NUM_SCORE_BUCKETS)
    boundaries = cumulative_counts.groupBy("score").agg(
        array(
            *(
                F.min(
                    when(
                        count_at_or_below * NUM_SCORE_BUCKETS
                        >= quintile * num_customers,
                        col("merit"),
                    )
                )
                for quintile in quintiles
            )
        )
    )
    cutoffs = dict(boundaries.collect())

    def compute_score(name: str) -> Column:
        return sum(
            (
                (score_inputs[name] > cutoff).cast("long")
                for cutoff in cutoffs.get(name, ())
            ),
            lit(1).cast("long"),
        )

    return cast_decimals_to_double(
        metrics.withColumns({name: compute_score(name) for name in score_inputs})
    )


def compute_cohort_retention(raw_sales: DataFrame) -> DataFrame:
    """Compute monthly cohort retention. The set collected per customer stays small, at one entry per active month."""
    customer_months = (
        filter_visits(raw_sales)
        .groupBy("customer_id")
        .agg(collect_set(month_start("sale_date")).alias("months"))
    )
    active_counts = (
        customer_months.select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .withColumn(
            "months_since",
            (month_number("month") - month_number("cohort_month")).cast("long"),
        )
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"))
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    with_cohort_size = active_counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_cohort_size.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def customer_rfm(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Score every customer with a sale from 1 to 5 on recency, frequency and monetary value."""
    return compute_rfm_scores(
        compute_rfm_metrics(
            current_sales(Bronze.of(spark, data_dir, warehouse_dir)), run_date
        )
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report how many of each month's first-time buyers buy again in each later month."""
    return compute_cohort_retention(
        read_bronze(spark, data_dir, warehouse_dir, "sales")
    )
