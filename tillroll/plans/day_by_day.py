"""Process consecutive days in one warehouse and record each day's metrics.

Every step after the load reads only from the warehouse and is safe to rerun, so each can be scheduled as a separate
task. Checks and suites are non-blocking here: unlike in the daily pipeline, gold is rebuilt even if they fail.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, lit, when

from tillroll.defaults import RUN_DATE
from tillroll.layers.bronze import BRONZE_TABLES, Bronze, open_for_loading
from tillroll.layers.gold import SALES_BY_COUNTRY, GoldSource, write_gold
from tillroll.layers.silver import (
    CUSTOMERS_CLEAN,
    PRODUCTS_CLEAN,
    SALES_ENRICHED,
    Silver,
    rebuild_silver,
)
from tillroll.operators.concurrent import run_concurrently
from tillroll.plans.first_build import summarize_tables
from tillroll.quality.gate import (
    NULL_CHECK,
    ORPHAN_CHECK,
    PRICE_CHECK,
    run_quality_gate,
)
from tillroll.quality.session import run_validation_session
from tillroll.quality.suites import (
    COUNTRIES_GOLD,
    CUSTOMERS_BRONZE,
    PRODUCTS_BRONZE,
    SALES_SILVER,
)
from tillroll.sources.deliveries import filter_by_run_date, read_deliveries
from tillroll.storage.rewrite import (
    has_date_partition,
    read_date_partitions,
    overwrite_date_partition,
)
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming.loader import load_deliveries

DAILY_METRICS_TABLE = "quality.daily_figures"

_CHECKS = {
    CUSTOMERS_CLEAN: NULL_CHECK,
    PRODUCTS_CLEAN: PRICE_CHECK,
    BRONZE_TABLES["sales"]: ORPHAN_CHECK,
}
_SUITES = {
    BRONZE_TABLES["customers"]: CUSTOMERS_BRONZE,
    BRONZE_TABLES["products"]: PRODUCTS_BRONZE,
    SALES_ENRICHED: SALES_SILVER,
    SALES_BY_COUNTRY: COUNTRIES_GOLD,
}


def load_day(warehouse: Warehouse, deliveries: DataFrame, run_date: date) -> None:
    """Append files with ``run_date`` in their name to bronze, skipping file names that were already loaded."""
    with warehouse.transaction() as transaction:
        load_deliveries(transaction, filter_by_run_date(deliveries, run_date))


def refresh_silver(warehouse: Warehouse) -> None:
    """Rebuild the three silver tables from the stored bronze tables."""
    with warehouse.transaction() as transaction:
        rebuild_silver(transaction, Bronze.from_warehouse(transaction))


def refresh_gold(warehouse: Warehouse) -> None:
    """Rebuild the three gold tables from the stored sales and clean dimensions."""
    with warehouse.transaction() as transaction:
        tables = CUSTOMERS_CLEAN, PRODUCTS_CLEAN, BRONZE_TABLES["sales"]
        write_gold(transaction, GoldSource(*map(transaction.read, tables)))


def count_gate_issues(warehouse: Warehouse) -> dict[str, int]:
    """Run the quality gate on the stored tables and return the issue count per table."""
    snapshot = warehouse.snapshot()
    bronze = Bronze.from_warehouse(snapshot)
    silver = Silver.from_warehouse(snapshot)
    gate_result = run_quality_gate(
        silver.customers, silver.products, bronze.sales, bronze.customers
    )
    return {table: gate_result.issues[check] for table, check in _CHECKS.items()}


def validate_tables(warehouse: Warehouse) -> dict[str, int]:
    """Run the built-in suites on the stored tables, save the session, and return the unexpected count per table."""
    snapshot = warehouse.snapshot()
    session = run_validation_session(
        warehouse, {suite: snapshot.read(table) for table, suite in _SUITES.items()}
    )
    unexpected_counts = {
        run.suite: sum(result.unexpected_count for result in run.results)
        for run in session.validations
    }
    return {table: unexpected_counts[suite.name] for table, suite in _SUITES.items()}


def record_daily_metrics(warehouse: Warehouse, run_date: date) -> None:
    """Store the current table summaries, gate issue counts and validation counts as the metrics for ``run_date``."""
    issue_counts, unexpected_counts = run_concurrently(
        warehouse.spark,
        lambda: count_gate_issues(warehouse),
        lambda: validate_tables(warehouse),
    )
    with warehouse.transaction() as transaction:
        metrics = summarize_tables(transaction).select(
            lit(run_date).alias("run_date"),
            "*",
            _count_for_table(issue_counts).alias("gate_issues"),
            _count_for_table(unexpected_counts).alias("unexpected_count"),
        )
        overwrite_date_partition(
            transaction, DAILY_METRICS_TABLE, run_date, metrics.repartition(1)
        )


def _count_for_table(counts: Mapping[str, int]) -> Column:
    qualified_name = concat_ws(".", "layer", "table_name")
    return coalesce(
        *(when(qualified_name == name, count) for name, count in counts.items())
    ).cast("long")


def warehouse_day_by_day(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_date: date = RUN_DATE,
    days: int = 3,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load, rebuild, check and validate each day in order, and return the metrics per table and day.

    Days with stored metrics are skipped, so an interrupted run resumes at the first incomplete day.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    warehouse = open_for_loading(spark, data_dir, warehouse_dir)
    run_dates = [first_date + timedelta(offset) for offset in range(days)]
    for run_date in run_dates:
        if not has_date_partition(warehouse.snapshot(), DAILY_METRICS_TABLE, run_date):
            load_day(
                warehouse,
                read_deliveries(spark, data_dir, landing_dir, glob=f"*{run_date}*"),
                run_date,
            )
            refresh_silver(warehouse)
            refresh_gold(warehouse)
            record_daily_metrics(warehouse, run_date)
    return read_date_partitions(warehouse.snapshot(), DAILY_METRICS_TABLE, *run_dates)
