"""Daily pipeline: route and load files, count rows, rebuild silver, run the quality gate, rebuild gold and report.

Each layer is written in one commit. A run is safe to retry after a failure at any step: already loaded files
are skipped, and silver and gold are fully rebuilt. Scheduling and retries are left to the caller.

Input files are read from the ``landing_files`` table, or from the ``landing_dir`` directory if given.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.defaults import RUN_DATE
from tillroll.layers.bronze import Bronze, count_rows, open_for_loading
from tillroll.layers.gold import (
    SALES_BY_COUNTRY,
    GoldSource,
    summarize_gold,
    write_gold,
)
from tillroll.layers.silver import (
    Silver,
    clean_customers,
    clean_products,
    rebuild_silver,
    write_silver,
)
from tillroll.operators.concurrent import run_concurrently
from tillroll.operators.frames import create_small_df
from tillroll.operators.skew import skew_join
from tillroll.quality.gate import (
    CHECKS,
    ORPHAN_CHECK,
    PRICE_CHECK,
    GateResult,
    run_quality_gate,
    find_orphan_sales,
    is_unpriced,
)
from tillroll.sources.deliveries import filter_by_run_date, read_deliveries
from tillroll.storage.warehouse import Transaction, Warehouse
from tillroll.streaming.loader import load_deliveries

QUARANTINED_SALES = "quarantine.gate_sales"
QUARANTINED_PRODUCTS = "quarantine.gate_products"

_ROW_COUNT_TABLES = (
    "raw_customers",
    "raw_products",
    "raw_sales",
    "customers_clean",
    "products_clean",
    "sales_enriched",
)
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRunReport:
    """Results of a daily run. ``metrics`` is None if the quality gate failed and gold was not rebuilt."""

    run_date: date
    row_counts: dict[str, int]
    gate: GateResult
    metrics: Row | None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        counts = {
            name: self.row_counts[name] for name in _ROW_COUNT_TABLES
        } | self.gate.issues
        metric_values = [
            self.metrics[name] if self.metrics else None
            for name in ("countries", "total_revenue", "products")
        ]
        return create_small_df(
            spark,
            [(self.run_date, *counts.values(), self.gate.passed, *metric_values)],
            f"run_date date, {', '.join(f'{name} long' for name in (*_ROW_COUNT_TABLES, *CHECKS))},"
            " gate_passed boolean, countries long, total_revenue double, products long",
        )


def run_daily_pipeline(
    warehouse: Warehouse,
    deliveries: DataFrame,
    run_date: date,
    quarantine: bool = False,
) -> DailyRunReport:
    """Load files with ``run_date`` in their name into bronze, then rebuild silver and gold from all bronze data.

    A quality gate failure is reported, not raised: call ``enforce`` on the report's gate to raise it. With
    ``quarantine``, rows that would fail the gate are quarantined and the run continues without them.
    """
    with warehouse.transaction() as transaction:
        load_deliveries(transaction, filter_by_run_date(deliveries, run_date))

    with warehouse.transaction() as transaction:
        bronze = Bronze.from_warehouse(transaction)
        if quarantine:
            silver, sales_to_check = _rebuild_silver_with_quarantine(
                transaction, bronze
            )
        else:
            silver, sales_to_check = rebuild_silver(transaction, bronze), bronze.sales

    row_counts, gate_result = run_concurrently(
        warehouse.spark,
        lambda: dict(
            count_rows(
                dict(zip(_ROW_COUNT_TABLES, (*bronze, *silver), strict=True))
            ).collect()
        ),
        lambda: run_quality_gate(
            silver.customers, silver.products, sales_to_check, bronze.customers
        ),
    )
    _log.info("Rows after the load of %s: %s", run_date, row_counts)
    if not gate_result.passed:
        _log.error("%s. Gold is left as it was.", gate_result.message)
        return DailyRunReport(run_date, row_counts, gate_result, None)

    with warehouse.transaction() as transaction:
        write_gold(
            transaction, GoldSource(silver.customers, silver.products, bronze.sales)
        )
    metrics = summarize_gold(transaction, run_date).first()
    _log.info(
        "%s: %d countries, %s, %d products",
        run_date,
        metrics.countries,
        metrics.revenue_text,
        metrics.products,
    )
    return DailyRunReport(run_date, row_counts, gate_result, metrics)


def _rebuild_silver_with_quarantine(
    transaction: Transaction, bronze: Bronze
) -> tuple[Silver, DataFrame]:
    """Quarantine invalid rows and return the rebuilt silver tables and the remaining raw sales.

    Like silver, the quarantine tables are overwritten. Retries therefore add no duplicates, and a sale is
    released automatically once its customer is loaded.
    """
    customers = clean_customers(bronze.customers)
    products = clean_products(bronze.products)
    orphans = find_orphan_sales(bronze.sales, bronze.customers).select(
        *bronze.sales.columns
    )
    orphans, _, silver = transaction.together(
        lambda: transaction.replace(
            QUARANTINED_SALES, orphans.withColumn("failed_check", lit(ORPHAN_CHECK))
        ),
        lambda: transaction.replace(
            QUARANTINED_PRODUCTS,
            products.where(is_unpriced()).withColumn("failed_check", lit(PRICE_CHECK)),
        ),
        # Orphan sales match no clean customer either, so the join drops them without an extra pass.
        lambda: write_silver(
            transaction, customers, products.where(~is_unpriced()), bronze.sales
        ),
    )
    sales_with_customer_id = bronze.sales.where(col("customer_id").isNotNull())
    return silver, skew_join(
        sales_with_customer_id,
        orphans.select("customer_id").distinct(),
        "customer_id",
        "left_anti",
    )


def _run_from_folder(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    run_date: date,
    landing_dir: str | None,
    quarantine: bool,
) -> tuple[Warehouse, DailyRunReport]:
    warehouse = open_for_loading(spark, data_dir, warehouse_dir)
    deliveries = read_deliveries(
        spark, data_dir, landing_dir, glob=f"*{run_date.isoformat()}*"
    )
    return warehouse, run_daily_pipeline(warehouse, deliveries, run_date, quarantine)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    strict: bool = False,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline and return row counts, check results and metrics. With ``strict``, raise if the gate fails."""
    _, report = _run_from_folder(
        spark, data_dir, warehouse_dir, run_date, landing_dir, quarantine=False
    )
    if strict:
        report.gate.enforce()
    return report.to_frame(spark)


def daily_run_quarantine(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline, quarantining rows that fail the quality gate, and return sales by country."""
    warehouse, report = _run_from_folder(
        spark, data_dir, warehouse_dir, run_date, landing_dir, quarantine=True
    )
    report.gate.enforce()
    return warehouse.read(SALES_BY_COUNTRY)
