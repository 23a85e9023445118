"""Registry of the library's jobs, keyed by name.

A job takes a SparkSession and a data directory and returns a DataFrame. All other arguments have defaults.
Jobs that write tables accept a ``warehouse_dir``, and use a new temporary warehouse if it is omitted.
"""

from __future__ import annotations

from tillroll.analytics import customers, estimates, products, returns, revenue
from tillroll.audits import duplicates, headers, loads, reconciliation, resends
from tillroll.history import activity, backfill, current, restatement, versions
from tillroll.layers import bronze, gold, silver
from tillroll.models import (
    categories,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from tillroll.plans import (
    archived,
    daily,
    day_by_day,
    erasure,
    first_build,
    handover,
    rollback,
)
from tillroll.quality import drift, gate, profile, registered, report, session, suites
from tillroll.sources import archive, deliveries, exports
from tillroll.streaming import files_to_gold, loader, sales, totals

JOB_GROUPS = {
    "Runs": (
        daily.daily_run,
        daily.daily_run_quarantine,
        first_build.warehouse_first_build,
        day_by_day.warehouse_day_by_day,
        archived.archive_to_gold,
        handover.export_handover,
        rollback.load_rollback,
        erasure.customer_erasure,
    ),
    "Loading and exporting": (
        deliveries.landing_routes,
        loader.ingest_customers,
        loader.ingest_products,
        loader.ingest_sales,
        loader.ingest_rejects,
        loader.ingest_incremental,
        archive.ingest_sales_csv,
        archive.ingest_sales_columnar,
        exports.export_dimensions_csv,
        exports.export_sales_json,
    ),
    "Layers": (
        bronze.bronze_row_counts,
        silver.customers_clean,
        silver.products_clean,
        silver.sales_enriched,
        gold.sales_by_country,
        gold.top_products,
        gold.client_activity,
        gold.run_metrics,
    ),
    "Quality": (
        gate.quality_gate,
        gate.orphan_sales,
        suites.expect_customers_bronze,
        suites.expect_products_bronze,
        suites.expect_sales_enriched,
        suites.expect_sales_by_country,
        suites.expectations_by_load_day,
        suites.expectation_failed_rows,
        registered.expect_registered_suites,
        session.validation_summary,
        report.validation_report_pages,
        profile.bronze_profile,
        drift.load_drift,
    ),
    "History": (
        current.customers_latest,
        current.products_latest,
        current.sales_current,
        versions.customer_history,
        versions.sales_priced_as_of,
        versions.revenue_as_of_sale,
        activity.client_activity_merge,
        restatement.late_sales_restatement,
        backfill.run_metrics_backfill,
    ),
    "Audits": (
        reconciliation.sales_drop_reasons,
        reconciliation.gold_inflation_audit,
        reconciliation.sale_id_conflicts,
        loads.load_lag_report,
        loads.load_volume_anomalies,
        resends.delivery_outcomes,
        resends.ignored_corrections,
        headers.csv_header_audit,
        resends.resent_rows_by_file,
        duplicates.customer_identity_clusters,
        duplicates.similar_customer_names,
    ),
    "Analytics": (
        revenue.revenue_cube,
        revenue.daily_revenue_trend,
        revenue.top_products_per_country,
        products.product_revenue_classes,
        products.price_change_impact,
        returns.product_returns,
        products.basket_rules,
        products.product_flow_rank,
        customers.customer_rfm,
        customers.cohort_retention,
        estimates.approx_sales_by_country,
        estimates.approx_active_customers,
        estimates.approx_amount_percentiles,
        estimates.approx_heavy_keys,
    ),
    "Streams": (
        sales.stream_sales_enriched,
        sales.stream_sales_dedup,
        sales.stream_orphan_alerts,
        totals.stream_sales_by_country,
        totals.stream_weekly_revenue,
        totals.stream_customer_spells,
        totals.stream_file_checks,
        files_to_gold.stream_files_to_gold,
    ),
    "Models": (
        segments.customer_segments,
        recommendations.product_recommendations,
        repeat_purchase.repeat_purchase_scores,
        forecast.demand_forecast,
        categories.product_category_repair,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
