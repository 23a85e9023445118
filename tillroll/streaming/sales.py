"""Row-level streaming jobs for sales: enrichment, deduplication and orphan alerts.

These jobs accept arbitrarily late data, so they set no watermark. Their state is stored in warehouse tables
partitioned by month or id range, and each batch reads only the partitions it can affect.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillroll.defaults import SALE_RANGE_BITS
from tillroll.functions.dates import load_date, month_number
from tillroll.functions.money import cast_decimals_to_double
from tillroll.layers.bronze import Bronze, stream_bronze
from tillroll.layers.silver import (
    enrich_sales,
    filter_sales_with_id,
    refresh_dimensions,
)
from tillroll.operators.frames import union_by_name
from tillroll.operators.missing import find_missing_keys
from tillroll.operators.shares import transform_per_key, estimate_partition_count
from tillroll.operators.skew import skew_join
from tillroll.schemas import SALE_COLUMNS
from tillroll.storage.merge import append_new_rows, id_range_partition, merge_into
from tillroll.storage.scratch import scratch_space
from tillroll.storage.warehouse import Transaction, Warehouse
from tillroll.streaming.runner import StreamJob

ENRICHED_LIVE = "silver.sales_enriched_live"
UNMATCHED = "quarantine.unmatched_sales"
DISTINCT_SALES = "silver.sales_distinct"
KNOWN_CUSTOMERS = "state.known_customers"
ORPHAN_ALERTS = "quality.orphan_alerts"

# A customer loaded within this period after a sale counts as late-arriving rather than missing.
ORPHAN_GRACE_PERIOD = timedelta(hours=72)


def create_enrichment_job(
    warehouse: Warehouse, sales: DataFrame, customers: DataFrame, products: DataFrame
) -> StreamJob:
    """Create a job that appends enriched sales to silver and quarantines sales that cannot be enriched."""

    def quarantine_unmatched(transaction: Transaction, batch_df: DataFrame) -> None:
        with scratch_space(warehouse.spark) as materialize:
            flagged_df, is_unmatched = batch_df, col("sale_id").isNull()
            for join_key, dimension in (
                ("customer_id", customers),
                ("product_id", products),
            ):
                missing_keys = materialize(
                    find_missing_keys(batch_df, dimension, join_key)
                ).withColumn(f"no_{join_key}", lit(True))
                flagged_df = skew_join(
                    flagged_df, missing_keys, join_key, "left", keys_like=batch_df
                )
                is_unmatched |= (
                    col(join_key).isNull() | col(f"no_{join_key}").isNotNull()
                )
            transaction.append(
                UNMATCHED, flagged_df.where(is_unmatched).select(*SALE_COLUMNS)
            )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.together(
            lambda: transaction.append(
                ENRICHED_LIVE,
                cast_decimals_to_double(enrich_sales(batch_df, customers, products)),
            ),
            lambda: quarantine_unmatched(transaction, batch_df),
        )

    return StreamJob(
        warehouse, "enrich-sales", sales.select(*SALE_COLUMNS), process_batch
    )


def create_deduplication_job(warehouse: Warehouse, sales: DataFrame) -> StreamJob:
    """Create a job that appends each distinct sale once.

    Duplicates share a sale id, so only the matching id-range partitions are scanned. Unlike a stateful
    ``dropDuplicates``, this deduplicates hot keys within each task before the shuffle, and does not keep
    a second copy of all sales in the state store.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        distinct_sales = transform_per_key(
            batch_df, "sale_id", lambda df: df.distinct()
        )
        append_new_rows(
            transaction,
            DISTINCT_SALES,
            distinct_sales,
            id_range_partition("sale_id", SALE_RANGE_BITS),
            estimate_partition_count(batch_df),
        )

    return StreamJob(
        warehouse, "deduplicate-sales", filter_sales_with_id(sales), process_batch
    )


def create_orphan_alert_job(
    warehouse: Warehouse, sales: DataFrame, customers: DataFrame
) -> StreamJob:
    """Create a job that maintains an alert for each sale loaded before its customer.

    An alert has status ``orphan`` while the customer is missing, and may be resolved or removed when the
    customer arrives. A customer row can only affect alerts for sales loaded no more than 72 hours before it,
    or at any time after it.
    """
    events = union_by_name(
        sales.select(
            "sale_id",
            "customer_id",
            "source_file",
            "loaded_at",
            lit(True).alias("is_sale"),
        ),
        customers.select("customer_id", "loaded_at", lit(False).alias("is_sale")),
    ).where(col("customer_id").isNotNull())
    known_month = month_number("known_at")

    def get_earliest_known_at(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(F.min("known_at").alias("known_at"))

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        customer_arrivals = get_earliest_known_at(
            batch_df.where("NOT is_sale").withColumnRenamed("loaded_at", "known_at")
        )
        known_customers, first_month = transaction.together(
            lambda: merge_into(
                transaction,
                KNOWN_CUSTOMERS,
                customer_arrivals,
                ["customer_id"],
                get_earliest_known_at,
                known_month,
            ),
            lambda: batch_df.agg(
                month_number(F.min("loaded_at") - ORPHAN_GRACE_PERIOD)
            ).first()[0],
        )
        affected_months = (
            range(0)
            if first_month is None
            else range(first_month, 12 * (date.max.year + 1))
        )
        new_sales = batch_df.where("is_sale").drop("is_sale")
        alerted_sales = transaction.read_or_empty(
            ORPHAN_ALERTS, new_sales, affected_months
        ).select(*new_sales.columns)
        alerts = _build_orphan_alerts(
            union_by_name(alerted_sales, new_sales), known_customers
        )
        transaction.replace_partitions(
            ORPHAN_ALERTS, alerts, month_number(load_date()), affected_months
        )

    return StreamJob(warehouse, "watch-orphans", events, process_batch)


def _build_orphan_alerts(sales: DataFrame, known_customers: DataFrame) -> DataFrame:
    wait_time = col("known_at") - col("loaded_at")
    early_sales = skew_join(sales, known_customers, "customer_id", "left").where(
        "known_at IS NULL OR known_at > loaded_at"
    )
    return early_sales.select(
        *sales.columns,
        when(wait_time <= ORPHAN_GRACE_PERIOD, "resolved")
        .otherwise("orphan")
        .alias("status"),
        when(wait_time <= ORPHAN_GRACE_PERIOD, wait_time.cast("long")).alias(
            "wait_seconds"
        ),
    )


def stream_sales_enriched(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich the bronze sales stream. Sales with no matching customer or product are flagged as not enriched."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    dimensions = refresh_dimensions(
        warehouse, Bronze.of(spark, data_dir, warehouse_dir)
    )
    create_enrichment_job(
        warehouse, stream_bronze(warehouse, data_dir, "sales"), *dimensions
    ).refresh()
    snapshot = warehouse.snapshot()
    return union_by_name(
        snapshot.read(ENRICHED_LIVE).withColumn("enriched", lit(True)),
        snapshot.read(UNMATCHED).withColumn("enriched", lit(False)),
    )


def stream_sales_dedup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the bronze sales stream, regardless of how often or how late a file is redelivered."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    create_deduplication_job(
        warehouse, stream_bronze(warehouse, data_dir, "sales")
    ).refresh()
    return warehouse.read(DISTINCT_SALES)


def stream_orphan_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream sales and customers, and return alerts that distinguish orphan sales from late-arriving customers."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    sales, customers = (
        stream_bronze(warehouse, data_dir, entity) for entity in ("sales", "customers")
    )
    create_orphan_alert_job(warehouse, sales, customers).refresh()
    return warehouse.read(ORPHAN_ALERTS).drop("loaded_at")
