"""Incrementally update the gold customer table by recomputing only the customers affected by a load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tillroll.defaults import MERGE_FROM
from tillroll.functions.dates import timestamp_literal
from tillroll.functions.money import cast_decimals_to_double
from tillroll.layers.bronze import Bronze
from tillroll.layers.gold import CLIENT_ACTIVITY, GoldSource, sum_by_customer
from tillroll.layers.silver import clean_customers, clean_products, filter_sales_with_id
from tillroll.operators.concurrent import run_concurrently
from tillroll.operators.frames import join_null_safe, union_by_name
from tillroll.operators.skew import skew_join
from tillroll.storage.merge import (
    id_range_partition,
    merge_in_partitions,
    get_affected_partitions,
)
from tillroll.storage.scratch import scratch_space
from tillroll.storage.warehouse import Transaction, Warehouse

_KEY_COLUMNS = ("customer_id", "name", "country")
_METRIC_COLUMNS = ("number_of_purchases", "total_spent", "last_purchase_date")


def merge_activity(
    transaction: Transaction, bronze: Bronze, since: datetime
) -> DataFrame:
    """Upsert customer activity for loads at or after ``since``, then publish and return the changed rows.

    Idempotent: a rerun detects no changes and leaves both the table and its published changes untouched.
    """
    changes_table = f"changes.client_activity_{since:%Y%m%dT%H%M%S}"
    with scratch_space(transaction.spark) as materialize:
        affected_ids = materialize(
            _find_affected_customers(
                bronze,
                since,
                materialize(_find_updated_products(bronze.products, since)),
            )
        )
        # Materialise these inputs so that reusing them does not rescan bronze.
        customers, products, sales = run_concurrently(
            transaction.spark,
            lambda: materialize(
                clean_customers(
                    skew_join(
                        bronze.customers, affected_ids, "customer_id", "left_semi"
                    )
                )
            ),
            lambda: materialize(clean_products(bronze.products)),
            lambda: materialize(
                skew_join(
                    filter_sales_with_id(bronze.sales),
                    affected_ids,
                    "customer_id",
                    "left_semi",
                )
            ),
        )
        recomputed = cast_decimals_to_double(
            sum_by_customer(GoldSource(customers, products, sales))
        )
        partition = id_range_partition("customer_id")
        changes = materialize(
            _detect_changes(
                recomputed,
                transaction.read(
                    CLIENT_ACTIVITY, get_affected_partitions(affected_ids, partition)
                ),
            )
        )
        upserts = changes.select(*_KEY_COLUMNS, *_METRIC_COLUMNS)
        if not transaction.has(changes_table) or not changes.isEmpty():
            transaction.together(
                lambda: merge_in_partitions(
                    transaction, CLIENT_ACTIVITY, upserts, _KEY_COLUMNS, partition
                ),
                lambda: transaction.replace(changes_table, changes),
            )
    return transaction.read(changes_table)


def _find_updated_products(raw_products: DataFrame, since: datetime) -> DataFrame:
    """Return the IDs of products with a new version loaded at or after ``since``."""
    is_new = col("loaded_at") >= timestamp_literal(since)
    new_versions = clean_products(raw_products.where(is_new)).subtract(
        clean_products(raw_products.where(~is_new))
    )
    return new_versions.select("product_id").distinct()


def _find_affected_customers(
    bronze: Bronze, since: datetime, updated_products: DataFrame
) -> DataFrame:
    """Return the IDs of customers with a new row, a new sale or any past purchase of an updated product."""
    increment = bronze.where(col("loaded_at") >= timestamp_literal(since))
    affected_sales = skew_join(
        bronze.sales.select("customer_id", "product_id"),
        updated_products,
        "product_id",
        "left_semi",
    )
    return (
        union_by_name(
            *(
                df.select("customer_id")
                for df in (increment.customers, increment.sales, affected_sales)
            )
        )
        .dropna()
        .distinct()
    )


def _detect_changes(recomputed: DataFrame, existing: DataFrame) -> DataFrame:
    old_metrics = col("old")
    joined = join_null_safe(
        recomputed,
        existing.select(*_KEY_COLUMNS, struct(*_METRIC_COLUMNS).alias("old")),
        _KEY_COLUMNS,
        "left",
    )
    return joined.where(~old_metrics.eqNullSafe(struct(*_METRIC_COLUMNS))).select(
        *_KEY_COLUMNS,
        when(old_metrics.isNull(), "insert").otherwise("update").alias("change_type"),
        *_METRIC_COLUMNS,
        old_metrics["number_of_purchases"].alias("old_purchases"),
        old_metrics["total_spent"].alias("old_spent"),
    )


def client_activity_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = MERGE_FROM,
) -> DataFrame:
    """Initialise customer activity from loads before ``since`` if needed, merge later loads and return the changes."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    bronze = Bronze.of(spark, data_dir, warehouse_dir)
    with warehouse.transaction() as transaction:
        if not transaction.has(CLIENT_ACTIVITY):
            initial_source = GoldSource.of(
                bronze.where(col("loaded_at") < timestamp_literal(since))
            )
            transaction.replace(
                CLIENT_ACTIVITY,
                cast_decimals_to_double(sum_by_customer(initial_source)),
                id_range_partition("customer_id"),
            )
    with warehouse.transaction() as transaction:
        return merge_activity(transaction, bronze, since)
