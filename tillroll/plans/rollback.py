"""Roll back a bad daily load.

The quarantine, bronze, silver, gold and change log tables are updated in one commit, so a rollback is atomic, and
rerunning it is a no-op. The files remain in the load history, so retrying a load does not re-ingest them and
corrected files must be delivered under new names.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tillroll.defaults import WITHDRAWN_DATE
from tillroll.layers.bronze import BRONZE_TABLES, rewrite_bronze_folders
from tillroll.layers.gold import TOP_PRODUCTS
from tillroll.layers.rebuild import open_with_layers, rebuild_layers
from tillroll.operators.frames import join_null_safe
from tillroll.sources.archive import COLUMNAR_LAYOUT, CSV
from tillroll.storage.rewrite import (
    find_matching_folders,
    has_date_partition,
    read_date_partitions,
    overwrite_date_partition,
)
from tillroll.storage.warehouse import Transaction, Warehouse

WITHDRAWALS = "changes.withdrawals"


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for rows rolled back from a bronze table."""
    return f"quarantine.withdrawn_{table.partition('.')[2]}"


def roll_back_load(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Quarantine rows from files with ``run_date`` in their name and return the changed product metrics."""
    with warehouse.transaction() as transaction:
        old_top_products = transaction.read(TOP_PRODUCTS)
        tables = filter(
            transaction.has, (*BRONZE_TABLES.values(), CSV.table, COLUMNAR_LAYOUT.table)
        )
        quarantined_flags = transaction.together(
            *(
                partial(_quarantine_load, transaction, table, run_date)
                for table in tables
            )
        )
        rebuild_layers(transaction)
        if any(quarantined_flags) or not has_date_partition(
            transaction, WITHDRAWALS, run_date
        ):
            changes = find_changed_products(
                old_top_products, transaction.read(TOP_PRODUCTS)
            )
            overwrite_date_partition(
                transaction,
                WITHDRAWALS,
                run_date,
                changes.withColumn("run_date", lit(run_date)),
            )
        return read_date_partitions(transaction, WITHDRAWALS, run_date).drop("run_date")


def _quarantine_load(transaction: Transaction, table: str, run_date: date) -> bool:
    """Move the table's rows for ``run_date`` to quarantine. Return False if there are none."""
    matches_run_date = col("source_file").contains(run_date.isoformat())
    folders = find_matching_folders(
        transaction, table, lambda df: df.where(matches_run_date)
    )
    if folders:
        quarantined_df = transaction.read_folders(table, folders).where(
            matches_run_date
        )
        transaction.append(
            quarantine_table_name(table),
            quarantined_df.withColumn("run_date", lit(run_date)),
        )
        rewrite_bronze_folders(
            transaction, table, folders, lambda df: df.where(~matches_run_date)
        )
    return bool(folders)


def find_changed_products(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return gold products in ``old_df`` that are missing from ``new_df`` or differ in quantity or revenue."""
    join_keys = ["name", "category"]
    metrics = struct("total_quantity_sold", "total_revenue")
    joined = join_null_safe(
        old_df.select(*join_keys, metrics.alias("old")),
        new_df.select(*join_keys, metrics.alias("new")),
        join_keys,
        "left",
    )
    before, after = col("old"), col("new")
    return joined.where(~before.eqNullSafe(after)).select(
        *join_keys,
        when(after.isNull(), "delete").otherwise("update").alias("change_type"),
        before.total_quantity_sold.alias("old_quantity"),
        before.total_revenue.alias("old_revenue"),
        after.total_quantity_sold.alias("new_quantity"),
        after.total_revenue.alias("new_revenue"),
    )


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = WITHDRAWN_DATE,
) -> DataFrame:
    """Move a day's load from bronze to quarantine, rebuild silver and gold, and return the changed products."""
    return roll_back_load(open_with_layers(spark, data_dir, warehouse_dir), run_date)
