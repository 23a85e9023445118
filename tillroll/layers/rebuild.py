"""Rebuild silver and gold from the stored bronze tables, without running the quality gate."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.layers.bronze import BRONZE_TABLES, Bronze, open_for_loading
from tillroll.layers.gold import (
    CLIENT_ACTIVITY,
    SALES_BY_COUNTRY,
    TOP_PRODUCTS,
    GoldSource,
    write_gold,
)
from tillroll.layers.silver import (
    CUSTOMERS_CLEAN,
    PRODUCTS_CLEAN,
    SALES_ENRICHED,
    clean_customers,
    clean_products,
    enrich_sales,
    write_dimensions,
)
from tillroll.storage.increments import create_bookmark
from tillroll.storage.warehouse import Snapshot, Transaction, Warehouse

DERIVED_TABLES = (
    CUSTOMERS_CLEAN,
    PRODUCTS_CLEAN,
    SALES_ENRICHED,
    SALES_BY_COUNTRY,
    TOP_PRODUCTS,
    CLIENT_ACTIVITY,
)
_LAST_BUILD_KEY = "layers built"


def rebuild_layers(transaction: Transaction) -> None:
    """Overwrite the silver and gold tables. A no-op if neither they nor bronze changed since the last rebuild."""
    if transaction.progress(_LAST_BUILD_KEY) == _get_bookmarks(transaction):
        return
    bronze = Bronze.from_warehouse(transaction)
    dimensions = write_dimensions(
        transaction, clean_customers(bronze.customers), clean_products(bronze.products)
    )
    transaction.together(
        lambda: transaction.replace(
            SALES_ENRICHED,
            cast_decimals_to_double(enrich_sales(bronze.sales, *dimensions)),
        ),
        lambda: write_gold(transaction, GoldSource(*dimensions, bronze.sales)),
    )
    transaction.record_progress(_LAST_BUILD_KEY, _get_bookmarks(transaction))


def open_with_layers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Open the warehouse with all three layers, rebuilding silver and gold only if one of their tables is missing."""
    warehouse = open_for_loading(spark, data_dir, warehouse_dir)
    with warehouse.transaction() as transaction:
        if not all(map(transaction.has, DERIVED_TABLES)):
            rebuild_layers(transaction)
    return warehouse


def _get_bookmarks(snapshot: Snapshot) -> dict[str, list]:
    tables = filter(snapshot.has, (*BRONZE_TABLES.values(), *DERIVED_TABLES))
    return {table: create_bookmark(snapshot, table) for table in tables}
