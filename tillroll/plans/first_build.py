"""Bootstrap the warehouse with an initial full load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillroll.functions.money import MONEY_TYPE, to_money
from tillroll.layers.bronze import BRONZE_TABLES
from tillroll.layers.gold import CLIENT_ACTIVITY, SALES_BY_COUNTRY, TOP_PRODUCTS
from tillroll.layers.rebuild import rebuild_layers
from tillroll.layers.silver import CUSTOMERS_CLEAN, PRODUCTS_CLEAN, SALES_ENRICHED
from tillroll.operators.frames import union_by_name
from tillroll.sources.deliveries import read_delivery_batches, read_deliveries
from tillroll.sources.tables import LOAD_BATCH_BYTES
from tillroll.storage.warehouse import Snapshot, Warehouse
from tillroll.streaming.loader import load_deliveries, prepare_tables

LAYERS = ("bronze", "silver", "gold")
_IN_PROGRESS_KEY = "first build unfinished"

# Maps each bronze, silver and gold table to its monetary column, or None if it has none.
_AMOUNT_COLUMNS = {
    **dict.fromkeys((*BRONZE_TABLES.values(), CUSTOMERS_CLEAN, PRODUCTS_CLEAN)),
    SALES_ENRICHED: "total_amount",
    SALES_BY_COUNTRY: "total_sales",
    TOP_PRODUCTS: "total_revenue",
    CLIENT_ACTIVITY: "total_spent",
}


def run_initial_load(
    warehouse: Warehouse, deliveries: DataFrame, batches: Sequence[DataFrame]
) -> None:
    """Reset bronze, load all deliveries in batches, and build silver and gold without running the quality gate.

    Each batch is committed separately, so an interrupted load resumes with the remaining files. Existing silver
    and gold tables stay readable until the final commit replaces both layers.
    """
    for layer in LAYERS:
        warehouse.files.make_folder(f"{warehouse.root}/{layer}")
    for batch in batches:
        with warehouse.transaction() as transaction:
            prepare_tables(
                transaction, reset=not transaction.progress(_IN_PROGRESS_KEY)
            )
            load_deliveries(
                transaction, batch, arrived=deliveries if len(batches) > 1 else None
            )
            transaction.record_progress(_IN_PROGRESS_KEY, True)
    with warehouse.transaction() as transaction:
        transaction.record_progress(_IN_PROGRESS_KEY, False)
        rebuild_layers(transaction)


def summarize_tables(snapshot: Snapshot) -> DataFrame:
    """Return the row count and total monetary amount of each bronze, silver and gold table."""

    def summarize_table(table: str, amount_col: str | None) -> DataFrame:
        layer, name = table.split(".")
        return snapshot.read(table).agg(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            (F.sum(to_money(amount_col)) if amount_col else lit(None).cast(MONEY_TYPE))
            .cast("double")
            .alias("amount"),
        )

    return union_by_name(
        *(
            summarize_table(table, amount_col)
            for table, amount_col in _AMOUNT_COLUMNS.items()
        )
    )


def warehouse_first_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    batch_bytes: int = LOAD_BATCH_BYTES,
) -> DataFrame:
    """Build all nine tables from the delivered files alone and return their row counts and total amounts."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    batches = read_delivery_batches(spark, data_dir, landing_dir, batch_bytes)
    run_initial_load(warehouse, read_deliveries(spark, data_dir, landing_dir), batches)
    return summarize_tables(warehouse.snapshot())
