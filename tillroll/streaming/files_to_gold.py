"""Stream incoming files through bronze and silver into the gold product table in micro-batches.

A product's totals are its demand multiplied across its versions. Demand is an aggregate of sales, each
weighted by its customer's version count, and is persisted as state. Each batch adds its own sales, plus the
historical sales of customers with a new version. New product versions do not require reading any sales.

The job keeps the versions used for weighting in its own state tables, since other jobs overwrite silver. It
finds new bronze rows with bookmarks, so it also picks up files loaded by other jobs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.layers.bronze import BRONZE_TABLES, Bronze, open_for_loading
from tillroll.layers.gold import (
    TOP_PRODUCTS,
    sort_by_revenue,
    compute_product_totals,
    product_demand,
    sum_by_product,
)
from tillroll.layers.silver import (
    CUSTOMERS_CLEAN,
    PRODUCTS_CLEAN,
    clean_customers,
    clean_products,
    count_customer_versions,
)
from tillroll.operators.frames import union_by_name
from tillroll.storage.increments import (
    create_bookmark,
    is_append_only_since,
    split_at_bookmark,
)
from tillroll.storage.merge import (
    sum_by_keys,
    append_new_rows,
    id_range_partition,
    merge_in_partitions,
    get_affected_partitions,
)
from tillroll.storage.warehouse import Transaction, Warehouse
from tillroll.streaming.loader import (
    DeliverySource,
    create_landing_source,
    load_deliveries,
)
from tillroll.streaming.runner import StreamJob

DEMAND_STATE = "state.product_demand"
CUSTOMERS_STATE = "state.demand_customers"
PRODUCTS_STATE = "state.demand_products"
_BOOKMARKS_KEY = "bronze in product demand"


def build_gold_stream_job(
    warehouse: Warehouse, delivery_source: DeliverySource
) -> StreamJob:
    """Build a job that commits each batch of deliveries to bronze, silver and gold atomically."""
    return StreamJob(
        warehouse,
        "files-to-gold",
        delivery_source.stream,
        partial(_process_batch_to_gold, arrived=delivery_source.arrived),
    )


def _process_batch_to_gold(
    transaction: Transaction, deliveries: DataFrame, arrived: DataFrame
) -> None:
    load_deliveries(transaction, deliveries, arrived=arrived)
    bookmarks = transaction.progress(_BOOKMARKS_KEY)
    tables = BRONZE_TABLES.values()
    if bookmarks and all(
        is_append_only_since(transaction, table, bookmarks[table]) for table in tables
    ):
        historical_dfs, new_dfs = zip(
            *(
                split_at_bookmark(transaction, table, bookmarks[table])
                for table in tables
            ),
            strict=True,
        )
        demand = _update_product_demand(
            transaction, Bronze(*new_dfs), Bronze(*historical_dfs).sales
        )
    else:
        demand = _initialize_demand_state(
            transaction, Bronze.from_warehouse(transaction)
        )
    transaction.record_progress(
        _BOOKMARKS_KEY, {table: create_bookmark(transaction, table) for table in tables}
    )
    for silver_table, state_table in (
        (CUSTOMERS_CLEAN, CUSTOMERS_STATE),
        (PRODUCTS_CLEAN, PRODUCTS_STATE),
    ):
        transaction.attach(
            silver_table,
            transaction.read(state_table).schema,
            *transaction.folders(state_table),
        )
    products = transaction.read(PRODUCTS_STATE)
    transaction.replace(
        TOP_PRODUCTS,
        sort_by_revenue(
            sum_by_product(compute_product_totals(demand, products), products)
        ),
    )


def _initialize_demand_state(transaction: Transaction, bronze: Bronze) -> DataFrame:
    customers, _ = transaction.together(
        lambda: transaction.replace(
            CUSTOMERS_STATE,
            clean_customers(bronze.customers),
            id_range_partition("customer_id"),
        ),
        lambda: transaction.replace(
            PRODUCTS_STATE,
            clean_products(bronze.products),
            id_range_partition("product_id"),
        ),
    )
    demand = product_demand(bronze.sales, count_customer_versions(customers))
    return transaction.replace(DEMAND_STATE, demand, id_range_partition("product_id"))


def _update_product_demand(
    transaction: Transaction, increment: Bronze, historical_sales: DataFrame
) -> DataFrame:
    customer_partition = id_range_partition("customer_id")
    product_partition = id_range_partition("product_id")
    new_versions, _, affected_partitions = transaction.together(
        lambda: append_new_rows(
            transaction,
            CUSTOMERS_STATE,
            clean_customers(increment.customers),
            customer_partition,
        ),
        lambda: append_new_rows(
            transaction,
            PRODUCTS_STATE,
            clean_products(increment.products),
            product_partition,
        ),
        lambda: get_affected_partitions(increment.sales, customer_partition),
    )
    customer_ids = increment.sales.select("customer_id").distinct()
    customers = transaction.read(CUSTOMERS_STATE, affected_partitions).join(
        customer_ids, "customer_id", "left_semi"
    )
    demand_delta = product_demand(increment.sales, count_customer_versions(customers))
    if not new_versions.isEmpty():
        demand_delta = sum_by_keys("product_id")(
            union_by_name(
                demand_delta,
                product_demand(historical_sales, count_customer_versions(new_versions)),
            )
        )
    return merge_in_partitions(
        transaction,
        DEMAND_STATE,
        demand_delta,
        ["product_id"],
        product_partition,
        sum_by_keys("product_id"),
    )


def stream_files_to_gold(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest new files and update the gold product table, accounting for customer and product changes."""
    warehouse = open_for_loading(spark, data_dir, warehouse_dir)
    build_gold_stream_job(warehouse, create_landing_source(spark, data_dir)).refresh()
    return warehouse.read(TOP_PRODUCTS)
