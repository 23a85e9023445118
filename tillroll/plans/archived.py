"""Backfill archived sales through to gold and report their revenue contribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillroll.functions.money import cast_decimals_to_double, sum_money
from tillroll.layers.bronze import BRONZE_TABLES, open_for_loading
from tillroll.layers.gold import SALES_BY_COUNTRY, GoldSource, listed_prices
from tillroll.layers.rebuild import rebuild_layers
from tillroll.layers.silver import CUSTOMERS_CLEAN, PRODUCTS_CLEAN, filter_sales_with_id
from tillroll.operators.frames import join_null_safe, union_by_name
from tillroll.operators.popular import popular_join
from tillroll.operators.skew import skew_join
from tillroll.sources.archive import (
    COLUMNAR_LAYOUT,
    CSV,
    append_archive_to_sales,
    load_archive,
)
from tillroll.sources.tables import LOAD_BATCH_BYTES, read_table_batches
from tillroll.storage.warehouse import Snapshot

ARCHIVE_REVENUE = "changes.archive_revenue"

_REVENUE_SOURCE_TABLES = {
    "all_revenue": BRONZE_TABLES["sales"],
    "csv_revenue": CSV.table,
    "columnar_revenue": COLUMNAR_LAYOUT.table,
}


def revenue_by_source(snapshot: Snapshot) -> DataFrame:
    """Return the stored sales-by-country table with revenue split into each archive layout and all other sales.

    Each layout's sales are read from its own table because a daily file may share its name with an archived file.
    """
    source = GoldSource(
        *map(snapshot.read, (CUSTOMERS_CLEAN, PRODUCTS_CLEAN, BRONZE_TABLES["sales"]))
    )
    sales = union_by_name(
        *(
            filter_sales_with_id(snapshot.read(table)).withColumn("origin", lit(name))
            for name, table in _REVENUE_SOURCE_TABLES.items()
        )
    )
    amount = col("quantity") * col("price_sum")
    customer_revenue = (
        popular_join(
            sales, listed_prices(source.products), "product_id", keys_like=source.sales
        )
        .groupBy("customer_id")
        .agg(
            *(
                F.sum(when(col("origin") == name, amount)).alias(name)
                for name in _REVENUE_SOURCE_TABLES
            )
        )
    )
    joined = skew_join(
        source.accounts("country"),
        customer_revenue,
        "customer_id",
        keys_like=source.customers,
    )
    country_revenue = joined.groupBy("country").agg(
        *(
            sum_money(col(name) * col("weight")).alias(name)
            for name in _REVENUE_SOURCE_TABLES
        )
    )
    non_archive_revenue = (
        col("all_revenue") - col("csv_revenue") - col("columnar_revenue")
    )
    breakdown = country_revenue.select(
        "country",
        non_archive_revenue.alias("earlier_revenue"),
        "csv_revenue",
        "columnar_revenue",
    )
    return join_null_safe(
        snapshot.read(SALES_BY_COUNTRY), cast_decimals_to_double(breakdown), ["country"]
    )


def archive_to_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = LOAD_BATCH_BYTES,
) -> DataFrame:
    """Load both archive layouts into bronze, rebuild silver and gold, and return revenue by country and source."""
    warehouse = open_for_loading(spark, data_dir, warehouse_dir)
    for layout in (CSV, COLUMNAR_LAYOUT):
        for batch in read_table_batches(spark, data_dir, "archive_files", batch_bytes):
            load_archive(warehouse, batch, layout)
        append_archive_to_sales(warehouse, layout)
    with warehouse.transaction() as transaction:
        rebuild_layers(transaction)
        return transaction.replace(ARCHIVE_REVENUE, revenue_by_source(transaction))
