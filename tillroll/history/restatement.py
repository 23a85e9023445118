"""Upsert new, late-arriving and corrected sales into a table partitioned by sale month.

Only partitions that gain or lose a row are rewritten. A correction that moves a sale to another month
affects two partitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    struct,
    when,
)

from tillroll.defaults import RESTATE_FROM
from tillroll.functions.dates import timestamp_literal, month_partition
from tillroll.history.current import SALES
from tillroll.layers.bronze import read_bronze
from tillroll.operators.frames import union_by_name
from tillroll.operators.shares import estimate_partition_count
from tillroll.storage.scratch import materialize, materialize_with_aggregates
from tillroll.storage.warehouse import Transaction, Warehouse

SALES_BY_MONTH = "silver.sales_by_month"


def overwrite_sales(transaction: Transaction, raw_sales: DataFrame) -> None:
    """Overwrite the table with the latest record of each sale."""
    transaction.replace(
        SALES_BY_MONTH,
        SALES.of(raw_sales),
        month_partition("sale_date"),
        estimate_partition_count(raw_sales),
    )


def upsert_sales(transaction: Transaction, raw_sales: DataFrame) -> DataFrame | None:
    """Upsert by ``sale_id``. Return the dates whose sale count or units changed, or None if nothing was upserted."""
    incoming = materialize(SALES.of(raw_sales), "sales")
    record = struct(*SALES.order)
    # An existing sale may be in any partition, so all months are scanned. This needs no shuffle as long as
    # the incoming ids are small enough to broadcast.
    existing = transaction.read(SALES_BY_MONTH).join(incoming, "sale_id", "left_semi")
    candidates = incoming.select("sale_id", record.alias("new")).join(
        existing.select("sale_id", record.alias("old")), "sale_id", "left"
    )
    upserts, affected_partitions = materialize_with_aggregates(
        candidates.where(col("old").isNull() | (col("new") > col("old"))),
        "winners",
        gaining=collect_set(month_partition("new.sale_date")),
        losing=collect_set(
            when(col("old").isNotNull(), month_partition("old.sale_date"))
        ),
    )
    months = {*affected_partitions["gaining"], *affected_partitions["losing"]}
    if not months:
        return None
    before = transaction.read(SALES_BY_MONTH, months)
    after = union_by_name(
        before.join(upserts, "sale_id", "left_anti"), upserts.select("sale_id", "new.*")
    )
    num_partitions = estimate_partition_count(
        union_by_name(before.select("sale_id"), upserts.select("sale_id"))
    )
    transaction.replace_partitions(
        SALES_BY_MONTH, after, month_partition("sale_date"), months, num_partitions
    )
    return find_restated_dates(before, transaction.read(SALES_BY_MONTH, months))


def find_restated_dates(before: DataFrame, after: DataFrame) -> DataFrame:
    is_new = col("is_new")
    units = coalesce("quantity", lit(0))
    combined = union_by_name(
        before.withColumn("is_new", lit(False)), after.withColumn("is_new", lit(True))
    )
    return (
        combined.groupBy("sale_date")
        .agg(
            count_if(~is_new).alias("old_sales"),
            count_if(is_new).alias("new_sales"),
            F.sum(when(is_new, 0).otherwise(units)).alias("old_units"),
            F.sum(when(is_new, units).otherwise(0)).alias("new_units"),
        )
        .where("old_sales != new_sales OR old_units != new_units")
    )


def late_sales_restatement(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = RESTATE_FROM,
) -> DataFrame:
    """Initialise the table from sales loaded before ``since``, upsert the rest, and return the restated dates."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    sales = read_bronze(spark, data_dir, warehouse_dir, "sales")
    is_new = col("loaded_at") >= timestamp_literal(since)
    with warehouse.transaction() as transaction:
        if not transaction.has(SALES_BY_MONTH):
            overwrite_sales(transaction, sales.where(~is_new))
    changes_table = f"changes.restated_dates_{since:%Y%m%dT%H%M%S}"
    with warehouse.transaction() as transaction:
        restated = upsert_sales(transaction, sales.where(is_new))
        if restated is not None:
            transaction.replace(changes_table, restated)
        elif not transaction.has(changes_table):
            transaction.attach(changes_table, find_restated_dates(sales, sales).schema)
        return transaction.read(changes_table)
