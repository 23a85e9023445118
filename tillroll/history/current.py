"""Deduplicate customers, products and sales to the latest record per id.

Records are ordered by load time, with ties broken by source file and then by column values, so the result
is the same however the loads are ordered, batched or replayed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.defaults import MERGE_FROM
from tillroll.functions.dates import timestamp_literal, load_date
from tillroll.functions.money import cast_decimals_to_double
from tillroll.layers.bronze import Bronze, read_bronze
from tillroll.layers.silver import enrich_sales, tidy_customers, tidy_products
from tillroll.operators.shares import transform_per_key
from tillroll.operators.top import max_per_key
from tillroll.schemas import RECORD_SCHEMAS
from tillroll.storage.merge import id_range_partition, merge_in_partitions
from tillroll.storage.warehouse import Transaction, Warehouse

SALES_CURRENT = "silver.sales_current"


@dataclass(frozen=True)
class LatestRecordSpec:
    """Rules for selecting an entity's latest records from its raw rows."""

    entity: str
    key: str
    tidy: Callable[[DataFrame], DataFrame]
    tie_breakers: tuple[str, ...]

    @property
    def order(self) -> tuple[str, ...]:
        return ("loaded_at", "source_file", *self.tie_breakers)

    @property
    def table(self) -> str:
        return f"silver.{self.entity}_latest"

    def of(self, raw: DataFrame) -> DataFrame:
        """Return the latest record for each id, including its lineage columns."""
        return transform_per_key(self.tidy(raw), self.key, self._winners)

    def per_day(self, raw: DataFrame) -> DataFrame:
        """Return the latest record for each id and ``load_date``."""
        with_load_date = self.tidy(raw).withColumn("load_date", load_date())
        return max_per_key(with_load_date, [self.key, "load_date"], self.order)

    def merge(self, transaction: Transaction, raw: DataFrame) -> DataFrame:
        """Upsert a load into the stored table. Idempotent and safe for out-of-order loads."""
        return merge_in_partitions(
            transaction,
            self.table,
            self.of(raw),
            [self.key],
            id_range_partition(self.key),
            self._winners,
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return max_per_key(df, [self.key], self.order)


CUSTOMERS = LatestRecordSpec(
    "customers", "customer_id", tidy_customers, ("email", "name", "country")
)
PRODUCTS = LatestRecordSpec(
    "products", "product_id", tidy_products, ("price", "name", "category")
)
SALES = LatestRecordSpec(
    "sales",
    "sale_id",
    lambda raw: raw.where(col("sale_id").isNotNull()),
    ("sale_date", "customer_id", "product_id", "quantity"),
)


def current_sales(bronze: Bronze) -> DataFrame:
    """Enrich the latest record of each sale with its current customer, current product and decimal amount."""
    return enrich_sales(
        SALES.of(bronze.sales),
        CUSTOMERS.of(bronze.customers),
        PRODUCTS.of(bronze.products),
        keys_like=bronze.sales,
    )


def _build_then_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    spec: LatestRecordSpec,
    since: datetime,
) -> DataFrame:
    warehouse = Warehouse.at(spark, warehouse_dir)
    raw = read_bronze(spark, data_dir, warehouse_dir, spec.entity)
    is_new = col("loaded_at") >= timestamp_literal(since)
    with warehouse.transaction() as transaction:
        if not transaction.has(spec.table):
            spec.merge(transaction, raw.where(~is_new))
    with warehouse.transaction() as transaction:
        merged = spec.merge(transaction, raw.where(is_new))
    return merged.select(
        *RECORD_SCHEMAS[spec.entity].names, load_date().alias("load_date")
    )


def customers_latest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = MERGE_FROM,
) -> DataFrame:
    """Upsert customers loaded at or after ``since``, creating the table from earlier loads if needed."""
    return _build_then_merge(spark, data_dir, warehouse_dir, CUSTOMERS, since)


def products_latest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = MERGE_FROM,
) -> DataFrame:
    """Upsert products loaded at or after ``since``, creating the table from earlier loads if needed."""
    return _build_then_merge(spark, data_dir, warehouse_dir, PRODUCTS, since)


def sales_current(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the current sales table with the latest enriched record of each sale."""
    sales = current_sales(Bronze.of(spark, data_dir, warehouse_dir))
    return Warehouse.at(spark, warehouse_dir).publish(
        SALES_CURRENT, cast_decimals_to_double(sales)
    )
