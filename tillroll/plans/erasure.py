"""Erase the PII (names and email addresses) of dormant customers while retaining their sales.

All tables and the audit record are updated in one commit. Superseded versions written by this run are then
deleted. The library never deletes data written by another run, so erasure is complete only once the paths in
``changes.erasure_leftovers`` are cleaned up: versions left by earlier runs, and free text that can't be
traced to a customer.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, exists, lit, when

from tillroll.defaults import DORMANT_BEFORE
from tillroll.functions.dates import load_date
from tillroll.functions.money import to_money, sum_money
from tillroll.layers.bronze import BRONZE_TABLES, Bronze, rewrite_bronze_folders
from tillroll.layers.gold import CLIENT_ACTIVITY
from tillroll.layers.rebuild import DERIVED_TABLES, open_with_layers, rebuild_layers
from tillroll.layers.silver import CUSTOMERS_CLEAN, SALES_ENRICHED
from tillroll.operators.frames import create_small_df, union_by_name
from tillroll.operators.skew import skew_join
from tillroll.quality.report import UNEXPECTED_VALUES
from tillroll.storage.rewrite import (
    find_matching_folders,
    read_date_partitions,
    overwrite_date_partition,
)
from tillroll.storage.scratch import scratch_space
from tillroll.storage.warehouse import Snapshot, Warehouse
from tillroll.streaming.loader import REJECTED_LINES

ERASED_PLACEHOLDER = "erased"
ERASURES = "changes.erasures"
RESIDUAL_PATHS = "changes.erasure_leftovers"

_PII_COLUMNS = ("name", "customer_name", "email")
_ROW_COUNT_TABLES = {
    "raw_rows": BRONZE_TABLES["customers"],
    "clean_rows": CUSTOMERS_CLEAN,
    "enriched_rows": SALES_ENRICHED,
    "activity_rows": CLIENT_ACTIVITY,
}
_PUBLISHED_FOLDERS = ("exports", "_superseded", "_drafts", "reports", "raw")
_log = logging.getLogger(__name__)


def find_dormant_customers(bronze: Bronze, cutoff: date) -> DataFrame:
    """Return customers with no record or sale loaded on or after ``cutoff``, along with their ``last_seen`` date."""
    customers, sales = (
        df.select("customer_id", "loaded_at") for df in (bronze.customers, bronze.sales)
    )
    activity = union_by_name(customers.withColumn("known", lit(True)), sales).where(
        col("customer_id").isNotNull()
    )
    latest_activity = activity.groupBy("customer_id").agg(
        F.max(load_date()).alias("last_seen"), F.max("known").alias("known")
    )
    return latest_activity.where(col("known") & (col("last_seen") < cutoff)).drop(
        "known"
    )


def get_pii_columns(df: DataFrame) -> list[str]:
    """Return the customer name and email columns, or an empty list if there is no ``customer_id`` column."""
    return [
        name
        for name in _PII_COLUMNS
        if name in df.columns and "customer_id" in df.columns
    ]


@dataclass(frozen=True)
class Erasure:
    """Redacts PII for ``dormant`` customers, and for rows with a null customer ID unless loaded on or after ``cutoff``."""

    dormant: DataFrame
    cutoff: date

    def pending(self, df: DataFrame) -> DataFrame:
        """Return the rows that still need redaction."""
        has_pii = exists(
            array(*get_pii_columns(df)), lambda value: value != ERASED_PLACEHOLDER
        )
        return self._marked(df).where(col("_erase") & has_pii)

    def apply(self, df: DataFrame) -> DataFrame:
        """Return all rows, redacting PII in those marked for erasure. Nulls are preserved."""
        redacted_columns = {
            name: when(
                col("_erase") & col(name).isNotNull(), ERASED_PLACEHOLDER
            ).otherwise(col(name))
            for name in get_pii_columns(df)
        }
        return self._marked(df).withColumns(redacted_columns).select(*df.columns)

    def _marked(self, df: DataFrame) -> DataFrame:
        dormant_ids = self.dormant.select("customer_id", lit(True).alias("_erase"))
        is_expired = (
            load_date() < self.cutoff if "loaded_at" in df.columns else lit(True)
        )
        flagged = skew_join(df, dormant_ids, "customer_id", "left")
        return flagged.withColumn(
            "_erase", coalesce("_erase", col("customer_id").isNull() & is_expired)
        )


def erase_dormant_customers(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Redact dormant customers in all tables with a ``customer_id``, rebuild silver and gold, and return the audit record."""
    with scratch_space(
        warehouse.spark
    ) as materialize, warehouse.transaction() as transaction:
        erasure = Erasure(
            materialize(
                find_dormant_customers(Bronze.from_warehouse(transaction), cutoff)
            ),
            cutoff,
        )
        for table in transaction.tables():
            if table not in DERIVED_TABLES and get_pii_columns(
                transaction.read_folders(table, [])
            ):
                rewrite_bronze_folders(
                    transaction,
                    table,
                    find_matching_folders(transaction, table, erasure.pending),
                    erasure.apply,
                )
        rebuild_layers(transaction)
        audit_record = erasure_record(transaction, erasure.dormant)
        overwrite_date_partition(
            transaction,
            ERASURES,
            cutoff,
            audit_record.withColumn("cutoff", lit(cutoff)),
        )
    warehouse.remove_own_retired_folders()
    _record_residual_paths(warehouse)
    return read_date_partitions(warehouse.snapshot(), ERASURES, cutoff).drop("cutoff")


def erasure_record(snapshot: Snapshot, dormant_customers: DataFrame) -> DataFrame:
    """Return each dormant customer's row count per table and total spend, using one aggregation and no joins."""
    tagged_dfs = (
        snapshot.read(table).select("customer_id", lit(True).alias(name))
        for name, table in _ROW_COUNT_TABLES.items()
    )
    spending = snapshot.read(CLIENT_ACTIVITY).select(
        "customer_id", to_money("total_spent").alias("spent")
    )
    customers = (
        union_by_name(dormant_customers, spending, *tagged_dfs)
        .groupBy("customer_id")
        .agg(
            F.max("last_seen").alias("last_seen"),
            *(count(name).alias(name) for name in _ROW_COUNT_TABLES),
            sum_money("spent").cast("double").alias("total_spent"),
        )
    )
    return customers.where(col("last_seen").isNotNull())


def _record_residual_paths(warehouse: Warehouse) -> None:
    snapshot = warehouse.snapshot()
    tables = filter(snapshot.has, (REJECTED_LINES, UNEXPECTED_VALUES))
    free_text_paths = [path for table in tables for path in snapshot.folders(table)]
    free_text_paths += filter(
        warehouse.files.exists,
        (f"{warehouse.root}/{name}" for name in _PUBLISHED_FOLDERS),
    )
    residual_paths = [(path, "retired") for path in warehouse.retired_folders()] + [
        (path, "free text") for path in free_text_paths
    ]
    warehouse.publish(
        RESIDUAL_PATHS,
        create_small_df(
            warehouse.spark, residual_paths, "path string, kind string"
        ).coalesce(1),
    )
    if residual_paths:
        _log.warning(
            "%d paths may still hold erased values. They are listed in %s.",
            len(residual_paths),
            RESIDUAL_PATHS,
        )


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DORMANT_BEFORE,
) -> DataFrame:
    """Erase the PII of customers last seen before ``cutoff`` from every layer and write an audit record."""
    return erase_dormant_customers(
        open_with_layers(spark, data_dir, warehouse_dir), cutoff
    )
