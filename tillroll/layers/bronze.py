"""Bronze layer: raw customer, product and sale records. Rows are only modified by a rollback or an erasure.

Jobs read the bronze tables of their warehouse, which ingestion writes to. Tables that are not yet in the
warehouse fall back to the data directory.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillroll.operators.frames import union_by_name
from tillroll.schemas import BRONZE_SCHEMAS, ENTITIES
from tillroll.sources.tables import read_table, stream_folders, stream_table, table_path
from tillroll.storage.files import Files
from tillroll.storage.increments import (
    create_bookmark,
    register_stream_source,
    is_append_only_since,
)
from tillroll.storage.rewrite import Transform, rewrite_folders
from tillroll.storage.warehouse import Snapshot, Transaction, Warehouse

BRONZE_TABLES = {entity: f"bronze.raw_{entity}" for entity in ENTITIES}


class Bronze(NamedTuple):
    """The three raw tables."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ) -> Bronze:
        """Read all bronze tables from a single snapshot of the latest commit."""
        snapshot = _get_snapshot(spark, warehouse_dir)
        return cls(
            *(_read_entity(spark, data_dir, snapshot, entity) for entity in ENTITIES)
        )

    @classmethod
    def from_warehouse(cls, snapshot: Snapshot) -> Bronze:
        return cls(*(snapshot.read(table) for table in BRONZE_TABLES.values()))

    def where(self, condition: Column) -> Bronze:
        return Bronze(*(table.where(condition) for table in self))

    def by_name(self) -> dict[str, DataFrame]:
        return {
            f"raw_{entity}": table for entity, table in zip(ENTITIES, self, strict=True)
        }


def read_bronze(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, entity: str
) -> DataFrame:
    """Read the latest version of an entity's bronze table."""
    return _read_entity(spark, data_dir, _get_snapshot(spark, warehouse_dir), entity)


def stream_bronze(warehouse: Warehouse, data_dir: str, entity: str) -> DataFrame:
    """Read a bronze table as a stream. Each job run picks up the loads committed since the previous run."""
    if not warehouse.snapshot().has(BRONZE_TABLES[entity]):
        return stream_table(warehouse.spark, data_dir, f"raw_{entity}")
    return stream_folders(
        warehouse.spark,
        register_stream_source(warehouse, BRONZE_TABLES[entity]),
        BRONZE_SCHEMAS[entity],
    )


def _get_snapshot(spark: SparkSession, warehouse_dir: str | None) -> Snapshot | None:
    return Warehouse(spark, warehouse_dir).snapshot() if warehouse_dir else None


def _read_entity(
    spark: SparkSession, data_dir: str, snapshot: Snapshot | None, entity: str
) -> DataFrame:
    if snapshot and snapshot.has(BRONZE_TABLES[entity]):
        return snapshot.read(BRONZE_TABLES[entity])
    return read_table(spark, data_dir, f"raw_{entity}")


def open_for_loading(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Open the warehouse and seed missing bronze tables from those in ``data_dir``, without copying data."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    files = Files(spark, data_dir)
    with warehouse.transaction() as transaction:
        for entity, table in BRONZE_TABLES.items():
            path = files.qualified(table_path(data_dir, f"raw_{entity}"))
            if not transaction.has(table) and files.exists(path):
                transaction.attach(table, BRONZE_SCHEMAS[entity], path)
                transaction.record_progress(
                    f"adopted {table}", create_bookmark(transaction, table)
                )
    return warehouse


def read_ingested_rows(snapshot: Snapshot, entity: str) -> DataFrame:
    """Read the rows ingested into this warehouse, excluding seed data."""
    table = BRONZE_TABLES[entity]
    return snapshot.read_folders(
        table, snapshot.folders(table)[len(_get_seed_folders(snapshot, table)) :]
    )


def rewrite_bronze_folders(
    transaction: Transaction, table: str, folders: Collection[str], transform: Transform
) -> None:
    """Rewrite the given folders of a table, keeping seed data separate from ingested rows."""
    seed_folders = set(_get_seed_folders(transaction, table))
    rewrite_folders(transaction, table, set(folders) & seed_folders, transform)
    rewrite_folders(transaction, table, set(folders) - seed_folders, transform)
    if seed_folders:
        transaction.record_progress(
            f"adopted {table}", create_bookmark(transaction, table, len(seed_folders))
        )


def _get_seed_folders(snapshot: Snapshot, table: str) -> list[str]:
    bookmark = snapshot.progress(f"adopted {table}")
    return (
        snapshot.folders(table)[: bookmark[0]]
        if bookmark and is_append_only_since(snapshot, table, bookmark)
        else []
    )


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table. Counting Parquet rows decodes no columns."""
    return union_by_name(
        *(
            df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
            for name, df in tables.items()
        )
    )


def bronze_row_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows of each bronze table, to confirm that a load has arrived."""
    return count_rows(Bronze.of(spark, data_dir, warehouse_dir).by_name())
