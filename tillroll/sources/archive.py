"""Load sales exports in the two legacy layouts: CSV and column-oriented JSON.

Each layout has its own bronze table, since these files have no arrival time to order them against the
daily loads. They can optionally be appended to the raw sales, which feed silver and gold. Loads are idempotent
per file, and a large archive is loaded in separately committed batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from tillroll.layers.bronze import BRONZE_TABLES, open_for_loading
from tillroll.operators.skew import skew_join
from tillroll.schemas import BRONZE_SCHEMAS, RECORD_SCHEMAS, SALE_COLUMNS
from tillroll.sources.formats import read_csv, read_json_columns
from tillroll.sources.tables import LOAD_BATCH_BYTES, read_table_batches
from tillroll.storage.warehouse import Warehouse

LOADED_FILES = "bronze.archive_history"
FILES_ADDED_TO_SALES = "bronze.archive_files_in_sales"
ARCHIVE_REJECTS = "quarantine.archive_rejects"

_REJECT_COLUMNS = ("source_file", "raw_line", "reason")


@dataclass(frozen=True)
class ArchiveLayout:
    suffix: str
    read: Callable[[DataFrame, StructType], DataFrame]
    table: str
    columns: Sequence[str]


CSV = ArchiveLayout(
    ".csv", read_csv, "bronze.archived_sales_csv", (*SALE_COLUMNS, "source_file")
)
COLUMNAR_LAYOUT = ArchiveLayout(
    ".json",
    read_json_columns,
    "bronze.archived_sales_columnar",
    ("source_file", "row_label", *SALE_COLUMNS),
)


def load_archive(
    warehouse: Warehouse, archive_df: DataFrame, layout: ArchiveLayout
) -> None:
    """Append a layout's new files to its bronze table and quarantine malformed lines, in a single pass."""
    files_df = archive_df.where(
        col("file_name").endswith(layout.suffix)
    ).withColumnRenamed("file_name", "source_file")
    with warehouse.transaction() as transaction:
        loaded_files_df = transaction.read_or_empty(
            LOADED_FILES, files_df.select("source_file")
        )
        new_files_df = files_df.join(loaded_files_df, "source_file", "left_anti")
        records_df = layout.read(new_files_df, RECORD_SCHEMAS["sales"])
        columns_by_table = {
            layout.table: layout.columns,
            ARCHIVE_REJECTS: _REJECT_COLUMNS,
        }
        schemas_by_table = {
            table: records_df.select(*columns).schema
            for table, columns in columns_by_table.items()
        }
        for table, schema in schemas_by_table.items():
            if not transaction.has(table):
                transaction.attach(table, schema)
        target_table = when(col("reason").isNull(), layout.table).otherwise(
            ARCHIVE_REJECTS
        )
        transaction.together(
            lambda: transaction.append_each(schemas_by_table, records_df, target_table),
            lambda: transaction.append(
                LOADED_FILES, new_files_df.select("source_file")
            ),
        )


def append_archive_to_sales(warehouse: Warehouse, layout: ArchiveLayout) -> None:
    """Append a layout's loaded files to the raw sales, skipping files that were already appended.

    ``loaded_at`` is the date in the file name, defaulting to 1970-01-01, so that later corrections take precedence.
    """
    file_date = regexp_extract("source_file", r"\d{4}-\d\d-\d\d", 0).try_cast("date")
    loaded_at = coalesce(file_date, date_from_unix_date(lit(0))).cast("timestamp_ntz")
    with warehouse.transaction() as transaction:
        archived_df = transaction.read(layout.table)
        appended_files_df = transaction.read_or_empty(
            FILES_ADDED_TO_SALES, archived_df.select("source_file")
        )
        new_sales_df = skew_join(
            archived_df, appended_files_df, "source_file", "left_anti"
        ).withColumn("loaded_at", loaded_at)
        new_sales_df = transaction.append(
            BRONZE_TABLES["sales"], new_sales_df.select(*BRONZE_SCHEMAS["sales"].names)
        )
        transaction.append(
            FILES_ADDED_TO_SALES, new_sales_df.select("source_file").distinct()
        )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    layout: ArchiveLayout,
    into_sales: bool,
    batch_bytes: int,
) -> DataFrame:
    warehouse = (
        open_for_loading(spark, data_dir, warehouse_dir)
        if into_sales
        else Warehouse.at(spark, warehouse_dir)
    )
    for batch_df in read_table_batches(spark, data_dir, "archive_files", batch_bytes):
        load_archive(warehouse, batch_df, layout)
    if into_sales:
        append_archive_to_sales(warehouse, layout)
    return warehouse.read(layout.table)


def ingest_sales_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    into_sales: bool = False,
    batch_bytes: int = LOAD_BATCH_BYTES,
) -> DataFrame:
    """Load the archived CSV sales files, skipping malformed lines. With ``into_sales`` they also feed silver and gold."""
    return _ingest(spark, data_dir, warehouse_dir, CSV, into_sales, batch_bytes)


def ingest_sales_columnar(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    into_sales: bool = False,
    batch_bytes: int = LOAD_BATCH_BYTES,
) -> DataFrame:
    """Load the archived sales stored as column-oriented JSON (one object per file), skipping malformed files."""
    return _ingest(
        spark, data_dir, warehouse_dir, COLUMNAR_LAYOUT, into_sales, batch_bytes
    )
