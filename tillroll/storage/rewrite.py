"""Update rows in a warehouse table by rewriting only the folders that contain them."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from tillroll.storage.files import Files
from tillroll.storage.warehouse import Snapshot, Transaction

Transform = Callable[[DataFrame], DataFrame]


def find_matching_folders(
    snapshot: Snapshot, table: str, row_filter: Transform
) -> list[str]:
    """Return the table's folders that contain a row matching ``row_filter``. Only folder paths are collected."""
    folders = snapshot.folders(table)
    if not folders:
        return []
    df = snapshot.read(table).withColumn(
        "_folder", regexp_extract("_metadata.file_path", "(.*)/", 1)
    )
    matched_folders = {
        unquote(row[0]) for row in row_filter(df).select("_folder").distinct().collect()
    }
    matched_folders = {
        Files(snapshot.spark, path).qualified(path) for path in matched_folders
    }
    # An attached path may be a single file, in which case the match is its parent folder.
    parent_by_folder = {folder: folder.rpartition("/")[0] for folder in folders}
    if matched_folders - {*folders, *parent_by_folder.values()}:
        return folders
    return [
        folder
        for folder in folders
        if folder in matched_folders or parent_by_folder[folder] in matched_folders
    ]


def rewrite_folders(
    transaction: Transaction, table: str, folders: Collection[str], transform: Transform
) -> None:
    """Rewrite ``folders`` with ``transform`` applied to their rows. Rows stay in their original partition."""
    for partition in transaction.partitions(table):
        if target_folders := [
            folder
            for folder in transaction.folders(table, [partition])
            if folder in folders
        ]:
            transaction.replace_folders(
                table,
                target_folders,
                transform(transaction.read_folders(table, target_folders)),
                partition,
            )


def has_date_partition(snapshot: Snapshot, table: str, day: date) -> bool:
    return day.toordinal() in snapshot.partitions(table)


def read_date_partitions(snapshot: Snapshot, table: str, *days: date) -> DataFrame:
    return snapshot.read(table, [day.toordinal() for day in days])


def overwrite_date_partition(
    transaction: Transaction, table: str, day: date, df: DataFrame
) -> None:
    """Overwrite the partition for ``day`` in a date-partitioned table."""
    existing_folders = (
        transaction.folders(table, [day.toordinal()]) if transaction.has(table) else []
    )
    transaction.replace_folders(table, existing_folders, df, day.toordinal())
