"""Bookmarks for incremental reads: use a table's folder list to find what was appended since a job last read it."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame

from tillroll.storage.warehouse import Snapshot, Warehouse


def create_bookmark(
    snapshot: Snapshot, table: str, num_folders: int | None = None
) -> list:
    """Return a small JSON-serializable bookmark for all of the table's folders, or for the first ``num_folders``."""
    return _bookmark_from_folders(snapshot.folders(table)[:num_folders])


def is_append_only_since(snapshot: Snapshot, table: str, bookmark: list) -> bool:
    """Return False if the table was replaced or compacted after the bookmark."""
    return _bookmark_from_folders(snapshot.folders(table)[: bookmark[0]]) == bookmark


def split_at_bookmark(
    snapshot: Snapshot, table: str, bookmark: list
) -> tuple[DataFrame, DataFrame]:
    """Return the rows up to the bookmark and the rows appended after it."""
    folders = snapshot.folders(table)
    return snapshot.read_folders(table, folders[: bookmark[0]]), snapshot.read_folders(
        table, folders[bookmark[0] :]
    )


def register_stream_source(warehouse: Warehouse, table: str) -> list[str]:
    """Register a table as a stream source and return its committed folders.

    Fails if the table was rewritten since it was last registered, because a stream would double-count those rows.
    """
    with warehouse.transaction() as transaction:
        bookmark = transaction.progress(_stream_source_key(table))
        if bookmark and not is_append_only_since(transaction, table, bookmark):
            raise RuntimeError(
                f"{table} was built anew, so it is unknown which rows its streams have counted."
            )
        transaction.record_progress(
            _stream_source_key(table), create_bookmark(transaction, table)
        )
    return transaction.folders(table) or [
        f"{warehouse.table_folder(table)}/nothing-yet"
    ]


def is_stream_source(snapshot: Snapshot, table: str) -> bool:
    return snapshot.progress(_stream_source_key(table)) is not None


def _stream_source_key(table: str) -> str:
    return f"following {table}"


def _bookmark_from_folders(folders: list[str]) -> list:
    return [len(folders), sha256("\n".join(folders).encode()).hexdigest()]
