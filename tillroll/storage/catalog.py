"""Open the warehouse to SQL, as in ``SELECT * FROM gold.sales_by_country``."""

from __future__ import annotations

from tillroll.storage.warehouse import Snapshot, Warehouse

LAYERS = ("bronze", "silver", "gold", "quarantine", "quality", "changes")


def create_views(warehouse: Warehouse) -> list[str]:
    """Create a database per layer and a view per table, and return the view names.

    The views are pinned to the latest commit at creation time. Call this again to refresh them.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    tables = [table for table in snapshot.tables() if table.partition(".")[0] in LAYERS]
    for layer in {table.partition(".")[0] for table in tables}:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    for table in tables:
        view_name = ".".join(map(_quote_identifier, table.split(".")))
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {_build_select_sql(snapshot, table, warehouse.root)}"
        )
    return tables


def _build_select_sql(snapshot: Snapshot, table: str, root: str) -> str:
    """Build a query with one scan for all of the table's warehouse folders and one per attached external folder."""
    columns = snapshot.read(table).dtypes
    folders = snapshot.folders(table)
    managed_folders = [
        folder.removeprefix(f"{root}/")
        for folder in folders
        if folder.startswith(f"{root}/")
    ]
    paths = [folder for folder in folders if not folder.startswith(f"{root}/")]
    if managed_folders:
        paths.append(f"{root}/{{{','.join(managed_folders)}}}")
    if not paths:
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {_quote_identifier(name)}' for name, dtype in columns)} WHERE false"
    select_list = ", ".join(_quote_identifier(name) for name, _ in columns)
    return " UNION ALL ".join(
        f"SELECT {select_list} FROM parquet.{_quote_identifier(path)}" for path in paths
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
