"""A warehouse of Parquet tables with atomic multi-table commits.

Spark cannot replace a plain Parquet table atomically, so no table is ever written in place. Each write
goes to a new folder, ``<root>/<layer>/<table>/<id>``, and a versioned JSON file under ``<root>/_commits``
lists the folders that make up each table. That file also records the progress of each stream or merge.
A job that fails before committing therefore has no visible effect and can be retried safely.
"""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, lit, spark_partition_id
from pyspark.sql.types import StructType

from tillroll.operators.concurrent import run_concurrently
from tillroll.operators.frames import create_empty_df
from tillroll.storage.files import NO_SUCCESS_FILE, Files
from tillroll.storage.scratch import scratch_folder

_PARTITION_COLUMN = "part"
_WRITE_OPTIONS = {"compression": "zstd", **NO_SUCCESS_FILE}
_SMALL_FOLDER_BYTES = 2**30
_COMMIT_LOCK = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """Another job committed a change to the same table first."""


class Snapshot:
    """A read-only view of the tables as of one commit, isolated from later commits."""

    def __init__(self, spark: SparkSession, state: dict):
        self.spark = spark
        self._tables = dict(state["tables"])
        self._progress = dict(state["progress"])

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def has(self, table: str) -> bool:
        return table in self._tables

    def folders(
        self, table: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the table's data folders, optionally filtered to the given partitions."""
        parts = self._tables[table]["parts"]
        return [
            path
            for path, partition in parts
            if partitions is None or partition in partitions
        ]

    def partitions(self, table: str) -> set[int | None]:
        return {partition for _, partition in self._parts(table)}

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        return self.read_folders(table, self.folders(table, partitions))

    def read_folders(self, table: str, folders: list[str]) -> DataFrame:
        schema = self._schema(table)
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read_or_empty(
        self,
        table: str,
        template_df: DataFrame,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``template_df`` if it doesn't exist."""
        return (
            self.read(table, partitions)
            if self.has(table)
            else create_empty_df(self.spark, template_df.schema)
        )

    def progress(self, step: str) -> Any:
        """Return the value that ``record_progress`` last stored for the step, or None."""
        return self._progress.get(step)

    def _parts(self, table: str) -> list[list]:
        return self._tables[table]["parts"] if self.has(table) else []

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. They are invisible to other readers until committed.

    Some writes accept a ``partition_expr``: a non-null integer expression that partitions the rows into
    separate folders, so that later reads and writes can prune partitions. These writes range-partition
    their input, and for large inputs the caller can set ``num_tasks`` to control the parallelism.
    """

    def __init__(self, warehouse: Warehouse, state: dict):
        super().__init__(warehouse.spark, state)
        self._warehouse = warehouse

    def attach(self, table: str, schema: StructType, *paths: str) -> None:
        """Register existing Parquet data as the table without copying or modifying it. With no paths, it is empty."""
        self._set(table, schema, [[path, None] for path in paths])

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        num_tasks: int = 1,
    ) -> DataFrame:
        """Overwrite the entire table and return its new contents."""
        self._set(table, df.schema, self._write(table, df, partition_expr, num_tasks))
        return self.read(table)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        partitions: Collection[int],
        num_tasks: int = 1,
    ) -> None:
        """Overwrite the given ``partitions`` with ``df``, leaving all other folders unchanged."""
        retained_parts = [
            part for part in self._parts(table) if part[1] not in partitions
        ]
        self._set(
            table,
            df.schema,
            retained_parts
            + (self._write(table, df, partition_expr, num_tasks) if partitions else []),
        )

    def replace_folders(
        self, table: str, folders: Collection[str], df: DataFrame, partition: int | None
    ) -> None:
        """Replace ``folders`` with ``df`` without a shuffle. All rows must belong to ``partition``.

        The new folder takes the position of the first replaced folder, or is appended if none is replaced.
        """
        parts, ((new_path, _),) = self._parts(table), self._write(table, df, None)
        insert_index = next(
            (index for index, (path, _) in enumerate(parts) if path in folders),
            len(parts),
        )
        trailing_parts = [
            part for part in parts[insert_index:] if part[0] not in folders
        ]
        self._set(
            table,
            df.schema,
            [*parts[:insert_index], [new_path, partition], *trailing_parts],
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        num_tasks: int = 1,
    ) -> DataFrame:
        """Append ``df`` to the table and return the appended rows, read back from storage."""
        if self.has(table) and self._columns(table) != df.dtypes:
            raise ValueError(
                f"{table} has the columns {self._columns(table)}, not {df.dtypes}"
            )
        new_parts = self._write(table, df, partition_expr, num_tasks)
        self._set(table, df.schema, self._parts(table) + new_parts)
        return self.read_folders(table, [path for path, _ in new_parts])

    def append_each(
        self, schemas: Mapping[str, StructType], df: DataFrame, target_table: Column
    ) -> None:
        """Append each row to the table named by ``target_table``, in a single write with no shuffle.

        Each table reads back only the columns in its own schema.
        """
        tables = list(schemas)
        indexed_df = df.withColumn(
            _PARTITION_COLUMN, array_position(lit(tables), target_table) - 1
        )
        for path, index in self._write_partitions(tables[0], indexed_df):
            self._set(
                tables[index],
                schemas[tables[index]],
                [*self._parts(tables[index]), [path, None]],
            )

    def replace_by_column(self, table: str, df: DataFrame, column: str) -> DataFrame:
        """Overwrite and return a table whose readers expect Hive-style partitioning by ``column``."""
        folder = self._new_folder(table)
        df.write.partitionBy(column).parquet(folder)
        self.attach(table, df.schema, folder)
        return self.read(table)

    def compact(self, table: str) -> None:
        """Compact the small folders left by appends, per partition. Attached external data is not rewritten."""
        table_prefixes = tuple(
            f"{self._warehouse.table_folder(name)}/" for name in self._tables
        )
        schema = self._schema(table)
        small_folders = defaultdict(set)
        for path, partition in self._parts(table):
            if (
                path.startswith(table_prefixes)
                and self._warehouse.files.size(path) < _SMALL_FOLDER_BYTES
            ):
                small_folders[partition].add(path)
        for partition, folders in small_folders.items():
            if len(folders) > 1:
                df = self.spark.read.schema(schema).parquet(*folders)
                new_parts = self._write(
                    table, df, None if partition is None else lit(partition)
                )
                self._set(
                    table,
                    schema,
                    [part for part in self._parts(table) if part[0] not in folders]
                    + new_parts,
                )

    def record_progress(self, step: str, value: Any) -> None:
        """Store a JSON-serializable progress value, committed atomically with the tables."""
        self._progress[step] = value

    def together(self, *writes: Callable[[], Any]) -> list:
        """Run writes concurrently and return their results. No two may write to the same table."""
        return run_concurrently(self.spark, *writes)

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None,
        num_tasks: int = 1,
    ) -> list[list]:
        if partition_expr is None:
            folder = self._new_folder(table)
            df.write.options(**_WRITE_OPTIONS).parquet(folder)
            return [[folder, None]]
        # Range partitioning gives a small partition one file and splits a large one evenly by first column and task.
        range_keys = _PARTITION_COLUMN, df.columns[0], spark_partition_id()
        df = df.withColumn(_PARTITION_COLUMN, partition_expr)
        repartitioned_df = (
            df.repartitionByRange(num_tasks, *range_keys)
            if num_tasks > 1
            else df.repartitionByRange(*range_keys)
        )
        return self._write_partitions(table, repartitioned_df)

    def _write_partitions(self, table: str, df: DataFrame) -> list[list]:
        folder = self._new_folder(table)
        df.write.options(**_WRITE_OPTIONS).partitionBy(_PARTITION_COLUMN).parquet(
            folder
        )
        names = self._warehouse.files.folder_names(folder)
        return [[f"{folder}/{name}", int(name.partition("=")[2])] for name in names]

    def _new_folder(self, table: str) -> str:
        folder = f"{self._warehouse.table_folder(table)}/{uuid4().hex}"
        self._warehouse._own_folders.add(folder)
        return folder

    def _columns(self, table: str) -> list[tuple[str, str]]:
        return [
            (field.name, field.dataType.simpleString()) for field in self._schema(table)
        ]

    def _set(self, table: str, schema: StructType, parts: list[list]) -> None:
        self._tables[table] = {
            "schema": schema.toNullable().jsonValue(),
            "parts": parts,
        }


class Warehouse:
    """The tables under one root folder, each named ``layer.table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = Files(spark, root)
        self.root = self.files.qualified(root)
        self._known_version = 0
        self._own_folders: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Open the warehouse at ``root``, or a new one in the shared scratch folder if no root is given."""
        return cls(spark, root or scratch_folder(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self._state(self._latest_version()))

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits when the block exits. Nothing is committed if the block raises."""
        base_state = self._state(self._latest_version())
        transaction = Transaction(self, base_state)
        yield transaction
        self._commit(
            base_state,
            {"tables": transaction._tables, "progress": transaction._progress},
        )

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return its new contents."""
        with self.transaction() as transaction:
            return transaction.replace(table, df)

    def table_folder(self, table: str) -> str:
        layer, name = table.split(".")
        return f"{self.root}/{layer}/{name}"

    def checkpoint_folder(self, stream_name: str) -> str:
        return f"{self.root}/_checkpoints/{stream_name}"

    def retired_folders(self) -> list[str]:
        """List unreferenced folders from old versions and failed writes. Safe to delete while no job is running."""
        snapshot = self.snapshot()
        referenced = {
            path for table in snapshot.tables() for path in snapshot.folders(table)
        }
        partition_roots = {
            path.rpartition(f"/{_PARTITION_COLUMN}=")[0] for path in referenced
        }
        table_folders = filter(
            self.files.exists, map(self.table_folder, snapshot.tables())
        )
        data_folders = [
            f"{path}/{name}"
            for path in table_folders
            for name in self.files.folder_names(path)
        ]
        partition_folders = [
            f"{path}/{name}"
            for path in data_folders
            if path in partition_roots
            for name in self.files.folder_names(path)
        ]
        return [
            folder
            for folder in data_folders + partition_folders
            if folder not in referenced and folder not in partition_roots
        ]

    def remove_own_retired_folders(self) -> None:
        """Delete unreferenced folders written by this instance. This invalidates snapshots that still read them."""
        for folder in self._own_folders.intersection(self.retired_folders()):
            self.files.remove(folder)

    def _commit(self, base_state: dict, new_state: dict) -> None:
        changes = {
            section: {
                name: value
                for name, value in new_state[section].items()
                if value != base_state[section].get(name)
            }
            for section in new_state
        }
        if not any(changes.values()):
            return
        with _COMMIT_LOCK:
            while True:
                version = self._latest_version()
                state = self._state(version)
                for section, updates in changes.items():
                    conflicts = [
                        name
                        for name in updates
                        if state[section].get(name) != base_state[section].get(name)
                    ]
                    if conflicts:
                        raise ConcurrentModificationError(
                            f"Changed by another job meanwhile: {', '.join(conflicts)}"
                        )
                    state[section].update(updates)
                if self.files.create_text(
                    self._commit_file(version + 1), json.dumps(state)
                ):
                    return
                if not self.files.exists(self._commit_file(version + 1)):
                    raise OSError(f"Cannot create {self._commit_file(version + 1)}")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so no file listing is needed."""
        version, step = self._known_version, 1
        while step:
            if self.files.exists(self._commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version

    def _state(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "progress": {}}
        return json.loads(self.files.read_text(self._commit_file(version)))

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"
