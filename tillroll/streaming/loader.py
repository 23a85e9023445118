"""Load delivered files into bronze, deduplicating by file name and quarantining invalid lines.

The load history has a row for every delivery seen. It is committed atomically with the bronze rows and the
rejected lines, so a restart, retry or concurrent loader cannot load a file name twice. A backlog is processed
in batches of bounded size, each parsed and written in one pass and committed separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillroll.defaults import RESTART_AT
from tillroll.functions.dates import timestamp_literal
from tillroll.layers.bronze import BRONZE_TABLES, read_ingested_rows, open_for_loading
from tillroll.operators.frames import create_empty_df, union_by_name
from tillroll.operators.sizes import fits_broadcast
from tillroll.schemas import (
    BRONZE_SCHEMAS,
    ENTITIES,
    INSTANT,
    LONG,
    RECORD_SCHEMAS,
    TEXT,
)
from tillroll.sources.deliveries import read_folder_deliveries, route_by_entity
from tillroll.sources.formats import CSV_LINES, JSON_LINES, read_lines
from tillroll.sources.tables import LOAD_BATCH_BYTES, read_table, stream_table
from tillroll.storage.scratch import scratch_space
from tillroll.storage.warehouse import Snapshot, Transaction, Warehouse
from tillroll.streaming.runner import StreamJob

LOAD_HISTORY = "bronze.load_history"
REJECTED_LINES = "quarantine.rejected_lines"

_ENTITY_FILE_FORMATS = {
    "customers": CSV_LINES,
    "products": CSV_LINES,
    "sales": JSON_LINES,
}
_DELIVERY_KEY_COLUMNS = ["file_name", "delivery_id"]
_LOAD_HISTORY_SCHEMA = (
    StructType()
    .add("file_name", TEXT)
    .add("entity", TEXT)
    .add("delivery_id", LONG)
    .add("arrived_at", INSTANT)
    .add("loaded", "boolean")
)
_REJECTED_LINES_SCHEMA = (
    StructType()
    .add("entity", TEXT)
    .add("source_file", TEXT)
    .add("raw_line", TEXT)
    .add("reason", TEXT)
)
_TABLE_SCHEMAS = {
    LOAD_HISTORY: _LOAD_HISTORY_SCHEMA,
    REJECTED_LINES: _REJECTED_LINES_SCHEMA,
} | {BRONZE_TABLES[name]: BRONZE_SCHEMAS[name] for name in ENTITIES}


class DeliverySource(NamedTuple):
    """A ``stream`` of deliveries in bounded batches, and a static DataFrame of all that had ``arrived`` at startup."""

    stream: DataFrame
    arrived: DataFrame


def create_landing_source(
    spark: SparkSession, data_dir: str, batch_bytes: int = LOAD_BATCH_BYTES
) -> DeliverySource:
    """Create a delivery source from the ``landing_files`` table in ``data_dir``."""
    stream = stream_table(spark, data_dir, "landing_files", batch_bytes)
    return DeliverySource(stream, read_table(spark, data_dir, "landing_files"))


def create_folder_source(spark: SparkSession, folder: str) -> DeliverySource:
    """Create a delivery source from the files in a folder and its subfolders.

    File names are unique here, so batches don't need to look ahead for duplicates and ``arrived`` is empty.
    """
    stream = read_folder_deliveries(spark, folder, streaming=True)
    return DeliverySource(stream, create_empty_df(spark, stream.schema))


def prepare_tables(transaction: Transaction, reset: bool = False) -> None:
    """Create any missing bronze, load history and rejected lines tables. With ``reset``, recreate them all empty."""
    for table, schema in _TABLE_SCHEMAS.items():
        if reset or not transaction.has(table):
            transaction.attach(table, schema)


def load_deliveries(
    transaction: Transaction,
    deliveries: DataFrame,
    entities: Sequence[str] = ENTITIES,
    arrived: DataFrame | None = None,
) -> None:
    """Load the earliest delivery of each file name not yet loaded, unless ``arrived`` contains an earlier one.

    A row's ``loaded_at`` is its file's arrival time, so reloading the same files produces the same rows.
    """
    prepare_tables(transaction)
    entity = col("entity")
    routed = route_by_entity(deliveries).where(entity.isin(*entities))
    new_history = transaction.append(
        LOAD_HISTORY,
        _build_new_history_rows(routed, transaction.read(LOAD_HISTORY), arrived),
    )
    # Fixed-width join keys keep the file list small regardless of file name length.
    join_keys = ["delivery_id", "name_hash"]
    name_hash = xxhash64("file_name").alias("name_hash")
    routed = routed.select("*", name_hash)
    keys_to_load = new_history.where("loaded").select("delivery_id", name_hash)
    with scratch_space(transaction.spark) as materialize:
        if fits_broadcast(keys_to_load):
            files = routed.join(broadcast(keys_to_load), join_keys, "left_semi")
        else:
            # Skipped deliveries are usually few. If their keys can be broadcast, file bodies are not shuffled.
            files = routed.join(
                materialize(
                    routed.select(*join_keys).join(keys_to_load, join_keys, "left_anti")
                ),
                join_keys,
                "left_anti",
            )
        files = files.withColumnsRenamed(
            {"file_name": "source_file", "arrived_at": "loaded_at"}
        ).drop(*join_keys)
        records = read_lines(
            files,
            entity,
            {
                name: (_ENTITY_FILE_FORMATS[name], RECORD_SCHEMAS[name])
                for name in entities
            },
        )
        bronze_table = coalesce(
            *(when(entity == name, BRONZE_TABLES[name]) for name in entities)
        )
        schemas = {BRONZE_TABLES[name]: BRONZE_SCHEMAS[name] for name in entities} | {
            REJECTED_LINES: _REJECTED_LINES_SCHEMA
        }
        transaction.append_each(
            schemas,
            records,
            when(col("reason").isNull(), bronze_table).otherwise(REJECTED_LINES),
        )


def _build_new_history_rows(
    deliveries: DataFrame, history: DataFrame, arrived: DataFrame | None
) -> DataFrame:
    """Build load history rows for new deliveries from metadata alone, without reading file bodies."""
    new_deliveries = candidates = deliveries.drop("body").join(
        history, _DELIVERY_KEY_COLUMNS, "left_anti"
    )
    if arrived is not None:
        candidates = union_by_name(deliveries, arrived).select(
            *_DELIVERY_KEY_COLUMNS, "arrived_at"
        )
    earliest_deliveries = (
        candidates.groupBy("file_name")
        .agg(
            F.min(struct("arrived_at", "delivery_id"))["delivery_id"].alias(
                "delivery_id"
            )
        )
        .join(history.where("loaded"), "file_name", "left_anti")
        .withColumn("loaded", lit(True))
    )
    return (
        new_deliveries.join(earliest_deliveries, _DELIVERY_KEY_COLUMNS, "left")
        .fillna({"loaded": False})
        .select(*_LOAD_HISTORY_SCHEMA.names)
    )


def build_load_report(snapshot: Snapshot) -> DataFrame:
    """Report each loaded file's delivery id and its counts of ignored deliveries, loaded rows and rejected rows."""
    source_file = col("source_file").alias("file_name")
    events = union_by_name(
        snapshot.read(LOAD_HISTORY),
        *(
            read_ingested_rows(snapshot, entity).select(
                source_file, lit(1).alias("row")
            )
            for entity in ENTITIES
        ),
        snapshot.read(REJECTED_LINES).select(source_file, lit(1).alias("reject")),
    )
    file_stats = events.groupBy("file_name").agg(
        F.max("entity").alias("entity"),
        F.max(when(col("loaded"), col("delivery_id"))).alias("delivery_id"),
        count_if(~col("loaded")).alias("ignored_deliveries"),
        count("row").alias("rows_loaded"),
        count("reject").alias("rows_rejected"),
    )
    return file_stats.where(col("delivery_id").isNotNull())


def create_load_job(
    warehouse: Warehouse,
    delivery_source: DeliverySource,
    entities: Sequence[str] = ENTITIES,
    until: datetime | None = None,
    source: str = "landing_files",
) -> StreamJob:
    """Create a job that loads a stream of deliveries. Run it once with ``refresh`` or continuously with ``watch``.

    With ``until``, only deliveries that arrived before that time are loaded. Each combination of ``source``
    and filters has its own checkpoint, because files that one job skips may contain deliveries for another.
    """
    deliveries = delivery_source.stream
    job_name = "-".join(("load", *entities, sha256(source.encode()).hexdigest()[:12]))
    if until:
        job_name += f"-until-{until:%Y%m%dT%H%M%S}"
        deliveries = deliveries.where(col("arrived_at") < timestamp_literal(until))
    with warehouse.transaction() as transaction:
        prepare_tables(transaction)
    return StreamJob(
        warehouse,
        job_name,
        deliveries,
        partial(load_deliveries, entities=entities, arrived=delivery_source.arrived),
    )


def _ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, entity: str
) -> DataFrame:
    warehouse = open_for_loading(spark, data_dir, warehouse_dir)
    create_load_job(
        warehouse, create_landing_source(spark, data_dir), [entity]
    ).refresh()
    return read_ingested_rows(warehouse.snapshot(), entity).drop("loaded_at")


def ingest_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new customer CSV files and return all bronze customers ingested from files."""
    return _ingest(spark, data_dir, warehouse_dir, "customers")


def ingest_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new product CSV files and return all bronze products ingested from files."""
    return _ingest(spark, data_dir, warehouse_dir, "products")


def ingest_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new JSON Lines sales files and return all bronze sales ingested from files."""
    return _ingest(spark, data_dir, warehouse_dir, "sales")


def ingest_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all new files and return each rejected line with its reason, so it can be resubmitted."""
    warehouse = open_for_loading(spark, data_dir, warehouse_dir)
    create_load_job(warehouse, create_landing_source(spark, data_dir)).refresh()
    return warehouse.read(REJECTED_LINES)


def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Load files up to ``restart_at``, restart to load the rest, then run again. Return the per-file load report."""
    warehouse = open_for_loading(spark, data_dir, warehouse_dir)
    for until in (restart_at, None, None):
        create_load_job(
            warehouse, create_landing_source(spark, data_dir), until=until
        ).refresh()
    return build_load_report(warehouse.snapshot())
