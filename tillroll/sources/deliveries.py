"""Read file deliveries and route them by entity.

A delivery is a row of ``delivery_id``, ``file_name``, ``arrived_at`` and ``body``. Deliveries are read from the
``landing_files`` table or from files in a landing directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    convert_timezone,
    count,
    lit,
    substr,
    when,
    xxhash64,
)

from tillroll.defaults import RUN_DATE
from tillroll.schemas import ENTITIES
from tillroll.sources.tables import (
    LOAD_BATCH_BYTES,
    split_into_file_batches,
    read_table,
    read_table_batches,
)
from tillroll.storage.files import Files
from tillroll.storage.warehouse import Warehouse

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def infer_entity(file_name: Column) -> Column:
    """Return the first of customers, products and sales that is a case-sensitive substring of the file name, or null."""
    return coalesce(*(when(file_name.contains(entity), entity) for entity in ENTITIES))


def route_by_entity(deliveries_df: DataFrame) -> DataFrame:
    """Add an ``entity`` column and drop deliveries that match no entity."""
    return deliveries_df.withColumn("entity", infer_entity(col("file_name"))).where(
        col("entity").isNotNull()
    )


def filter_by_run_date(deliveries_df: DataFrame, run_date: date) -> DataFrame:
    """Return the deliveries whose file name contains the run date, regardless of arrival time."""
    return deliveries_df.where(col("file_name").contains(run_date.isoformat()))


def read_folder_deliveries(
    spark: SparkSession, landing_dir: str, streaming: bool = False, glob: str = "*"
) -> DataFrame:
    """Recursively read UTF-8 files as deliveries, with ``file_name`` set to the path relative to ``landing_dir``.

    Files whose base name doesn't match ``glob`` are never opened.
    """
    reader = (
        spark.readStream.option("maxBytesPerTrigger", str(LOAD_BATCH_BYTES))
        if streaming
        else spark.read
    )
    files_df = reader.load(
        landing_dir,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=glob,
    )
    return _files_to_deliveries(files_df, landing_dir)


def _files_to_deliveries(files_df: DataFrame, landing_dir: str) -> DataFrame:
    relative_path_start = (
        len(
            Files(files_df.sparkSession, landing_dir).qualified(landing_dir).rstrip("/")
        )
        + 2
    )
    modified_at = col("modificationTime").cast("timestamp_ntz")
    return files_df.select(
        xxhash64("path", "modificationTime").alias("delivery_id"),
        substr("path", lit(relative_path_start)).alias("file_name"),
        convert_timezone(None, lit("UTC"), modified_at).alias("arrived_at"),
        col("content").cast("string").alias("body"),
    )


def read_deliveries(
    spark: SparkSession, data_dir: str, landing_dir: str | None, glob: str = "*"
) -> DataFrame:
    """Read the files in ``landing_dir`` that match ``glob``, or the ``landing_files`` table if no directory is given."""
    if landing_dir:
        return read_folder_deliveries(spark, landing_dir, glob=glob)
    return read_table(spark, data_dir, "landing_files")


def read_delivery_batches(
    spark: SparkSession, data_dir: str, landing_dir: str | None, batch_bytes: int
) -> list[DataFrame]:
    """Read the same deliveries as ``read_deliveries``, in batches of about ``batch_bytes``."""
    if not landing_dir:
        return read_table_batches(spark, data_dir, "landing_files", batch_bytes)
    files_df = spark.read.load(
        landing_dir, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return [
        _files_to_deliveries(batch_df, landing_dir)
        for batch_df in split_into_file_batches(files_df, landing_dir, batch_bytes)
    ]


def landing_routes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Store a run date's deliveries partitioned by entity, and list each file name with its object key.

    Every delivery is stored with its body in Parquet, in one directory per entity. Writing one object per
    delivery would create too many small files, so ``object_key`` is a lookup column rather than a physical path.
    """
    routed_df = route_by_entity(
        filter_by_run_date(read_table(spark, data_dir, "landing_files"), run_date)
    )
    keyed_df = routed_df.withColumn(
        "object_key", concat_ws("/", lit("raw"), "entity", "file_name")
    )
    table = f"raw.{run_date.isoformat()}"
    with Warehouse.at(spark, warehouse_dir).transaction() as transaction:
        stored_df = transaction.replace_by_column(table, keyed_df, "entity")
        return stored_df.groupBy("file_name", "entity", "object_key").agg(
            count("*").alias("deliveries")
        )
