"""Read the input tables at ``<data_dir>/<table>.parquet``, each a single Parquet file or a folder of them."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillroll.schemas import INPUT_SCHEMAS
from tillroll.storage.files import Files

# Limits the work lost when a stream stops, and the size of a catch-up micro-batch.
BYTES_PER_BATCH = 256 * 2**30
# The equivalent limit for raw files that still need parsing.
LOAD_BATCH_BYTES = 64 * 2**30
_FILE_SYSTEM_AND_PATH = re.compile(r"((?:[\w+.-]+:(?://[^/]*)?)?/?)(.*)", re.DOTALL)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_table_batches(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int
) -> list[DataFrame]:
    """Read the whole table in batches of about ``batch_bytes``."""
    return split_into_file_batches(
        read_table(spark, data_dir, table), table_path(data_dir, table), batch_bytes
    )


def split_into_file_batches(
    scan_df: DataFrame, path: str, batch_bytes: int
) -> list[DataFrame]:
    """Split a scan of ``path`` by file path hash into batches of about ``batch_bytes``. Each reads only its files."""
    num_batches = math.ceil(Files(scan_df.sparkSession, path).size(path) / batch_bytes)
    batch_index = pmod(xxhash64("_metadata.file_path"), lit(num_batches))
    return (
        [scan_df.where(batch_index == index) for index in range(num_batches)]
        if num_batches > 1
        else [scan_df]
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read the table's existing and newly arriving files as a stream."""
    return stream_folders(
        spark, [table_path(data_dir, table)], INPUT_SCHEMAS[table], bytes_per_batch
    )


def stream_folders(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read Parquet folders or individual files on the same file system as a single stream.

    The checkpoint tracks files by path, so the stream can be resumed with additional folders.
    """
    folders = [Files(spark, folder).qualified(folder) for folder in folders]
    fs_uris, paths = zip(
        *(_FILE_SYSTEM_AND_PATH.fullmatch(folder).groups() for folder in folders),
        strict=True,
    )
    if len(set(fs_uris)) > 1:
        raise ValueError(
            f"One stream can't read from {' and '.join(sorted(set(fs_uris)))}"
        )
    escaped_paths = ",".join(
        re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path) for path in paths
    )
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", str(bytes_per_batch)
    )
    return reader.parquet(f"{fs_uris[0]}{{{escaped_paths}}}")
