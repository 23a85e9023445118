"""Run numpy code on the executors, over Arrow batches of bounded size.

A batch holds about a megabyte, or a single larger row. Peak memory therefore depends on the longest text rather than
on the partition size.
"""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.storage.files import Files
from tillroll.storage.scratch import scratch_folder

# Maps column names to equal-length lists, numpy arrays or Arrow arrays.
Columns = Mapping[str, Sequence]

BATCH_BYTES = 2**20
_MAX_BATCH_ROWS = 4096
# Size limit for Arrow batches sent from the JVM to Python, unless the session sets one. Both sides hold several copies.
_HANDOVER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_HANDOVER_BYTES = 7 * 2**20
_SUPPLIED = WeakSet()
_SUPPLY_LOCK = threading.Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of batches and return the rows it produces."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch and return the rows it produces."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def with_computed_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema``, computing one result per row. Only ``inputs`` are sent to Python."""
    _prepare_session(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def compute_columns(rows: pa.Array) -> pa.Array:
        chunks = _split_batch(pa.RecordBatch.from_struct_array(rows), batch_bytes)
        return pa.concat_arrays(
            [
                _to_record_batch(func(chunk), arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    # Mark the UDF as nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    udf = arrow_udf(compute_columns, return_type).asNondeterministic()
    result_col = f"_{uuid4().int}"
    computed_df = df.withColumn(
        result_col, udf(struct(*(expr.alias(name) for name, expr in inputs.items())))
    )
    return computed_df.withColumns(
        {name: col(result_col)[name] for name in return_type.names}
    ).drop(result_col)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and its offsets (each value's start, then the final end)."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array_from_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``values`` between consecutive offsets, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _split_batch(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > _MAX_BATCH_ROWS or (len(batch) > 1 and batch.nbytes > batch_bytes):
        yield from _split_batch(batch.slice(0, len(batch) // 2), batch_bytes)
        yield from _split_batch(batch.slice(len(batch) // 2), batch_bytes)
    elif len(batch):
        yield batch


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.RecordBatch.from_arrays(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(_HANDOVER_SETTING, None) is None:
        spark.conf.set(_HANDOVER_SETTING, _HANDOVER_BYTES)
    _ship_package_to_executors(spark)


def _ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it doesn't need to be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _SUPPLY_LOCK:
        # If the package was imported from an archive, it was already shipped with the application.
        if sc in _SUPPLIED or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{scratch_folder(spark, 'library')}.zip"
        files = Files(spark, path)
        files.create(path, zip_buffer.getvalue())
        sc.addPyFile(files.qualified(path))
        _SUPPLIED.add(sc)
