"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet, so they outlive any executor, cut the lineage of iterative jobs and give
Spark a true size to plan the next join with. What a job's lazy result still reads has to stay, so give the
folder an expiry policy. What is needed only for a while goes through ``scratch_space``, which removes it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.storage.files import NO_SUCCESS_FILE, Files


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_scratch_root(spark)}/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to the shared scratch folder, and return a DataFrame that reads it back."""
    return _write_and_read(df, scratch_folder(df.sparkSession, label))


def materialize_with_aggregates(
    df: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return the named aggregates computed over the materialized rows."""
    materialized_df = materialize(df, label)
    (agg_row,) = materialized_df.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    ).collect()
    return materialized_df, agg_row.asDict()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose results are deleted when the context exits."""
    root = _scratch_root(spark)
    with Files(spark, root).temporary_folder(root) as folder:
        yield lambda df: _write_and_read(df, f"{folder}/{uuid4().hex}")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.options(compression="zstd", **NO_SUCCESS_FILE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return f"{checkpoint_dir.rstrip('/')}/tillroll"
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file://{_local_temp_dir().name}"


@cache
def _local_temp_dir() -> TemporaryDirectory:
    """Return the fallback scratch folder for Spark local mode. It is deleted when Python exits."""
    return TemporaryDirectory(prefix="tillroll-", ignore_cleanup_errors=True)
