"""Corpus table schemas and helpers for joining results back to documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from tillroll.operators.sizes import fits_broadcast
from tillroll.operators.skew import skew_join
from tillroll.sources.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}
_NULL_ID_SORT_KEY = 2**63 - 1


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read one of ``TABLES`` using the schema of its Parquet files, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def document_key_columns() -> dict[str, Column]:
    """Return two non-null key columns that identify a document even when ids are duplicated or null.

    Rows with the same id and text are the same document. ``id_order`` sorts by id, with nulls last.
    """
    id_order = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SORT_KEY))
    return {"fingerprint": xxhash64(id_order, text_bytes()), "id_order": id_order}


class PassthroughColumns:
    """Passes a DataFrame's columns through joins under temporary aliases, to avoid collisions with working columns."""

    def __init__(self, df: DataFrame):
        self._frame = df
        self._names = {
            f"_carried_{index}": name for index, name in enumerate(df.columns)
        }

    def beside(self, working_cols: Mapping[str, Column]) -> DataFrame:
        """Select ``working_cols`` from the DataFrame, followed by its original columns under their aliases."""
        return self._frame.select(*working_cols.values(), "*").toDF(
            *working_cols, *self._names
        )

    def neutral(self, name: str) -> str:
        """Return the temporary alias of an original column, given its lowercase name."""
        return next(
            alias
            for alias, original_name in self._names.items()
            if original_name.lower() == name
        )

    def restore(self, df: DataFrame, new_cols: Sequence[str]) -> DataFrame:
        """Restore the original column names and append ``new_cols``, which replace any columns of the same name."""
        restored = [
            col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in new_cols
        ]
        return df.select(*restored, *new_cols)


def attach(
    docs: DataFrame,
    keys: Mapping[str, Column],
    results: DataFrame,
    keys_like: DataFrame,
) -> DataFrame:
    """Left join ``results`` to ``docs`` on ``keys``, adding its non-key columns. Unmatched rows get nulls.

    The first join key must be a long, and its hot values are salted. ``keys_like`` is used to detect this skew
    without reading the text column.
    """
    passthrough, (skew_key, *other_keys) = PassthroughColumns(docs), keys
    joined_df = skew_join(
        passthrough.beside(keys),
        results,
        skew_key,
        "left",
        also_on=other_keys,
        keys_like=keys_like,
    )
    return passthrough.restore(
        joined_df, [name for name in results.columns if name not in keys]
    )


def join_one_row_per_key(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``lookup_df`` to one row of ``df`` per key. Each task deduplicates locally before the only shuffle."""
    keys = list(keys)
    if fits_broadcast(lookup_df.select(*keys)):
        df = df.join(broadcast(lookup_df.select(*keys)), keys, "left_semi")
    return df.dropDuplicates(keys).hint("merge").join(lookup_df, keys)
