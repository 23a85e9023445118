"""Upsert rows into a warehouse table by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit, pmod, shiftright

from tillroll.operators.frames import join_null_safe, union_by_name
from tillroll.storage.scratch import scratch_space
from tillroll.storage.warehouse import Transaction

# Caps the number of folders per write, however sparse the ids are. Further ranges wrap around and share partitions.
_MAX_ID_RANGES = 4096


def id_range_partition(column: str, bits: int = 20) -> Column:
    """Assign a partition to every 2 ** ``bits`` consecutive ids, and -1 to nulls. New ids land in the last few."""
    return coalesce(pmod(shiftright(column, bits), lit(_MAX_ID_RANGES)), lit(-1))


def get_affected_partitions(df: DataFrame, partition: Column) -> set[int | None]:
    """Collect the distinct partitions of ``df``, expected to be few. Always includes None, for unpartitioned data."""
    return {None, *(row[0] for row in df.select(partition).distinct().collect())}


def merge_in_partitions(
    transaction: Transaction,
    table: str,
    source_df: DataFrame,
    keys: Sequence[str],
    partition: Column,
    combine: Callable[[DataFrame], DataFrame] | None = None,
    homes: Column | None = None,
) -> DataFrame:
    """Upsert like ``merge_into`` when each row determines its key's partition. No other partition is read or written.

    If keys can move between partitions, pass ``homes``: an array of all partitions that may contain a source row's key.
    """
    if not transaction.has(table):
        return transaction.replace(table, source_df, partition)
    with scratch_space(transaction.spark) as materialize:
        source_df = materialize(source_df)
        affected_partitions = get_affected_partitions(
            source_df, partition if homes is None else explode(homes)
        )
        target_df = transaction.read(table, affected_partitions)
        matched_df, unmatched_df = (
            join_null_safe(target_df, source_df.select(*keys), keys, how)
            for how in ("left_semi", "left_anti")
        )
        merged_df = (
            combine(union_by_name(matched_df, source_df)) if combine else source_df
        )
        transaction.replace_partitions(
            table,
            union_by_name(unmatched_df, merged_df),
            partition,
            affected_partitions,
        )
        return transaction.read(table)


def merge_into(
    transaction: Transaction,
    table: str,
    source_df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame] | None = None,
    partition: Column | None = None,
) -> DataFrame:
    """Upsert ``source_df`` using null-safe key matching, and return the updated table.

    Source rows replace the target rows with the same key. With ``combine``, both are passed to that function
    and replaced by its result. Unmatched target rows are copied unchanged. As long as the source keys are
    few enough to broadcast, the target table is not shuffled. With a ``partition``, only the partitions
    that gain or lose a row are rewritten.
    """
    if not transaction.has(table):
        return transaction.replace(table, source_df, partition)
    with scratch_space(transaction.spark) as materialize:
        source_df = materialize(source_df)
        matched_df = join_null_safe(
            transaction.read(table), source_df.select(*keys), keys, "left_semi"
        )
        if partition is not None:
            matched_df = materialize(matched_df)
        merged_df = (
            combine(union_by_name(matched_df, source_df)) if combine else source_df
        )

        def read_unmatched_rows(partitions: set[int] | None = None) -> DataFrame:
            return join_null_safe(
                transaction.read(table, partitions),
                source_df.select(*keys),
                keys,
                "left_anti",
            )

        if partition is None:
            return transaction.replace(
                table, union_by_name(read_unmatched_rows(), merged_df)
            )
        merged_df = materialize(merged_df.select(*matched_df.columns))
        changed_partitions = get_affected_partitions(
            union_by_name(
                matched_df.exceptAll(merged_df), merged_df.exceptAll(matched_df)
            ),
            partition,
        )
        output_df = union_by_name(
            read_unmatched_rows(changed_partitions),
            merged_df.where(partition.isin(changed_partitions)),
        )
        transaction.replace_partitions(table, output_df, partition, changed_partitions)
        return transaction.read(table)


def append_new_rows(
    transaction: Transaction,
    table: str,
    df: DataFrame,
    partition: Column | None = None,
    num_splits: int = 1,
) -> DataFrame:
    """Append and return the rows of ``df`` that are not yet in the table. ``df`` must already be deduplicated.

    Only the affected partitions are scanned, and only the target rows that match an input row are shuffled.
    """
    if not transaction.has(table):
        return transaction.append(table, df, partition, num_splits)
    with scratch_space(transaction.spark) as materialize:
        df = materialize(df)
        target_df = transaction.read(
            table, None if partition is None else get_affected_partitions(df, partition)
        )
        matched_df = join_null_safe(target_df, df, df.columns, "left_semi")
        return transaction.append(
            table,
            join_null_safe(df, matched_df, df.columns, "left_anti"),
            partition,
            num_splits,
        )


def sum_by_keys(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function for ``merge_into`` that groups by ``keys`` and sums all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in keys)
        )

    return combine
