"""Test atomic commits, snapshot isolation and copy-on-write storage."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col, expr, floor, input_file_name

from tests.support import create_df, collect_sorted_rows
from tillroll.cli import compact
from tillroll.storage.catalog import create_views
from tillroll.storage.merge import sum_by_keys, merge_into
from tillroll.storage.scratch import materialize, scratch_folder, scratch_space
from tillroll.storage.warehouse import ConcurrentModificationError, Warehouse


def test_failed_write_rolls_back_entire_transaction(spark, warehouse):
    warehouse.publish("gold.a", spark.range(2))
    with pytest.raises(
        Exception, match="midway"
    ), warehouse.transaction() as transaction:
        transaction.replace("gold.a", spark.range(5))
        transaction.record_progress("step", 1)
        transaction.replace(
            "gold.b",
            spark.range(100).where(assert_true(col("id") < 99, "midway").isNull()),
        )
    after = Warehouse(spark, warehouse.root).snapshot()
    assert (after.tables(), after.progress("step"), after.read("gold.a").count()) == (
        ["gold.a"],
        None,
        2,
    )


def test_snapshot_is_isolated_from_later_commits(spark, warehouse):
    warehouse.publish("gold.a", spark.range(2))
    before = warehouse.snapshot()
    warehouse.publish(
        "gold.a", warehouse.read("gold.a").withColumn("id", col("id") + 10)
    )
    assert collect_sorted_rows(before.read("gold.a")) == [(0,), (1,)]
    assert collect_sorted_rows(warehouse.read("gold.a")) == [(10,), (11,)]
    assert warehouse.retired_folders() == before.folders("gold.a")


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root)
    with warehouse.transaction() as transaction:
        transaction.replace("gold.a", spark.range(1))
        other_writer.publish("gold.b", spark.range(2))
    assert other_writer.snapshot().tables() == ["gold.a", "gold.b"]
    with pytest.raises(
        ConcurrentModificationError, match="gold.a"
    ), warehouse.transaction() as transaction:
        transaction.append("gold.a", spark.range(1))
        other_writer.publish("gold.a", spark.range(3))
    assert warehouse.read("gold.a").count() == 3


def test_new_reader_sees_latest_commit(spark, warehouse):
    for step in range(21):
        with warehouse.transaction() as transaction:
            transaction.record_progress("step", step)
        assert Warehouse(spark, warehouse.root).snapshot().progress("step") == step


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, warehouse
):
    partition_expr = floor(col("id") / 10)
    with warehouse.transaction() as transaction:
        transaction.replace("silver.a", spark.range(-10, 20), partition_expr)
        untouched_folders = transaction.folders("silver.a", {-1})
        transaction.replace_partitions(
            "silver.a", spark.range(3, 5), partition_expr, {0, 1}
        )
    after = warehouse.snapshot()
    assert after.folders("silver.a", {-1}) == untouched_folders
    assert collect_sorted_rows(after.read("silver.a")) == [
        (number,) for number in (*range(-10, 0), 3, 4)
    ]
    assert after.read("silver.a", {1}).count() == 0


def test_skewed_partition_is_written_by_multiple_tasks(as_if_large, tmp_path):
    with Warehouse(as_if_large, str(tmp_path)).transaction() as transaction:
        stored = transaction.replace(
            "silver.a", as_if_large.range(8000), expr("if(id % 10 = 0, id % 7, 3)")
        )
    assert (
        max(
            row_count
            for _, row_count in stored.groupBy(input_file_name()).count().collect()
        )
        < 2600
    )


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.publish("bronze.a", spark.range(1))
    with pytest.raises(
        ValueError, match="columns"
    ), warehouse.transaction() as transaction:
        transaction.append("bronze.a", spark.range(1).select(col("id").cast("string")))


def test_merge_matches_null_keys(spark, warehouse):
    def make_df(*rows):
        return create_df(spark, rows, "key string, count long")

    with warehouse.transaction() as transaction:
        merge_into(
            transaction, "gold.a", make_df((None, 1), ("", 1), ("x", 1)), ["key"]
        )
        merge_into(
            transaction,
            "gold.a",
            make_df((None, 2), ("y", 2)),
            ["key"],
            sum_by_keys("key"),
        )
        merged = merge_into(transaction, "gold.a", make_df(("x", 7)), ["key"])
    assert collect_sorted_rows(merged) == [(None, 3), ("", 1), ("x", 7), ("y", 2)]


def test_partitioned_merge_rewrites_only_changed_partitions(spark, warehouse):
    def merge(*rows):
        incoming = create_df(spark, rows, "key string, count long")
        with warehouse.transaction() as transaction:
            merge_into(
                transaction,
                "gold.a",
                incoming,
                ["key"],
                sum_by_keys("key"),
                floor(col("count") / 10),
            )
        return warehouse.snapshot()

    before = merge(
        ("moves", 9), ("stays", 1), ("adds nothing", 25), ("is not sent", 35)
    )
    after = merge(("moves", 2), ("adds nothing", 0))
    assert collect_sorted_rows(after.read("gold.a")) == [
        ("adds nothing", 25),
        ("is not sent", 35),
        ("moves", 11),
        ("stays", 1),
    ]
    assert set(before.folders("gold.a")) & set(after.folders("gold.a")) == set(
        before.folders("gold.a", {2, 3})
    )


def test_views_expose_attached_appended_partitioned_and_empty_tables(
    spark, warehouse, tmp_path
):
    spark.range(2).write.parquet(str(tmp_path / "elsewhere"))
    with warehouse.transaction() as transaction:
        transaction.attach(
            "bronze.grown", spark.range(0).schema, str(tmp_path / "elsewhere")
        )
        transaction.append("bronze.grown", spark.range(2, 4))
        transaction.append("bronze.grown", spark.range(4, 8), col("id") % 2)
        transaction.attach("gold.nothing", spark.range(0).schema)
    assert create_views(warehouse) == ["bronze.grown", "gold.nothing"]
    assert collect_sorted_rows(spark.sql("SELECT * FROM bronze.grown")) == [
        (number,) for number in range(8)
    ]
    assert spark.sql("SELECT * FROM gold.nothing").collect() == []


def test_compaction_preserves_rows_partitions_and_attached_data(
    spark, warehouse, tmp_path
):
    external_path = str(tmp_path / "elsewhere")
    spark.range(2).write.parquet(external_path)
    with warehouse.transaction() as transaction:
        transaction.attach("bronze.plain", spark.range(0).schema, external_path)
        for start in (2, 4, 6):
            transaction.append("bronze.plain", spark.range(start, start + 2))
            transaction.append(
                "silver.split", spark.range(start, start + 2), col("id") % 2
            )
    assert compact(spark, warehouse.root).count() == 6
    after = warehouse.snapshot()
    assert external_path in after.folders("bronze.plain")
    assert len(after.folders("bronze.plain")) == len(after.folders("silver.split")) == 2
    assert collect_sorted_rows(after.read("bronze.plain")) == [
        (number,) for number in range(8)
    ]
    assert collect_sorted_rows(after.read("silver.split", {1})) == [(3,), (5,), (7,)]


def test_materialize_writes_independent_copy_to_shared_scratch_dir(spark, tmp_path):
    source = tmp_path / "source"
    spark.range(3).write.parquet(str(source))
    materialized = materialize(spark.read.parquet(str(source)), "test")
    scratch_root = Path(urlparse(scratch_folder(spark, "test")).path).parent
    assert all(
        Path(urlparse(file).path).is_relative_to(scratch_root)
        for file in materialized.inputFiles()
    )
    assert scratch_root.is_relative_to(spark.conf.get("spark.checkpoint.dir", "/"))
    assert materialized.count() == 3


def test_scratch_space_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3), "test")
    with pytest.raises(OSError, match="stop"), scratch_space(
        spark
    ) as materialize_scoped:
        files = [
            Path(urlparse(file).path)
            for file in materialize_scoped(unscoped_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
        raise OSError("stop")
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


def test_materialize_does_not_set_checkpoint_dir(spark):
    materialize(spark.range(1), "test")
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir() is None
    )
