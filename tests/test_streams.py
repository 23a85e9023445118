"""Test that streaming jobs match batch results regardless of arrival order, micro-batching and failures."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests import odd_shop
from tests.support import (
    append_parquet_file,
    assert_matches_reference_sql,
    collect_sorted_rows,
    write_tables,
)
from tillroll.jobs import JOBS
from tillroll.sources.tables import stream_table
from tillroll.streaming.runner import StreamJob
from tillroll.streaming.totals import CUSTOMER_SESSIONS, create_sessionization_job

STREAMED_TABLES = {
    "stream_sales_enriched": ["raw_sales"],
    "stream_sales_dedup": ["raw_sales"],
    "stream_sales_by_country": ["raw_sales"],
    "stream_weekly_revenue": ["raw_sales"],
    "stream_customer_spells": ["raw_sales"],
    "stream_file_checks": ["raw_sales"],
    "stream_orphan_alerts": ["raw_sales", "raw_customers"],
    "stream_files_to_gold": ["landing_files"],
}


@pytest.fixture
def stop_after_second_commit(monkeypatch):
    """Simulate a worst-case crash: batch 1 is committed to the warehouse but not checkpointed, so Spark replays it."""
    original_process = StreamJob._process
    failed_batch_ids = []

    def process_then_fail(job, batch_df, batch_id):
        original_process(job, batch_df, batch_id)
        if batch_id == 1 and not failed_batch_ids:
            failed_batch_ids.append(batch_id)
            raise OSError("power cut")

    monkeypatch.setattr(StreamJob, "_process", process_then_fail)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_after_crash_recovery(
    spark, tmp_path, stop_after_second_commit, name
):
    tables = odd_shop.tables()
    stream_inputs = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    if "landing_files" in stream_inputs:
        stream_inputs["landing_files"].sort(key=lambda row: (row[2], row[0]))
    data_dir = write_tables(tmp_path / "data", **tables)
    warehouse_dir = str(tmp_path / "warehouse")

    for batch_id in range(3):
        for table, rows in stream_inputs.items():
            append_parquet_file(
                data_dir,
                table,
                rows[batch_id * len(rows) // 3 : (batch_id + 1) * len(rows) // 3],
            )
        if batch_id == 1:
            with pytest.raises(Exception, match="power cut"):
                JOBS[name](spark, data_dir, warehouse_dir)
        else:
            assert_matches_reference_sql(
                JOBS[name](spark, data_dir, warehouse_dir), name, data_dir
            )


def test_orphan_alerts_match_batch_result_for_chronological_loads(
    as_if_large, tmp_path
):
    tables = odd_shop.tables()
    data_dir = write_tables(tmp_path / "data")
    warehouse_dir = str(tmp_path / "warehouse")
    boundaries = (
        datetime.min,
        datetime(2024, 3, 1),
        datetime(2024, 3, 13),
        datetime(2025, 9, 1),
        datetime.max,
    )
    for start, end in zip(boundaries, boundaries[1:], strict=False):
        for table in ("raw_sales", "raw_customers"):
            append_parquet_file(
                data_dir,
                table,
                [row for row in tables[table] if start <= row[-1] < end],
            )
        alerts_df = JOBS["stream_orphan_alerts"](as_if_large, data_dir, warehouse_dir)
        assert_matches_reference_sql(alerts_df, "stream_orphan_alerts", data_dir)


def test_late_sale_merges_two_sessions(spark, warehouse, tmp_path):
    def ingest_batch(*sale_dates: date) -> list[tuple]:
        append_parquet_file(
            tmp_path,
            "raw_sales",
            [(1, 7, 1, 2, day, "file", datetime(2025, 9, 1)) for day in sale_dates],
        )
        create_sessionization_job(
            warehouse, stream_table(spark, str(tmp_path), "raw_sales")
        ).refresh()
        return collect_sorted_rows(warehouse.read(CUSTOMER_SESSIONS))

    first = date(2025, 1, 1)
    middle = date(2025, 1, 31)
    last = date(2025, 3, 2)
    after_gap = date(2025, 4, 2)
    assert ingest_batch(first, last) == [(7, first, first, 1, 2), (7, last, last, 1, 2)]
    assert ingest_batch(middle, after_gap) == [
        (7, first, last, 3, 6),
        (7, after_gap, after_gap, 1, 2),
    ]


def test_ids_repeated_across_batches_are_counted_once(as_if_large, tmp_path):
    lineage = ("file", datetime(2025, 9, 1))
    customers = [
        (customer_id, "a", country, "mail", *lineage)
        for customer_id, country in ((1, "X"), (2, "X"), (3, "Y"))
    ]
    data_dir = write_tables(
        tmp_path / "data",
        raw_customers=customers,
        raw_products=[(1, "p", "c", 1.0, *lineage)],
    )

    def ingest_batch(*sales: tuple) -> list[tuple]:
        append_parquet_file(
            data_dir,
            "raw_sales",
            [
                (sale_id, customer_id, 1, 1, None, *lineage)
                for sale_id, customer_id in sales
            ],
        )
        return collect_sorted_rows(
            JOBS["stream_sales_by_country"](
                as_if_large, data_dir, str(tmp_path / "warehouse")
            )
        )

    assert (
        ingest_batch((10, 1), (20, 1), (30, None))
        == ingest_batch((None, 1))
        == [("X", 2.0, 2, 1)]
    )
    assert ingest_batch((20, 2), (20, 3), (30, 1)) == [
        ("X", 4.0, 3, 2),
        ("Y", 1.0, 1, 1),
    ]


@pytest.mark.parametrize(
    ("name", "state"),
    [
        ("stream_sales_by_country", "state.counted_sales"),
        ("stream_sales_dedup", "silver.sales_distinct"),
        ("stream_file_checks", "quality.file_verdicts"),
    ],
)
def test_late_rows_read_only_affected_state_partitions(
    spark, warehouse, tmp_path, opened_folders, name, state
):
    lineage = ("file", datetime(2025, 1, 1))
    dimensions = {
        "raw_customers": [(1, "a", "X", "mail", *lineage)],
        "raw_products": [(1, "p", "c", 1.0, *lineage)],
    }
    data_dir = write_tables(tmp_path / "data", **dimensions)

    def ingest_batch(*partitions: int) -> list[str]:
        rows = [
            (
                partition << 24,
                1,
                1,
                1,
                None,
                f"file {partition}",
                datetime(2025, partition, 1),
            )
            for partition in partitions
        ]
        append_parquet_file(data_dir, "raw_sales", rows)
        assert_matches_reference_sql(
            JOBS[name](spark, data_dir, warehouse.root), name, data_dir
        )
        return warehouse.snapshot().folders(state)

    oldest, *middle, newest = ingest_batch(1, 2, 3, 4)
    assert len(middle) == 2 and set(middle) < set(ingest_batch(1, 4))
    assert opened_folders & {oldest, *middle, newest} == {oldest, newest}


def test_backlog_is_processed_in_bounded_micro_batches(spark, warehouse, odd_dir):
    batch_sizes = []
    stream = stream_table(spark, odd_dir, "raw_sales", bytes_per_batch=1)
    StreamJob(
        warehouse,
        "measure",
        stream,
        lambda _, batch_df: batch_sizes.append(batch_df.count()),
    ).refresh()
    assert len(batch_sizes) == 2 and sum(batch_sizes) == len(
        odd_shop.tables()["raw_sales"]
    )


def test_stream_with_committed_progress_fails_without_checkpoint(
    spark, warehouse, odd_dir
):
    with warehouse.transaction() as transaction:
        transaction.record_progress("stream track-spells", 4)
    with pytest.raises(RuntimeError, match="is gone"):
        create_sessionization_job(
            warehouse, stream_table(spark, odd_dir, "raw_sales")
        ).refresh()
