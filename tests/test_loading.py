"""Tests for exactly-once ingestion into bronze and lossless exports. All file contents are synthetic."""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests import odd_shop
from tests.support import (
    append_parquet_file,
    assert_matches_reference_sql,
    create_df,
    sort_rows,
    collect_sorted_rows,
    get_test_data_dir,
    write_tables,
)
from tillroll.layers import rebuild
from tillroll.layers.bronze import BRONZE_TABLES
from tillroll.plans import first_build
from tillroll.schemas import BRONZE_SCHEMAS, RECORD_SCHEMAS, SALE_COLUMNS
from tillroll.sources import archive, exports
from tillroll.sources.deliveries import read_folder_deliveries, landing_routes
from tillroll.sources.formats import read_json_lines
from tillroll.sources.tables import read_table
from tillroll.storage.warehouse import Transaction, Warehouse
from tillroll.streaming import loader

RUN_DATE = date(2025, 10, 1)


def to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


@pytest.mark.parametrize("shop", ["sample", "odd"])
def test_every_rejected_line_is_recorded_with_a_reason(spark, odd_dir, shop):
    data_dir = odd_dir if shop == "odd" else get_test_data_dir("sf0.001")
    rejects_df = loader.ingest_rejects(spark, data_dir)
    assert_matches_reference_sql(rejects_df.drop("reason"), "rejected_lines", data_dir)
    assert all(row.reason for row in rejects_df.collect())


def test_incremental_load_matches_full_load(spark, warehouse, tmp_path):
    deliveries = sorted(
        odd_shop.tables()["landing_files"], key=lambda row: (row[2], row[0])
    )
    for batch in (deliveries[:5], deliveries[5:20], [], deliveries[20:]):
        append_parquet_file(tmp_path, "landing_files", batch)
        loader.create_load_job(
            warehouse, loader.create_landing_source(spark, str(tmp_path))
        ).refresh()
    data_dir = write_tables(tmp_path / "whole", landing_files=deliveries)
    assert_matches_reference_sql(
        loader.build_load_report(warehouse.snapshot()), "ingest_incremental", data_dir
    )
    for entity, table in BRONZE_TABLES.items():
        assert_matches_reference_sql(
            warehouse.read(table), f"loaded_{entity}", data_dir
        )


def test_out_of_order_backlog_commits_in_batches_and_keeps_earliest_delivery(
    session, tmp_path
):
    deliveries = sorted(
        odd_shop.tables()["landing_files"],
        key=lambda row: (row[2], row[0]),
        reverse=True,
    )
    for part in range(4):
        append_parquet_file(
            tmp_path,
            "landing_files",
            deliveries[part * len(deliveries) // 4 : (part + 1) * len(deliveries) // 4],
        )
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    loader.create_load_job(
        warehouse, loader.create_landing_source(session, str(tmp_path), batch_bytes=1)
    ).refresh()
    assert len(warehouse.snapshot().folders(loader.LOAD_HISTORY)) == 4
    data_dir = write_tables(tmp_path / "whole", landing_files=deliveries)
    assert_matches_reference_sql(
        loader.build_load_report(warehouse.snapshot()), "ingest_incremental", data_dir
    )
    assert_matches_reference_sql(
        warehouse.read("bronze.raw_sales"), "loaded_sales", data_dir
    )


def test_batched_first_build_resumes_after_failure(
    spark, warehouse, odd_dir, monkeypatch
):
    batch_bytes = warehouse.files.size(f"{odd_dir}/landing_files.parquet") // 2
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(rebuild, "write_gold", None)
        first_build.warehouse_first_build(
            spark, odd_dir, warehouse.root, batch_bytes=batch_bytes
        )
    loaded_folders = warehouse.snapshot().folders("bronze.raw_sales")
    assert loaded_folders and len(warehouse.snapshot().folders(loader.LOAD_HISTORY)) > 1
    result_df = first_build.warehouse_first_build(spark, odd_dir, warehouse.root)
    assert_matches_reference_sql(result_df, "warehouse_first_build", odd_dir)
    assert warehouse.snapshot().folders("bronze.raw_sales") == loaded_folders


def test_load_failure_before_commit_leaves_tables_unchanged(
    spark, warehouse, odd_dir, monkeypatch
):
    original_append_each = Transaction.append_each

    def append_then_fail(*args):
        original_append_each(*args)
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(Transaction, "append_each", append_then_fail)
        loader.ingest_sales(spark, odd_dir, warehouse.root)
    assert collect_sorted_rows(
        warehouse.read("bronze.raw_sales")
    ) == collect_sorted_rows(read_table(spark, odd_dir, "raw_sales"))
    assert warehouse.read(loader.LOAD_HISTORY).count() == 0
    assert_matches_reference_sql(
        loader.ingest_sales(spark, odd_dir, warehouse.root), "ingest_sales", odd_dir
    )


def test_streaming_load_ingests_files_as_they_arrive(as_if_large, warehouse, tmp_path):
    landing_dir = tmp_path / "drop box"
    (landing_dir / "customers").mkdir(parents=True)
    (landing_dir / "customers" / "día 1.csv").write_text(
        "header\n1,Ána,Peru,a@shop.example\nbad\n", encoding="utf-8"
    )
    query = loader.create_load_job(
        warehouse, loader.create_folder_source(warehouse.spark, str(landing_dir))
    ).watch("1 second")
    try:
        query.processAllAvailable()
        assert warehouse.read("bronze.raw_customers").count() == 1
        (landing_dir / "sales_1.json").write_text('{"sale_id":5}')
        query.processAllAvailable()
    finally:
        query.stop()
    report_df = loader.build_load_report(warehouse.snapshot()).select(
        "file_name", "rows_loaded", "rows_rejected"
    )
    assert collect_sorted_rows(report_df) == [
        ("customers/día 1.csv", 1, 1),
        ("sales_1.json", 1, 0),
    ]
    assert collect_sorted_rows(
        read_folder_deliveries(as_if_large, str(landing_dir))
    ) == collect_sorted_rows(read_folder_deliveries(warehouse.spark, str(landing_dir)))


def test_routed_files_are_partitioned_by_entity(spark, warehouse, odd_dir):
    routes = landing_routes(spark, odd_dir, warehouse.root).collect()
    (folder,) = warehouse.snapshot().folders("raw.2025-10-01")
    for entity in RECORD_SCHEMAS:
        file_names = {row.file_name for row in routes if row.entity == entity}
        stored_df = spark.read.parquet(f"{folder}/entity={entity}").select(
            "file_name", "body"
        )
        expected = [
            (name, body)
            for _, name, _, body in odd_shop.tables()["landing_files"]
            if name in file_names
        ]
        assert collect_sorted_rows(stored_df) == sort_rows(expected)


@pytest.mark.parametrize(
    "job", [archive.ingest_sales_csv, archive.ingest_sales_columnar]
)
def test_archive_files_are_loaded_once(spark, warehouse, odd_dir, job):
    job(
        spark,
        odd_dir,
        warehouse.root,
        batch_bytes=warehouse.files.size(f"{odd_dir}/archive_files.parquet") // 2,
    )
    assert len(warehouse.snapshot().folders(archive.LOADED_FILES)) > 1
    rejects = collect_sorted_rows(warehouse.read(archive.ARCHIVE_REJECTS))
    assert_matches_reference_sql(
        job(spark, odd_dir, warehouse.root), job.__name__, odd_dir
    )
    assert (
        rejects
        and collect_sorted_rows(warehouse.read(archive.ARCHIVE_REJECTS)) == rejects
    )


def test_csv_export_round_trips_with_spark_and_stdlib_readers(spark, warehouse):
    names = (
        " pad ",
        'a "b", c',
        "back\\slash\\",
        "two\nlines",
        "cr\ronly",
        "crlf\r\nend",
        "#x",
        "\tä𝒳",
        '"',
        "",
        None,
    )
    prices = (0.1 + 0.2, 1e-7, 1e22, -0.0, None)
    rows = [
        (None if n == 0 else n, name, None, prices[n % 5])
        for n, name in enumerate(names)
    ] + [(None,) * 4]
    products_df = create_df(
        spark,
        [(*row, "file", datetime(2025, 1, 1)) for row in rows],
        BRONZE_SCHEMAS["products"],
    )
    exported_df = exports.write_csv(warehouse, "products", products_df, RUN_DATE)
    expected = sort_rows(
        (product_id, name or None, category, price)
        for product_id, name, category, price in rows
    )
    assert collect_sorted_rows(exported_df) == expected

    export_dir = to_local_path(exports.export_folder(warehouse, "products", RUN_DATE))
    assert export_dir.name == "products_2025-10-01"
    records = []
    for path in export_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
        assert header == RECORD_SCHEMAS["products"].names
        converters = (int, str, str, float)
        records += [
            [
                convert(field) if field else None
                for convert, field in zip(converters, line, strict=True)
            ]
            for line in lines
        ]
    assert sort_rows(records) == expected


def test_sales_export_round_trips_and_rerun_overwrites(as_if_large, warehouse, odd_dir):
    exports.export_sales_json(as_if_large, odd_dir, warehouse.root)
    exports.export_sales_json(as_if_large, odd_dir, warehouse.root)
    export_dir = f"{warehouse.root}/exports/sales_2025-10-01"
    exported_df = read_json_lines(
        read_folder_deliveries(as_if_large, export_dir), RECORD_SCHEMAS["sales"]
    )
    sales_df = read_table(as_if_large, odd_dir, "raw_sales")
    assert collect_sorted_rows(
        exported_df.select(*SALE_COLUMNS)
    ) == collect_sorted_rows(sales_df.select(*SALE_COLUMNS))


def test_csv_export_contains_each_record_once_after_successful_and_failed_reruns(
    spark, warehouse, odd_dir
):
    customers_df = read_table(spark, odd_dir, "raw_customers")
    for _ in range(2):
        exports.export_dimensions_csv(spark, odd_dir, warehouse.root)
    with pytest.raises(Exception, match="midway"):
        exports.write_csv(
            warehouse,
            "customers",
            customers_df.where("raise_error('midway') IS NULL"),
            RUN_DATE,
        )
    record_count = 0
    for path in (
        to_local_path(warehouse.root) / "exports" / "customers_2025-10-01"
    ).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            record_count += len(list(csv.reader(file))) - 1
    assert record_count == customers_df.count()
