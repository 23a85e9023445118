"""Tests for warehouse maintenance: daily loads, archives, handovers, rollbacks and erasures. All data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import append_parquet_file, collect_sorted_rows, write_tables
from tillroll.jobs import JOBS
from tillroll.layers import rebuild
from tillroll.layers.bronze import BRONZE_TABLES, Bronze
from tillroll.plans import day_by_day, erasure, handover, rollback
from tillroll.sources.exports import export_bronze, exports_root
from tillroll.storage.warehouse import Warehouse

OLD_LINEAGE = ("old", datetime(2024, 9, 30, 23, 59, 59))
RECENT_LINEAGE = ("new", datetime(2024, 10, 1))
BAD_LOAD_LINEAGE = ("all_2025-02-14_1", datetime(2025, 3, 1))
SALE_DATE = date(2024, 9, 1)
MEDALLION_TABLES = (*BRONZE_TABLES.values(), *rebuild.DERIVED_TABLES)


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


@pytest.fixture
def shop(tmp_path) -> str:
    """Write test data: Ann is active with a second version from the bad load; Dora is inactive with two versions."""
    return write_tables(
        tmp_path / "shop, data",
        raw_customers=[
            (1, "ann", "peru", "ann@shop.example", *OLD_LINEAGE),
            (1, "ann b", "peru", "ann@shop.example", *BAD_LOAD_LINEAGE),
            (2, "dora", "chile", "dora@shop.example", *OLD_LINEAGE),
            (2, "dora m", "chile", "dora.m@shop.example", *OLD_LINEAGE),
            (3, "still buying", "chile", None, *OLD_LINEAGE),
            (None, "dora's twin", "chile", None, *OLD_LINEAGE),
            (None, "newcomer", "chile", None, *RECENT_LINEAGE),
        ],
        raw_products=[
            (1, "lamp", "Home", 10.0, *OLD_LINEAGE),
            (2, "pen", None, 1.0, *BAD_LOAD_LINEAGE),
        ],
        raw_sales=[
            (1, 1, 1, 1, SALE_DATE, *RECENT_LINEAGE),
            (1, 1, 1, 1, SALE_DATE, *BAD_LOAD_LINEAGE),
            (2, 2, 1, 3, SALE_DATE, *OLD_LINEAGE),
            (3, 1, 2, 5, SALE_DATE, *RECENT_LINEAGE),
            (4, 3, 1, 1, SALE_DATE, *RECENT_LINEAGE),
        ],
    )


@pytest.fixture
def run(spark, shop, warehouse):
    return lambda job_name, **options: collect_sorted_rows(
        JOBS[job_name](spark, shop, warehouse.root, **options)
    )


def add_sale_delivery(shop: str, day: int, file_name: str, customer: int = 1) -> None:
    sale = json.dumps(
        {"sale_id": 10 + day, "customer_id": customer, "product_id": 1, "quantity": 1}
    )
    append_parquet_file(
        shop,
        "landing_files",
        [(day, file_name, datetime(2025, 10, day), f"{sale}\nnot a sale")],
    )


def collect_tables(warehouse: Warehouse, tables=MEDALLION_TABLES) -> dict[str, list]:
    return {table: collect_sorted_rows(warehouse.read(table)) for table in tables}


def find_files_containing(directory: Path | str, text: str) -> list[Path]:
    files = filter(Path.is_file, Path(directory).rglob("*.parquet"))
    return [
        file
        for file in files
        if text in str(pq.ParquetFile(file).read().to_pylist()).lower()
    ]


def test_daily_loads_resume_after_failure_and_preserve_metrics(
    shop, warehouse, run, monkeypatch
):
    add_sale_delivery(shop, 1, "sales_2025-10-01_and_2025-10-02.json")
    add_sale_delivery(shop, 2, "sales_2025-10-02.json", customer=99)
    first_day_metrics = run("warehouse_day_by_day", days=1)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(day_by_day, "refresh_silver", stop)
        run("warehouse_day_by_day", days=2)

    metrics = run("warehouse_day_by_day", days=2)
    assert metrics[:9] == first_day_metrics
    assert [row[3:] for row in metrics if row[2] == "raw_sales"] == [
        (6, None, 0, None),
        (7, None, 1, None),
    ]

    tables_before = collect_tables(warehouse)
    day_by_day.refresh_gold(warehouse)
    day_by_day.refresh_silver(warehouse)
    assert collect_tables(warehouse) == tables_before


def test_archived_sales_are_attributed_to_archive_despite_bronze_file_name_collision(
    shop, run
):
    append_parquet_file(
        shop, "raw_sales", [(5, 2, 1, 1, SALE_DATE, "sales.csv", OLD_LINEAGE[1])]
    )
    columnar_json = json.dumps(
        {
            "sale_id": {"0": 8},
            "customer_id": {"0": 2},
            "product_id": {"0": 1},
            "quantity": {"0": 2},
        }
    )
    append_parquet_file(
        shop,
        "archive_files",
        [
            ("sales.csv", "header\n5,2,1,1,2023-05-01\nbad"),
            ("sales.json", columnar_json),
        ],
    )
    expected = [
        ("CHILE", 280.0, 3, 1, 160.0, 40.0, 80.0),
        ("PERU", 100.0, 2, 1, 100.0, 0.0, 0.0),
    ]
    assert run("archive_to_gold") == run("archive_to_gold") == expected
    assert run("sales_by_country") == [row[:4] for row in expected]


def test_handover_records_differences_and_imports_idempotently(
    spark, shop, warehouse, run, tmp_path
):
    append_parquet_file(
        shop,
        "raw_products",
        [(3, "", "Home", 2.0, *RECENT_LINEAGE), (3, None, "Home", 2.0, *RECENT_LINEAGE)]
        * 2,
    )
    append_parquet_file(
        shop,
        "raw_products",
        [(4, ' two\r\nlines, "quoted" ', None, None, "late", datetime(2025, 9, 2))],
    )
    target_warehouse = Warehouse(spark, str(tmp_path / "receiver"))
    export_date = date(2025, 10, 1)
    assert run("export_handover", receiver_dir=target_warehouse.root) == [
        ("raw_customers", 7, 7, 7, 0, 0),
        ("raw_products", 7, 7, 4, 2, 2),
        ("raw_sales", 5, 5, 4, 0, 0),
    ]
    differences = collect_sorted_rows(
        target_warehouse.read(handover.DIFF_TABLES["products"])
    )
    assert differences == [(3, None, "Home", 2.0, 2, 4), (3, "", "Home", 2.0, 2, 0)]

    folders = target_warehouse.snapshot().folders(BRONZE_TABLES["sales"])
    handover.import_exports(target_warehouse, exports_root(warehouse), export_date)
    assert target_warehouse.snapshot().folders(BRONZE_TABLES["sales"]) == folders

    append_parquet_file(
        shop, "raw_sales", [(9, None, None, None, None, *RECENT_LINEAGE)]
    )
    export_bronze(warehouse, Bronze.of(spark, shop), export_date)
    handover.import_exports(target_warehouse, exports_root(warehouse), export_date)
    assert target_warehouse.read(BRONZE_TABLES["sales"]).count() == 6


def test_handover_rejects_target_warehouse_with_local_loads(warehouse, run):
    run("ingest_sales")
    with pytest.raises(ValueError, match="changes of its own"):
        handover.import_exports(warehouse, exports_root(warehouse), date(2025, 10, 1))


def test_rollback_is_atomic_and_quarantines_rows_once(
    spark, shop, warehouse, run, monkeypatch
):
    rebuild.open_with_layers(spark, shop, warehouse.root)
    tables_before = collect_tables(warehouse)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(rebuild, "write_gold", stop)
        run("load_rollback")
    assert collect_tables(warehouse, warehouse.snapshot().tables()) == tables_before

    expected_changes = [
        ("Lamp", "Home", "update", 10, 100.0, 7, 70.0),
        ("Pen", None, "delete", 10, 10.0, None, None),
    ]
    assert run("load_rollback") == run("load_rollback") == expected_changes
    assert [
        warehouse.read(rollback.quarantine_table_name(table)).count()
        for table in BRONZE_TABLES.values()
    ] == [1, 1, 1]
    assert run("bronze_row_counts") == [
        ("raw_customers", 6),
        ("raw_products", 1),
        ("raw_sales", 4),
    ]


def test_rollback_rewrites_only_affected_folder_and_prevents_reingestion(
    shop, warehouse, run
):
    for day in (1, 2):
        add_sale_delivery(shop, day, f"sales_2025-10-0{day}.json")
        run("ingest_sales")
    initial_folder, day1_folder, day2_folder = warehouse.snapshot().folders(
        BRONZE_TABLES["sales"]
    )
    assert run("load_rollback", run_date=date(2025, 10, 1)) == [
        ("Lamp", "Home", "update", 14, 140.0, 12, 120.0)
    ]
    folders = warehouse.snapshot().folders(BRONZE_TABLES["sales"])
    assert (
        initial_folder in folders
        and day2_folder in folders
        and day1_folder not in folders
    )
    run("load_rollback")
    assert [row[0] for row in run("ingest_sales")] == [12]


def test_erasure_leaves_no_residual_pii_in_new_warehouse(
    shop, warehouse, run, tmp_path
):
    expected = [(2, date(2024, 9, 30), 2, 1, 1, 1, 30.0)]
    assert run("customer_erasure") == expected
    assert not find_files_containing(
        tmp_path / "warehouse", "dora"
    ) and find_files_containing(shop, "dora")
    assert warehouse.read(erasure.RESIDUAL_PATHS).isEmpty()
    assert collect_sorted_rows(
        warehouse.read(BRONZE_TABLES["customers"])
        .select("customer_id", "name", "email")
        .distinct()
    ) == [
        (None, "erased", None),
        (None, "newcomer", None),
        (1, "ann", "ann@shop.example"),
        (1, "ann b", "ann@shop.example"),
        (2, "erased", "erased"),
        (3, "still buying", None),
    ]
    tables_before = collect_tables(warehouse)
    assert run("customer_erasure") == expected
    assert collect_tables(warehouse) == tables_before


def test_erasure_redacts_auxiliary_tables_and_lists_residual_paths(
    shop, warehouse, run, tmp_path, monkeypatch
):
    body = "header\n2,dora,chile,dora@shop.example\ndora, cut off"
    append_parquet_file(
        shop, "landing_files", [(1, "customers.csv", OLD_LINEAGE[1], body)]
    )
    for job_name in (
        "ingest_customers",
        "customers_latest",
        "customer_history",
        "expectation_failed_rows",
    ):
        run(job_name)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(erasure, "erasure_record", stop)
        run("customer_erasure")
    residual_files = find_files_containing(tmp_path / "warehouse", "dora")

    assert run("customer_erasure") == [(2, date(2024, 9, 30), 3, 1, 1, 1, 30.0)]
    current_tables = collect_tables(warehouse, warehouse.snapshot().tables())
    assert [
        table for table, rows in current_tables.items() if "dora" in str(rows).lower()
    ] == ["quarantine.rejected_lines"]
    reported_prefixes = tuple(
        f"{path}/" for path, _ in current_tables[erasure.RESIDUAL_PATHS]
    )
    assert sorted(find_files_containing(tmp_path / "warehouse", "dora")) == sorted(
        residual_files
    )
    assert all(f"file:{file}".startswith(reported_prefixes) for file in residual_files)
