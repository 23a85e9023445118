"""Test that jobs sharing a warehouse see each other's loads without corrupting data. All file contents are synthetic."""

from __future__ import annotations

import inspect
import json
from datetime import date, datetime

import pytest

from tests.support import append_parquet_file, collect_sorted_rows, write_tables
from tillroll.cli import compact
from tillroll.jobs import JOBS

EARLIER_LINEAGE = ("earlier", datetime(2025, 9, 1))


@pytest.fixture
def shop(spark, tmp_path) -> str:
    """Return a data directory with one customer, one product priced at 10.00 and one single-unit sale."""
    return write_tables(
        tmp_path / "shop, data",
        raw_customers=[(1, "ann", "peru", "a@shop.example", *EARLIER_LINEAGE)],
        raw_products=[(1, "lamp", "Home", 10.0, *EARLIER_LINEAGE)],
        raw_sales=[(1, 1, 1, 1, date(2025, 9, 1), *EARLIER_LINEAGE)],
    )


@pytest.fixture
def run(spark, shop, warehouse):
    return lambda job_name, **options: collect_sorted_rows(
        JOBS[job_name](spark, shop, warehouse.root, **options)
    )


def add_sale_delivery(shop: str, day: int, units: int) -> None:
    sale = {"sale_id": 1 + day, "customer_id": 1, "product_id": 1, "quantity": units}
    append_parquet_file(
        shop,
        "landing_files",
        [
            (
                day,
                f"sales_2025-10-0{day}.json",
                datetime(2025, 10, day),
                json.dumps(sale),
            )
        ],
    )


def test_all_jobs_reading_bronze_accept_warehouse_dir():
    jobs_without_warehouse = {
        name
        for name, job in JOBS.items()
        if list(inspect.signature(job).parameters)[2:3] != ["warehouse_dir"]
    }
    assert jobs_without_warehouse == {
        "delivery_outcomes",
        "ignored_corrections",
        "csv_header_audit",
    }


@pytest.mark.parametrize("load", ["daily_run", "ingest_sales"])
def test_row_counts_gold_and_quality_suites_include_ingested_rows(
    spark, shop, run, load
):
    add_sale_delivery(shop, 1, units=2)
    run(load)
    assert ("raw_sales", 2) in run("bronze_row_counts")
    assert run("sales_by_country") == [("PERU", 30.0, 2, 1)]
    assert {row[3] for row in run("expect_sales_enriched")} == {2}
    assert collect_sorted_rows(JOBS["sales_by_country"](spark, shop)) == [
        ("PERU", 10.0, 1, 1)
    ]


def test_gold_stream_stays_correct_after_batch_ingestion_and_compaction(
    spark, shop, warehouse, run
):
    add_sale_delivery(shop, 1, units=2)
    assert run("stream_files_to_gold") == [("Lamp", "Home", 3, 30.0)]

    append_parquet_file(
        shop,
        "landing_files",
        [
            (
                9,
                "customers.csv",
                datetime(2025, 10, 2),
                "header\n1,ann,peru,b@shop.example",
            )
        ],
    )
    run("ingest_customers")
    assert len(run("customers_clean")) == 2
    add_sale_delivery(shop, 2, units=3)
    assert run("stream_files_to_gold") == [("Lamp", "Home", 12, 120.0)]

    compact(spark, warehouse.root)
    add_sale_delivery(shop, 3, units=4)
    assert (
        run("stream_files_to_gold")
        == run("top_products")
        == [("Lamp", "Home", 20, 200.0)]
    )


def test_stream_processes_warehouse_loads_exactly_once(spark, shop, warehouse, run):
    assert run("stream_sales_by_country") == [("PERU", 10.0, 1, 1)]
    for day in (1, 2):
        add_sale_delivery(shop, day, units=2)
        run("ingest_sales")
    assert run("stream_sales_by_country") == [("PERU", 50.0, 3, 1)]
    compact(spark, warehouse.root)
    assert run("stream_sales_by_country") == [("PERU", 50.0, 3, 1)]
    run("warehouse_first_build")
    with pytest.raises(RuntimeError, match="built anew"):
        run("stream_sales_by_country")


def test_loading_archived_sales_to_gold_is_opt_in_and_idempotent(shop, run):
    columnar_json = json.dumps(
        {
            "sale_id": {"0": 8},
            "customer_id": {"0": 1},
            "product_id": {"0": 1},
            "quantity": {"0": 4},
        }
    )
    append_parquet_file(
        shop,
        "archive_files",
        [
            ("sales_2023-05-01_1.csv", "header\n7,1,1,2,2023-05-01"),
            ("old.json", columnar_json),
        ],
    )
    run("ingest_sales_csv")
    assert run("sales_by_country") == [("PERU", 10.0, 1, 1)]
    for job_name in ("ingest_sales_csv", "ingest_sales_columnar", "ingest_sales_csv"):
        assert len(run(job_name, into_sales=True)) == 1
    assert run("sales_by_country") == [("PERU", 70.0, 3, 1)]
