"""Check that merges are idempotent and give the same result however the loads are batched."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import day, lit, pmod

from tests.support import assert_matches_reference_sql, create_df, collect_sorted_rows
from tillroll.history.activity import client_activity_merge
from tillroll.history.current import CUSTOMERS, PRODUCTS, SALES
from tillroll.history.restatement import (
    SALES_BY_MONTH,
    late_sales_restatement,
    overwrite_sales,
    upsert_sales,
)
from tillroll.history.versions import compute_point_in_time_revenue
from tillroll.layers.bronze import Bronze
from tillroll.layers.gold import CLIENT_ACTIVITY
from tillroll.schemas import BRONZE_SCHEMAS
from tillroll.sources.tables import read_table


@pytest.mark.parametrize(
    "latest", [CUSTOMERS, PRODUCTS], ids=lambda latest: latest.entity
)
def test_merge_is_order_independent_and_idempotent(spark, warehouse, odd_dir, latest):
    raw_df = read_table(spark, odd_dir, f"raw_{latest.entity}")
    with warehouse.transaction() as transaction:
        for bucket in (2, 0, 1, 2):
            merged_df = latest.merge(
                transaction, raw_df.where(pmod(F.hash("*"), lit(3)) == bucket)
            )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(latest.of(raw_df))


def test_single_key_merge_reads_and_writes_only_its_range_partition(
    spark, warehouse, opened_folders
):
    def make_customers(load_day: int, *customer_ids: int):
        rows = [
            (customer_id, "a", "x", "mail", "file", datetime(2025, 9, load_day))
            for customer_id in customer_ids
        ]
        return create_df(spark, rows, BRONZE_SCHEMAS["customers"])

    # A table published without partitions is range-partitioned on its first merge.
    warehouse.publish(CUSTOMERS.table, CUSTOMERS.of(make_customers(1, 1, 2**20)))
    with warehouse.transaction() as transaction:
        CUSTOMERS.merge(transaction, make_customers(1, 2**20 + 1, 2**21))
        first, second, third = transaction.folders(CUSTOMERS.table)
        opened_folders.clear()
        merged_df = CUSTOMERS.merge(transaction, make_customers(2, 2**20))
    assert opened_folders == {second} and transaction.folders(CUSTOMERS.table)[:2] == [
        first,
        third,
    ]
    assert collect_sorted_rows(merged_df.select("customer_id", day("loaded_at"))) == [
        (1, 1),
        (2**20, 2),
        (2**20 + 1, 1),
        (2**21, 1),
    ]


def test_activity_merge_matches_full_rebuild_and_rerun_writes_nothing(
    spark, warehouse, odd_dir
):
    changes = collect_sorted_rows(client_activity_merge(spark, odd_dir, warehouse.root))
    assert_matches_reference_sql(
        warehouse.read(CLIENT_ACTIVITY), "client_activity", odd_dir
    )
    folders = warehouse.snapshot().folders(CLIENT_ACTIVITY)
    assert (
        collect_sorted_rows(client_activity_merge(spark, odd_dir, warehouse.root))
        == changes
    )
    assert warehouse.snapshot().folders(CLIENT_ACTIVITY) == folders


def test_sales_restatement_matches_full_rebuild_and_rerun_writes_nothing(
    spark, warehouse, odd_dir
):
    restatements = collect_sorted_rows(
        late_sales_restatement(spark, odd_dir, warehouse.root)
    )
    assert collect_sorted_rows(warehouse.read(SALES_BY_MONTH)) == collect_sorted_rows(
        SALES.of(read_table(spark, odd_dir, "raw_sales"))
    )
    folders = warehouse.snapshot().folders(SALES_BY_MONTH)
    assert (
        collect_sorted_rows(late_sales_restatement(spark, odd_dir, warehouse.root))
        == restatements
    )
    assert warehouse.snapshot().folders(SALES_BY_MONTH) == folders


def test_sale_date_change_restates_both_dates_and_preserves_unaffected_partitions(
    spark, warehouse
):
    def make_sales(load_day: int, *rows):
        lineage = ("file", datetime(2025, 9, load_day))
        return create_df(
            spark,
            [(sale_id, 1, 1, 2, sale_date, *lineage) for sale_id, sale_date in rows],
            BRONZE_SCHEMAS["sales"],
        )

    january, february, march = (date(2025, month, 5) for month in (1, 2, 3))
    with warehouse.transaction() as transaction:
        overwrite_sales(
            transaction, make_sales(2, (1, january), (2, february), (3, march))
        )
        initial_folders = set(transaction.folders(SALES_BY_MONTH))
        assert upsert_sales(transaction, make_sales(1, (2, None))) is None
        restated_df = upsert_sales(transaction, make_sales(3, (1, None), (3, march)))
        unchanged_folders = initial_folders & set(transaction.folders(SALES_BY_MONTH))
    assert collect_sorted_rows(restated_df) == [
        (None, 0, 1, 0, 2),
        (january, 1, 0, 2, 0),
    ]
    assert [
        row.sale_date for row in spark.read.parquet(*unchanged_folders).collect()
    ] == [february]


def test_point_in_time_revenue_ignores_later_country_and_price_changes(session):
    def make_bronze_table(entity: str, *rows):
        return create_df(
            session,
            [(*row, "file", datetime(2025, month, 1, 23)) for *row, month in rows],
            BRONZE_SCHEMAS[entity],
        )

    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    sales = [
        (sale_id, 1, 1, 2, sale_date, 4)
        for sale_id, sale_date in enumerate((january, february, march, None))
    ]
    bronze = Bronze(
        make_bronze_table(
            "customers", (1, "a", "x", "mail", 2), (1, "a", None, "mail", 3)
        ),
        make_bronze_table("products", (1, "p", "c", 0.1, 2), (1, "p", "c", 0.3, 3)),
        make_bronze_table(
            "sales", *sales, sales[0], (8, 9, 1, 2, march, 4), (9, 1, 9, 2, march, 4)
        ),
    )
    assert collect_sorted_rows(compute_point_in_time_revenue(bronze)) == [
        (None, january, 1, 0, 1, 1, 0.0, 0.0),
        (None, march, 1, 0, 0, 0, 0.6, 0.6),
        ("X", february, 1, 1, 0, 0, 0.2, 0.6),
    ]
