"""End-to-end tests for the daily pipeline, initial build and CLI, from synthetic files to gold tables."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    append_parquet_file,
    assert_matches_reference_sql,
    create_df,
    collect_sorted_rows,
)
from tillroll import cli
from tillroll.defaults import CATEGORIES
from tillroll.layers import gold
from tillroll.plans import daily
from tillroll.plans.first_build import warehouse_first_build
from tillroll.quality.gate import (
    CHECKS,
    GateResult,
    QualityGateError,
    run_quality_gate,
    quality_gate,
)
from tillroll.schemas import BRONZE_SCHEMAS, INPUT_SCHEMAS
from tillroll.sources.synthetic import SyntheticDay
from tillroll.storage.warehouse import Transaction

FIRST = date(2025, 10, 1)
SECOND = date(2025, 10, 2)
ORPHAN_SALE = '{"sale_id":5000,"customer_id":999,"product_id":1,"quantity":1}'


def collect_tables(warehouse) -> dict[str, list]:
    snapshot = warehouse.snapshot()
    return {
        table: collect_sorted_rows(snapshot.read(table)) for table in snapshot.tables()
    }


def create_delivery_df(spark, file_name: str, body: str):
    return create_df(
        spark,
        [(1, file_name, datetime(2025, 10, 2), body)],
        INPUT_SCHEMAS["landing_files"],
    )


def test_synthetic_rows_are_in_range_and_independent_of_partitioning(spark):
    day = SyntheticDay(date(2025, 1, 10), customers=30, products=500, sales=3000)
    sales = day.sale_rows(spark).toPandas()
    products = day.product_rows(spark).toPandas()
    assert sorted(sales.sale_id) == list(range(1, 3001))
    assert set(sales.customer_id) == set(range(1, 31)) and set(sales.quantity) == {
        1,
        2,
        3,
        4,
        5,
    }
    assert set(sales.sale_date) == {
        date(2025, 1, day_of_month) for day_of_month in range(1, 11)
    }
    assert set(products.category) == set(CATEGORIES)
    assert (
        products.price.between(10, 1000).all()
        and (products.price.round(2) == products.price).all()
    )
    serial_spark = spark.newSession()
    serial_spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    assert collect_sorted_rows(
        day.deliveries(serial_spark, rows_per_file=700)
    ) == collect_sorted_rows(day.deliveries(spark, rows_per_file=700))


def test_daily_pipeline_updates_gold_only_when_quality_gate_passes(spark, warehouse):
    day = SyntheticDay(FIRST)
    report = daily.run_daily_pipeline(
        warehouse, day.deliveries(spark, rows_per_file=300), FIRST
    )
    priced_sales_df = day.sale_rows(spark).join(day.product_rows(spark), "product_id")
    expected_revenue = priced_sales_df.agg(
        F.sum(col("quantity") * col("price"))
    ).first()[0]
    assert list(report.row_counts.values()) == [100, 50, 1000, 100, 50, 1000]
    assert report.gate.message == "All data quality checks passed"
    assert report.metrics.revenue_text == f"${expected_revenue:,.2f}"
    assert report.to_frame(spark).first().total_revenue == pytest.approx(
        expected_revenue
    )

    previous_snapshot = warehouse.snapshot()
    report = daily.run_daily_pipeline(
        warehouse,
        create_delivery_df(spark, "sales_2025-10-02.json", ORPHAN_SALE),
        SECOND,
    )
    assert (report.row_counts["raw_sales"], report.metrics) == (1001, None)
    assert (
        report.gate.message
        == "Data quality checks failed: sales_orphan_check: 1 issues found"
    )
    for table in (gold.SALES_BY_COUNTRY, gold.TOP_PRODUCTS, gold.CLIENT_ACTIVITY):
        assert warehouse.snapshot().folders(table) == previous_snapshot.folders(table)


def test_daily_run_resumes_after_failure_before_gold_and_is_idempotent(
    spark, warehouse, odd_dir, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cluster lost"):
        patch.setattr(daily, "write_gold", simulate_failure)
        daily.daily_run_quarantine(spark, odd_dir, warehouse.root)
    assert not warehouse.snapshot().has(gold.SALES_BY_COUNTRY)

    sales_by_country_df = daily.daily_run_quarantine(spark, odd_dir, warehouse.root)
    assert_matches_reference_sql(sales_by_country_df, "daily_run_quarantine", odd_dir)
    tables_after_resume = collect_tables(warehouse)
    issues = daily.daily_run(spark, odd_dir).first()
    assert (
        len(tables_after_resume[daily.QUARANTINED_SALES])
        == issues.sales_orphan_check
        > 0
    )
    assert (
        len(tables_after_resume[daily.QUARANTINED_PRODUCTS])
        == issues.products_price_check
        > 0
    )
    daily.daily_run_quarantine(spark, odd_dir, warehouse.root)
    assert collect_tables(warehouse) == tables_after_resume


@pytest.mark.parametrize("job", [daily.daily_run_quarantine, warehouse_first_build])
def test_gold_is_built_without_scanning_sales_enriched(
    spark, odd_dir, monkeypatch, job
):
    input_files = {}
    original_replace = Transaction.replace

    def record_input_files(transaction, table, df):
        input_files[table] = " ".join(df.inputFiles())
        return original_replace(transaction, table, df)

    monkeypatch.setattr(Transaction, "replace", record_input_files)
    job(spark, odd_dir)
    for table in (gold.SALES_BY_COUNTRY, gold.TOP_PRODUCTS, gold.CLIENT_ACTIVITY):
        assert (
            "products_clean" in input_files[table]
            and "sales_enriched" not in input_files[table]
        )


def test_first_build_is_idempotent(spark, warehouse, odd_dir):
    warehouse_first_build(spark, odd_dir, warehouse.root)
    initial_tables = collect_tables(warehouse)
    warehouse_first_build(spark, odd_dir, warehouse.root)
    assert collect_tables(warehouse) == initial_tables
    for entity, schema in BRONZE_SCHEMAS.items():
        assert warehouse.read(f"bronze.raw_{entity}").schema == schema


def test_quality_gate_reports_all_failures_in_one_error(spark, odd_dir):
    customers_df = create_df(
        spark, [(None, "a"), (1, None), (2, "b")], "customer_id long, email string"
    )
    products_df = create_df(spark, [(0.0,), (0.01,)], "price double")
    sales_df = create_df(spark, [(None,), (7,), (7,), (1,)], "customer_id long")
    with pytest.raises(ValueError) as exc_info:
        run_quality_gate(customers_df, products_df, sales_df, customers_df).enforce()
    assert str(exc_info.value) == (
        "Data quality checks failed: customers_null_check: 2 issues found,"
        " products_price_check: 1 issues found, sales_orphan_check: 3 issues found"
    )
    GateResult(dict.fromkeys(CHECKS, 0)).enforce()
    with pytest.raises(QualityGateError, match="products_price_check"):
        quality_gate(spark, odd_dir, strict=True)


def test_cli_generate_daily_run_and_sql_commands(spark, tmp_path, capsys):
    data_args = ["--data-dir", str(tmp_path / "data")]
    warehouse_args = ["--warehouse-dir", str(tmp_path / "warehouse")]
    assert (
        cli.main(["generate", *data_args, "--sales", "40", "--run-date", "2025-10-01"])
        == 0
    )
    assert (
        cli.main(
            [
                "daily_run",
                *data_args,
                *warehouse_args,
                "--strict",
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "report")).first().sales_enriched == 40

    capsys.readouterr()
    statement = (
        "SELECT concat('sold ', sum(number_of_sales)) FROM gold.sales_by_country"
    )
    assert cli.main(["sql", *warehouse_args, "--statement", statement]) == 0
    assert "sold 40" in capsys.readouterr().out

    append_parquet_file(
        tmp_path / "data",
        "landing_files",
        [(1, "sales_2025-10-02.json", datetime(2025, 10, 2), ORPHAN_SALE)],
    )
    assert (
        cli.main(
            [
                "daily_run",
                *data_args,
                *warehouse_args,
                "--strict",
                "--run-date",
                "2025-10-02",
            ]
        )
        == 1
    )


def test_landing_dir_files_are_loaded_to_gold_by_run_date(spark, warehouse, tmp_path):
    sale = '{"sale_id":1,"customer_id":1,"product_id":1,"quantity":3,"sale_date":1759276800000}\n'
    files = {
        "customers_2025-10-01.csv": "customer_id,name,country,email\n1,ann,peru,a@shop.example\n",
        "products_2025-10-01.csv": "product_id,name,category,price\n1,lamp,Home,2.5\n",
        "sales_2025-10-01.json": sale,
        "sales_2025-10-02.json": sale,
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_name, body in files.items():
        (landing_dir / file_name).write_text(body, encoding="utf-8")
    dir_options = {
        "data_dir": str(tmp_path),
        "warehouse_dir": warehouse.root,
        "landing_dir": str(landing_dir),
    }

    reports = [
        daily.daily_run(spark, run_date=run_date, **dir_options).first()
        for run_date in (FIRST, SECOND, FIRST)
    ]
    assert [(report.raw_sales, report.total_revenue) for report in reports] == [
        (1, 7.5),
        (2, 15.0),
        (2, 15.0),
    ]
    assert ("gold", "sales_by_country", 1, 15.0) in collect_sorted_rows(
        warehouse_first_build(spark, **dir_options)
    )
