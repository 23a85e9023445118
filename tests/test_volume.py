"""Test shuffle volume and rows per task for tables too large to broadcast or to process in a single task."""

from __future__ import annotations

import gzip
import json
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_reference_sql,
    create_df,
    sort_rows,
    collect_sorted_rows,
    write_tables,
)
from tillroll.functions.money import cast_decimals_to_double
from tillroll.history.current import SALES as LATEST_SALES
from tillroll.jobs import JOBS
from tillroll.layers import gold
from tillroll.layers.bronze import Bronze
from tillroll.layers.silver import enrich_sales, refresh_dimensions
from tillroll.models import recommendations
from tillroll.operators.ordered import get_consecutive_pairs
from tillroll.operators.popular import popular_join
from tillroll.plans.archived import revenue_by_source
from tillroll.storage.warehouse import Transaction, Warehouse
from tillroll.streaming.sales import DISTINCT_SALES, UNMATCHED

SALES, SHARE = 40_000, 4096


@pytest.fixture(scope="module")
def tight(spark) -> SparkSession:
    """Create a session that can broadcast only part of each dimension and targets ``SHARE`` rows per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.files.minPartitionNum", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "3k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    return session


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write a skewed synthetic dataset: 40 of the 3,000 customers, and likewise products, account for 80% of sales."""
    rng = Random(0)

    def random_lineage() -> tuple:
        return "file", datetime(2024, 1, 1) + timedelta(rng.randrange(640))

    def random_id() -> int | None:
        return rng.choices([rng.randrange(40), rng.randrange(3020), None], [80, 19, 1])[
            0
        ]

    def random_sale(index: int) -> tuple:
        sale_id = rng.choices([index, index // 2, 7, None], [90, 3, 6, 1])[0]
        return (
            sale_id,
            random_id(),
            random_id(),
            rng.choice([1, 2, None]),
            random_lineage()[1].date(),
            *random_lineage(),
        )

    ids = [*range(3000), *range(0, 3000, 7)]
    sales = [random_sale(index) for index in range(SALES - 100)]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        raw_customers=[
            (
                n,
                rng.randbytes(9).hex(),
                f"land {n % 5}",
                "m" if n % 99 else None,
                *random_lineage(),
            )
            for n in ids
        ],
        raw_products=[
            (
                n,
                rng.randbytes(9).hex(),
                "Home",
                rng.randrange(99) / 4,
                *random_lineage(),
            )
            for n in ids
        ],
        raw_sales=sales + sales[:100],
    )


@pytest.fixture
def store(tight, tmp_path) -> Warehouse:
    return Warehouse(tight, str(tmp_path / "warehouse"))


def collect_shuffle_metrics(result: DataFrame) -> list[tuple[int, int]]:
    """Execute the DataFrame and return the row count and partition count of each shuffle."""
    result.collect()
    metrics = []
    nodes = [result._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            metrics.append(
                (
                    node.metrics().apply("shuffleRecordsWritten").value(),
                    node.numPartitions(),
                )
            )
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return metrics


def shuffled_rows(result: DataFrame) -> int:
    return sum(rows for rows, _ in collect_shuffle_metrics(result))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_popular_join_matches_plain_join(tight, shop, how):
    bronze = Bronze.of(tight, shop)
    names = bronze.customers.select("customer_id", "name")
    joined = popular_join(bronze.sales, names, "customer_id", how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        bronze.sales.join(names, "customer_id", how)
    )


def test_enrich_sales_does_not_shuffle_hot_keys(tight, shop, store):
    bronze = Bronze.of(tight, shop)
    enriched = cast_decimals_to_double(
        enrich_sales(bronze.sales, *refresh_dimensions(store, bronze))
    )
    assert 0 < shuffled_rows(enriched) < SALES
    assert_matches_reference_sql(enriched, "sales_enriched", shop)


def test_gold_prices_raw_sales_once_for_country_and_customer_metrics(
    tight, shop, store, monkeypatch
):
    input_files_per_call = []
    price_lines = gold.price_lines

    def price_lines_spy(sales, prices):
        input_files_per_call.append(" ".join(sales.inputFiles() + prices.inputFiles()))
        return price_lines(sales, prices)

    monkeypatch.setattr(gold, "price_lines", price_lines_spy)
    JOBS["run_metrics"](tight, shop, store.root)
    (files,) = input_files_per_call
    assert "products_clean" in files and "sales_enriched" not in files
    for name in ("sales_by_country", "top_products", "client_activity"):
        assert_matches_reference_sql(store.read(f"gold.{name}"), name, shop)


@pytest.mark.parametrize("parts", [None, 3])
def test_tables_use_zstd_compression(tight, store, parts):
    with store.transaction() as transaction:
        stored = transaction.replace(
            "silver.numbers", tight.range(100), parts and col("id") % parts
        )
    file_metadata = [
        pq.read_metadata(urlparse(path).path) for path in stored.inputFiles()
    ]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


def test_recommendations_are_exact_and_prune_most_candidates_before_shuffle(
    spark, monkeypatch
):
    """Customer n (up to 70) owns n best-sellers of one cluster. The last two buy from a tiny cluster and from none."""
    rng = Random(0)
    clusters = {product: product // 100 for product in range(803)}
    purchases = {
        (customer, product) for customer in range(71) for product in range(customer)
    }
    purchases |= {
        (customer, rng.randrange(100, 800))
        for customer in range(100, 700)
        for _ in range(12)
    }
    purchases |= {(100, 63), (100, 801), (101, 802), (700, 800), (701, 900)}
    monkeypatch.setattr(
        recommendations,
        "learn_tastes",
        lambda _: create_df(spark, clusters.items(), "product_id long, taste long"),
    )
    buyer_counts = Counter(product for _, product in purchases)
    cluster_totals = Counter(clusters.get(product) for _, product in purchases)
    affinity = Counter(
        (customer, clusters[product])
        for customer, product in purchases
        if product in clusters
    )
    shares = {
        product: count / cluster_totals[clusters.get(product)]
        for product, count in buyer_counts.items()
    }
    expected = []
    for customer in sorted({customer for customer, _ in purchases}):
        scores = {
            candidate: affinity[customer, clusters.get(candidate)] ** 2 * share
            for candidate, share in shares.items()
        }
        ranked = sorted(
            (-score, 0 if score else -buyer_counts[candidate], candidate)
            for candidate, score in scores.items()
        )
        top_products = [
            candidate
            for *_, candidate in ranked
            if (customer, candidate) not in purchases
        ][:10]
        expected += [
            (customer, rank, candidate)
            for rank, candidate in enumerate(top_products, 1)
        ]
    actual = recommendations.recommend(
        create_df(spark, purchases, "customer_id long, product_id long")
    )
    assert shuffled_rows(actual) < 3 * len(expected)
    assert collect_sorted_rows(actual) == expected


def rows_per_task(result: DataFrame) -> float:
    """Return the highest average number of rows per partition across all shuffles."""
    return max(
        rows / partitions for rows, partitions in collect_shuffle_metrics(result)
    )


def test_consecutive_pairs_limits_rows_per_task_with_skewed_keys(tight):
    rng = Random(0)
    rows = [
        (rng.choice([1, rng.randrange(900)]), rng.randrange(3000), rng.randrange(9))
        for _ in range(SALES)
    ]
    expected = [
        (prev[2], curr[2])
        for prev, curr in pairwise(sorted(set(rows)))
        if prev[0] == curr[0]
    ]
    actual = get_consecutive_pairs(
        create_df(tight, rows, "key long, at long, value long"),
        "key",
        ["at", "value"],
        "value",
    )
    assert rows_per_task(actual) <= SHARE
    assert collect_sorted_rows(actual) == sort_rows(expected)


def test_orphan_sales_does_not_shuffle(tight, shop):
    orphans = JOBS["orphan_sales"](tight, shop)
    assert shuffled_rows(orphans) == 0
    assert_matches_reference_sql(orphans, "orphan_sales", shop)


def test_revenue_by_source_does_not_shuffle_all_sales(tight, shop, store):
    assert_matches_reference_sql(
        JOBS["archive_to_gold"](tight, shop, store.root), "archive_to_gold", shop
    )
    assert (
        max(
            rows
            for rows, _ in collect_shuffle_metrics(revenue_by_source(store.snapshot()))
        )
        < SALES / 2
    )


def test_exported_files_are_compressed_and_readable_without_spark(tight, shop, store):
    assert_matches_reference_sql(
        JOBS["export_handover"](tight, shop, store.root), "export_handover", shop
    )
    files = list(
        Path(urlparse(store.root).path).glob("exports/sales_2025-10-01/part-*")
    )
    text = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert [len(json.loads(line)) for line in text.splitlines()] == [5] * SALES
    assert sum(file.stat().st_size for file in files) < len(text) / 5


def test_sales_drop_reasons_limits_rows_per_task(tight, shop):
    reasons = JOBS["sales_drop_reasons"](tight, shop)
    assert rows_per_task(reasons) <= SHARE
    assert_matches_reference_sql(reasons, "sales_drop_reasons", shop)


def test_latest_sales_limits_rows_per_task(tight, shop):
    assert rows_per_task(LATEST_SALES.of(Bronze.of(tight, shop).sales)) <= SHARE
    assert_matches_reference_sql(
        JOBS["late_sales_restatement"](tight, shop), "late_sales_restatement", shop
    )


def test_profiling_high_cardinality_columns_limits_rows_per_task(tight, shop):
    profile = JOBS["bronze_profile"](tight, shop)
    assert rows_per_task(profile) <= SHARE
    assert_matches_reference_sql(profile, "bronze_profile", shop)


def test_backfill_sales_join_limits_rows_per_task(tight, shop):
    metrics = JOBS["run_metrics_backfill"](tight, shop)
    assert (
        max(
            rows / partitions
            for rows, partitions in collect_shuffle_metrics(metrics)
            if rows > SALES / 2
        )
        <= SHARE
    )
    assert_matches_reference_sql(metrics, "run_metrics_backfill", shop)


def spy_on_appends(monkeypatch, table: str, metric_fn) -> list:
    """Return a list that records the result of ``metric_fn`` for each DataFrame appended to the table."""
    measurements = []
    original_append = Transaction.append

    def append_spy(transaction, name, rows, *partition):
        if name == table:
            measurements.append(metric_fn(rows))
        return original_append(transaction, name, rows, *partition)

    monkeypatch.setattr(Transaction, "append", append_spy)
    return measurements


def test_stream_appends_unmatched_sales_without_shuffle(tight, shop, monkeypatch):
    shuffled = spy_on_appends(monkeypatch, UNMATCHED, shuffled_rows)
    assert_matches_reference_sql(
        JOBS["stream_sales_enriched"](tight, shop), "stream_sales_enriched", shop
    )
    assert shuffled == [0]


def test_stream_dedup_limits_rows_per_task_for_large_batch(tight, shop, monkeypatch):
    task_sizes = spy_on_appends(monkeypatch, DISTINCT_SALES, rows_per_task)
    assert_matches_reference_sql(
        JOBS["stream_sales_dedup"](tight, shop), "stream_sales_dedup", shop
    )
    assert max(task_sizes) <= SHARE
