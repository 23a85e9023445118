"""Streaming jobs that incrementally update aggregate tables from sales, including late-arriving data.

Each micro-batch is aggregated to one row per key before it is merged into the target table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    sequence,
    trunc,
    when,
)

from tillroll.defaults import SALE_RANGE_BITS
from tillroll.functions.dates import load_date, month_number
from tillroll.functions.money import (
    MONEY_TYPE,
    cast_decimals_to_double,
    to_money,
    sum_money,
)
from tillroll.history.current import PRODUCTS
from tillroll.layers.bronze import Bronze, read_bronze, stream_bronze
from tillroll.layers.gold import (
    GoldSource,
    attribute_sales_to_countries,
    listed_prices,
    price_lines,
)
from tillroll.layers.silver import (
    filter_sales_with_id,
    refresh_dimensions,
    filter_visits,
)
from tillroll.operators.frames import union_by_name
from tillroll.operators.skew import skew_join
from tillroll.quality.rules import Between, NotNull
from tillroll.storage.merge import (
    sum_by_keys,
    id_range_partition,
    merge_in_partitions,
    merge_into,
    get_affected_partitions,
)
from tillroll.storage.scratch import scratch_space
from tillroll.storage.warehouse import Transaction, Warehouse
from tillroll.streaming.runner import StreamJob

SALES_BY_COUNTRY_LIVE = "gold.sales_by_country_live"
COUNTED_SALES = "state.counted_sales"
COUNTED_BUYERS = "state.counted_buyers"
ACCOUNT_WEIGHTS = "state.account_weights"
LISTED_PRICES = "state.listed_prices"
WEEKLY_REVENUE = "gold.weekly_revenue"
CUSTOMER_SESSIONS = "gold.customer_spells"
FILE_QUALITY_RESULTS = "quality.file_verdicts"

# A week is closed at midnight this many days after its Monday.
WEEK_CLOSE_DAYS = 14
# Sale dates that are at most this many days apart belong to the same session.
SESSION_GAP_DAYS = 30
FILE_QUALITY_RULES = {
    "null_sale_id": NotNull("sale_id"),
    "null_customer_id": NotNull("customer_id"),
    "null_product_id": NotNull("product_id"),
    "bad_quantity": Between("quantity", 1, 100),
}


def create_country_totals_job(
    warehouse: Warehouse, sales: DataFrame, customers: DataFrame, products: DataFrame
) -> StreamJob:
    """Create a job that maintains revenue and exact distinct counts per country.

    Each batch is aggregated with the earlier sales that share a sale or customer ID with it. Subtracting
    the counts for those earlier sales leaves only the IDs that are new to each country. One representative
    sale per customer is stored separately to avoid scanning all sales for a batch's customers.
    This state is partitioned by ID range, so each batch reads only the partitions it needs.
    """
    sale_partition = id_range_partition("sale_id", SALE_RANGE_BITS)
    customer_partition = id_range_partition("customer_id")
    weights = GoldSource(customers, products, sales).accounts("country")
    with warehouse.transaction() as setup_transaction:
        prices, _ = setup_transaction.together(
            lambda: setup_transaction.replace(LISTED_PRICES, listed_prices(products)),
            lambda: setup_transaction.replace(
                ACCOUNT_WEIGHTS, weights, customer_partition
            ),
        )

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        with scratch_space(transaction.spark) as materialize:
            batch_lines = materialize(
                price_lines(batch, prices).select("sale_id", "customer_id", "amount")
            )
            buyers = batch_lines.groupBy("customer_id").agg(
                F.min("sale_id").alias("sale_id")
            )
            prior_lines = None
            if transaction.has(COUNTED_SALES):
                counted_sales = transaction.read(
                    COUNTED_SALES, get_affected_partitions(batch_lines, sale_partition)
                )
                matched_sales = skew_join(
                    counted_sales,
                    batch_lines.select("sale_id").distinct(),
                    "sale_id",
                    "left_semi",
                ).distinct()
                counted_buyers = transaction.read(
                    COUNTED_BUYERS,
                    get_affected_partitions(batch_lines, customer_partition),
                )
                prior_lines = materialize(
                    union_by_name(
                        matched_sales,
                        counted_buyers.join(buyers, "customer_id", "left_semi"),
                    )
                )
                buyers = buyers.join(
                    prior_lines.select("customer_id").distinct(),
                    "customer_id",
                    "left_anti",
                )
            combined_lines = (
                batch_lines
                if prior_lines is None
                else union_by_name(batch_lines, prior_lines)
            )
            accounts = transaction.read(
                ACCOUNT_WEIGHTS,
                get_affected_partitions(combined_lines, customer_partition),
            )
            delta = attribute_sales_to_countries(
                combined_lines, accounts, keys_like=combined_lines
            )
            if prior_lines is not None:
                prior_totals = attribute_sales_to_countries(
                    prior_lines.withColumn("amount", lit(None).cast(MONEY_TYPE)),
                    accounts,
                    keys_like=prior_lines,
                )
                count_columns = ("number_of_sales", "number_of_customers")
                delta = union_by_name(
                    delta,
                    prior_totals.withColumns(
                        {name: -col(name) for name in count_columns}
                    ),
                )
            transaction.together(
                lambda: merge_into(
                    transaction,
                    SALES_BY_COUNTRY_LIVE,
                    delta,
                    ["country"],
                    sum_by_keys("country"),
                ),
                lambda: transaction.append(
                    COUNTED_SALES, batch_lines.drop("amount"), sale_partition
                ),
                lambda: transaction.append(COUNTED_BUYERS, buyers, customer_partition),
            )

    valid_sales = filter_sales_with_id(sales).where(col("customer_id").isNotNull())
    return StreamJob(warehouse, "count-countries", valid_sales, process_batch)


def create_weekly_revenue_job(
    warehouse: Warehouse, sales: DataFrame, products: DataFrame
) -> StreamJob:
    """Create a job that maintains weekly revenue per category, with separate totals for late sales.

    A sale is late if it was loaded after its week closed. This uses the row's load date rather than a
    watermark, so replays are deterministic. ``products`` must have one row per product.
    """
    key_columns = ("week_start", "category")
    week_start = trunc("sale_date", "week")
    dated_sales = sales.where(
        col("sale_id").isNotNull() & col("sale_date").isNotNull()
    ).select(
        "product_id",
        "quantity",
        week_start.alias("week_start"),
        (datediff(load_date(), week_start) >= WEEK_CLOSE_DAYS).alias("is_late"),
    )

    def build_aggregates(
        condition: Column, count_alias: str, revenue_alias: str
    ) -> tuple[Column, Column]:
        return (
            F.sum(when(condition, col("rows")).otherwise(0)).alias(count_alias),
            sum_money(when(condition, col("units") * to_money("price"))).alias(
                revenue_alias
            ),
        )

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        product_totals = batch.groupBy("product_id", "week_start", "is_late").agg(
            count("*").alias("rows"), F.sum("quantity").alias("units")
        )
        delta = (
            product_totals.join(products, "product_id")
            .groupBy(*key_columns)
            .agg(
                *build_aggregates(~col("is_late"), "sale_rows", "revenue"),
                *build_aggregates(col("is_late"), "late_rows", "late_revenue"),
            )
        )
        merge_into(
            transaction, WEEKLY_REVENUE, delta, key_columns, sum_by_keys(*key_columns)
        )

    return StreamJob(warehouse, "close-weeks", dated_sales, process_batch)


def join_spells(spells: DataFrame) -> DataFrame:
    """Merge each customer's overlapping or nearby sessions. Rows per customer are bounded by the date range."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_date", "last_date"
    )
    max_prior_end = F.max("last_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        datediff("first_date", max_prior_end) > SESSION_GAP_DAYS, lit(True)
    )
    sessionized = spells.withColumn("opens", is_new_session).withColumn(
        "spell", count_if("opens").over(customer_window)
    )
    return (
        sessionized.groupBy("customer_id", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("sale_rows").alias("sale_rows"),
            F.sum("units").alias("units"),
        )
        .drop("spell")
    )


def create_sessionization_job(warehouse: Warehouse, sales: DataFrame) -> StreamJob:
    """Create a job that maintains customer purchase sessions. A late sale may extend a session or merge two.

    Sessions are partitioned by end month to avoid rewriting completed sessions.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        daily_totals = batch.groupBy(
            "customer_id", col("sale_date").alias("first_date")
        ).agg(
            count("*").alias("sale_rows"),
            coalesce(F.sum("quantity"), lit(0)).alias("units"),
        )
        sessions = join_spells(daily_totals.withColumn("last_date", col("first_date")))
        merge_into(
            transaction,
            CUSTOMER_SESSIONS,
            sessions,
            ["customer_id"],
            join_spells,
            month_number("last_date"),
        )

    return StreamJob(
        warehouse,
        "track-spells",
        filter_visits(sales).select("customer_id", "sale_date", "quantity"),
        process_batch,
    )


def create_file_quality_job(warehouse: Warehouse, sales: DataFrame) -> StreamJob:
    """Create a job that maintains data quality results per source file.

    Spark holds the counts as streaming state and emits rows only for files that changed. Results are
    partitioned by the file's first load month, so earlier partitions are not rewritten.
    """
    violations = {name: rule.is_broken() for name, rule in FILE_QUALITY_RULES.items()}
    file_metrics = sales.groupBy("source_file").agg(
        count("*").alias("row_count"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
        count_if(greatest(*violations.values())).alias("bad_rows"),
        F.min(month_number(load_date())).alias("first_month"),
        F.max(month_number(load_date())).alias("last_month"),
    )

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        results = batch.withColumn("success", col("bad_rows") == 0)
        load_months = sequence("first_month", "last_month")
        merge_in_partitions(
            transaction,
            FILE_QUALITY_RESULTS,
            results,
            ["source_file"],
            col("first_month"),
            homes=load_months,
        )

    return StreamJob(
        warehouse, "check-files", file_metrics, process_batch, output_mode="update"
    )


def stream_sales_by_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the gold country table from the sales stream, with exact distinct counts."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    dimensions = refresh_dimensions(
        warehouse, Bronze.of(spark, data_dir, warehouse_dir)
    )
    create_country_totals_job(
        warehouse, stream_bronze(warehouse, data_dir, "sales"), *dimensions
    ).refresh()
    return cast_decimals_to_double(warehouse.read(SALES_BY_COUNTRY_LIVE))


def stream_weekly_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update weekly revenue per category, with separate totals for sales loaded after the week closed."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    products = warehouse.publish(
        PRODUCTS.table,
        PRODUCTS.of(read_bronze(spark, data_dir, warehouse_dir, "products")),
    )
    create_weekly_revenue_job(
        warehouse, stream_bronze(warehouse, data_dir, "sales"), products
    ).refresh()
    return cast_decimals_to_double(warehouse.read(WEEKLY_REVENUE))


def stream_customer_spells(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize the sales stream by customer, allowing gaps of at most 30 days within a session."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    create_sessionization_job(
        warehouse, stream_bronze(warehouse, data_dir, "sales")
    ).refresh()
    return warehouse.read(CUSTOMER_SESSIONS)


def stream_file_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the sales stream against the silver rules and store the results per source file."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    create_file_quality_job(
        warehouse, stream_bronze(warehouse, data_dir, "sales")
    ).refresh()
    return warehouse.read(FILE_QUALITY_RESULTS).drop("first_month", "last_month")
