"""Gold layer: revenue by country, by product and by customer.

Each table is defined as the enriched sales joined again with a cleaned dimension, so each sale of a customer
with k versions is counted k * k times. The aggregates preserve these semantics without materializing the join
fan-out: versions are counted per id, and the counts are used as weights.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    when,
)

from tillroll.defaults import RUN_DATE
from tillroll.functions.money import (
    cast_decimals_to_double,
    format_dollars,
    to_money,
    sum_money,
)
from tillroll.layers.bronze import Bronze
from tillroll.layers.silver import (
    clean_customers,
    clean_products,
    count_customer_versions,
    filter_sales_with_id,
    write_dimensions,
)
from tillroll.operators.frames import union_by_name
from tillroll.operators.popular import popular_join
from tillroll.operators.sizes import is_estimated_small
from tillroll.operators.skew import SALT_COLUMN, Salting, skew_join
from tillroll.storage.scratch import scratch_space
from tillroll.storage.warehouse import Snapshot, Transaction, Warehouse

SALES_BY_COUNTRY = "gold.sales_by_country"
TOP_PRODUCTS = "gold.top_products"
CLIENT_ACTIVITY = "gold.client_activity"


@dataclass(frozen=True)
class GoldSource:
    """Gold layer inputs: cleaned dimensions and raw sales. Sales are not fanned out across dimension versions."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    cleaned_from: Bronze | None = None

    @classmethod
    def of(cls, bronze: Bronze) -> GoldSource:
        return cls(
            clean_customers(bronze.customers),
            clean_products(bronze.products),
            bronze.sales,
            bronze,
        )

    @property
    def stored(self) -> GoldSource | Bronze:
        """The tables to scan for hot keys. Dimensions cleaned on the fly would incur a shuffle on every scan."""
        return self.cleaned_from or self

    def lines(self) -> DataFrame:
        """Return line items: ``sale_id``, ``sale_date``, ``customer_id``, a ``rows`` count and their ``amount``."""
        return price_lines(self.sales, listed_prices(self.products))

    def buyers(self) -> DataFrame:
        """Pre-aggregate line items per customer, with the measures needed by the country and customer tables."""
        last_sale_date = F.max("sale_date").alias("sale_date")
        return _sum_by_buyer(
            self.lines(), self.sales, F.sum("rows").alias("rows"), last_sale_date
        )

    def accounts(self, *attributes: str) -> DataFrame:
        """Return the ``weight`` per customer and attribute values: how many times each line item is counted."""
        attribute_counts = self.customers.groupBy("customer_id", *attributes).agg(
            count("*").alias("alike")
        )
        joined = skew_join(
            attribute_counts,
            count_customer_versions(self.customers),
            "customer_id",
            keys_like=self.stored.customers,
        )
        return joined.select(
            "customer_id", *attributes, (col("alike") * col("versions")).alias("weight")
        )

    def product_totals(self) -> DataFrame:
        """Return the total ``units`` and ``amount`` of the enriched sales for each product sold."""
        return compute_product_totals(
            product_demand(self.sales, count_customer_versions(self.customers)),
            self.products,
        )


def listed_prices(products: DataFrame) -> DataFrame:
    """Return each product's number of cleaned versions (``listings``) and their ``price_sum``."""
    return products.groupBy("product_id").agg(
        count("*").alias("listings"), F.sum(to_money("price")).alias("price_sum")
    )


def price_lines(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Join raw sales with ``listed_prices`` to produce the line items of ``GoldSource.lines``."""
    priced_sales = popular_join(filter_sales_with_id(sales), prices, "product_id")
    row_count = col("listings")
    amount = col("quantity") * col("price_sum")
    return priced_sales.select(
        "sale_id",
        "sale_date",
        "customer_id",
        row_count.alias("rows"),
        amount.alias("amount"),
    )


def product_demand(sales: DataFrame, version_counts: DataFrame) -> DataFrame:
    """Sum the ``units`` sold per product, weighting each raw sale by its customer's version count."""
    joined = popular_join(filter_sales_with_id(sales), version_counts, "customer_id")
    return joined.groupBy("product_id").agg(
        F.sum(col("quantity") * col("versions")).alias("units")
    )


def compute_product_totals(demand: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the total ``units`` and ``amount`` of each product's enriched sales from ``product_demand``."""
    return demand.join(listed_prices(products), "product_id").select(
        "product_id",
        (col("units") * col("listings")).alias("units"),
        (col("units") * col("price_sum")).alias("amount"),
    )


def sum_by_country(
    source: GoldSource, customer_totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate sales by country. Pass ``customer_totals`` to reuse a materialized ``source.buyers()``."""
    customer_weights = source.accounts("country")
    countries = source.stored.customers.select("country")
    if customer_totals is None:
        return attribute_sales_to_countries(
            source.lines(),
            customer_weights,
            keys_like=source.sales,
            texts_like=countries,
        )
    return _attribute_buyers_to_countries(
        customer_totals, customer_weights, keys_like=source.sales, texts_like=countries
    )


def attribute_sales_to_countries(
    line_items: DataFrame,
    customer_weights: DataFrame,
    keys_like: DataFrame,
    texts_like: DataFrame | None = None,
) -> DataFrame:
    """Compute revenue, distinct sales and distinct customers per country, as attributed by ``customer_weights``.

    Line items are aggregated per customer before the join to avoid fan-out: the guest checkout customer may
    have a version in every country and a third of all sales.
    """
    return _attribute_buyers_to_countries(
        _sum_by_buyer(line_items, keys_like), customer_weights, keys_like, texts_like
    )


def _attribute_buyers_to_countries(
    customer_totals: DataFrame,
    customer_weights: DataFrame,
    keys_like: DataFrame,
    texts_like: DataFrame | None,
) -> DataFrame:
    joined = skew_join(
        customer_totals,
        customer_weights,
        "customer_id",
        keys_like=keys_like,
        texts_like=texts_like,
    )
    return joined.groupBy("country").agg(
        F.sum(col("amount") * col("weight")).alias("total_sales"),
        (F.sum("own_ids") + count_distinct("shared_id")).alias("number_of_sales"),
        count_distinct("customer_id").alias("number_of_customers"),
    )


def _sum_by_buyer(
    line_items: DataFrame, keys_like: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``amount`` and ``own_ids`` (the count of distinct sale ids no other customer has) per customer.

    These counts are additive across customers. An id shared by several customers could be double-counted within
    a country, so it keeps its own row as ``shared_id``. So does a hot id, whose rows are salted across tasks.
    """
    salting = Salting.measure(keys_like, "sale_id")
    sale_window = Window.partitionBy("sale_id", SALT_COLUMN).orderBy("customer_id")
    full_window = sale_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_shared = salting.is_hot() | (
        F.min("customer_id").over(full_window) < F.max("customer_id").over(full_window)
    )
    customer_sales = line_items.where(col("customer_id").isNotNull()).select(
        "customer_id", *line_items.drop("customer_id").columns
    )
    flagged_sales = salting.deal(customer_sales).withColumns(
        {
            "shared_id": when(is_shared, col("sale_id")),
            "counts": ~is_shared & (row_number().over(sale_window) == 1),
        }
    )
    return flagged_sales.groupBy("customer_id", "shared_id").agg(
        F.sum("amount").alias("amount"),
        count_if("counts").alias("own_ids"),
        *extra_aggs,
    )


def sum_by_product(
    product_totals: DataFrame, products: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Aggregate by name and category, attributing a product's totals to each of its versions."""
    product_weights = products.groupBy("product_id", "name", "category").agg(
        count("*").alias("weight")
    )
    joined = skew_join(
        product_weights,
        product_totals,
        "product_id",
        keys_like=products if keys_like is None else keys_like,
    )
    return joined.groupBy("name", "category").agg(
        F.sum(col("units") * col("weight")).alias("total_quantity_sold"),
        F.sum(col("amount") * col("weight")).alias("total_revenue"),
    )


def sum_by_customer(
    source: GoldSource, customer_totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate sales per customer before the join, so only the guest checkout's many names need salting."""
    activity = (
        (source.lines() if customer_totals is None else customer_totals)
        .groupBy("customer_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("amount").alias("amount"),
            F.max("sale_date").alias("last_purchase_date"),
        )
    )
    customer_weights = source.accounts("name", "country")
    return skew_join(
        customer_weights, activity, "customer_id", keys_like=source.stored.customers
    ).select(
        "customer_id",
        "name",
        "country",
        (col("rows") * col("weight")).alias("number_of_purchases"),
        (col("amount") * col("weight")).alias("total_spent"),
        "last_purchase_date",
    )


def sort_by_revenue(products: DataFrame) -> DataFrame:
    """Cast decimals to double and sort by revenue descending, breaking ties by name and category."""
    return cast_decimals_to_double(products).orderBy(
        col("total_revenue").desc(), "name", "category"
    )


def write_gold(transaction: Transaction, source: GoldSource) -> None:
    """Overwrite all three gold tables from the same silver snapshot."""

    def write_country_and_customer_tables() -> None:
        with scratch_space(transaction.spark) as materialize:
            # For small inputs, computing the line items twice is cheaper than materializing the totals.
            customer_totals = (
                None
                if is_estimated_small(source.sales)
                else materialize(source.buyers())
            )
            transaction.together(
                lambda: transaction.replace(
                    SALES_BY_COUNTRY,
                    cast_decimals_to_double(sum_by_country(source, customer_totals)),
                ),
                lambda: transaction.replace(
                    CLIENT_ACTIVITY,
                    cast_decimals_to_double(sum_by_customer(source, customer_totals)),
                ),
            )

    transaction.together(
        write_country_and_customer_tables,
        lambda: transaction.replace(
            TOP_PRODUCTS,
            sort_by_revenue(sum_by_product(source.product_totals(), source.products)),
        ),
    )


def summarize_gold(snapshot: Snapshot, run_date: date) -> DataFrame:
    """Return one row of summary metrics from the stored gold tables."""
    countries = snapshot.read(SALES_BY_COUNTRY).select(
        lit(1).alias("country"), to_money("total_sales").alias("revenue")
    )
    products = snapshot.read(TOP_PRODUCTS).select(lit(1).alias("product"))
    return union_by_name(countries, products).agg(
        lit(run_date).alias("run_date"),
        count("country").alias("countries"),
        sum_money("revenue").cast("double").alias("total_revenue"),
        format_dollars(sum_money("revenue")).alias("revenue_text"),
        count("product").alias("products"),
    )


def sales_by_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table of revenue, distinct sales and distinct customers per country."""
    countries = sum_by_country(GoldSource.of(Bronze.of(spark, data_dir, warehouse_dir)))
    return Warehouse.at(spark, warehouse_dir).publish(
        SALES_BY_COUNTRY, cast_decimals_to_double(countries)
    )


def top_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table of units and revenue per product name and category, highest revenue first."""
    source = GoldSource.of(Bronze.of(spark, data_dir, warehouse_dir))
    products = sort_by_revenue(
        sum_by_product(source.product_totals(), source.products, source.stored.products)
    )
    # Sort again: the files are written in order, but a scan may read them in any order.
    return sort_by_revenue(
        Warehouse.at(spark, warehouse_dir).publish(TOP_PRODUCTS, products)
    )


def client_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table of purchases, spend and last purchase date per customer."""
    customers = sum_by_customer(
        GoldSource.of(Bronze.of(spark, data_dir, warehouse_dir))
    )
    return Warehouse.at(spark, warehouse_dir).publish(
        CLIENT_ACTIVITY, cast_decimals_to_double(customers)
    )


def run_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rebuild the gold layer in one commit, and return the country count, total revenue and product count."""
    bronze = Bronze.of(spark, data_dir, warehouse_dir)
    with Warehouse.at(spark, warehouse_dir).transaction() as transaction:
        dimensions = write_dimensions(
            transaction,
            clean_customers(bronze.customers),
            clean_products(bronze.products),
        )
        write_gold(transaction, GoldSource(*dimensions, bronze.sales))
        return summarize_gold(transaction, run_date)
