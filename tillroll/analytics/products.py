"""Product reports: ABC classification, price change impact, market basket analysis and purchase sequence PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lag,
    lit,
    posexplode,
    sequence,
    sort_array,
    unix_date,
    when,
)

from tillroll.functions.money import MONEY_TYPE, sum_money
from tillroll.history.current import PRODUCTS, current_sales
from tillroll.history.versions import daily_prices
from tillroll.layers.bronze import Bronze, read_bronze
from tillroll.layers.silver import filter_sales_with_id, filter_purchases
from tillroll.operators.frames import union_by_name
from tillroll.operators.itemsets import association_rules, frequent_itemsets
from tillroll.operators.ordered import get_consecutive_pairs, with_running_totals
from tillroll.operators.page_rank import page_rank
from tillroll.operators.skew import skew_join
from tillroll.storage.scratch import materialize, materialize_with_aggregates

# Class A covers the first 80% of cumulative revenue, and class B the next 15%.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95
IMPACT_WINDOW_DAYS = 28
# Minimum support: a frequent itemset appears in at least 5 baskets and in at least 1 in 10,000 baskets.
LEAST_BASKETS, ONE_BASKET_IN = 5, 10_000
PAGERANK_ITERATIONS = 15


def classify_by_revenue(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Rank and classify all products by revenue. The running total is range-partitioned to avoid a single task."""
    revenue = col("revenue")
    positive_revenue = greatest(revenue, lit(0).cast(MONEY_TYPE))
    listed_or_sold = union_by_name(
        products.select("product_id"),
        sales.select("product_id", "sale_id", "total_amount"),
    )
    product_revenue, totals = materialize_with_aggregates(
        listed_or_sold.groupBy("product_id").agg(
            sum_money("total_amount").alias("revenue"), count("sale_id").alias("sales")
        ),
        "revenue",
        gain=sum_money(positive_revenue),
    )
    ranked = with_running_totals(
        product_revenue,
        [revenue.desc(), col("product_id")],
        {"place": lit(1), "running": positive_revenue},
    )

    def starts_below_threshold(percent: int) -> Column:
        return (col("running") - positive_revenue) * 100 < lit(totals["gain"]) * percent

    revenue_class = (
        when(col("sales") == 0, "unsold")
        .when(revenue <= 0, "C")
        .when(starts_below_threshold(CLASS_A_PERCENT), "A")
        .when(starts_below_threshold(CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        revenue.cast("double"),
        "place",
        col("running").cast("double").alias("running_revenue"),
        revenue_class.alias("revenue_class"),
    )


def compute_price_change_impact(
    raw_products: DataFrame, raw_sales: DataFrame, window_days: int = IMPACT_WINDOW_DAYS
) -> DataFrame:
    """Count distinct sales in the ``window_days`` before and after each price change.

    Sales are pre-aggregated by day and joined only to changes in the same or an adjacent date bucket. A sale ID
    with several dates counts once per window, on its first date there: any previous date must precede the window.
    """
    previous_price = lag("price").over(
        Window.partitionBy("product_id").orderBy("load_date")
    )
    change_cols = ("product_id", "change_date", "old_price", "new_price")
    changes = (
        daily_prices(raw_products)
        .select("product_id", "load_date", previous_price, "price")
        .toDF(*change_cols)
    )
    changes = materialize(
        changes.where(col("old_price") != col("new_price")), "changes"
    )

    def to_bucket(date_col: str) -> Column:
        return floor(unix_date(date_col) / window_days)

    def count_sales_in_window(start: Column) -> Column:
        is_first = col("previous_date").isNull() | (col("previous_date") < start)
        return F.sum(
            when(
                datediff("sale_date", start).between(0, window_days - 1) & is_first,
                col("count"),
            )
        )

    change_buckets = changes.withColumn(
        "period",
        explode(sequence(to_bucket("change_date") - 1, to_bucket("change_date") + 1)),
    )
    sales = filter_sales_with_id(raw_sales).withColumn("period", to_bucket("sale_date"))
    candidate_sales = skew_join(
        sales,
        change_buckets.select("product_id", "period"),
        "product_id",
        "left_semi",
        also_on=["period"],
    )
    counts = (
        _count_daily_sales(candidate_sales)
        .withColumn("period", to_bucket("sale_date"))
        .join(change_buckets, ["product_id", "period"])
        .groupBy("product_id", "change_date")
        .agg(
            count_sales_in_window(date_sub("change_date", window_days)).alias(
                "sales_before"
            ),
            count_sales_in_window(col("change_date")).alias("sales_after"),
        )
    )
    return changes.join(counts, ["product_id", "change_date"], "left").fillna(
        0, ["sales_before", "sales_after"]
    )


def _count_daily_sales(sales: DataFrame) -> DataFrame:
    """Count sale IDs by product, ``sale_date`` and the ``previous_date`` on which the same ID appeared.

    The set collected per ID stays small, at no more than one entry per calendar day.
    """
    dates_per_sale = sales.groupBy("product_id", "sale_id").agg(
        sort_array(collect_set("sale_date")).alias("dates")
    )
    exploded = dates_per_sale.select(
        "*", posexplode("dates").alias("place", "sale_date")
    )
    return exploded.groupBy(
        "product_id", "sale_date", get("dates", col("place") - 1).alias("previous_date")
    ).count()


def find_co_purchases(raw_sales: DataFrame) -> DataFrame:
    """Mine association rules, treating one customer's purchases on one day as a basket."""
    basket_keys = ("customer_id", "sale_date")
    basket_items = materialize(
        filter_purchases(raw_sales).select(*basket_keys, "product_id").distinct(),
        "contents",
    )
    num_baskets = basket_items.select(*basket_keys).distinct().count()
    min_support_count = max(LEAST_BASKETS, -(-num_baskets // ONE_BASKET_IN))
    rules = association_rules(
        frequent_itemsets(basket_items, basket_keys, "product_id", min_support_count),
        num_baskets,
    )
    return rules.select(
        get("given", 0).alias("if_product_a"),
        get("given", 1).alias("if_product_b"),
        col("then").alias("then_product"),
        "baskets",
        "confidence",
        "lift",
    )


def build_purchase_transitions(purchases: DataFrame) -> DataFrame:
    """Return a (``source``, ``target``) edge for each pair of different products a customer bought consecutively."""
    pairs = get_consecutive_pairs(
        purchases, "customer_id", ["sale_date", "sale_id", "product_id"], "product_id"
    )
    return pairs.toDF("source", "target").where(col("source") != col("target"))


def compute_product_pagerank(
    raw_sales: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    purchases = filter_purchases(raw_sales)
    edges = materialize(
        build_purchase_transitions(purchases)
        .groupBy("source", "target")
        .agg(count("*").alias("weight")),
        "links",
    )
    scores = page_rank(
        purchases.select(col("product_id").alias("node")).distinct(), edges, iterations
    )
    weighted_in_degree = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("weight_in")
    )
    return (
        scores.join(weighted_in_degree, "node", "left")
        .fillna({"weight_in": 0})
        .withColumnRenamed("node", "product_id")
    )


def product_revenue_classes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank all products by current revenue and classify each as A, B, C or unsold."""
    bronze = Bronze.of(spark, data_dir, warehouse_dir)
    return classify_by_revenue(PRODUCTS.of(bronze.products), current_sales(bronze))


def price_change_impact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count a product's distinct sales in the four weeks before and after each price change."""
    products, sales = (
        read_bronze(spark, data_dir, warehouse_dir, entity)
        for entity in ("products", "sales")
    )
    return compute_price_change_impact(products, sales)


def basket_rules(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return association rules, with confidence and lift, for pairs and triples of products bought together."""
    return find_co_purchases(read_bronze(spark, data_dir, warehouse_dir, "sales"))


def product_flow_rank(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank products by PageRank over the graph of consecutive purchases."""
    return compute_product_pagerank(
        read_bronze(spark, data_dir, warehouse_dir, "sales")
    )
