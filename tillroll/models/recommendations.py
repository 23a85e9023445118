"""Recommend popular products from the product clusters that a customer has bought from.

A cluster (the ``taste`` column) is a group of products that are often bought consecutively. Clusters are learned from
all consecutive purchases, so the cost is linear in the number of sales; pairing all of a customer's products would be
quadratic in the guest checkout's purchases. Every product in a customer's clusters has a score, and the top-k selection
is exact. Short lists are backfilled by overall popularity.

For most customers, all candidates come from the heads of their clusters' popularity rankings, where a bitmask records
which products they have purchased. Only the remaining customers' candidates are shuffled to match against purchases.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    getbit,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillroll.analytics.products import build_purchase_transitions
from tillroll.defaults import HOLDOUT_FROM
from tillroll.layers.bronze import read_bronze
from tillroll.layers.silver import filter_purchases
from tillroll.operators.communities import detect_communities
from tillroll.operators.frames import union_by_name
from tillroll.operators.ordered import with_running_totals
from tillroll.operators.popular import popular_join
from tillroll.operators.shares import (
    join_in_shares,
    transform_per_key,
    estimate_partition_count,
)
from tillroll.operators.skew import skew_join
from tillroll.operators.top import top_n_per_key
from tillroll.storage.scratch import materialize

TOP_K = 10
_RANKS_PER_ROW = 10_000
# The head of a ranking has one position per bit of a long, so its purchases fit in one bitmask.
_HEAD_SIZE = 64


def learn_tastes(history: DataFrame) -> DataFrame:
    """Assign a cluster (``taste``) to every product that was bought directly before or after another."""
    both_directions = array(
        struct(col("source").alias("node"), col("target").alias("neighbour")),
        struct(col("target").alias("node"), col("source").alias("neighbour")),
    )
    endpoints = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    undirected_edges = (
        build_purchase_transitions(history)
        .groupBy(*endpoints)
        .agg(count("*").alias("weight"))
    )
    edges = materialize(
        undirected_edges.select(inline(both_directions), "weight"), "links"
    )
    return detect_communities(edges).toDF("product_id", "taste")


def recommend(history: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Recommend to each customer ``top_k`` unpurchased products from ``history``, or all of them if there are fewer.

    A product's score is its share of its cluster's buyers, times the square of the number of products the customer
    has bought in that cluster.
    """
    purchases = history.select("customer_id", "product_id")
    customer_products = materialize(
        transform_per_key(purchases, "customer_id", lambda df: df.distinct()), "owned"
    )
    rankings = _build_popularity_rankings(customer_products, learn_tastes(history))
    cluster_rankings = rankings.where(col("share").isNotNull())
    customer_clusters = materialize(
        _aggregate_purchases_by_cluster(customer_products, cluster_rankings), "visits"
    )
    fallback_customers = materialize(
        _find_fallback_customers(customer_clusters, top_k), "customers"
    )
    candidates = union_by_name(
        _get_head_candidates(
            customer_clusters, fallback_customers, cluster_rankings, top_k
        ),
        _search_candidates(
            skew_join(
                customer_products, fallback_customers, "customer_id", "left_semi"
            ),
            rankings,
            top_k,
        ),
    )
    backfill_rank = when(col("score").isNull(), col("rank"))
    order_by = [col("score").desc_nulls_last(), backfill_rank, col("product_id")]
    return top_n_per_key(candidates, "customer_id", order_by, top_k).select(
        "customer_id", "place", "product_id"
    )


def _aggregate_purchases_by_cluster(
    customer_products: DataFrame, cluster_rankings: DataFrame
) -> DataFrame:
    """Per customer and cluster, count purchased products (``bought``) and mask their head positions (``taken``)."""
    offset = col("position") - col("first")
    bit = when(
        offset < _HEAD_SIZE,
        call_function("shiftleft", lit(1).cast("long"), offset.cast("int")),
    )
    return (
        popular_join(
            customer_products, cluster_rankings.drop("share"), "product_id", "left"
        )
        .groupBy("customer_id", "first", "last")
        .agg(count("*").alias("bought"), bit_or(bit.otherwise(0)).alias("taken"))
    )


def _find_fallback_customers(customer_clusters: DataFrame, top_k: int) -> DataFrame:
    """Find customers whose clusters have too few unpurchased products, or whose best may lie beyond the head."""
    cluster_size = coalesce(col("last") - col("first") + 1, lit(0))
    customers = customer_clusters.groupBy("customer_id").agg(
        F.sum(greatest(cluster_size - col("bought"), lit(0))).alias("new_products"),
        F.max(least(cluster_size, bit_count("taken") + top_k)).alias("depth"),
    )
    return customers.where(
        (col("new_products") < top_k) | (col("depth") > _HEAD_SIZE)
    ).select("customer_id")


def _get_head_candidates(
    customer_clusters: DataFrame,
    fallback_customers: DataFrame,
    cluster_rankings: DataFrame,
    top_k: int,
) -> DataFrame:
    """Score at least the ``top_k`` best unpurchased products of each cluster, excluding ``fallback_customers``."""
    sorted_products = sort_array(
        collect_list(struct("position", "product_id", "share"))
    ).alias("front")
    heads = (
        cluster_rankings.where(col("position") < col("first") + _HEAD_SIZE)
        .groupBy("first")
        .agg(sorted_products)
    )
    # Partition by customer, so that each task emits only its customers' top candidates.
    num_partitions = max(
        estimate_partition_count(customer_clusters, growth=top_k),
        customer_clusters.sparkSession.sparkContext.defaultParallelism,
    )
    eligible_df = skew_join(
        customer_clusters, fallback_customers, "customer_id", "left_anti"
    ).repartition(num_partitions, "customer_id")
    join_others = partial(join_in_shares, growth=top_k)
    joined_df = popular_join(
        eligible_df,
        materialize(heads, "fronts"),
        "first",
        keys_like=customer_clusters,
        join_others=join_others,
    )
    candidates = joined_df.select(
        *customer_clusters.columns,
        inline(F.slice("front", 1, bit_count("taken") + top_k)),
    )
    is_unpurchased = getbit("taken", (col("position") - col("first")).cast("int")) == 0
    return candidates.where(is_unpurchased).select(
        "customer_id", "product_id", _score().alias("score")
    )


def _search_candidates(
    customer_products: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``score`` or overall ``rank`` of each customer's best unpurchased products, at any ranking depth."""
    positions = _get_candidate_positions(
        skew_join(
            customer_products,
            rankings.select("product_id", "first", "last"),
            "product_id",
        ),
        top_k,
    )
    candidates = skew_join(
        positions, rankings.drop("first", "last"), "position"
    ).select(
        "customer_id",
        "product_id",
        _score().alias("score"),
        when(col("share").isNull(), col("position")).alias("rank"),
    )
    return (
        union_by_name(candidates, customer_products.withColumn("is_owned", lit(True)))
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.min("rank").alias("rank"),
            count("is_owned").alias("owned"),
        )
        .where(col("owned") == 0)
    )


def _score() -> Column:
    return col("bought") ** 2 * col("share")


def _build_popularity_rankings(
    customer_products: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Rank products by descending buyer count, first across the whole catalogue and then within each cluster.

    Each ranking spans positions ``first`` to ``last``. Cluster rankings also include each product's ``share`` of the
    cluster's buyers.
    """
    buyer_counts = customer_products.groupBy("product_id").count()
    entries = union_by_name(
        buyer_counts, buyer_counts.join(clusters, "product_id")
    ).withColumn("is_taste", col("taste").isNotNull())
    order_by = [col("is_taste"), col("taste"), col("count").desc(), col("product_id")]
    ranked_df = with_running_totals(
        entries.fillna({"taste": 0}), order_by, {"position": lit(1)}
    )
    bounds = ranked_df.groupBy("taste", "is_taste").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("count").alias("buyers"),
    )
    share = when(col("is_taste"), col("count") / col("buyers")).alias("share")
    rankings = skew_join(ranked_df, bounds, "taste", also_on=["is_taste"])
    return materialize(
        rankings.select("product_id", "position", "first", "last", share), "shelves"
    )


def _get_candidate_positions(ranked_purchases: DataFrame, top_k: int) -> DataFrame:
    """Generate the ranking positions to search for each customer.

    If a customer has ``bought`` n products of a ranking, the best unpurchased ones are among the first n + ``top_k``.
    """
    purchase_counts = ranked_purchases.groupBy("customer_id", "first", "last").agg(
        count("*").alias("bought")
    )
    end = least("last", col("first") + col("bought") + top_k - 1)
    # Explode in two steps, so that no row holds an array as long as the catalogue.
    chunks = purchase_counts.withColumn(
        "start", explode(sequence("first", end, lit(_RANKS_PER_ROW)))
    )
    positions = sequence("start", least(end, col("start") + _RANKS_PER_ROW - 1))
    return chunks.select("customer_id", "bought", explode(positions).alias("position"))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = HOLDOUT_FROM,
) -> DataFrame:
    """Recommend ten unpurchased products to each customer, based on the purchases before ``cutoff``."""
    return recommend(
        filter_purchases(read_bronze(spark, data_dir, warehouse_dir, "sales")).where(
            col("sale_date") < cutoff
        )
    )
