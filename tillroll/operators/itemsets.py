"""Exact frequent itemsets of up to three items, for baskets of any size.

MLlib's FP-growth has no limit on itemset size, so a few hundred large baskets with the same best-sellers
produce exponentially many itemsets. This module uses a level-wise (Apriori-style) search instead:

* Only frequent items are kept. With a minimum support of 1/k, there are at most k times the mean basket
  size of them, which also bounds every array below.
* The largest baskets are deferred and never exploded. Their number is below the minimum support count, so
  each frequent itemset still occurs in the remaining baskets. Its count is then completed by intersecting
  its items' lists of deferred baskets.
* The remaining large baskets are salted by item position, so each is exploded across many tasks.
* Candidate triples are generated only from frequent pairs, rarest item first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
)

from tillroll.operators.frames import union_by_name
from tillroll.operators.sizes import get_shuffle_partitions
from tillroll.operators.skew import skew_join
from tillroll.storage.scratch import materialize

_LARGE_BASKET_SIZE = 64
_MAX_DEFERRED = 1024


def frequent_itemsets(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    item_column: str,
    min_baskets: int,
) -> DataFrame:
    """Return each frequent itemset's sorted ``members`` and support count (``baskets``).

    ``basket_items`` must have one row per basket and item.
    """
    item_counts = (
        basket_items.groupBy(item_column)
        .agg(count("*").alias("baskets"))
        .where(col("baskets") >= min_baskets)
    )
    # The unpartitioned window is safe because the number of frequent items is bounded.
    frequent_items = materialize(
        item_counts.withColumn(
            "rank", row_number().over(Window.orderBy("baskets", item_column))
        ),
        "items",
    )
    baskets = materialize(
        skew_join(basket_items, frequent_items.select(item_column, "rank"), item_column)
        .groupBy(*basket_keys)
        .agg(sort_array(collect_list("rank")).alias("ranks"))
        .where(F.size("ranks") > 1),
        "baskets",
    )

    max_deferred = min(min_baskets // 2, _MAX_DEFERRED)
    size = F.size("ranks")
    deferred_baskets = (
        baskets.where(size > _LARGE_BASKET_SIZE)
        .orderBy(size.desc(), *basket_keys)
        .limit(max_deferred)
    )
    remaining_baskets = baskets.join(
        deferred_baskets, list(basket_keys), "left_anti"
    ).select("ranks")
    deferred_items = deferred_baskets.select(
        explode("ranks").alias("rank"), struct(*basket_keys).alias("basket")
    )
    items = frequent_items.join(
        deferred_items.groupBy("rank").agg(collect_list("basket").alias("large")),
        "rank",
        "left",
    )

    def filter_by_support(occurrences: DataFrame) -> DataFrame:
        rank_columns = occurrences.columns
        candidates = (
            occurrences.groupBy(*rank_columns)
            .count()
            .where(col("count") >= min_baskets - max_deferred)
        )
        for rank in rank_columns:
            candidates = candidates.join(
                items.select("rank", item_column, "large").toDF(
                    rank, f"item_{rank}", f"large_{rank}"
                ),
                rank,
            )
        shared_baskets = reduce(
            array_intersect, (col(f"large_{rank}") for rank in rank_columns)
        )
        return candidates.select(
            *rank_columns,
            sort_array(array(*(f"item_{rank}" for rank in rank_columns))).alias(
                "members"
            ),
            (col("count") + coalesce(array_size(shared_baskets), lit(0))).alias(
                "baskets"
            ),
        ).where(col("baskets") >= min_baskets)

    pair_occurrences = _explode_next_item(
        _salt_large_baskets(remaining_baskets), "a"
    ).select("a", explode("ranks").alias("b"))
    pairs = materialize(filter_by_support(pair_occurrences), "pairs")
    extensions = pairs.groupBy("a").agg(sort_array(collect_list("b")).alias("partners"))
    prefixes = remaining_baskets.where(F.size("ranks") > 2)
    item_occurrences = baskets.select(explode("ranks"))
    for rank in ("a", "b"):
        exploded = _explode_next_item(
            (
                _salt_large_baskets(prefixes)
                if rank == "a"
                else prefixes.withColumns(_single_salt_columns())
            ),
            rank,
        )
        with_extensions = skew_join(
            exploded,
            extensions.withColumnRenamed("a", rank),
            rank,
            keys_like=item_occurrences.toDF(rank),
        )
        prefixes = with_extensions.withColumn(
            "ranks", array_intersect("ranks", "partners")
        ).drop("partners")
    triples = filter_by_support(prefixes.select("a", "b", explode("ranks").alias("c")))

    itemsets = union_by_name(
        frequent_items.withColumn("members", array(item_column)), pairs, triples
    )
    return materialize(itemsets.select("members", "baskets"), "itemsets")


def association_rules(itemsets: DataFrame, total_baskets: int) -> DataFrame:
    """Generate one association rule per member of each frequent itemset with at least two items.

    Returns ``given`` (antecedent), ``then`` (consequent), ``baskets``, ``confidence`` and ``lift``.
    """
    rules = itemsets.where(F.size("members") > 1).withColumn("then", explode("members"))
    item_counts = itemsets.where(F.size("members") == 1).select(
        col("members")[0], "baskets"
    )
    confidence = col("baskets") / col("given_baskets")
    return (
        rules.select(
            array_remove("members", col("then")).alias("given"), "then", "baskets"
        )
        .join(itemsets.toDF("given", "given_baskets"), "given")
        .join(item_counts.toDF("then", "then_baskets"), "then")
        .select(
            "given",
            "then",
            "baskets",
            confidence.alias("confidence"),
            (confidence * total_baskets / col("then_baskets")).alias("lift"),
        )
    )


def _salt_large_baskets(baskets: DataFrame) -> DataFrame:
    """Replicate each large basket once per salt (``_lane``) and repartition. Small baskets are not shuffled."""
    size = F.size("ranks")
    large_baskets = baskets.where(size > _LARGE_BASKET_SIZE).withColumn(
        "_lanes", ceil(size / _LARGE_BASKET_SIZE).cast("int")
    )
    replicated = large_baskets.withColumn(
        "_lane", explode(sequence(lit(0), col("_lanes") - 1))
    )
    # An explicit partition count stops Spark from coalescing the small partitions before they are exploded.
    repartitioned = replicated.repartition(
        get_shuffle_partitions(baskets.sparkSession), "_lane", "ranks"
    )
    return union_by_name(
        baskets.where(size <= _LARGE_BASKET_SIZE).withColumns(_single_salt_columns()),
        repartitioned,
    )


def _single_salt_columns() -> dict[str, Column]:
    return {"_lanes": lit(1), "_lane": lit(0)}


def _explode_next_item(baskets: DataFrame, output_column: str) -> DataFrame:
    """Explode the sorted ``ranks`` into ``output_column``, leaving the subsequent items in ``ranks``.

    Only positions matching the row's salt are emitted, and the last position is skipped.
    """
    exploded = baskets.select("*", posexplode("ranks").alias("_place", output_column))
    assigned = exploded.where(
        "_place + 1 < size(ranks) AND _place % _lanes = _lane"
    ).drop("_lane", "_lanes")
    return assigned.withColumn(
        "ranks", F.slice("ranks", col("_place") + 2, F.size("ranks"))
    ).drop("_place")
