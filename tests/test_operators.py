"""Compare the generic operators with brute-force results on data with hot keys, nulls and ties."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    repeat,
    sequence,
    spark_partition_id,
    when,
)

from tests.support import create_df, sort_rows, get_query_plan, collect_sorted_rows
from tillroll.operators import itemsets
from tillroll.operators.as_of import as_of_join
from tillroll.operators.components import connected_components
from tillroll.operators.heavy_keys import find_heavy_hitters
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.one_edit import find_one_edit_pairs
from tillroll.operators.ordered import get_consecutive_pairs, with_running_totals
from tillroll.operators.page_rank import page_rank
from tillroll.operators.skew import SALT_COLUMN, Salting, skew_join
from tillroll.operators.top import max_per_key, top_n_per_key
from tillroll.operators.weighted import WEIGHT_COLUMN, weighted_percentiles


@pytest.fixture
def draw() -> random.Random:
    return random.Random(3)


def generate_skewed_keys(rng: random.Random, count: int) -> list[int | None]:
    return [rng.choice([1, None, rng.randrange(40)]) for _ in range(count)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(as_if_large, draw, how):
    fact_df = create_df(
        as_if_large,
        [(key, draw.randrange(3)) for key in generate_skewed_keys(draw, 600)],
        "key long, fact long",
    )
    dim_rows = [(1, "a"), (1, "b"), (None, "c"), *((n, "d") for n in range(2, 20))]
    dim_df = create_df(as_if_large, dim_rows, "key long, v string")
    joined_df = skew_join(fact_df, dim_df, "key", how)
    assert SALT_COLUMN in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how)
    )


def test_salting_distributes_duplicate_rows_and_null_keys(as_if_large):
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key")
    fact_df = as_if_large.range(0, 900, numPartitions=4).select(key)
    salting = Salting.measure(fact_df, "key")
    salt_counts_df = (
        salting.deal(fact_df)
        .groupBy("key")
        .agg(count_distinct(SALT_COLUMN).alias("salts"))
    )
    assert salting.hot_keys == [0]
    assert collect_sorted_rows(salt_counts_df.where("salts > 1")) == [(None, 4), (0, 4)]


def test_skew_join_balances_hot_key_from_single_input_partition(as_if_large):
    fact_df = as_if_large.range(0, 9000, numPartitions=1).withColumn(
        "key", expr("if(id % 3 = 0, id, 0)")
    )
    joined_df = skew_join(fact_df, as_if_large.range(9000).toDF("key"), "key")
    rows_per_task = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 9000 and max(rows_per_task) < 3000


def test_salting_detects_hot_keys_in_large_input(as_if_large):
    fact_df = as_if_large.range(1_000_000).select(
        expr("if(id % 3 = 0, id, -(id % 3)) AS key")
    )
    assert sorted(Salting.measure(fact_df, "key").hot_keys) == [-2, -1]


def test_skew_join_broadcasts_small_dimension_without_salting(spark):
    plan = get_query_plan(skew_join(spark.range(100), spark.range(5), "id"))
    assert SALT_COLUMN not in plan and "BroadcastHashJoin Inner BuildRight" in plan


def test_skew_join_does_not_broadcast_dimension_with_large_uncompressed_size(
    spark, tmp_path
):
    spark.range(10_000).withColumn("name", repeat(lit("long "), 2000)).write.parquet(
        str(tmp_path / "wide")
    )
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    assert "Broadcast" in get_query_plan(spark.range(10**7).join(wide_df, "id"))
    assert "Broadcast" not in get_query_plan(
        skew_join(spark.range(10**7), wide_df, "id")
    )
    assert "Broadcast" in get_query_plan(
        skew_join(spark.range(10**7), wide_df.select("id"), "id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_prefilters_large_dimension_for_small_fact_table(spark, draw, how):
    fact_df = create_df(spark, zip(generate_skewed_keys(draw, 100)), "key long")
    dim_df = spark.range(5, 3_000_000).toDF("key")
    joined_df = skew_join(fact_df, dim_df, "key", how)
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(
        joined_df
    ) and SALT_COLUMN not in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dim_df.where("key < 40"), "key", how)
    )


def test_heavy_hitter_estimates_are_within_error_bound(spark):
    key = (
        when(col("id") % 10 == 0, -1)
        .when(col("id") % 100 == 1, -2)
        .when(col("id") % 7 != 0, col("id"))
    )
    keys_df = spark.range(0, 200_000, numPartitions=8).select(key.alias("key"))
    exact_counts = dict(keys_df.where("key < 0").groupBy("key").count().collect())
    heavy_hitters = find_heavy_hitters(
        keys_df, ["key"], min_share=0.005, max_error=0.001
    ).collect()
    assert {row.id_value for row in heavy_hitters} == {-1, -2}
    for row in heavy_hitters:
        assert row.total_rows == keys_df.dropna().count()
        assert (
            abs(row.estimated_rows - exact_counts[row.id_value])
            <= 0.001 * row.total_rows
        )


@pytest.mark.parametrize("lanes", [4, 600])
def test_weighted_percentiles_are_within_error_bound(spark, draw, lanes):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", lanes)
    rows = [
        (
            draw.choice(["a", None]),
            draw.choice([None, 7, *draw.sample(range(-9999, 9999), 20)]),
            draw.randint(1, 90),
        )
        for _ in range(8000)
    ]
    rows += [
        ("heavy", 1, 1),
        ("heavy", 2, 10**5),
        ("heavy", 3, 1),
        ("no values", None, 5),
    ]
    weighted_df = create_df(
        isolated_spark, rows, f"key string, value long, {WEIGHT_COLUMN} long"
    )
    actual = weighted_percentiles(
        weighted_df, "key", "value", (1, 50, 99), error=0.01
    ).collect()
    assert {row.key for row in actual} == {"a", None, "heavy"}
    for row in actual:
        group_rows = [
            (value, weight)
            for key, value, weight in rows
            if key == row.key and value is not None
        ]
        values = np.repeat(*zip(*group_rows, strict=True))
        assert (row["count"], row.least, row.greatest) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, value in ((0.01, row.p1), (0.5, row.p50), (0.99, row.p99)):
            assert (
                value in values
                and (values < value).mean() < quantile + 0.01
                and (values <= value).mean() >= quantile
            )


def test_max_per_key_orders_nulls_first_and_strings_by_code_point(spark):
    rows = [
        (1, 5, None),
        (1, 5, "Z"),
        (1, 4, "z"),
        (2, None, "�"),
        (2, None, "\U0001d4b3"),
        (None, 1, "a"),
    ]
    max_df = max_per_key(
        create_df(spark, rows, "key long, at long, text string"),
        ["key"],
        ["at", "text"],
    )
    assert collect_sorted_rows(max_df) == [
        (None, 1, "a"),
        (1, 5, "Z"),
        (2, None, "\U0001d4b3"),
    ]


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn("key", col("id") % 2)
    top_df = top_n_per_key(df, "key", [col("id")], 2)
    assert "row_number(), 2, Partial" in get_query_plan(top_df)
    assert collect_sorted_rows(top_df) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]


def test_as_of_join_selects_latest_version_at_or_before_fact_time(as_if_large, draw):
    facts = [
        (key, draw.choice([None, *range(30)]))
        for key in generate_skewed_keys(draw, 500)
    ]
    versions = {
        (key, draw.choice([None, *range(30)])): draw.choice([None, 1, 2, 3])
        for key in generate_skewed_keys(draw, 80)
    }

    def get_value_as_of(key, time):
        times = [
            t
            for k, t in versions
            if None not in (key, time, t) and k == key and t <= time
        ]
        return versions[key, max(times)] if times else None

    joined_df = as_of_join(
        create_df(as_if_large, facts, "key long, at long"),
        create_df(
            as_if_large,
            [(*version_key, value) for version_key, value in versions.items()],
            "key long, since long, value long",
        ),
        "key",
        "at",
        "since",
    )
    assert collect_sorted_rows(joined_df) == sort_rows(
        (key, time, get_value_as_of(key, time)) for key, time in facts
    )


def test_running_totals_span_range_partitions_with_many_ties(as_if_large, draw):
    rows = [(draw.choice([0, 0, draw.randrange(-9, 9)]), n) for n in range(300)]
    rows.sort(key=lambda row: (-row[0], row[1]))
    totals_df = with_running_totals(
        create_df(as_if_large, rows, "value long, id long"),
        [col("value").desc(), col("id")],
        {"place": lit(1), "running": col("value")},
    )
    expected_totals = accumulate(value for value, _ in rows)
    assert collect_sorted_rows(totals_df) == sort_rows(
        (*row, rank, next(expected_totals)) for rank, row in enumerate(rows, 1)
    )


def test_consecutive_pairs_span_range_partitions_within_key(as_if_large, draw):
    rows = [
        (
            draw.choice([1, 1, 1, draw.randrange(20)]),
            draw.randrange(30),
            draw.randrange(9),
        )
        for _ in range(500)
    ]
    expected = [
        (prev[2], curr[2])
        for prev, curr in pairwise(sorted(set(rows)))
        if prev[0] == curr[0]
    ]
    pairs_df = get_consecutive_pairs(
        create_df(as_if_large, rows, "key long, at long, value long"),
        "key",
        ["at", "value"],
        "value",
    )
    assert collect_sorted_rows(pairs_df) == sort_rows(expected)


def test_connected_components_on_chain_star_and_random_graphs(session, draw):
    chain = draw.sample(range(1000, 1200), 200)
    edges = [*pairwise(chain), *((2500, leaf) for leaf in range(2400, 2600)), (7, 7)]
    edges += [(draw.randrange(-50, 100), draw.randrange(-50, 100)) for _ in range(90)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert collect_sorted_rows(
        connected_components(create_df(session, edges, "a long, b long"))
    ) == sort_rows(expected)


def test_page_rank_matches_power_iteration(session, draw):
    num_nodes = 30
    weights = Counter(
        (draw.choice([0, draw.randrange(20)]), draw.randrange(25)) for _ in range(120)
    )
    matrix = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        matrix[source, target] = weight
    matrix[matrix.sum(1) == 0] = 1
    matrix /= matrix.sum(1, keepdims=True)
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(4):
        expected = 0.15 / num_nodes + 0.85 * expected @ matrix

    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_df(session, rows, "source long, target long, weight long")
    scores = collect_sorted_rows(
        page_rank(session.range(num_nodes).toDF("node"), edges_df, iterations=4)
    )
    assert [score for _, score in scores] == pytest.approx(list(expected), rel=1e-12)


def test_frequent_itemsets_counts_largest_baskets_without_exploding_them(session, draw):
    baskets = [
        set(draw.sample(range(12), draw.randrange(1, 5))) | {draw.randrange(70)}
        for _ in range(400)
    ]
    baskets += [set(range(70)) - {draw.randrange(70)} for _ in range(5)] + [
        set(range(500, 900))
    ]
    support_counts = Counter(
        itemset
        for basket in baskets[:-1]
        for size in (1, 2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = create_df(session, rows, "basket long, item long")
    actual = frequent_itemsets(
        basket_items_df, ["basket"], "item", min_baskets=6
    ).collect()
    expected = sorted(row for row in support_counts.items() if row[1] >= 6)
    assert sorted((tuple(row.members), row.baskets) for row in actual) == expected


def test_salting_distributes_large_basket_expansion_across_tasks(spark):
    basket_df = spark.range(0, 1, 1, 1).select(
        sequence(lit(1), lit(4000)).alias("ranks")
    )
    exploded_df = itemsets._explode_next_item(
        itemsets._salt_large_baskets(basket_df), "a"
    )
    pairs_per_task = [
        count
        for _, count in exploded_df.groupBy(spark_partition_id())
        .agg(F.sum(F.size("ranks")))
        .collect()
    ]
    assert sum(pairs_per_task) == 4000 * 3999 // 2 and max(pairs_per_task) < 0.4 * sum(
        pairs_per_task
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[column] + (char_a != char_b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_find_one_edit_pairs_returns_each_pair_once(session, draw):
    words = {
        (draw.choice("xy"), "".join(draw.choices("aáb 𝒳", k=draw.randrange(5))))
        for _ in range(220)
    }
    texts = list(enumerate(sorted(words)))
    expected = [
        (a, b)
        for (a, left), (b, right) in combinations(texts, 2)
        if left[0] == right[0] and edit_distance(left[1], right[1]) == 1
    ]
    long_text = "ab" * 1500
    texts += [
        (900, ("z", long_text)),
        (901, ("z", long_text[:-1] + "c")),
        (902, ("z", "c" + long_text[1:-1] + "d")),
    ]
    pairs_df = find_one_edit_pairs(
        create_df(
            session,
            [(n, *text) for n, text in texts],
            "id long, block string, text string",
        )
    )
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == sorted(
        [*expected, (900, 901)]
    )


def test_find_one_edit_pairs_detects_edits_at_chunk_boundaries(spark, draw):
    words = {"a" * length for length in (63, 64, 65, 128, 129)}
    for length in (63, 64, 65, 128):
        text = "".join(draw.choices("abc𝒳", k=length))
        for position in (0, 62, 63, 64, 65, length - 1, length):
            prefix, suffix = text[:position], text[position:]
            words |= {
                text,
                prefix + suffix[1:],
                f"{prefix}x{suffix}",
                f"{prefix}y{suffix[1:]}",
            }
    texts = list(enumerate(sorted(words)))
    expected = [
        (a, b)
        for (a, left), (b, right) in combinations(texts, 2)
        if abs(len(left) - len(right)) <= 1 and edit_distance(left, right) == 1
    ]
    pairs_df = find_one_edit_pairs(
        create_df(spark, texts, "id long, text string").withColumn("block", lit("x"))
    )
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == expected
