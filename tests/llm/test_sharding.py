"""Tests that sharding produces exact shard sizes and a uniformly random row order."""

from __future__ import annotations

import math
import statistics
import zlib
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_docs_df,
    read_rows,
    with_extra_columns,
)
from tests.support import sort_rows, get_query_plan, collect_sorted_rows
from tillroll.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shard_manifest,
    shuffle_into_shards,
    write_shards,
)


def assert_chi_square_fit(observed: Counter, expected: dict) -> None:
    """Assert that Pearson's chi-square statistic is within five standard deviations of its mean (two-sided)."""
    assert set(observed) <= set(expected)
    cells = {key: count for key, count in expected.items() if count >= 5}
    statistic = sum(
        (observed[key] - count) ** 2 / count for key, count in cells.items()
    )
    assert abs(statistic - len(cells)) < 5 * math.sqrt(2 * len(cells))


@pytest.mark.parametrize(
    "urn",
    [(1, 1, 1), (1, 39, 3), (7, 3, 8), (30, 70, 20), (500, 19_500, 1000), (99, 2, 60)],
)
def test_samples_follow_hypergeometric_distribution(urn):
    (successes, failures, sample_size), rng, trials = urn, Random(0), 40_000
    combinations = {
        count: math.comb(successes, count) * math.comb(failures, sample_size - count)
        for count in range(sample_size + 1)
    }
    expected = {
        count: trials * weight / math.comb(successes + failures, sample_size)
        for count, weight in combinations.items()
        if weight
    }
    assert_chi_square_fit(
        Counter(sample_hypergeometric(*urn, rng) for _ in range(trials)), expected
    )


def test_hypergeometric_mean_and_variance_for_100_billion_rows():
    rng = Random(0)
    samples = [
        sample_hypergeometric(10**11 // 40, 39 * 10**11 // 40, 4 * 10**6, rng)
        for _ in range(4000)
    ]
    assert statistics.mean(samples) == pytest.approx(100_000, abs=25)
    assert statistics.variance(samples) == pytest.approx(97_500, rel=0.1)


def test_communication_matrix_follows_uniform_permutation_distribution():
    source_sizes = (3, 0, 2, 1)
    target_sizes = (2, 2, 2)
    rng = Random(0)
    trials = 9000
    observed = Counter(
        tuple(map(tuple, sample_communication_matrix(source_sizes, target_sizes, rng)))
        for _ in range(trials)
    )
    normalizer = math.prod(
        map(math.factorial, source_sizes + target_sizes)
    ) / math.factorial(6)
    probabilities = {
        matrix: normalizer
        / math.prod(math.factorial(cell) for row in matrix for cell in row)
        for matrix in observed
    }
    assert sum(probabilities.values()) == pytest.approx(1)
    assert_chi_square_fit(
        observed,
        {matrix: trials * probability for matrix, probability in probabilities.items()},
    )


def test_manifest_assigns_unique_slots_in_balanced_shards(corpus):
    manifest_df = shard_manifest(*corpus)
    texts = read_rows(corpus[1])
    rows = manifest_df.collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded
    ]
    assert sort_rows((*row[:4], row.grown_shard) for row in rows) == sort_rows(expected)
    assert sorted(row.slot * 40 + row.shard for row in rows) == list(range(len(texts)))
    assert not any(
        name in get_query_plan(manifest_df) for name in ("Python", "Arrow", "RDD")
    )


def test_shard_and_slot_are_independent_of_input_position(as_if_large):
    skewed_df = as_if_large.range(0, 6000, 1, 1).union(
        as_if_large.range(6000, 12_000, 1, 5)
    )
    sharded_rows = shuffle_into_shards(skewed_df, 4).collect()
    observed = Counter(
        (row.id // 1000, row.shard, row.slot // 150) for row in sharded_rows
    )
    assert len(observed) == 960
    assert_chi_square_fit(observed, dict.fromkeys(observed, 12.5))
    assert (
        sorted(sharded_rows)
        == collect_sorted_rows(shuffle_into_shards(skewed_df, 4))
        != collect_sorted_rows(shuffle_into_shards(skewed_df, 4, seed=1))
    )


@pytest.mark.parametrize(
    ("count", "shards"), [(1000, 65), (1000, 100), (1037, 300), (70, 1000), (0, 1000)]
)
def test_many_shards_have_exact_sizes_and_contiguous_slots(spark, count, shards):
    sharded_rows = shuffle_into_shards(spark.range(0, count, 1, 3), shards).collect()
    assert sorted(row.id for row in sharded_rows) == list(range(count))
    assert sorted(row.slot * shards + row.shard for row in sharded_rows) == list(
        range(count)
    )


def test_assignment_is_uniform_when_shards_are_permuted_together(spark):
    sharded_rows = shuffle_into_shards(spark.range(0, 12_800, 1, 2), 256).collect()
    observed = Counter((row.id // 2560, row.shard) for row in sharded_rows)
    assert_chi_square_fit(
        observed,
        {(quintile, shard): 10 for quintile in range(5) for shard in range(256)},
    )


def test_keeps_one_task_per_partition_with_a_million_shards(spark):
    assert len(shuffle_into_shards(spark.range(0, 800, 1, 8), 10**6).inputFiles()) == 8


def test_shard_is_written_by_multiple_tasks_in_slot_order(as_if_large, tmp_path):
    write_shards(as_if_large.range(1001), str(tmp_path / "shards"), 2)
    for shard, size in enumerate((501, 500)):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) == 2 and slots == list(range(size))


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    docs_df = with_extra_columns(
        create_docs_df(spark, [(1, "same")] * 5),
        "shard",
        "SLOT",
        "ends",
        "section",
        "before",
    )
    sharded_df = shuffle_into_shards(docs_df, 2)
    assert collect_sorted_rows(sharded_df.select("shard", "slot")) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]
    assert collect_sorted_rows(sharded_df.select("source")) == collect_sorted_rows(
        docs_df.select("source")
    )
    assert_extra_columns_preserved(sharded_df)
