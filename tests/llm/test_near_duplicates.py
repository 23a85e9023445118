"""Test signatures against the published SuperMinHash algorithm, and groups against an all-pairs comparison."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_docs_df,
    replace_random_words,
    generate_text,
    read_rows,
    with_extra_columns,
)
from tests.support import create_df, sort_rows, collect_sorted_rows
from tillroll.llm import near_duplicates as module
from tillroll.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from tillroll.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicates,
)
from tillroll.llm.superminhash import SimilarityConfig, compute_signatures
from tillroll.llm.union_find import union_find


def brute_force_near_duplicates(texts: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles, inverted_index = [], defaultdict(list)
    for row, (_, text) in enumerate(texts):
        words = tuple((text or "").encode().lower().split())
        shingles.append(
            {words[start : start + 5] for start in range(max(len(words) - 4, 1))} - {()}
        )
        for shingle in shingles[-1]:
            inverted_index[shingle].append(row)
    groups = [{row} for row in range(len(texts))]
    for a, b in {
        pair
        for rows in set(map(tuple, inverted_index.values()))
        for pair in combinations(rows, 2)
    }:
        if groups[a] is not groups[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_pct * len(shingles[a] | shingles[b]):
            groups[a] |= groups[b]
            for row in groups[b]:
                groups[row] = groups[a]
    min_ids = [
        min({texts[row][0] for row in group} - {None}, default=None) for group in groups
    ]
    return sort_rows(
        (doc_id, len(shingles[row]), min_ids[row], doc_id == min_ids[row])
        for row, (doc_id, _) in enumerate(texts)
    )


def reference_signature(elements: np.ndarray, n_slots: int) -> list[int]:
    signature = [math.inf] * n_slots
    for element in elements:
        permutation = list(range(n_slots))
        for rank, random_bits in enumerate(
            mix64(
                element + np.arange(1, n_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).tolist()
        ):
            swap_index = rank + (random_bits % 2**24 * (n_slots - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], (rank << 40) + (random_bits >> 24)
            )
    return signature


@pytest.fixture
def tested_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs compared in each round."""
    counts = []
    original_test = module._ConnectedComponents.test

    def count_and_test(components, pairs):
        counts.append(pairs.count())
        original_test(components, pairs)

    monkeypatch.setattr(module._ConnectedComponents, "test", count_and_test)
    return counts


def test_early_termination_does_not_change_signatures():
    offsets = lengths_to_offsets([1, 2, 0, 9, 60, 700])
    elements = np.random.default_rng(0).integers(
        2**64, size=offsets[-1], dtype=np.uint64
    )
    signatures = compute_signatures(elements, offsets, 48)
    for row in (0, 1, 3, 4, 5):
        assert signatures[row].tolist() == reference_signature(
            elements[offsets[row] : offsets[row + 1]], 48
        )


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(
        2**64, size=(1500, 60), dtype=np.uint64
    )
    left, right = (
        compute_signatures(subset.ravel(), np.arange(1501) * 45, 128)
        for subset in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.005)
        and estimates.var() < 0.65 * 0.25 / 128
    )


def test_groups_match_brute_force_comparison(corpus):
    assert collect_sorted_rows(
        near_duplicate_groups(*corpus)
    ) == brute_force_near_duplicates(read_rows(corpus[1]), 85)


def test_large_cluster_near_threshold_is_exact_without_comparing_all_pairs(
    as_if_large, tested_pairs
):
    base = generate_text(150, "base")
    passage = generate_text(100, "passage")
    texts = [replace_random_words(base, 1 + seed % 4, seed) for seed in range(600)] + [
        base
    ] * 50
    texts += [f"{passage} {generate_text(25, seed)}" for seed in range(200)]
    for step in range(40):
        texts.append(replace_random_words(texts[-1], 1, f"chain{step}"))
    texts = list(enumerate(texts))
    result_df = near_duplicates(
        create_docs_df(as_if_large, texts), SimilarityConfig(85)
    )
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(texts, 85)
    assert len(tested_pairs) > 1 and sum(tested_pairs) < 5 * len(texts)


def test_groups_are_exact_for_documents_with_shared_passages(spark):
    rng = Random(0)
    sections = [
        [generate_text(14 + 3 * i, f"{i}-{variant}") for variant in range(3)]
        for i in range(8)
    ]
    texts = [
        (
            doc_id,
            " ".join(rng.choice(variants) for variants in sections)
            + generate_text(60, "end"),
        )
        for doc_id in range(300)
    ]
    expected = brute_force_near_duplicates(texts, 80)
    assert (
        collect_sorted_rows(near_duplicates(create_docs_df(spark, texts))) == expected
    )
    assert 100 < sum(is_kept for *_, is_kept in expected) < 290


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [(1, " ".join(words)), (2, " ".join(words[:89])), (3, " ".join(words[16:]))]
    texts += [
        (4, "A b\tc"),
        (5, "a  B c"),
        (6, "a b"),
        (7, "É"),
        (8, "é"),
        (9, ""),
        (10, " "),
    ]
    result_df = near_duplicates(
        create_docs_df(spark, texts), SimilarityConfig(85)
    ).select("doc_id", "n_shingles", "component_id")
    shingle_counts = (100, 85, 84, 1, 1, 1, 1, 1, 0, 0)
    component_ids = (1, 1, 3, 4, 4, 6, 7, 8, 9, 10)
    assert collect_sorted_rows(result_df) == list(
        zip(range(1, 11), shingle_counts, component_ids, strict=True)
    )


def test_keeps_one_row_per_group_and_preserves_columns(as_if_large):
    text = generate_text(200, 0)
    texts = [
        (2, text),
        (2, replace_random_words(text, 1, 0)),
        (3, text),
        (None, text),
        (None, "own"),
        (4, None),
    ] * 2
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(create_docs_df(as_if_large, texts), "first", "kept")
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (2,),
        (4,),
    ]
    assert_extra_columns_preserved(deduplicated_df)


def test_union_find_merges_chain_and_star_graphs_across_tasks(as_if_large):
    chain = Random(0).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 800)),
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    roots = union_find(
        create_df(as_if_large, edges, "a long, b long"), links_per_task=150
    )
    expected = [(1, 1), (2, 1), (3, 3), *((node, 100) for node in range(100, 400))]
    assert collect_sorted_rows(roots) == expected + [
        (node, 500) for node in (*range(500, 800), 999)
    ]
