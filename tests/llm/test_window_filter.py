"""Tests that the window filter has no false negatives and few false positives, so splitting a benchmark preserves results."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpora import create_docs_df, make_edge_case_texts, generate_text
from tests.support import create_df, collect_sorted_rows
from tillroll.llm.corpus import TABLES
from tillroll.llm.decontamination import decontaminate
from tillroll.llm.window_filter import find_candidate_passages


def collect_suspect_passages(
    spark, texts: list[str], items: list[str], window: int
) -> list[tuple]:
    rows = [(0, index, text.encode()) for index, text in enumerate(texts)]
    corpus_df = create_df(
        spark, rows, "fingerprint long, id_order long, bytes binary"
    ).coalesce(1)
    benchmark_df = create_df(spark, [(item.encode(),) for item in items], "text binary")
    return collect_sorted_rows(
        find_candidate_passages(corpus_df, benchmark_df, window, 1.0).drop(
            "fingerprint"
        )
    )


def test_passages_extend_back_one_window_within_document_boundaries(spark):
    texts = [
        "x y A, b c d z",
        "a b c",
        "b c d",
        "a b",
        "c d",
        "",
        "p q r solo s",
        "solo",
        generate_text(20_000, "clean"),
    ]
    assert collect_suspect_passages(
        spark, texts, ["a b c d", "SOLO", "?!"], window=3
    ) == [
        (0, 2, b"a, b c d"),
        (1, 0, b"a b c"),
        (2, 0, b"b c d"),
        (6, 1, b"q r solo"),
        (7, 0, b"solo"),
    ]


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], ["a"]), (["", "?"], ["a b c"]), (["a"], ["", "?"]), (["a"], [])],
)
def test_returns_no_passages_when_corpus_or_benchmark_has_no_words(spark, texts, items):
    assert collect_suspect_passages(spark, texts, items, window=3) == []


@pytest.mark.parametrize("item_share", [1.0, 0.6])
def test_splitting_benchmark_preserves_decontamination_results(as_if_large, item_share):
    rng = Random(item_share)

    def random_text(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices("abcdé", k=rng.randint(min_words, max_words)))

    docs_df = create_docs_df(
        as_if_large,
        [(100 + index, random_text(0, 60)) for index in range(200)]
        + make_edge_case_texts(),
    )
    items = [(item_id, random_text(3, 12)) for item_id in range(20)] + [
        (None, "tail"),
        (20, None),
    ]
    benchmark_df = create_df(as_if_large, items, TABLES["benchmark"])
    unsplit_rows, split_rows = (
        collect_sorted_rows(
            decontaminate(docs_df, benchmark_df, 5, item_share, part_bytes=size).drop(
                "longest_match"
            )
        )
        for size in (2**20, 200)
    )
    assert split_rows == unsplit_rows
    assert (
        20 < sum(contaminated for *_, contaminated in unsplit_rows) < len(unsplit_rows)
    )
