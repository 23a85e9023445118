"""Test automaton matches against a brute-force sliding-window search."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from random import Random

import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_docs_df,
    generate_text,
    read_rows,
    with_extra_columns,
)
from tests.support import create_df, sort_rows, get_query_plan, collect_sorted_rows
from tillroll.llm.automaton import ItemAutomaton
from tillroll.llm.corpus import TABLES
from tillroll.llm.decontamination import contamination_report, decontaminate


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(
    texts: list[tuple], items: list[tuple], window: int = 13, item_fraction: float = 1
) -> list[tuple]:
    """Return the document ID, word count, matched word count and matched benchmark item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        width = min(window, math.ceil(item_fraction * len(words)))
        for start in range(len(words) - width + 1 if words else 0):
            ngram_index[words[start : start + width]].add(item_id)
    results = []
    widths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in texts:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def test_report_matches_brute_force_search(corpus):
    reference = brute_force_contamination(
        read_rows(corpus[1]), read_rows(corpus[1], "benchmark", ("item_id", "text"))
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            0 < 20 * n_hit >= n_words,
        )
        for doc_id, n_words, n_hit, item_ids in reference
    ]
    report = contamination_report(*corpus)
    assert collect_sorted_rows(report.drop("longest_match")) == sort_rows(expected)
    assert "Exchange" not in get_query_plan(report)


@pytest.mark.parametrize("seed", range(30))
def test_automaton_finds_longest_match_at_each_position(seed):
    rng = Random(seed)
    items = [(0, [0, 1, 2])] + [
        (item_id, rng.choices(range(3), k=rng.randrange(12))) for item_id in range(1, 6)
    ]
    text = rng.choices(range(3), k=60)
    ngrams = {
        tuple(words[start:end])
        for _, words in items
        for end in range(len(words) + 1)
        for start in range(end)
    }
    expected = {
        end: max(
            end - start for start in range(end) if tuple(text[start:end]) in ngrams
        )
        for end in range(1, 61)
    }
    assert {
        end: match_length
        for end, match_length, _ in ItemAutomaton(items, window=1).find(text)
    } == expected


@pytest.mark.parametrize(("share", "part_bytes"), [(1, 2**20), (0.7, 2**20), (1, 200)])
def test_matches_overlapping_items_with_one_or_multiple_automata(
    as_if_large, share, part_bytes
):
    rng = Random(0)

    def generate_letters(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices("abC", k=rng.randint(min_words, max_words)))

    items = [(item_id, generate_letters(3, 14)) for item_id in range(25)]
    texts = [
        (i // 2, f"{generate_letters(0, 30)}, other {generate_letters(0, 9)}")
        for i in range(200)
    ]
    benchmark = create_df(as_if_large, items, TABLES["benchmark"])
    result_df = decontaminate(
        create_docs_df(as_if_large, texts), benchmark, 6, share, part_bytes=part_bytes
    )
    expected = sort_rows(brute_force_contamination(texts, items, 6, share))
    assert (
        collect_sorted_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids"))
        == expected
    )


def test_removes_passages_and_flags_contamination_at_five_percent(spark):
    item = " ".join(f"w{i}" for i in range(15))
    texts = [
        (1, f"Né: {item.upper().replace(' ', ', ')}! End"),
        (2, f"{generate_text(285, 2)} {item}"),
    ]
    texts += [
        (3, f"{generate_text(286, 3)} {item}"),
        (4, " ".join(item.split()[:12])),
        (5, None),
    ]
    docs = with_extra_columns(
        create_docs_df(spark, texts), "n_hit", "earlier", "cut_text"
    )
    result_df = decontaminate(docs, create_df(spark, [(1, item)], TABLES["benchmark"]))
    assert collect_sorted_rows(
        result_df.select("doc_id", "text", "n_hit", "longest_match", "contaminated")
    ) == [
        (1, "Né: \n! End", 15, 15, True),
        (2, f"{generate_text(285, 2)} \n", 15, 15, True),
        (3, f"{generate_text(286, 3)} \n", 15, 15, False),
        (4, texts[3][1], 0, 0, False),
        (5, None, 0, 0, False),
    ]
    assert_extra_columns_preserved(result_df)
