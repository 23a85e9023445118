"""Tests that span deduplication removes repeats while preserving first occurrences and all other text."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_docs_df,
    make_edge_case_texts,
    generate_text,
    read_rows,
    get_sample_dir,
    with_extra_columns,
)
from tests.support import sort_rows, collect_sorted_rows
from tillroll.llm.repeated_spans import (
    SpanConfig,
    deduplicated_texts,
    remove_repeated_spans,
)
from tillroll.llm.words import Words


def split_sentences(text: str, max_words: int) -> list[list[str]]:
    """Split text into sentences of at most `max_words` words, keeping each word's trailing whitespace."""
    sentences = [[]]
    for word in re.findall(r"(?a)\S+\s*", text):
        sentences[-1].append(word)
        if re.search(r"""(?a)[.!?]["')\]]?\s*\Z|\n""", word):
            sentences.append([])
    return [
        words[max(0, end - max_words) : end]
        for words in sentences
        for end in range(len(words), 0, -max_words)[::-1]
    ]


def iter_spans(text: str, config: SpanConfig) -> Iterator[tuple[int, int]]:
    """Yield the word offsets of every qualifying span of up to 30 sentences, not only the shortest."""
    offsets = [0, *accumulate(map(len, split_sentences(text, config.long_words)))]
    for start in range(len(offsets)):
        for end in range(start + 1, min(len(offsets), start + 31)):
            word_count = offsets[end] - offsets[start]
            if word_count >= config.long_words or (
                end - start >= config.sentences and word_count >= config.min_words
            ):
                yield offsets[start], offsets[end]


def iter_anchors(text: str, config: SpanConfig) -> Iterator[tuple[int, int]]:
    hashes = Words(pa.array([text.encode()])).hashes().tolist()
    sentence_ends = list(accumulate(map(len, split_sentences(text, len(text) + 1))))
    uncovered_starts = set(range(len(hashes)))
    for start, end in iter_spans(text, config):
        uncovered_starts.difference_update(
            range(
                sentence_ends[bisect_left(sentence_ends, end)] - config.sure_words + 1,
                start,
            )
        )
    for window_start in uncovered_starts:
        if window_start + config.sure_words <= len(hashes):
            start = min(
                range(
                    window_start,
                    window_start + config.sure_words - config.anchor_words + 1,
                ),
                key=hashes.__getitem__,
            )
            yield start, start + config.anchor_words


def reference_remove_spans(
    texts: list[tuple[int, str]], config: SpanConfig
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts):
        words, stripped_words, removed_indices = (
            re.findall(r"(?a)\S+\s*", text),
            re.findall(r"(?a)\S+", text),
            set(),
        )
        for start, end in sorted(
            {*iter_spans(text, config), *iter_anchors(text, config)}
        ):
            span_hash = hash(tuple(stripped_words[start:end]))
            removed_indices.update(range(start, end) if span_hash in seen else ())
            seen.add(span_hash)
        cleaned_text = re.match(r"(?a)\s*", text)[0] + "".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results.append(
            (doc_id, cleaned_text, len(removed_indices), len(text) - len(cleaned_text))
        )
    return results


def test_sample_corpus_matches_sequential_reference(spark):
    expected = reference_remove_spans(read_rows(get_sample_dir()), SpanConfig())
    assert collect_sorted_rows(deduplicated_texts(spark, get_sample_dir())) == expected
    assert (
        0.05
        < sum(removed_chars > 0 for *_, removed_chars in expected) / len(expected)
        < 0.4
    )


def test_removes_three_sentence_repeats_and_keeps_two_sentence_repeats(session):
    texts = [
        (1, 'A a. B b! "C c?" D d.'),
        (2, 'Né. A  a.\nB b! "C c?" Own.'),
        (3, "A a. B b! Own. D d."),
        (4, "x\ny\nz\nown\nx\ny\nz"),
        (5, "天地。玄黄！宇宙？"),
        (6, "日月。天地。玄黄！宇宙？盈"),
    ]
    docs_df = with_extra_columns(
        create_docs_df(session, texts), "n_removed_words", "span", "start", "cut_text"
    )
    cleaned_df = remove_repeated_spans(docs_df, SpanConfig(min_words=1))
    expected = [
        texts[0],
        (2, "Né. Own."),
        texts[2],
        (4, "x\ny\nz\nown\n"),
        texts[4],
        (6, "日月。盈"),
    ]
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == expected
    assert_extra_columns_preserved(cleaned_df)


@pytest.mark.parametrize("stops", [".", ""], ids=["sentences", "run_on"])
def test_passage_repeated_mid_sentence_is_kept_only_in_first_document(
    as_if_large, stops
):
    passages = [
        generate_text(51, seed).replace(".", stops).rstrip(".") + "."
        for seed in range(40)
    ]
    texts = [
        (
            n,
            f"{generate_text(30, f'a{n}')[:-1]} {passages[n % 40]} {generate_text(30, f'b{n}')}",
        )
        for n in range(400)
    ]
    cleaned_rows = sorted(
        remove_repeated_spans(create_docs_df(as_if_large, texts)).collect(),
        key=lambda row: row.doc_id,
    )
    assert [row.text for row in cleaned_rows[:40]] == [text for _, text in texts[:40]]
    assert all(25 <= row.n_removed_words <= 51 for row in cleaned_rows[40:])


@pytest.mark.parametrize("stop_share", [0, 0.02, 0.06])
def test_detects_51_word_repeats_regardless_of_sentence_boundaries(spark, stop_share):
    def generate_punctuated_text(word_count: int, seed: int | str) -> str:
        rng = Random(seed)
        return " ".join(
            word.rstrip(".") + "." * (rng.random() < stop_share)
            for word in generate_text(word_count, seed).split()
        )

    texts = [
        (
            n,
            f"{generate_punctuated_text(1 + n % 37, f'a{n}')} {generate_punctuated_text(51, n % 300)} {generate_punctuated_text(1 + n % 41, f'b{n}')}",
        )
        for n in range(600)
    ]
    cleaned_rows = collect_sorted_rows(
        remove_repeated_spans(create_docs_df(spark, texts)).select(
            "doc_id", "n_removed_words"
        )
    )
    assert not any(removed_words for _, removed_words in cleaned_rows[:300])
    assert all(
        removed_words >= SpanConfig().min_words
        for _, removed_words in cleaned_rows[300:]
    )


def test_preserves_edge_case_rows_and_empties_only_later_duplicates(
    as_if_large, odd_corpus
):
    duplicate_text = generate_text(90, "twice")
    expected = [
        (
            (doc_id, "", 90, len(duplicate_text))
            if text == duplicate_text and doc_id != 5
            else (doc_id, text, 0, 0)
        )
        for doc_id, text in make_edge_case_texts()
    ]
    assert collect_sorted_rows(
        deduplicated_texts(as_if_large, odd_corpus)
    ) == sort_rows(expected)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert deduplicated_texts(spark, empty_corpus).count() == 0
