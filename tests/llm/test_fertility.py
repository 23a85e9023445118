"""Test counts and metrics against reference implementations, and outlier bounds on synthetic low-quality text."""

from __future__ import annotations

import base64
import math
import re
from collections import Counter
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_docs_df,
    generate_text,
    read_rows,
    get_sample_dir,
    with_extra_columns,
)
from tests.support import create_df, sort_rows
from tillroll.llm.fertility import (
    fertility_verdicts,
    flag_fertility_outliers,
    detect_dominant_script,
    measure_fertility,
)
from tillroll.llm.tokens import vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, str]:
    return vocabulary_path("piece_bpe_32k.model"), vocabulary_path("byte_bpe_50k.json")


def reference_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = WORD.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_counts_match_reference(corpus):
    results = fertility_verdicts(*corpus).collect()
    assert sort_rows(row[:7] for row in results) == sort_rows(
        reference_base_counts(*row) for row in read_rows(corpus[1])
    )
    assert all(row.kept == (not row.base_failed and not row.outside) for row in results)


def test_metrics_match_tokenizer_libraries(spark, vocabularies):
    text = " a b\n a b\n \n \n a b\r\n𝒳 <é> " + generate_text(40, 0)
    row = measure_fertility(
        with_extra_columns(create_docs_df(spark, [(1, text)]), "script", "n_words"),
        *vocabularies,
    ).first()
    pieces = SentencePieceProcessor(model_file=vocabularies[0]).encode(text[1:])
    ids = Tokenizer.from_file(vocabularies[1]).encode(text).ids
    entropy = -sum(
        count / len(ids) * math.log2(count / len(ids))
        for count in Counter(ids).values()
    )
    assert row[3:8] == reference_base_counts(1, text)[1:6] and (
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (1, 6)
    expected = (
        row.word_chars / len(pieces),
        row.word_chars / len(ids),
        4 / len(pieces),
        entropy / math.log2(len(ids)),
    )
    assert row[8:] == pytest.approx(expected)


def test_outlier_bounds_are_per_script_and_robust_to_duplicate_outliers(
    as_if_large, vocabularies
):
    to_greek = str.maketrans("abdeghilnorstuwy", "αβδεγηιλνορστυωψ")
    clean = [("en", generate_text(150, seed)) for seed in range(20)] + [
        (None, generate_text(150, "a")),
        ("rare", generate_text(150, "b")),
    ]
    clean += [
        ("el", generate_text(150, seed).translate(to_greek)) for seed in range(20)
    ]
    encoded = " ".join(
        base64.b64encode(Random(seed).randbytes(12)).decode() for seed in range(80)
    )
    outliers = [("en", encoded)] * 30 + [
        ("rare", encoded),
        ("en", generate_text(150, "c").replace("e", "")),
    ]
    outliers += [("en", " ".join("er" * length for length in range(1, 90)))]
    rows = [(doc_id, *row) for doc_id, row in enumerate(clean + outliers)]
    results = flag_fertility_outliers(
        create_df(as_if_large, rows, "doc_id long, lang string, text string"),
        *vocabularies,
    )
    results = sorted(results.collect())
    assert [row.kept for row in results] == [True] * len(clean) + [False] * len(
        outliers
    )
    assert not any(row.base_failed for row in results)
    assert (
        "fallback_share" in results[-2].outside
        and "token_entropy" in results[-1].outside
    )


def test_keeps_high_quality_and_rejects_most_low_quality_sample_documents(spark):
    quality = dict(read_rows(get_sample_dir(), "labels", ("doc_id", "quality")))
    results = (
        fertility_verdicts(spark, get_sample_dir()).where("n_words >= 50").collect()
    )
    outcomes = Counter((quality.get(row.doc_id), row.kept) for row in results)
    assert (
        outcomes[1, False] < 0.03 * outcomes[1, True]
        and outcomes[0, False] > outcomes[0, True]
    )


def test_detects_dominant_script_by_letter_count():
    assert [
        detect_dominant_script(text) for text in ("да ok!да", "éèa", "漢字", "12 …")
    ] == ["CYRILLIC", "LATIN", "CJK", "NONE"]
